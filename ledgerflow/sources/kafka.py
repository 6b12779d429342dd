"""Topics on Kafka: reading records into the raw-record layout, and
publishing encoded records.

Spark's Kafka source yields ``key, value, topic, partition, offset,
timestamp``; ``as_raw_records`` maps that onto the layout the decoder takes
(``log_pos, topic, part, ts, key, value``), so ``decode_kafka`` turns a topic
into typed rows exactly as the file-based path does. Offsets order records
within a partition, and a key always lives in one partition, so ordering by
``log_pos`` keeps each key's log order.

The connector is the ``spark-sql-kafka`` package, which must be on the
classpath; these functions only configure it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources.wire import decode_records

# Offsets are combined with the partition number into one increasing,
# unique position: offset * PARTITION_SPAN + partition.
PARTITION_SPAN = 1 << 16


def read_topics(spark: SparkSession, bootstrap: str, topics: list[str], stream: bool = True,
                starting: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Kafka records of ``topics`` as a stream (or a batch up to the latest offsets)."""
    reader = spark.readStream if stream else spark.read
    r = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap)
         .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
    if stream and max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return r.load()


def as_raw_records(kafka: DataFrame) -> DataFrame:
    """Kafka source rows in the raw-record layout."""
    return kafka.select(
        (F.col("offset") * F.lit(PARTITION_SPAN) + F.col("partition")).alias("log_pos"),
        "topic", F.col("partition").alias("part"), F.col("timestamp").alias("ts"), "key", "value")


def decode_kafka(kafka: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejects of Kafka records, as ``wire.decode_records``."""
    return decode_records(as_raw_records(kafka), registry)


def write_topic(records: DataFrame, bootstrap: str, topic: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Publish ``key, value`` binary rows (see ``wire.encode_records``) to a
    topic. The Kafka sink delivers at least once; consumers that keep the
    latest value per key (a compacted topic) see each value settle."""
    return (records.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap).option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
