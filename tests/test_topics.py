"""Jobs on binary topics against a record-by-record version, for any cut of the stream."""

from __future__ import annotations

import struct
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from ledgerflow.sources.tables import read_log, read_table
from ledgerflow.streaming.sinks import run_to_end


def fields(value: bytes, kinds: str):
    """A record's fields; an error if it is not exactly one record."""
    at, found = 5, []
    for kind in kinds:
        if kind == "d":
            found.append(struct.unpack_from("<d", value, at)[0])
            at += 8
        else:
            size = shift = 0
            while True:
                byte = value[at]
                at += 1
                size |= (byte & 127) << shift
                shift += 7
                if byte < 128:
                    break
            end = at + (size >> 1)
            assert end <= len(value)
            found.append(value[at:end].decode())
            at = end
    assert at == len(value)
    return found


def feed(rows):
    """Transfers and users of a feed in log order; what can't be read is left out."""
    for r in sorted(rows, key=lambda r: r.log_pos):
        try:
            key = None if r.key is None else bytes(r.key).decode()
            user = r.topic == "user"
            if user and key is not None and r.value is None:
                yield r, key, None
            elif r.value is not None and r.value[0] == 0 and int.from_bytes(r.value[1:5], "big") == (102 if user else 101):
                if not user or key is not None:
                    yield r, key, fields(bytes(r.value), "ss" if user else "dssss")
        except (AssertionError, IndexError, UnicodeDecodeError, struct.error):
            pass


def cents(amount: float) -> int:
    return int((Decimal(repr(amount)) * 100).quantize(Decimal(1), ROUND_HALF_UP))


@pytest.fixture(params=[1, 4])
def cut(request, spark, data_dir, scratch):
    """A table's rows in log order, as a folder of one file or of several, read one at a time."""
    def write(name: str, order: str, schema):
        rows = read_table(spark, f"{data_dir}/sf0.001", name).orderBy(order).collect()
        size = -(-len(rows) // request.param)
        for k in range(0, len(rows), size):
            spark.createDataFrame(rows[k:k + size], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        return rows, read_log(spark, f"{scratch}/{name}", name, stream=True, max_files_per_trigger=1)
    return write


def test_huge_amounts_are_set_aside(spark):
    from ledgerflow.operators.balances import balances, cent_legs, uncounted_transfers
    rows = [(1, "a", "b", 1e21), (2, "a", "b", 9e16), (3, "a", "b", 0.105), (4, "a", "b", float("nan")), (5, "a", "b", float("-inf"))]
    t = spark.createDataFrame(rows, "seq long, debtor string, credit string, amount double").withColumn("ts", F.lit(None).cast("timestamp"))
    assert {r.client: r.amount for r in balances(cent_legs(t)).collect()} == {"a": -0.11, "b": 0.11}
    assert {r.seq: r.reason for r in uncounted_transfers(t).collect()} == {
        1: "too_large", 2: "too_large", 4: "not_a_number", 5: "infinite"}
