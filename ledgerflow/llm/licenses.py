"""Licence detection by digests of canonical texts.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines and a few spellings. Removing these differences leaves one canonical text
for each licence, so that a hash join over digests finds it. The canonical form
is taken of whole texts and of each of their lines; a document is matched as a
whole or by a line that holds a complete known notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.license_texts import FULL_TEXTS, KNOWN
from ledgerflow.llm.store import documents

# Spellings that licence matching treats as equal, in canonical form.
EQUIVALENT = {"licence": "license", "sublicence": "sublicense", "noncommercial": "non commercial",
              "copyright owner": "copyright holder", "per cent": "percent", "acknowledgement": "acknowledgment",
              "favour": "favor", "honour": "honor", "labour": "labor", "merchantibility": "merchantability",
              "organisation": "organization", "whilst": "while", "wilful": "willful"}


COPYRIGHT = r"(?m)^\W*(copyright|©|\(c\)|all rights reserved).*$"


def canonical_digest(text: Column) -> Column:
    """SHA-256 of a text without case, punctuation, copyright lines and spelling variants."""
    text = F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT, ""), r"[^\p{L}\p{N}]+", " "))
    for spelling, preferred in EQUIVALENT.items():
        text = F.replace(text, F.lit(spelling), F.lit(preferred))
    return F.sha2(text, 256)


def known_licenses(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """``digest, license`` of known texts, by default those that the library lists."""
    rows = [(name, text) for name, known in (texts or KNOWN).items() for text in known]
    table = spark.createDataFrame(rows, "license string, text string").select(
        canonical_digest(F.col("text")).alias("digest"), "license")
    if not texts:
        full = [(digest, name) for name, digests in FULL_TEXTS.items() for digest in digests]
        table = table.unionAll(spark.createDataFrame(full, "digest string, license string"))
    return table.groupBy("digest").agg(F.min("license").alias("license"))


def license_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, license, whole_text`` for every licence found in a document.

    ``whole_text`` is true if the entire text is the licence, false if one of
    its lines is. Null and empty texts match nothing, nor do documents in which
    copyright lines are all there is. Repeated rows give one result; a null id
    is kept as null. Extra columns are ignored. ``known`` holds one short row a
    licence; Spark broadcasts it if it is small and shuffles otherwise.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("unit"), F.lit(True).alias("whole_text"))
    lines = texts.select("doc_id", F.explode(F.split("unit", r"[\r\n]+")).alias("unit"),
                         F.lit(False).alias("whole_text"))
    units = texts.unionAll(lines).select("doc_id", canonical_digest(F.col("unit")).alias("digest"), "whole_text")
    return units.join(known, "digest").groupBy("doc_id", "license").agg(F.max("whole_text").alias("whole_text"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents."""
    return license_matches(documents(spark, folder), known_licenses(spark))
