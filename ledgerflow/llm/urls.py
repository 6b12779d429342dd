"""URL filter: rules by host and path, and a learned verdict where none applies.

The learned part is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAMS = (3, 4, 5)
SLOTS = 1 << 15
LABELLED = 10_000                 # labelled URLs that the model is trained on, at most
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z in lower case) and ``path``; both empty without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return pages.withColumn("_rest", F.coalesce(rest, F.lit(""))).withColumns({
        "host": F.translate(F.regexp_extract("_rest", r"^[^/?#]*", 0), UPPER, LOWER),
        "path": F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1)}).drop("_rest")


def _ngrams(text: Column) -> Column:
    return F.concat(*(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
                                  lambda i, n=n: F.substring(text, i, n)) for n in NGRAMS))


def _vectors(parts: DataFrame) -> DataFrame:
    """Hashed n-grams of the marked host and of the path without its digits."""
    marked = parts.withColumn("_text", F.concat(F.lit("^"), "host", F.regexp_replace("path", "[0-9]+", "0")))
    return HashingTF(numFeatures=SLOTS, binary=True, inputCol="_ngrams", outputCol="features").transform(
        marked.withColumn("_ngrams", _ngrams(F.col("_text")))).drop("_text", "_ngrams")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """A model from ``url, block`` (1 to block), of which LABELLED rows are used at most."""
    chosen = labelled.where("url is not null and block is not null").orderBy(F.xxhash64("url"), "url").limit(LABELLED)
    return LogisticRegression(labelCol="block", regParam=0.01, maxIter=50).fit(_vectors(with_parts(chosen)))


def verdicts(pages: DataFrame, rules: list[tuple[str, str, str]], model: LogisticRegressionModel) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every page.

    A rule ``(host, path, verdict)`` fits its host and all subdomains if the path
    starts with the rule's. The longest that fits decides, the first of equally
    long ones; ``rule`` is its host and path. Elsewhere ``rule`` is null and the
    model decides: ``block`` from a ``score`` of 0.5 on. A null URL or one
    without ``://`` has an empty host and path. Every row is judged by itself,
    repeated ones too; extra columns are ignored.
    """
    parts = with_parts(pages.select("page_id", F.col("url").cast("string").alias("url")))
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
            for host, path, _ in ordered]
    pick = lambda values: F.coalesce(*(F.when(fit, F.lit(v)) for fit, v in zip(fits, values)), F.lit(None).cast("string"))
    scores = model.transform(_vectors(parts)).withColumn("score", vector_to_array("probability")[1])
    return scores.select("page_id", "host", "path", pick([h + p for h, p, _ in ordered]).alias("rule"), F.coalesce(
        pick([v for *_, v in ordered]), F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score")
