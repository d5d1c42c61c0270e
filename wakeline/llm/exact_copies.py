"""Exact copies: documents whose whole texts are equal.

Copies are combined in stages. Each map task first combines its own (Spark's
partial aggregation), then the rows of one digest meet in ``SHARDS`` groups,
and last the few winners of those groups meet. So one text that makes up a
large part of a corpus is never gathered in one task. Every stage groups by the
full text beside its digest: a digest alone never makes two documents equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.frames import settled, texts, whole_text

SHARDS = 32


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, shards: int = SHARDS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

    ``keep_id`` is the largest ``doc_id`` among the documents with the same
    text, ``group_size`` their number and ``kept`` whether this row is the one
    that stays. A null text equals an empty one. A null ``doc_id`` counts as
    smaller than any other; rows that repeat a ``doc_id`` are all returned, and
    are kept or dropped together. An empty table gives no rows.
    """
    rows = texts(docs).select("doc_id", "text", digest(F.col("text")).alias("digest"), _shard(shards).alias("shard"))
    winners = rows.groupBy("digest", "shard", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    by_digest, by_text = Window.partitionBy("digest"), Window.partitionBy("digest", "text")
    winners = (
        winners.withColumn("several", F.min("text").over(by_digest) != F.max("text").over(by_digest))
        .withColumn("keep_id", F.max("keep_id").over(by_text))
        .withColumn("size", F.sum("size").over(by_text))
        .select("digest", "shard", F.when(F.col("several"), F.col("text")).alias("text"), "keep_id", "size", "several")
    )
    winners = settled(winners)
    plain = rows.drop("text").join(winners.where(~F.col("several")).drop("text", "several"), ["digest", "shard"])
    # Different texts with one digest: none for a cryptographic digest, so this side is as good as empty.
    clashing = rows.join(
        F.broadcast(winners.where("several").drop("several")), ["digest", "shard", "text"]
    ).drop("text")
    return plain.unionByName(clashing).select(
        "doc_id",
        "keep_id",
        F.col("size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def without_copies(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with one row for each distinct text, that of the largest ``doc_id``.

    All columns are kept as they are. A null text equals an empty one. Rows
    that repeat a ``doc_id`` with one text come down to one of them.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    row = F.struct("doc_id", F.col("text").isNull().alias("no text"), *others)
    rows = docs.select(whole_text().alias("text"), row.alias("row"), _shard(shards).alias("shard"))
    rows = rows.withColumn("digest", sha256(F.col("text")))
    winners = rows.groupBy("digest", "shard", "text").agg(F.max("row").alias("row"))
    winners = winners.groupBy("digest", "text").agg(F.max("row").alias("row"))
    text = F.when(~F.col("row")["no text"], F.col("text")).alias("text")
    return winners.select(*(text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
