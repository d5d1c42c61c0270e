"""Benchmark items that stand inside training documents.

An item stands in a document when at least ``CONTAINMENT`` of the item's
five-word shingles do. The search samples each item by MinHash: the shingle
that comes first under each of several hash functions. A document that
contains a share of the item holds about that share of the samples, however
long the document is. Items are partitioned by size, and each partition takes
as many hash functions as its size needs; a document is held only against items
small enough for it. What the search finds is verified by exact containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.frames import settled, small, texts, without

WORDS = 5
CONTAINMENT = 0.8
# Hash functions of the size partitions: items of up to so many shingles, and all longer ones.
SIZE_PARTITIONS = ((16, 24), (64, 32), (None, 48))
# Share of an item's samples that makes it a candidate. At containment 0.8 and 24 samples, fewer turn up once in 10**8.
SAMPLED = 0.35


def _shingles(text: Column) -> Column:
    """Hashes of a text's five-word runs; of all its words together if they are fewer.

    Words are runs of letters and digits, whatever their case.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(
        F.array(words),
        lambda w: F.when(
            F.size(w) >= WORDS,
            F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - WORDS, F.lit(0))), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WORDS)))),
        ).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<long>")),
    )[0]


def contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, containment``: every item that stands in a document.

    ``items`` has ``item_id`` and ``text``. Null or empty texts and null ids
    match nothing; items of under five words are found only in documents of the
    same words. A repeated id counts once, with its highest containment.
    """
    items = items.select("item_id", F.array_distinct(_shingles(F.coalesce(F.col("text"), F.lit("")))).alias("shingles")).dropna()
    items = items.select("item_id", F.size("shingles").alias("item_size"), F.explode("shingles").alias("shingle"))
    items = settled(items.dropDuplicates(["item_id", "shingle"]))

    hashes = F.lit(SIZE_PARTITIONS[-1][1])
    for largest, count in reversed(SIZE_PARTITIONS[:-1]):
        hashes = F.when(F.col("item_size") <= largest, count).otherwise(hashes)
    samples = (
        items.withColumn("hashes", hashes)
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("hashes"))))
        .groupBy("item_id", "k")
        .agg(F.min(F.struct(F.xxhash64("shingle", "k"), "shingle"))["shingle"].alias("shingle"), F.first("hashes").alias("hashes"), F.min("item_size").alias("item_size"))
        .groupBy("item_id", "shingle", "hashes", "item_size")
        .agg(F.count("*").alias("samples"))
    )
    texts_with_id = texts(docs).where("doc_id is not null")
    searched = texts_with_id.select("doc_id", _shingles(F.col("text")).alias("shingles"))
    searched = searched.select("doc_id", F.size("shingles").alias("doc_size"), F.explode("shingles").alias("shingle"))
    candidates = (
        searched.join(small(settled(samples)), "shingle")
        .where(F.col("doc_size") >= containment * F.col("item_size"))
        .groupBy("doc_id", "item_id", "shingle")
        .agg(F.max(F.col("samples") / F.col("hashes")).alias("share"))
        .groupBy("doc_id", "item_id")
        .agg(F.sum("share").alias("share"))
        .where(F.col("share") >= SAMPLED)
        .select("doc_id", "item_id")
    )
    candidates = settled(candidates)

    suspects = small(settled(candidates.select("doc_id").distinct()))
    exact = texts_with_id.join(suspects, "doc_id", "left_semi")
    exact = exact.select("doc_id", F.xxhash64("text").alias("copy"), F.explode(F.array_distinct(_shingles(F.col("text")))).alias("shingle"))
    return (
        exact.join(small(items), "shingle")
        .groupBy("doc_id", "item_id", "copy")
        .agg((F.count_distinct("shingle") / F.max("item_size")).alias("containment"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
        .where(F.col("containment") >= containment)
        .join(candidates, ["doc_id", "item_id"], "left_semi")
    )


def without_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents in which no item stands, with all their columns."""
    return without(docs, contaminated(docs, items, containment))
