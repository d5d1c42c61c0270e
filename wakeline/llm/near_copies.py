"""Near copies: documents whose sets of word shingles have a high Jaccard similarity.

Documents with the same set form one class, so exact copies cost nothing more.
MinHash bands put classes that may be similar into common buckets, and classes
that buckets connect into one family. A link between two classes of different
families would have to miss every band, which at a similarity of 0.85 happens
about once in a million times, at 0.8 once in 14,000. Within a family, links are verified in sequence: signatures
are compared batch by batch, a pair is dropped once the posterior probability
that it is similar enough falls below ``MISS``, and what is left is decided on
the full sets. Families are worked on in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm import ragged
from wakeline.llm.frames import on_workers, settled, small, texts, without
from wakeline.operators.components import components

BANDS, ROWS = 24, 5
BATCH = 24
MISS = 1e-6
BLOCK = 1000
_DRAW = np.random.default_rng(42)
_FACTORS = _DRAW.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _DRAW.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64)
_PLACES = _DRAW.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in order, end to end, and where each row's begin.

    Words are what white space separates, in lower case for A to Z. A text of
    fewer than ``width`` words has them all as its one shingle.
    """
    data, bounds = ragged.text_bytes(column)
    data = _LOWER[data]
    starts, ends, first = ragged.words(data, bounds, _WORD)
    word = ragged.span_hashes(ragged.prefix_hashes(data), starts, ends)
    counts = np.diff(first)
    row = np.repeat(np.arange(len(column)), np.maximum(counts - width + 1, counts > 0))
    at = ragged.expand(first[:-1], np.maximum(counts - width + 1, counts > 0))
    hashes = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = at + k < first[row + 1]
        hashes[inside] += ragged.mix(word[at[inside] + k]) * _PLACES[k]
    hashes = ragged.mix(hashes)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def _signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of each row's set, one column for each hash function; zeros for an empty set."""
    full = np.flatnonzero(np.diff(bounds))
    found = np.zeros((len(bounds) - 1, len(_FACTORS)), np.uint32)
    if len(full):
        for k, (factor, mask) in enumerate(zip(_FACTORS, _MASKS)):
            found[full, k] = np.minimum.reduceat((sets ^ mask) * factor, bounds[:-1][full]) >> np.uint64(32)
    return found


def _classes(sets: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """A 128-bit name for each row's set."""
    halves = [ragged.sums(ragged.mix(sets ^ np.uint64(salt)), bounds) for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
    return [row.tobytes() for row in np.stack(halves, axis=1)]


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _PLACES[:ROWS]
        for batch in ragged.chunks(batches):
            sets, bounds = shingle_sets(batch.column("text"), width)
            values = _signatures(sets, bounds).astype(np.uint64).reshape(-1, BANDS, ROWS)
            keys = ragged.mix((values * places).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _PLACES[-1])
            cuts = np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS
            columns = [
                batch.column("doc_id"),
                pa.array(np.diff(bounds)),
                pa.array(_classes(sets, bounds), pa.binary()),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys.view(np.int64).ravel())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "class", "bands"])

    return texts(docs).mapInArrow(sketch, "doc_id long, n_shingles long, class binary, bands array<long>")


def _least_matches(similarity: float, miss: float) -> list[tuple[int, int]]:
    """After how many hash functions a pair needs how many equal values to stay.

    With a uniform prior, the posterior chance that a pair with ``m`` equal
    values of ``n`` is similar enough is that of at most ``m`` successes in
    ``n + 1`` trials at that similarity.
    """
    needed = []
    for n in range(BATCH, len(_FACTORS) + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        needed.append((n, m))
    return needed


def _linked(sets: list[np.ndarray], signatures: np.ndarray, percent: int, needed: list[tuple[int, int]]) -> np.ndarray:
    """For every set, the first one of its connected component.

    Components are grown from one set at a time, which is held against those
    not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    names, place = np.unique(values, return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    root = np.arange(len(sets))
    left = np.arange(len(sets))
    present = np.zeros(len(names), bool)
    while len(left):
        queue, origin, left = [left[0]], left[0], left[1:]
        while queue and len(left):
            x = queue.pop()
            maybe = left[(100 * np.minimum(sizes[left], sizes[x]) >= percent * np.maximum(sizes[left], sizes[x]))]
            matches = np.zeros(len(maybe), np.int64)
            for n, least in needed:
                matches += (signatures[maybe, n - BATCH : n] == signatures[x, n - BATCH : n]).sum(axis=1)
                maybe, matches = maybe[matches >= least], matches[matches >= least]
            if not len(maybe):
                continue
            own = place[begins[x] : begins[x] + sizes[x]]
            present[own] = True
            held = present[place[ragged.expand(begins[maybe], sizes[maybe])]].astype(np.int64)
            common = ragged.sums(held, np.concatenate([[0], np.cumsum(sizes[maybe])]))
            present[own] = False
            reached = maybe[100 * common >= percent * (sizes[maybe] + sizes[x] - common)]
            root[reached] = origin
            queue += reached.tolist()
            left = np.setdiff1d(left, reached, assume_unique=True)
    return root


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles have at
    least ``percent`` hundredths of their union in common. ``component_id`` is
    the smallest ``doc_id`` that links lead to, and ``kept`` marks its row. Null
    and empty texts have no shingles and are linked with nothing. A null
    ``doc_id`` is never the smallest unless it is alone; rows that repeat a
    document are kept or dropped together.
    """
    on_workers(docs.sparkSession)
    sketches = settled(_sketch(docs, width))
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    members = classes.select("class", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most"))
    buckets = buckets.where("least != most").select("band", "least")
    families = settled(components(members.join(buckets, "band").select(F.col("class").alias("a"), F.col("least").alias("b"))))

    links = settled(_verified(docs, sketches, families, width, percent))
    linked = settled(components(links).select(F.col("node").alias("class"), "component"))
    placed = sketches.drop("bands").join(small(linked), "class", "left")
    placed = placed.withColumn("component", F.coalesce("component", F.when(F.col("n_shingles") > 0, F.col("class"))))
    least = settled(placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")))
    found = placed.join(small(least.where("n > 1").drop("n")), "component", "left")
    component_id = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def _verified(docs: DataFrame, sketches: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b``: links that connect the classes of each family as all their links would."""
    needed = _least_matches(percent / 100, MISS)

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.chunks(batches):
            sets, bounds = shingle_sets(batch.column("text"), width)
            signatures = _signatures(sets, bounds)
            columns = [
                pa.array(_classes(sets, bounds), pa.binary()),
                pa.array([sets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                pa.array([s.tobytes() for s in signatures], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["class", "shingles", "signature"])

    def link(block: pa.Table) -> pa.Table:
        names = block.column("class").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
        signatures = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint32).reshape(len(sets), -1)
        root = _linked(sets, signatures, percent, needed)
        moved = np.flatnonzero(root != np.arange(len(root)))
        pairs = [[names[k] for k in side] for side in (moved, root[moved])]
        return pa.table([pa.array(side, pa.binary()) for side in pairs], ["a", "b"])

    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    families = families.join(small(settled(sizes)), "component").select(F.col("node").alias("class"), "component", "parts")
    wanted = sketches.where("n_shingles > 0").join(small(families.select("class")), "class", "left_semi").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    chosen = texts(docs).join(small(settled(wanted.select("doc_id").distinct())), "doc_id", "left_semi")
    sets = chosen.select("text").mapInArrow(load, "class binary, shingles binary, signature binary")
    # A family of several blocks' size is split into parts, and every two parts meet in one block.
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    rows = sets.join(small(families), "class").withColumn("part", part)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = rows.groupBy("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return blocks.applyInArrow(link, "a binary, b binary")


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group of near copies, that of the smallest ``doc_id``."""
    return without(docs, near_copies(docs, width, percent).where("not kept"))
