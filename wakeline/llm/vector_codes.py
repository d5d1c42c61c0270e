"""Vector compression by product quantisation: short codes from a small codebook for each part of a vector.

Components become integers, so every sum and distance is exact and codes do not
depend on how rows are spread over a cluster.

A task's vectors are kept in chunks. Within a chunk, each part position has its
own order along a Hilbert curve, cut into blocks of neighbours whose box (least
and greatest components) and sum are stored. A round of codebook training first
measures boxes: entries that are farther from all of a block's box than another
entry are struck off its shortlist. A block with one entry left adds its
stored sum as it is; in the others, vectors are measured against the shortlist.
Only sums for each entry leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.frames import on_workers, settled

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Vectors in a block. Boxes of more than a few are too wide to strike entries off in eight dimensions.
BLOCK = 8
# Components of one chunk, which bounds what a task holds at a time.
CHUNK_VALUES = 1 << 20
# Sums of larger steps could exceed 32 bits within a block, and their squares 64 bits.
MOST = 1 << 24


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places of whole-numbered points along a Hilbert curve through all their dimensions.

    Each dimension is scaled to as many bits as fit in 62 for all together;
    dimensions beyond the 31st are left out. Nearby places are nearby points.
    """
    points = points[:, :31].astype(np.int64)
    n, dims = points.shape
    bits = min(62 // dims, 16)
    low, high = points.min(axis=0), points.max(axis=0)
    x = ((points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)).T.copy()
    # From the highest bit down, undo the turns and flips that the curve makes inside each cell.
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for k in range(dims):
            inside = (x[k] >> bit & 1).astype(bool)
            swap = np.where(inside, 0, (x[0] ^ x[k]) & below)
            x[0] ^= np.where(inside, below, swap)
            x[k] ^= swap
    for k in range(1, dims):
        x[k] ^= x[k - 1]
    flips = np.zeros(n, np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros(n, np.int64)
    for bit in range(bits - 1, -1, -1):
        for k in range(dims):
            key = key << 1 | (x[k] >> bit & 1)
    return key


class Blocks(NamedTuple):
    """One part position of a chunk: its points in Hilbert order, where each was before, and every block's box and sum."""

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Blocks:
        order = np.argsort(hilbert_keys(points), kind="stable")
        points = points[order]
        first = np.arange(0, len(points), BLOCK)
        return cls(order, points, *(f.reduceat(points, first, axis=0) for f in (np.minimum, np.maximum, np.add)))

    @property
    def sizes(self) -> np.ndarray:
        return np.minimum(len(self.points) - np.arange(len(self.low)) * BLOCK, BLOCK)


_BLOCKS = [(name, pa.binary()) for name in Blocks._fields]


def shortlists(blocks: Blocks, book: np.ndarray) -> np.ndarray:
    """Which entries may be nearest to a point, by block.

    An entry is struck off if everywhere in the box it is farther than the one
    nearest to the box's middle. The difference of two squared distances is linear
    in the point, so it is least at a corner, found one dimension at a time.
    """
    size = (book**2).sum(axis=1)
    middle = blocks.low + blocks.high
    best = (size - middle @ book.T).argmin(axis=1)
    slope = 2 * (book[best][:, None] - book)
    lead = np.where(slope > 0, slope * blocks.low[:, None], slope * blocks.high[:, None]).sum(axis=2)
    return lead + size - size[best][:, None] <= 0


def nearest(points: np.ndarray, listed: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point among those listed for it, the first of equal ones, and its squared distance."""
    entry, distance = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    for k in range(len(book)):
        rows = np.flatnonzero(listed[:, k])
        found = ((points[rows] - book[k]) ** 2).sum(axis=1)
        closer = found < distance[rows]
        entry[rows[closer]], distance[rows[closer]] = k, found[closer]
    return entry, distance


def entry_sums(blocks: Blocks, book: np.ndarray) -> np.ndarray:
    """For each entry, how many points it is nearest to (first column) and the sums of their components."""
    listed, sizes = shortlists(blocks, book), blocks.sizes
    found = np.zeros((len(book), 1 + book.shape[1]), np.int64)
    whole = listed.sum(axis=1) == 1
    np.add.at(found, listed[whole].argmax(axis=1), np.column_stack([sizes, blocks.total])[whole])
    left = np.repeat(~whole, sizes)
    points = blocks.points[left]
    entry, _ = nearest(points, np.repeat(listed, sizes, axis=0)[left], book)
    np.add.at(found, entry, np.column_stack([np.ones(len(points), np.int64), points]))
    return found


def _chunks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``CHUNK_VALUES`` components."""
    rows, waiting = max(CHUNK_VALUES // dims, 1), []
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            waiting.append(batch.slice(at, rows))
            if sum(b.num_rows for b in waiting) >= rows:
                yield pa.concat_batches(waiting)
                waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def _stored(vectors: DataFrame, parts: int, dims: int) -> DataFrame:
    """One row for each chunk: ``vec_id`` and ``label`` of its vectors, and ``parts``, the blocks of each part position."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, dims):
            points = chunk.column("x").flatten().to_numpy().reshape(-1, dims)
            if np.abs(points).max(initial=0) > MOST:
                raise OverflowError(f"vector components beyond {MOST // SCALE} are not supported")
            blocks = [Blocks.of(part) for part in np.split(points, parts, axis=1)]
            stored = [{name: a.astype(np.int32).tobytes() for name, a in b._asdict().items()} for b in blocks]
            stored = pa.array(stored, pa.struct(_BLOCKS))
            columns = [chunk.column("vec_id"), chunk.column("label"), stored]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], ["vec_id", "label", "parts"]
            )

    label = vectors.schema["label"].dataType.simpleString()
    fields = ",".join(f"{name}:binary" for name in Blocks._fields)
    return vectors.mapInArrow(store, f"vec_id array<bigint>, label array<{label}>, parts array<struct<{fields}>>")


def _read(stored: dict[str, bytes], width: int) -> Blocks:
    arrays = {name: np.frombuffer(data, np.int32).astype(np.int64) for name, data in stored.items()}
    return Blocks(arrays.pop("order"), *(a.reshape(-1, width) for a in arrays.values()))


def _next_books(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in batches:
            for row in batch.column("parts"):
                for k, stored in enumerate(row.as_py()):
                    found[k] += entry_sums(_read(stored, width), books[k])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["place", "total"])

    sums = np.zeros(parts * entries * (1 + width), np.int64)
    # As many rows as the codebooks have numbers.
    for place, total in chunks.select("parts").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    sums = sums.reshape(parts, entries, 1 + width)
    count = sums[:, :, :1]
    return np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books)


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` for the vectors, and the codebooks by part, entry and place.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``, which is only passed on.
    Components count in whole steps of 1/``SCALE``, rounded down. ``code`` has one
    byte for each part, the number of its nearest entry (the first of equally near
    ones), and ``error`` is the squared distance in steps. Codebooks begin with the
    vectors of the ``entries`` smallest ids and are trained on all vectors.

    Vectors that are null or have null or non-finite components are left out, and
    so are those of another length than the vector with the smallest id; that
    length must be a multiple of ``parts``. Repeated rows are coded each and a null
    id comes after all others. Without vectors, codebooks have no entries.
    """
    on_workers(vectors.sparkSession)
    steps = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & finite)
    kept = kept.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", steps.alias("x"))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).collect()
    dims = len(first[0]["x"]) if first else 0
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    width = dims // parts
    books = [row["x"] for row in first if len(row["x"]) == dims]
    books = np.array(books, np.int64).reshape(len(books), parts, width).swapaxes(0, 1)
    chunks = settled(_stored(kept.where(F.size("x") == dims), parts, max(dims, 1)))
    for _ in range(rounds if dims else 0):
        books = _next_books(chunks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, labels, stored = (batch.column(c)[k] for c in ("vec_id", "label", "parts"))
                code, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for place, part in enumerate(stored.as_py()):
                    blocks = _read(part, width)
                    listed = np.repeat(shortlists(blocks, books[place]), blocks.sizes, axis=0)
                    entry, distance = nearest(blocks.points, listed, books[place])
                    code[blocks.order, place] = entry
                    error[blocks.order] += distance
                codes = pa.array([row.tobytes() for row in code], pa.binary())
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, codes, pa.array(error)], ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return chunks.mapInArrow(encode, f"vec_id long, label {label}, code binary, error long"), books
