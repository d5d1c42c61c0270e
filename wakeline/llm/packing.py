"""Best-fit packing of documents into training sequences of a fixed length.

Documents are tokenized, ended by one separator id and, where longer than a
sequence, cut into pieces. The pieces are range-sorted by length. Pieces of one
length are interchangeable, and so are sequences with the same gap, so a
matching round needs only how many there are of each size: it gives all pieces
of one length, longest first, to the smallest gaps that hold them, the n-th
piece to the n-th gap, and the shrunken gaps take part in the next round. These
tables of sizes are no longer than a sequence, whatever the corpus holds. Every
piece then finds its place from its rank in the sorted order.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm import bpe, ragged
from wakeline.llm.frames import on_workers, settled, texts
from wakeline.llm.token_counts import read_vocabulary

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACE = PIECE + ", sequence_id long, offset long"


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids, ``end_id`` last, in pieces.

    Only documents of over ``capacity`` ids are cut; their first piece takes
    what is left after whole sequences. An empty or null text is ``end_id`` alone.
    """
    vocabulary = on_workers(docs.sparkSession).sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.encoder(vocabulary.value)
        for batch in ragged.chunks(batches):
            ids, at = encoder.encode(*ragged.text_bytes(batch.column("text")))
            rows = np.arange(batch.num_rows)
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            begins, sizes = at[:-1] + rows, np.diff(at) + 1
            n_pieces = -(-sizes // capacity)
            row = np.repeat(rows, n_pieces)
            piece = ragged.expand(np.zeros(len(rows), np.int64), n_pieces)
            first = sizes - (n_pieces - 1) * capacity
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[row], capacity)
            sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(begins[row] + start, length)]
            found = [pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            doc_id = batch.column("doc_id").take(pa.array(row))
            yield pa.RecordBatch.from_arrays([doc_id, *found], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts(docs).mapInArrow(cut, PIECE)


def fit_sizes(counts: np.ndarray) -> np.ndarray:
    """Match pieces to gaps by size; ``counts[n]`` is the number of pieces of length ``n``.

    Returns one row for each run of like matches: length, rank of the run's
    first piece within that length, its sequence and the offset there. Piece
    ``rank + k`` goes to sequence ``sequence + k``.
    """
    capacity = len(counts) - 1
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    runs, sequences = [], 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in np.flatnonzero(counts)[::-1].tolist():
        waiting, rank = int(counts[length]), 0
        while waiting:
            best = bisect.bisect_left(sizes, length)
            if best == len(sizes):
                leave(capacity, sequences, opened := -(-waiting // (capacity // length)))
                sequences += opened
                continue
            gap = sizes[best]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[best]
            taken = min(count, waiting)
            runs.append((length, rank, first, capacity - gap))
            leave(gap - length, first, taken)
            leave(gap, first + taken, count - taken)
            rank, waiting = rank + taken, waiting - taken
    return np.array(runs, np.int64).reshape(-1, 4)


def pack(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of ``token_pieces`` with their ``sequence_id`` and ``offset`` there.

    Pieces of a sequence follow each other without gaps from offset 0. An empty
    table gives no rows; repeated rows are packed each, and null ids stay.
    """
    pieces = settled(token_pieces(docs, vocabulary_path, capacity, end_id))
    order = ["length", "doc_id", "piece"]
    ranged = settled(pieces.repartitionByRange(*order).sortWithinPartitions(*order))
    ranged = ranged.withColumn("part", F.spark_partition_id())
    # Sorted ranges share few lengths, so these are at most as many rows as lengths and partitions together.
    sizes = ranged.groupBy("part", "length").count().toPandas()
    counts = np.bincount(sizes["length"], sizes["count"], capacity + 1).astype(np.int64)
    per_part = np.bincount(sizes["part"], sizes["count"]).astype(np.int64)
    before_part = np.cumsum(per_part) - per_part
    before_length = np.cumsum(counts) - counts
    runs = fit_sizes(counts)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    positions = before_length[runs[:, 0]] + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            if batch.num_rows:
                at = before_part[batch.column("part")[0].as_py()] + seen + np.arange(batch.num_rows)
                run = np.searchsorted(positions, at, "right") - 1
                sequence = runs[run, 2] + at - positions[run]
                columns = batch.columns[:-1] + [pa.array(sequence), pa.array(runs[run, 3])]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])
                seen += batch.num_rows

    return ranged.mapInArrow(place, PLACE)
