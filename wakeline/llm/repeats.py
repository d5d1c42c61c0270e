"""Long byte strings that documents repeat from documents before them.

Every string of ``LENGTH`` bytes has an anchor: the start of the least hash
among the shorter strings in it. Equal strings have equal anchors, so only
stretches around anchors that several documents have need to be compared, and
the stretches around one anchor meet in one place. There, a suffix array over
the distinct stretches brings equal strings together, and each string gets the
smallest ``doc_id`` that has it. Copies of whole texts are settled beforehand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm import ragged
from wakeline.llm.frames import on_workers, settled, small, texts
from wakeline.llm.suffixes import shares_prefix, suffix_array

LENGTH = 50
ANCHOR = 20
PART_BYTES = 16_000_000
BLOCK_STRETCHES = 20_000
# Texts whose anchors are counted together before they are sent on; larger slices send fewer rows.
SLICE_BYTES = 2_000_000
# An anchor with more occurrences in all texts is compared string by string, spread over all tasks.
FREQUENT = 5_000
# Bits for each shared anchor in the filter that all tasks get, how many of them it sets, and the most bytes of all.
ANCHOR_BITS = 16
MARKS = np.array([1, 0x9E3779B1, 0x85EBCA77], np.uint64)
FILTER_BYTES = 128_000_000
SPANS = "array<struct<start:long,end:long>>"
RUNS = ["anchor", "name", "first", "last", "owner"]


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``hashes, positions, firsts, lasts`` of all anchors.

    ``firsts`` and ``lasts`` are the starts of the first and last string of
    ``LENGTH`` bytes that has the anchor; strings never cross rows.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none.astype(np.uint64), none, none, none
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = ragged.span_hashes(ragged.prefix_hashes(data), at, at + ANCHOR)
    least = hashes >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    width, span = LENGTH - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    position = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = ragged.expand(bounds[:-1], np.maximum(np.diff(bounds) - LENGTH + 1, 0))
    if not len(starts):
        return none.astype(np.uint64), none, none, none
    position = position[starts]
    new = np.append(True, (position[1:] != position[:-1]) | (starts[1:] != starts[:-1] + 1))
    firsts = starts[new]
    lasts = starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]
    return hashes[position[new]], position[new], firsts, lasts


def _by_group(order_key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal values."""
    starts = np.flatnonzero(np.append(True, order_key[1:] != order_key[:-1])) if len(order_key) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(order_key)))


def _keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Names of anchors by their part and 32 more bits of their hash."""
    return (hashes % np.uint64(parts) << np.uint64(32) | (hashes // np.uint64(parts)).astype(np.uint32)).astype(np.int64)


def _places(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bits that stand for each anchor in its part's share of the filter, one row for each of ``MARKS``."""
    parts = np.uint64(len(sizes))
    part, rest = (hashes % parts).astype(np.int64), hashes // parts & np.uint64(0xFFFFFFFF)
    begins = np.cumsum(sizes) - sizes
    spread = rest * MARKS[:, None] & np.uint64(0xFFFFFFFF)
    return begins[part] + (spread * sizes[part].astype(np.uint64) >> np.uint64(32)).astype(np.int64)


def _shared_anchors(firsts: DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """``bits, sizes, frequent, total``: a Bloom filter of the anchors that several documents have.

    ``sizes`` are the numbers of bits for each part of the anchors, ``frequent``
    the keys of frequent anchors and ``total`` the occurrences of all shared ones.
    The filter never misses a shared anchor. It takes at most ``FILTER_BYTES``;
    with more anchors than suit it, more of the others pass and are compared too.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.chunks(batches, size=SLICE_BYTES):
            data, bounds = ragged.text_bytes(batch.column("text"))
            hashes, positions, _, _ = anchors(data, bounds)
            if not len(hashes):
                continue
            row = np.searchsorted(bounds, positions, "right") - 1
            order = np.lexsort((row, hashes))
            starts, lengths = _by_group(hashes[order])
            # Each anchor once, with its occurrences and whether several texts have it.
            several = row[order[starts]] != row[order[starts + lengths - 1]]
            hashes, counts = hashes[order[starts]], (lengths << 1 | several).astype(np.int32)
            part = (hashes % np.uint64(parts)).astype(np.int64)
            # Within a part 32 more bits of the hash do.
            hashes = (hashes // np.uint64(parts)).astype(np.uint32)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            used = np.flatnonzero(np.diff(cuts))
            cells = [pa.array([c[order[cuts[p] : cuts[p + 1]]].tobytes() for p in used], pa.binary()) for c in (hashes, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(used), *cells], ["part", "hashes", "counts"])

    def answer(part: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        hashes, counts = (
            np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("hashes", np.uint32), ("counts", np.int32))
        )
        order = np.argsort(hashes, kind="stable")
        starts, lengths = _by_group(hashes[order])
        totals = np.add.reduceat(counts[order] >> 1, starts, dtype=np.int64)
        shared = (lengths > 1) | (counts[order[starts]] & 1 > 0)
        found, totals = hashes[order[starts]][shared].astype(np.uint64), totals[shared]
        size = np.array([8 * max(1, min(len(found) * ANCHOR_BITS, 8 * FILTER_BYTES // parts) // 8)])
        bits = np.zeros(size[0], bool)
        bits[_places(found, size)] = True
        often = part[0].as_py() << 32 | found[totals > FREQUENT].astype(np.int64)
        row = {"part": part[0].as_py(), "bits": np.packbits(bits).tobytes(), "frequent": often.tobytes(), "total": int(totals.sum())}
        return pa.Table.from_pylist([row], pa.schema([("part", pa.int64()), ("bits", pa.binary()), ("frequent", pa.binary()), ("total", pa.int64())]))

    asked = firsts.select("text").mapInArrow(ask, "part long, hashes binary, counts binary")
    # Bounded by FILTER_BYTES, and one key at most for every FREQUENT anchors of the texts.
    found = {r.part: r for r in asked.groupBy("part").applyInArrow(answer, "part long, bits binary, frequent binary, total long").collect()}
    cells = [found[p].bits if p in found else b"\0" for p in range(parts)]
    frequent = np.frombuffer(b"".join(r.frequent for r in found.values()), np.int64)
    sizes = np.array([8 * len(c) for c in cells])
    return np.frombuffer(b"".join(cells), np.uint8), sizes, frequent, sum(r.total for r in found.values())


def _news(names: np.ndarray, docs: np.ndarray, known: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which stretches are new or have a smaller ``doc_id`` than before, and ``known, least`` with them."""
    order = np.lexsort((docs, names))
    pick = order[_by_group(names[order])[0]]
    at = np.searchsorted(known, names[pick])
    old = np.append(known, np.uint64(0))[at] == names[pick]
    old &= at < len(known)
    smaller = old.copy()
    smaller[old] = docs[pick[old]] < least[at[old]]
    least[at[smaller]] = docs[pick[smaller]]
    new = pick[~old]
    known, least = np.insert(known, at[~old], names[new]), np.insert(least, at[~old], docs[new])
    return pick[~old | smaller], known, least


def _stretches(firsts: DataFrame, shared: Broadcast, distinct: bool) -> DataFrame:
    """One row for each shared anchor of a document: the stretch of strings that have it.

    A frequent anchor has a row for each string instead. With ``distinct``, equal
    stretches of a partition have one row, which has their bytes and smallest ``doc_id``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, sizes, frequent = shared.value
        known, least = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in ragged.chunks(batches, size=SLICE_BYTES):
            data, bounds = ragged.text_bytes(batch.column("text"))
            hashes, _, first, last = anchors(data, bounds)
            places = _places(hashes, sizes)
            held = (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).all(axis=0)
            single = held & np.isin(_keys(hashes, len(sizes)), frequent)
            held &= ~single
            # Frequent anchors: every string for itself, named by its own hash.
            begins = np.concatenate([first[held], ragged.expand(first[single], (last - first + 1)[single])])
            ends = np.concatenate([last[held], begins[held.sum() :]]) + LENGTH
            row = np.searchsorted(bounds, begins, "right") - 1
            names = ragged.span_hashes(ragged.prefix_hashes(data), begins, ends)
            keys = np.concatenate([hashes[held], names[held.sum() :]]).astype(np.uint32).view(np.int32)
            if not distinct:
                at = pa.array(row)
                columns = [batch.column("doc_id").take(at), batch.column("text_key").take(at), pa.array(begins - bounds[row])]
                columns += [pa.array(keys), pa.array(names.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "begin", "anchor", "name"])
                continue
            docs = np.array(batch.column("doc_id"), np.int64)[row]
            pick, known, least = _news(names, docs, known, least)
            lengths = (ends - begins)[pick]
            text = data[ragged.expand(begins[pick], lengths)].tobytes()
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            cells = pa.Array.from_buffers(pa.binary(), len(pick), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
            yield pa.RecordBatch.from_arrays([pa.array(docs[pick]), pa.array(keys[pick]), cells], ["least", "anchor", "stretch"])

    if distinct:
        return firsts.select("doc_id", "text").mapInArrow(cut, "least long, anchor int, stretch binary")
    kinds = "doc_id long, text_key long, begin long, anchor int, name long"
    return firsts.select("doc_id", "text_key", "text").mapInArrow(cut, kinds)


def _first_owners(table: pa.Table) -> pa.Table:
    """For each distinct stretch, runs of strings with the smallest ``doc_id`` that has them.

    An anchor's only stretch is the same in all its documents and needs no comparison.
    """
    text, bounds = ragged.text_bytes(table.column("stretch").combine_chunks())
    names = ragged.span_hashes(ragged.prefix_hashes(text), bounds[:-1], bounds[1:])
    anchor = np.array(table.column("anchor"), np.int32)
    order = np.lexsort((np.array(table.column("least"), np.int64), names, anchor))
    new = (names[order][1:] != names[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
    order = order[np.append(True, new)]
    table = table.take(pa.array(order)).append_column("name", pa.array(names[order].view(np.int64)))
    _, group, members = np.unique(anchor[order], return_inverse=True, return_counts=True)
    alone = members[group] == 1
    lone = table.filter(pa.array(alone))
    ends = np.array(pc.binary_length(lone.column("stretch")), np.int64) - LENGTH
    columns = [lone.column("anchor"), lone.column("name"), pa.array(np.zeros(len(ends), np.int64)), pa.array(ends), lone.column("least")]
    lone = pa.table(columns, RUNS)
    return lone if alone.all() else pa.concat_tables([lone, _sorted_owners(table.filter(pa.array(~alone)))])


def _sorted_owners(table: pa.Table) -> pa.Table:
    """The same for anchors with several stretches, through a suffix array over them."""
    parts = [np.frombuffer(s, np.uint8) for s in table.column("stretch").to_pylist()]
    sizes = np.array([len(p) for p in parts])
    text = np.concatenate(parts)
    owner = np.repeat(np.arange(len(parts)), sizes)
    begins = np.cumsum(sizes) - sizes
    doc = np.array(table.column("least"), np.int64)[owner]
    suffixes = suffix_array(text, LENGTH)
    whole = suffixes + LENGTH <= (begins + sizes)[owner[suffixes]]
    suffixes = suffixes[whole]
    groups, lengths = _by_group(np.cumsum(~shares_prefix(text, suffixes, LENGTH)))
    least = np.zeros(len(text), np.int64)
    least[suffixes] = np.repeat(np.minimum.reduceat(doc[suffixes], groups), lengths)
    at = np.sort(suffixes)
    new = np.append(True, (owner[at][1:] != owner[at][:-1]) | (least[at][1:] != least[at][:-1]))
    first = at[new]
    last = at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)]
    which = owner[first]
    columns = [table.column(c).take(pa.array(which)) for c in ("anchor", "name")]
    columns += [pa.array(first - begins[which]), pa.array(last - begins[which]), pa.array(least[first])]
    return pa.table(columns, RUNS)


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping spans of a row made one."""
    for batch in batches:
        spans = batch.column("spans")
        row = np.repeat(np.arange(batch.num_rows), np.array(spans.value_lengths(), np.int64)) << 40
        values = spans.flatten()
        start, end = (row + np.array(values.field(k), np.int64) for k in range(2))
        order = np.argsort(start, kind="stable")
        start, reach = start[order], np.maximum.accumulate(end[order])
        new = np.append(True, start[1:] > reach[:-1])[: len(start)]
        last = np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)
        within = (1 << 40) - 1
        cuts = np.searchsorted(start[new] >> 40, np.arange(batch.num_rows + 1)).astype(np.int32)
        united = pa.StructArray.from_arrays([pa.array(start[new] & within), pa.array(reach[last] & within)], ["start", "end"])
        columns = [batch.column("doc_id"), batch.column("text_key"), pa.ListArray.from_arrays(pa.array(cuts), united)]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, copied, spans`` for every row that repeats something.

    ``copied`` marks texts that a smaller ``doc_id`` has as a whole; others
    list the byte ranges they repeat, in order.
    """
    on_workers(docs.sparkSession)
    rows = texts(docs).where("doc_id is not null")
    keyed = rows.withColumn("text_key", F.xxhash64("text")).withColumn("digest", F.sha2("text", 256))
    named = keyed.select("doc_id", "text_key", "digest", F.octet_length("text").alias("size"))
    owners = settled(named.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.first("size").alias("size"), F.count("*").alias("n")))
    several = small(owners.where("n > 1").select("digest", "first_doc"))
    copies = named.where(f"size >= {LENGTH}").join(several, "digest").where("first_doc < doc_id")
    copies = settled(copies.select("doc_id", "text_key").distinct())
    firsts = rows.withColumn("text_key", F.xxhash64("text")).join(small(copies), ["doc_id", "text_key"], "left_anti")

    total = owners.agg(F.sum("size")).first()[0] or 0
    parts = 1 + total // PART_BYTES
    bits, sizes, frequent, occurrences = _shared_anchors(firsts, parts)
    shared = docs.sparkSession.sparkContext.broadcast((bits, sizes, frequent))
    block = F.pmod(F.xxhash64("anchor"), F.lit(1 + occurrences // BLOCK_STRETCHES)).alias("block")
    owned = _stretches(firsts, shared, distinct=True).groupBy(block).applyInArrow(_first_owners, "anchor int, name long, first long, last long, owner long")
    repeated = _stretches(firsts, shared, distinct=False).join(owned, ["anchor", "name"]).where("owner < doc_id")
    span = F.struct((F.col("begin") + F.col("first")).alias("start"), (F.col("begin") + F.col("last") + LENGTH).alias("end"))
    spans = repeated.groupBy("doc_id", "text_key").agg(F.collect_set(span).alias("spans"))
    spans = spans.mapInArrow(_united, f"doc_id long, text_key long, spans {SPANS}")
    whole = copies.select("doc_id", "text_key", F.lit(True).alias("copied"), F.lit(None).cast(SPANS).alias("spans"))
    return spans.select("doc_id", "text_key", F.lit(False).alias("copied"), "spans").unionByName(whole)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text compressed, with its size."""
    codec = pa.Codec("zstd", compression_level=1)
    for batch in batches:
        data, bounds = ragged.text_bytes(batch.column("text"))
        cells = [codec.compress(data[a:b], asbytes=True) for a, b in zip(bounds, bounds[1:])]
        columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(bounds)), pa.array(cells, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "size", "text"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts that ``_packed`` compressed, a slice of rows at a time."""
    codec = pa.Codec("zstd")
    for batch in ragged.chunks(batches, size=SLICE_BYTES):
        cells = [codec.decompress(t, n, asbytes=True) for t, n in zip(batch.column("text").to_pylist(), batch.column("size").to_pylist())]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(cells, pa.binary()))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs``.

    Every byte covered by a string of ``LENGTH`` bytes that also starts in a
    document with a smaller ``doc_id`` is removed; ``kept`` has the remaining
    bytes in order, ``n_spans`` counts the removed stretches. A null text is
    empty. Rows with a null id keep all, and rows of one id take nothing from
    each other.
    """
    spans = settled(repeated_spans(docs))
    rows = texts(docs).withColumn("text_key", F.xxhash64("text")).withColumn("size", F.lit(0))
    hinted = small(spans, width=1 + F.greatest(F.size("spans"), F.lit(0)))
    shuffled = hinted is spans
    if shuffled:
        # The texts have to move, and take less than half their size when compressed one by one.
        rows = rows.mapInArrow(_packed, "doc_id long, text_key long, size long, text binary")
    rows = rows.join(hinted, ["doc_id", "text_key"], "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.chunks(_unpacked(batches) if shuffled else batches, size=SLICE_BYTES):
            data, bounds = ragged.text_bytes(batch.column("text"))
            found = []
            for a, b, copied, spans in zip(bounds, bounds[1:], batch.column("copied").to_pylist(), batch.column("spans").to_pylist()):
                text = data[a:b]
                edges = np.zeros(len(text) + 1, np.int64)
                for span in [{"start": 0, "end": len(text)}] if copied else spans or ():
                    edges[span["start"]] += 1
                    edges[span["end"]] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                kept = text[~gone].tobytes()
                n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                found.append((len(text), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(list(c), kind) for c, kind in zip(zip(*found), kinds)]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    kinds = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return rows.select("doc_id", "size", "text", "copied", "spans").mapInArrow(remove, kinds)
