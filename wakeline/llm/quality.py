"""Document quality from a classifier and from the sites that documents come from.

The classifier weighs the words and word shapes of a text, as learned from
labelled documents. Its evidence is combined with what is known of the
document's host and of its part of the host (its path). These are estimated by
hierarchical empirical Bayes: a host's share of good documents is shrunk
towards the global one, and a path's towards its host's, the more so the fewer
documents it has and the less such shares vary overall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm import ragged
from wakeline.llm.frames import on_workers, settled, small, texts, without

BUCKETS = 1 << 18
SAMPLE_ROWS = 20_000
# Features that the regression weighs: those that tell most, if their likelihood ratio is beyond chance.
MOST_FEATURES = 500
LEAST_RATIO = 25.0
REJECT_BELOW = 0.5
# Words of one stem, such as forms of an insult, share their first bytes; what counts is that a text returns to them.
STEM_BYTES = 5
STEM_USES = (2, 3, 4)
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)


def _shape_of_bytes() -> np.ndarray:
    shape = np.arange(256, dtype=np.uint8)
    for first, last, symbol in (("a", "z", "a"), ("A", "Z", "A"), ("0", "9", "0")):
        shape[ord(first) : ord(last) + 1] = ord(symbol)
    shape[128:] = ord("a")
    return shape


_SHAPE = _shape_of_bytes()
_SHAPE_IS_WORD = np.isin(_SHAPE, [ord(c) for c in "aA0"])


def _distinct(row: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct names, and how often it has them."""
    order = np.lexsort((name, row))
    row, name = row[order], name[order]
    new = np.ones(len(row), bool)
    new[1:] = (name[1:] != name[:-1]) | (row[1:] != row[:-1])
    return row[new], name[new], np.diff(np.append(np.flatnonzero(new), len(row)))


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets present in each text, as pairs of row and bucket.

    They are its words in lower case, the stems it uses several times, the
    shapes that its words end in, how far it repeats its words, and which shapes
    prevail.
    """
    data, bounds = ragged.text_bytes(column)
    starts, ends, first = ragged.words(data, bounds, _SHAPE_IS_WORD)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    lower = ragged.prefix_hashes(_LOWER[data])
    word_row, word, _ = _distinct(row, ragged.span_hashes(lower, starts, ends))
    stem_row, stem, uses = _distinct(row, ragged.span_hashes(lower, starts, np.minimum(ends, starts + STEM_BYTES)))
    starts, ends, first_string = ragged.words(data, bounds, ~_BLANK)
    string_row = np.repeat(np.arange(len(column)), np.diff(first_string))
    shape = ragged.span_hashes(ragged.prefix_hashes(_SHAPE[data]), np.maximum(starts, ends - 3), ends)
    n_words = np.diff(first)
    distinct = np.bincount(word_row, minlength=len(column))
    size = np.log2(n_words + 1).astype(np.int64)
    variety = (10 * distinct / np.maximum(n_words, 1)).astype(np.int64)
    capital = ragged.sums((_SHAPE[data] == ord("A")).astype(np.int64), bounds)
    mark = ragged.sums(((_SHAPE[data] != ord("a")) & (_SHAPE[data] != ord("A")) & ~_BLANK[data]).astype(np.int64), bounds)
    length = np.maximum(np.diff(bounds), 1)
    whole = [1000 + 16 * np.minimum(size, 12) + variety, 2000 + 10 * capital // length, 3000 + 20 * mark // length]
    every = np.arange(len(column))
    names = [word, shape + np.uint64(1), *(ragged.mix(w.astype(np.uint64)) for w in whole)]
    names = np.concatenate([*names, *(ragged.mix(stem[uses >= n] + np.uint64(n)) for n in STEM_USES)])
    rows = np.concatenate([word_row, string_row, *(every for _ in whole), *(stem_row[uses >= n] for n in STEM_USES)])
    pairs = np.unique(rows * BUCKETS + (names % np.uint64(BUCKETS)).astype(np.int64))
    return pairs // BUCKETS, pairs % BUCKETS


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Learn from ``labels`` (``doc_id, good boolean``) what features tell of quality.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of
    their id. Returns the log-odds of every bucket and, last, the offset. Null labels and
    ids are skipped; without labels all weights are zero.
    """
    on_workers(docs.sparkSession)
    labels = labels.select("doc_id", "good").dropna().dropDuplicates(["doc_id"])
    chosen = settled(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = settled(texts(docs).join(F.broadcast(chosen), "doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in ragged.chunks(batches):
            row, bucket = features(batch.column("text"))
            good = np.array(batch.column("good").to_pylist(), np.int64)
            np.add.at(counts, (good[row], bucket), 1)
            counts[:, BUCKETS] += np.bincount(good, minlength=2)
        label, bucket = np.nonzero(counts)
        columns = [pa.array(label), pa.array(bucket), pa.array(counts[label, bucket])]
        yield pa.RecordBatch.from_arrays(columns, ["label", "bucket", "n"])

    found = sample.select("text", "good").mapInArrow(count, "label long, bucket long, n long")
    counts = np.zeros((2, BUCKETS + 1))
    # At most two rows for each bucket.
    for label, bucket, n in found.groupBy("label", "bucket").agg(F.sum("n")).toPandas().itertuples(index=False):
        counts[label, bucket] = n
    totals = counts[:, -1:]
    chosen = _telling(counts[:, :-1], counts[:, -1:])
    shared = docs.sparkSession.sparkContext.broadcast(chosen)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.chunks(batches):
            row, bucket = features(batch.column("text"))
            place = np.minimum(np.searchsorted(shared.value, bucket), len(shared.value) - 1)
            held = shared.value[place] == bucket
            cuts = np.searchsorted(row[held], np.arange(batch.num_rows + 1)).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(cuts), pa.array(place[held]))
            yield pa.RecordBatch.from_arrays([found, batch.column("good")], ["found", "good"])

    model = np.zeros(BUCKETS + 1)
    if not len(chosen):
        return model
    rows = sample.select("text", "good").mapInArrow(select, "found array<long>, good boolean").toPandas()
    x = np.zeros((len(rows), len(chosen) + 1), np.float32)
    x[:, -1] = 1
    x[np.repeat(np.arange(len(rows)), rows["found"].map(len)), np.concatenate(rows["found"].to_numpy())] = 1
    fit = _regress(x, rows["good"].to_numpy(np.float32))
    model[chosen], model[-1] = fit[:-1], fit[-1]
    return model


def _telling(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Buckets whose presence differs most between good and poor documents, in order."""
    seen = counts.sum(axis=0)
    ratio = np.zeros(counts.shape[1])
    for part, whole in ((counts, seen), (totals - counts, totals.sum() - seen)):
        expected = np.maximum(totals * whole / max(totals.sum(), 1), 1e-9)
        ratio += 2 * (part * np.log(np.maximum(part, 1e-9) / expected)).sum(axis=0)
    best = np.argsort(-ratio, kind="stable")[:MOST_FEATURES]
    return np.sort(best[ratio[best] > LEAST_RATIO])


def _regress(x: np.ndarray, good: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one, the offset, goes unpenalised."""
    fit, ridge = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, penalty), 1e-3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (p - good) + ridge * fit
        step = np.linalg.solve((x * (p * (1 - p)).astype(np.float32)[:, None]).T @ x + np.diag(ridge), slope)
        fit = fit - step
        if np.abs(step).max() < 1e-4:
            break
    return fit


def _score(docs: DataFrame, model: np.ndarray, *kept: str) -> DataFrame:
    """``evidence`` of each text, its calibrated log-odds of being good, beside the named columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset = shared.value[:-1], shared.value[-1]
        for batch in ragged.chunks(batches):
            row, bucket = features(batch.column("text"))
            total = np.bincount(row, weights[bucket], batch.num_rows)
            columns = [*(batch.column(c) for c in kept), pa.array(total + offset)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "evidence"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.select("text", *kept).mapInArrow(score, ", ".join([*fields, "evidence double"]))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents' worth the prior of these groups counts, from how much their shares vary."""
    spread = F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")
    row = groups.agg(F.count("*"), F.sum("n"), F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2), spread).first()
    if row[0] < 2 or not row[3] or not 0 < mean < 1:
        return 1e6
    noise = mean * (1 - mean)
    between = (row[2] - (row[0] - 1) * noise) / row[3]
    return float(np.clip(noise / between - 1, 2.0, 1e6)) if between > 0 else 1e6


def rate(docs: DataFrame, model: np.ndarray, host: Column, path: Column, reject_below: float = REJECT_BELOW) -> DataFrame:
    """``doc_id, evidence, site_share, p_good, kept`` for every row of ``docs``.

    ``site_share`` is the posterior share of good documents at the document's
    path, without this document itself. ``kept`` tells whether ``p_good``
    reaches ``reject_below``. Null hosts and paths form groups of their own; a
    null text is judged as an empty one; repeated rows are judged each.
    """
    on_workers(docs.sparkSession)
    named = texts(docs, F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"))
    scored = _score(named, model, "doc_id", "host", "path")
    scored = settled(scored.withColumn("good", 1 / (1 + F.exp(-F.col("evidence")))))
    paths = settled(scored.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count("*").alias("n")))
    hosts = settled(paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")))
    good, n = hosts.agg(F.sum("good"), F.sum("n")).first()
    mean = float(np.clip(good / n, 1e-6, 1 - 1e-6)) if n else 0.5
    host_prior, path_prior = _strength(hosts, mean), _strength(paths, mean)

    hosts = hosts.select("host", F.col("good").alias("host_good"), F.col("n").alias("host_n"))
    paths = paths.select("host", "path", F.col("good").alias("path_good"), F.col("n").alias("path_n"))
    rated = scored.join(small(hosts), "host").join(small(paths), ["host", "path"])
    at_host = (F.col("host_good") - F.col("good") + host_prior * mean) / (F.col("host_n") - 1 + host_prior)
    at_path = (F.col("path_good") - F.col("good") + path_prior * at_host) / (F.col("path_n") - 1 + path_prior)
    site_share = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), at_path))
    log_odds = F.col("evidence") + _logit(F.col("site_share")) - _logit(F.lit(mean))
    rated = rated.withColumn("site_share", site_share).withColumn("p_good", 1 / (1 + F.exp(-log_odds)))
    return rated.select("doc_id", "evidence", "site_share", "p_good", (F.col("p_good") >= reject_below).alias("kept"))


def without_poor(docs: DataFrame, model: np.ndarray, host: Column, path: Column, reject_below: float = REJECT_BELOW) -> DataFrame:
    """The documents that ``rate`` keeps, with all their columns; those without an id stay."""
    return without(docs, rate(docs, model, host, path, reject_below).where("not kept"))
