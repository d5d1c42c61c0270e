"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to a secret's name, cloud access keys and long
hexadecimal strings. Other long strings are judged by two first-order Markov
models over characters, one of random strings and one of ordinary words and
identifiers: a string is reported when it is ``exp(MARGIN)`` times as likely
under the first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.frames import on_workers, texts

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Ordinary strings to learn from; longer ones may be secrets that no known form covers.
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{3,19}(?![A-Za-z0-9+/_=-])")
KINDS = ("assign", "access", "hex", "random")
MARGIN = 12.0
RANDOM_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)
SPANS = "array<struct<kind:string,start:long,end:long>>"


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Known secrets as ``(start, kind, end)`` in code points, by start and then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    return sorted(found)


def _pairs(value: str) -> np.ndarray:
    codes = np.frombuffer(value.encode("ascii", "replace"), np.uint8).astype(np.int64)
    return codes[:-1] * 128 + codes[1:]


def random_strings(count: int = 4000, length: int = 32) -> list[str]:
    """Reproducible samples of random strings over the alphabets that keys are written in."""
    draw = np.random.default_rng(7)
    return ["".join(draw.choice(list(RANDOM_ALPHABETS[k % len(RANDOM_ALPHABETS)]), length)) for k in range(count)]


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every character pair, from rows ``value string, random boolean``.

    Only pair counts leave the tasks. Nulls are skipped; without samples every
    pair is equally likely under both models.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 128 * 128), np.int64)
        for batch in batches:
            for value, random in zip(batch.column("value").to_pylist(), batch.column("random").to_pylist()):
                np.add.at(counts[int(random)], _pairs(value), 1)
        kind, pair = np.nonzero(counts)
        columns = [pa.array(kind), pa.array(pair), pa.array(counts[kind, pair])]
        yield pa.RecordBatch.from_arrays(columns, ["kind", "pair", "n"])

    on_workers(samples.sparkSession)
    samples = samples.select("value", "random").dropna()
    found = samples.mapInArrow(count, "kind long, pair long, n long").groupBy("kind", "pair").agg(F.sum("n").alias("n"))
    counts = np.zeros((2, 128, 128))
    for kind, pair, n in found.collect():
        counts[kind, pair // 128, pair % 128] += n
    # Pairs seen seldom or never lean on how common their second character is.
    single = counts.sum(axis=1, keepdims=True) + 0.5
    single /= single.sum(axis=2, keepdims=True)
    log = np.log((counts + 2 * single) / (counts.sum(axis=2, keepdims=True) + 2))
    return (log[1] - log[0]).ravel()


def labelled_strings(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Training strings: words of a sample of documents, and random strings.

    At most ``sample_rows`` documents are read for it, chosen by a hash of
    their id. Known secrets in them count as random strings.
    """
    spark = on_workers(docs.sparkSession)
    ids = docs.select("doc_id").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = texts(docs.where(F.col("doc_id").isin([r[0] for r in ids.collect()])))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, random = [], []
            for text in batch.column("text").to_pylist():
                at = 0
                for start, _, end in known_forms(text):
                    values += WORD.findall(text, at, start) if start > at else []
                    values.append(re.split(r"[:=\x20\"']+", text[start:end])[-1])
                    random += [False] * (len(values) - len(random) - 1) + [True]
                    at = max(at, end)
                values += WORD.findall(text, at)
                random += [False] * (len(values) - len(random))
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(random, pa.bool_())], ["value", "random"])

    drawn = spark.createDataFrame([(v, True) for v in random_strings()], "value string, random boolean")
    return sample.mapInArrow(label, "value string, random boolean").unionByName(drawn)


def find_secrets(docs: DataFrame, ratios: np.ndarray, margin: float = MARGIN) -> DataFrame:
    """``doc_id, spans`` for every row: kind, start and end (exclusive) of each secret, in code points.

    Spans are ordered by start and then by kind. Matches of one kind never
    overlap; strings of kind ``random`` overlap no known form. A null or
    empty text has no spans; repeated rows are searched each.
    """
    on_workers(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                known = known_forms(text)
                spans = list(known)
                for m in CANDIDATE.finditer(text):
                    clear = all(end <= m.start() or start >= m.end() for start, _, end in known)
                    if clear and ratios[_pairs(m[0])].sum() > margin:
                        spans.append((m.start(), 3, m.end()))
                found.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return texts(docs).mapInArrow(search, f"doc_id long, spans {SPANS}")
