"""Exact token counts of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm import bpe, ragged
from wakeline.llm.frames import on_workers, texts


def read_vocabulary(path: str) -> str:
    """The JSON text of a tokenizer file, at most a few MB, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Tokens are those of the ``tokenizers`` library without added special
    tokens; special strings inside a text count as one token each. A null text
    is empty and has no tokens. Repeated rows are counted each; null ids stay.
    """
    vocabulary = on_workers(docs.sparkSession).sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.encoder(vocabulary.value)
        for batch in ragged.chunks(batches):
            data, bounds = ragged.text_bytes(batch.column("text"))
            found = [pa.array(bounds[1:] - bounds[:-1]), pa.array(encoder.counts(data, bounds))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", "n_bytes", "n_tokens"])

    counted = texts(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
