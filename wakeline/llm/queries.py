"""Ready jobs over the tables of a folder, each ``(spark, tables_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import (
    chats,
    contamination,
    exact_copies,
    licenses,
    middles,
    near_copies,
    packing,
    pseudonyms,
    quality,
    repeats,
    secret_scan,
    token_counts,
    vector_codes,
)
from wakeline.llm.frames import settled, small


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents; good ones are of high quality and not toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)).alias("good"))


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays."""
    found = exact_copies.exact_copies(documents(spark, tables_dir))
    return found.withColumnRenamed("digest", "text_sha256")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack(documents(spark, tables_dir), vocabulary_path())


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.token_counts(documents(spark, tables_dir), vocabulary_path(), limit=1024)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or carries a notice of."""
    found = licenses.find_licenses(documents(spark, tables_dir))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of those in known forms."""
    docs = documents(spark, tables_dir)
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_strings(docs)))
    known = F.filter("spans", lambda s: s["kind"] != "random")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data exchanged for pseudonyms.

    The key is the session's ``wakeline.pseudonyms.key``; without one, a
    published key is used, which hides values from readers but not from
    someone who runs this code.
    """
    key = spark.conf.get("wakeline.pseudonyms.key", "published key")
    return pseudonyms.pseudonymize(documents(spark, tables_dir), key.encode())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return contamination.contaminated(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are good, judged by their text, source and language."""
    docs = documents(spark, tables_dir)
    model = quality.train(docs, quality_labels(spark, tables_dir))
    return quality.rate(docs, model, F.col("source"), F.col("lang"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 three-word shingles, link by link."""
    return near_copies.near_copies(documents(spark, tables_dir), width=3, percent=85)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without long strings from earlier documents."""
    return repeats.without_repeats(documents(spark, tables_dir)).drop("kept")


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text it gives back."""
    found = middles.fill_in_middle(documents(spark, tables_dir))
    output, form = F.col("output"), F.col("form")
    piece = middles.pieces(output, form)
    return found.select(
        "doc_id",
        "n",
        "form",
        F.char_length(piece["prefix"]).cast("long").alias("prefix_chars"),
        F.char_length(piece["middle"]).cast("long").alias("middle_chars"),
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(middles.restored(output, form), 256).alias("restored_sha256"),
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short codes of all embeddings, with the error that each one and each label has."""
    coded, books = vector_codes.compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    coded = settled(coded)
    labels = settled(coded.groupBy(F.col("label").alias("of label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(small(labels), F.col("label").eqNullSafe(F.col("of label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, with digests of what can be read back from the result.

    ``conversations`` has ``conv_id, turn, role, text``.
    """
    turns = conversations.select("conv_id", "turn", "role", chats.text_parts(F.col("text")).alias("parts"))
    formatted = settled(chats.format_chats(turns))
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return chats.read_chats(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
