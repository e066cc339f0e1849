"""Ready-made runs of the corpus operators over a folder of corpus tables.

Each function takes a session and the folder that holds ``documents``, ``pages``,
``labels``, ``benchmark`` and ``embeddings`` (one Parquet table each), works on whole
tables and whole texts, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    byte_bpe, decontamination, exact_copies, line_frequency, near_copies, packing, page_text, passage_attention,
    personal_data, secrets, sharding, token_alignment, whitening,
)

SHARDS = 16
#: UTF-8 bytes in a training sequence.  A byte-level vocabulary never makes more tokens than bytes.
SEQUENCE_BYTES = 8192
#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(table(spark, folder, "pages"))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded: number of tokens and digests of both directions."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_documents(table(spark, folder, "documents"), ranks)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest and the spans."""
    return personal_data.summarize(personal_data.find_personal_data(table(spark, folder, "documents")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, whether the quality rules keep it, and its text without frequent lines."""
    return line_frequency.apply_rules(table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near copies: five-word shingles, Jaccard index of 0.75 or more."""
    return near_copies.find_near_copies(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Documents placed into training sequences that mix sources and hold no two copies."""
    size = F.octet_length(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    return packing.pack(docs, size, F.xxhash64(exact_copies.normalized(F.col("text"))), SEQUENCE_BYTES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes among training sequences."""
    return pack_documents(table(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and the document that stays."""
    return exact_copies.find_copies(table(spark, folder, "documents")).drop("file", "row")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate secret in the documents, its score and verdict."""
    return secrets.find_secrets(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, and its shard if there were one more."""
    return sharding.shard_documents(table(spark, folder, "documents"), SHARDS)


def quality_model(docs: DataFrame, labels: DataFrame) -> passage_attention.Model:
    """The quality model, trained without the held-out documents."""
    return passage_attention.train(docs, labels.where(~passage_attention.held_out(F.col("doc_id"))), "quality")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    docs = table(spark, folder, "documents")
    scored = passage_attention.score(docs, quality_model(docs, table(spark, folder, "labels")), ["doc_id"])
    return scored.select(
        "doc_id", passage_attention.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    files = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.align_tokenizers(table(spark, folder, "documents"), *files)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and which items these are."""
    found = decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the first principal components of the table, each scaled to variance one."""
    return whitening.whiten(table(spark, folder, "embeddings"))
