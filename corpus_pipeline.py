"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes a session, the documents that
its predecessor kept, and the folder of corpus tables; each but the last returns
documents with the columns it got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import corpus, exact_copies, near_copies, passage_attention, secrets
from tessera.session import scratch_path


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose passages look like quality text."""
    model = corpus.quality_model(docs, corpus.table(spark, folder, "labels"))
    scored = passage_attention.score(docs, model, name="_quality")
    return scored.where(scored["_quality"] >= corpus.LEAST_QUALITY).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def replace_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return secrets.replace_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document among training sequences."""
    return corpus.pack_documents(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near-copy join", drop_near_copies),
    ("secret scan", replace_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; every result is written and read again."""
    docs = corpus.table(spark, folder, "documents")
    out = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
