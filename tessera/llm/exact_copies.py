"""Exact copies, found by a stream with lasting keyed state.

Texts are copies when they are equal after every run of white space is replaced
by one space.  New documents are fingerprinted (SHA-256 of the normalised text)
and the fingerprints are streamed through an aggregation whose state is kept in
RocksDB, on disk, without a watermark, so it never expires: per digest, the
smallest document id with the place of its content, and the number of documents.
A later run with the same ``state_dir`` goes on from there.

Rows of one digest are combined before they are shuffled, so a text copied a
billion times costs its state's task one row per upstream task.

A digest alone is not trusted: every hit is compared, byte by byte, with the
text that its group keeps.  The kept text is repeated for every ``SALT_ROWS``
copies, so a large group is compared in many tasks.  Texts that differ in spite
of equal digests are regrouped by their full text.

Documents are read from files, and a document's place is its file and row there.

NULL texts count as empty, and empty texts are copies of each other.  A repeated
row is a copy of itself; the one that comes first by its place is kept.  A NULL
id sorts after all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpointed, scratch_path

#: State lives on disk.  Without reserved space, a partition with little state takes little disk.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
SALT_ROWS = 1000


def normalized(text: Column) -> Column:
    """A text with every run of white space as one space; NULL is empty.

    The pattern leaves out single spaces, which are right already.
    """
    run = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
    return F.regexp_replace(F.coalesce(text, F.lit("")), run, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(F.encode(text, "UTF-8"), 256))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with these settings, which are put back at the end."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def update_state(spark: SparkSession, fingerprints: str, state_dir: str) -> DataFrame:
    """Stream new fingerprint files into the state; returns the current group of each digest.

    Each micro-batch writes the groups that it changed to its own folder, so a
    batch that is repeated after a failure replaces what it wrote before.
    """
    changed = f"{state_dir}/groups"

    def write(groups: DataFrame, batch: int) -> None:
        groups.write.mode("overwrite").parquet(f"{changed}/batch={batch}")

    schema = spark.read.parquet(fingerprints).schema
    groups = spark.readStream.schema(schema).parquet(fingerprints).groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "row")).alias("first"),
        F.count(F.lit(1)).alias("size"),
    )
    with _settings(spark, STATE_STORE):
        (
            groups.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()
            .awaitTermination()
        )
    latest = spark.read.parquet(changed).groupBy("digest").agg(F.max_by(F.struct("first", "size"), "batch").alias("g"))
    return latest.select("digest", F.col("g.first").alias("first"), F.col("g.size").alias("size"))


def _place() -> list[Column]:
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def find_copies(
    docs: DataFrame, state_dir: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """For every document: the document that its group keeps, the group's size, and whether it stays.

    ``docs`` is read from files.  Without a ``state_dir`` the documents are
    only compared with each other; with one, also with all earlier documents,
    whose files must still be there for the comparison.
    """
    spark = docs.sparkSession
    lasting = state_dir is not None
    state_dir = state_dir or scratch_path(spark, "copies")
    arrived = f"{state_dir}/fingerprints"
    docs.select("doc_id", *_place(), digest(normalized(F.col("text"))).alias("digest")).write.mode("append").parquet(arrived)
    groups = update_state(spark, arrived, state_dir)
    decided = spark.read.parquet(arrived).join(groups, "digest")
    texts = docs.select(*_place(), normalized(F.col("text")).alias("text"))
    copies = decided.where(F.col("size") > 1)
    if lasting:
        texts = _with_earlier(texts, copies)
    hits = checkpointed(copies.join(texts, ["file", "row"]))
    different = checkpointed(_different(hits))
    if not different.isEmpty():
        decided = _regroup(decided, hits, different)
    kept = (F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))
    return decided.select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"), kept.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "file", "row",
    )


def _with_earlier(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """``texts`` and those of ``copies`` from earlier runs, read from their files."""
    place = ["file", "row"]
    earlier = checkpointed(copies.select(*place).join(texts.select(*place), place, "left_anti"))
    files = [r.file for r in earlier.select("file").distinct().collect()]
    if not files:
        return texts
    stored = texts.sparkSession.read.parquet(*files).select(*_place(), normalized(F.col("text")).alias("text"))
    return texts.unionByName(stored.join(earlier, place, "left_semi"))


def _different(hits: DataFrame) -> DataFrame:
    """Digests of hits whose bytes are not those of the text that their group keeps."""
    salts = F.ceil(F.col("size") / SALT_ROWS).cast("int")
    copies = hits.select("digest", "text", F.pmod(F.xxhash64("file", "row"), salts).cast("int").alias("salt"))
    keepers = hits.where((F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))).select(
        "digest", F.col("text").alias("kept_text"), F.explode(F.sequence(F.lit(0), salts - 1)).alias("salt")
    )
    return copies.join(keepers, ["digest", "salt"]).where(F.col("text") != F.col("kept_text")).select("digest").distinct()


def _regroup(decided: DataFrame, hits: DataFrame, different: DataFrame) -> DataFrame:
    """``decided`` with the groups of colliding digests split by their full texts."""
    colliding = hits.join(different, "digest").select("digest", "doc_id", "file", "row", "text")
    groups = colliding.groupBy("digest", "text").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "row")).alias("first"),
        F.count(F.lit(1)).alias("size"),
    )
    again = colliding.join(groups, ["digest", "text"]).select(*decided.columns)
    return decided.join(different, "digest", "left_anti").select(*again.columns).unionByName(again)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies; one document of each group stays."""
    dropped = find_copies(docs).where(~F.col("kept")).select("file", "row")
    return docs.select("*", *[c.alias(f"_{i}") for i, c in enumerate(_place())]).join(
        dropped, (F.col("_0") == F.col("file")) & (F.col("_1") == F.col("row")), "left_anti"
    ).select(*docs.columns)
