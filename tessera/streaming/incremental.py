"""Incremental loads with Structured Streaming: consume only new raw files and
merge each micro-batch into silver.

The file source records consumed files in the checkpoint, so a restart neither
skips nor repeats a file and a later run reads only files not yet seen.  Each
micro-batch is cleansed like a batch load and merged into
the silver table keeping, per key, the greatest version; that merge is
idempotent and order-independent, so a micro-batch replayed after a failure,
or any other split of the files into micro-batches, ends in the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.jobs import audit
from tessera.jobs.lakehouse import utc_now
from tessera.operators import tables
from tessera.operators.cleanse import cleansing_columns
from tessera.sources.control import ColumnMapping

STAGE_STREAM = "bronze_to_silver_stream"


def file_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, *, files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """New files below ``source_dir`` as a stream (oldest first)."""
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir)


def log_batch(spark: SparkSession, log_table: str, entity: str, batch_id: int, **counts: int) -> None:
    """Append the audit row of a micro-batch, unless it was logged before the batch was repeated.

    The row names the stream, since a stream with a new checkpoint numbers its batches from 0 again.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    operation = f"Micro-batch {batch_id} of stream {stream}"
    logged = spark.table(log_table).where(
        (F.col("Stage") == STAGE_STREAM) & (F.col("EntityName") == entity) & (F.col("Operation") == operation)
    )
    if logged.isEmpty():
        audit.append(spark, log_table, [
            audit.AuditRecord(STAGE_STREAM, entity, operation, audit.SUCCESS, utc_now(), **counts),
        ])


def curate_stream(
    spark: SparkSession,
    source_dir: str,
    raw_schema: T.StructType,
    mappings: Sequence[ColumnMapping],
    target_table: str,
    checkpoint_dir: str,
    *,
    entity: str,
    log_table: str | None = None,
    files_per_batch: int | None = None,
    lenient: bool = False,
) -> StreamingQuery:
    """Start a run that merges every not-yet-consumed raw file into ``target_table``.

    The run processes what is available and stops (``availableNow``); call it
    again later to pick up new files.  One audit row is appended per micro-batch
    (once, even when the micro-batch is replayed).
    """
    keys = tuple(m.target for m in mappings if m.is_key)
    if not keys:
        raise ValueError("an incremental load needs a key")

    def load(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import Observation

        raw_n = Observation("raw_rows")
        counted = batch.observe(raw_n, F.count(F.lit(1)).alias("n"))
        versions = counted.select(*cleansing_columns(batch.schema, mappings, lenient=lenient))
        curated = tables.merge_greatest(versions, target_table, keys)
        if log_table:
            log_batch(
                batch.sparkSession, log_table, entity, batch_id,
                bronze_count=int(raw_n.get["n"]), silver_count=curated,
            )

    stream = file_stream(spark, source_dir, raw_schema, files_per_batch=files_per_batch)
    return (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` run has consumed everything; re-raise its failure."""
    query.awaitTermination()
