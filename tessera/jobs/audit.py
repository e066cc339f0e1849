"""The audit trail: one row per table per load, appended to a day-partitioned log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import tables
from tessera.sources.control import LOG_SCHEMA

STAGE_CURATION = "bronze_to_silver"
STAGE_GOLD = "silver_to_gold"
SUCCESS = "Success"
FAILED = "Failed"
OP_FAILED = "Exception Error"
OP_VALIDATION = "Parameter Validation"
OP_REFRESH = "Data Refresh"
OP_CREATED = "Delta Table Created"
OP_OVERWRITE = "Full Load Overwrite"
OP_MERGE = "Incremental Merge"
OP_DELETE = "Source Delete"
OP_RESTORE = "Restore"


@dataclass(frozen=True)
class AuditRecord:
    stage: str
    entity: str
    operation: str
    status: str
    at: datetime
    bronze_count: int | None = None
    silver_count: int | None = None
    gold_count: int | None = None
    error: str | None = None

    def as_tuple(self) -> tuple:
        at = self.at if self.at.tzinfo else self.at.replace(tzinfo=timezone.utc)
        return (
            at.astimezone(timezone.utc).date(),
            at,
            self.stage,
            self.entity,
            self.operation,
            self.status,
            self.bronze_count,
            self.silver_count,
            self.gold_count,
            self.error,
        )


def records_frame(spark: SparkSession, records: list[AuditRecord]) -> DataFrame:
    return spark.createDataFrame([r.as_tuple() for r in records], LOG_SCHEMA)


def append(spark: SparkSession, log_table: str, records: list[AuditRecord]) -> DataFrame:
    """Append audit records to the log (nothing for an empty list) and return them."""
    frame = records_frame(spark, records)
    if records:
        tables.append_partitioned(frame, log_table, ["LogDate"])
    return frame


def latest_status(log: DataFrame) -> DataFrame:
    """Per (Stage, EntityName): latest operation and status, last run and last success."""
    from pyspark.sql import functions as F

    latest = F.max_by(F.struct("Operation", "Status"), "ExecutionDate")
    return log.groupBy("Stage", "EntityName").agg(
        latest.alias("_latest"),
        F.max("ExecutionDate").alias("last_run"),
        F.max(F.when(F.col("Status") == SUCCESS, F.col("ExecutionDate"))).alias("last_success"),
    ).select(
        "Stage",
        "EntityName",
        F.col("_latest.Operation").alias("Operation"),
        F.col("_latest.Status").alias("Status"),
        "last_run",
        "last_success",
    )
