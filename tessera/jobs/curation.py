"""Bronze to silver: curate the requested entities into typed, de-duplicated
silver tables and record each load.

Per entity the raw files are scanned once.  Both audit counts (raw rows and
curated rows) are taken with observations on the single write, so no extra pass
over the raw data runs.  A first load creates the table; later loads of a keyed
entity upsert by key; a table whose load type is not ``Incremental`` is replaced
whole.  The job stops at the first failing entity after logging it; entities
loaded before stay loaded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.jobs import audit
from tessera.jobs.lakehouse import Lakehouse, utc_now
from tessera.operators import buckets, tables
from tessera.operators.cleanse import cleanse, parse_type
from tessera.sources.catalog import quote
from tessera.sources.control import (
    LOAD_INCREMENTAL,
    ColumnMapping,
    Entity,
    collect_mappings,
    is_blank_request,
    mappings_of,
    select_entities,
)
from tessera.sources.raw import scan_declared


class MissingParameter(ValueError):
    """A curation request that names no entity and does not ask for all."""


def register_bronze(lake: Lakehouse, entity: Entity) -> str:
    """Give the entity's raw files a table name (left as it is when it exists)."""
    name = lake.bronze_table(entity)
    if not lake.spark.catalog.tableExists(name):
        lake.namespace.ensure_database(entity.bronze_catalog, entity.bronze_schema)
        location = lake.locate(entity).replace("'", "\\'")
        lake.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} USING {entity.bronze_format.lower()} "
            f"OPTIONS (path '{location}', recursiveFileLookup 'true')"
        )
    return name


def curate_entity(
    lake: Lakehouse, entity: Entity, mappings: list[ColumnMapping] | None = None
) -> tuple[str, int, int, bool]:
    """Load one entity; returns (operation, raw rows, curated rows, keyed)."""
    spark = lake.spark
    register_bronze(lake, entity)
    if mappings is None:
        mappings = collect_mappings(mappings_of(lake.entities(), lake.mappings(), entity.name))
    declared = {m.source: parse_type(m.data_type) for m in mappings}
    raw = scan_declared(spark, lake.locate(entity), declared, entity.bronze_format)
    raw_rows, curated_rows = Observation("raw_rows"), Observation("curated_rows")
    curated = cleanse(raw.observe(raw_rows, F.count(F.lit(1)).alias("n")), mappings, lenient=lake.lenient)
    batch = curated.frame.observe(curated_rows, F.count(F.lit(1)).alias("n"))
    operation = write_silver(lake, entity, batch, curated.keys)
    return operation, int(raw_rows.get["n"]), int(curated_rows.get["n"]), bool(curated.keys)


def mappings_by_entity(lake: Lakehouse, entity_ids: list[int]) -> dict[int, list[ColumnMapping]]:
    """Mapping rows of the chosen entities, read once per run and grouped by entity id."""
    wanted = [str(i) for i in entity_ids]
    rows = lake.mappings().where(F.trim(F.col("EntityId").cast("string")).isin(wanted)).collect()
    grouped: dict[int, list] = {}
    for r in rows:
        grouped.setdefault(int(str(r["EntityId"]).strip()), []).append(r)
    return {k: sorted((ColumnMapping.from_row(r) for r in v), key=lambda m: (m.order is None, m.order or 0))
            for k, v in grouped.items()}


def write_silver(lake: Lakehouse, entity: Entity, batch: DataFrame, keys) -> str:
    """Write a curated batch to the entity's silver table; returns the operation label.

    Absent target: created.  Present and ``Incremental`` with a key: upsert by
    key.  Otherwise: all rows replaced, the schema growing to the union of old
    and new columns.
    """
    spark = lake.spark
    target = lake.silver_table(entity)
    lake.namespace.ensure_database(entity.silver_catalog, entity.silver_schema)
    if not tables.exists(spark, target):
        if keys and entity.silver_format.lower() == "parquet":
            buckets.create(batch, target, keys, lake.buckets, gather=False)
        else:
            tables.write_new(batch, target, entity.silver_format)
        return audit.OP_CREATED
    if entity.load_type == LOAD_INCREMENTAL and keys:
        tables.upsert(batch, target, keys)
        return audit.OP_MERGE
    tables.overwrite_merge_schema(batch, target, entity.silver_format)
    return audit.OP_OVERWRITE


def mark_loaded(lake: Lakehouse, entity_name: str, at: datetime, keyed: bool = True) -> None:
    """Stamp the extraction time; keyed entities become incremental (exact, case-sensitive name).

    Entities without a key stay full loads: they cannot be merged by key.
    """
    assignments = {"LastExtractionDate": F.lit(at)}
    if keyed:
        assignments["LoadType"] = F.lit(LOAD_INCREMENTAL)
    tables.update_where(lake.spark, lake.entity_table, F.col("EntityName") == F.lit(entity_name), assignments)


def settle_load_states(lake: Lakehouse) -> None:
    """Mark every entity that the log shows as loaded since its last extraction time, in one keyed update.

    The log is written after each entity, so a run that stops between two entities leaves
    what the next one needs to set the right state for each.
    """
    log = lake.spark.table(lake.log_table)
    loads = log.where((F.col("Stage") == audit.STAGE_CURATION) & (F.col("Status") == audit.SUCCESS))
    latest = loads.groupBy("EntityName").agg(F.max("ExecutionDate").alias("_at"))
    keyed = lake.mappings().where(F.col("IsPrimaryKey").cast("string") == "true").select("EntityId").distinct()
    entities = lake.entities()
    behind = entities.join(latest, "EntityName").where(
        F.col("LastExtractionDate").isNull() | (F.col("LastExtractionDate") < F.col("_at"))
    ).join(keyed.withColumn("_keyed", F.lit(True)), "EntityId", "left")
    states = {
        "LastExtractionDate": F.col("_at"),
        "LoadType": F.when(F.col("_keyed"), F.lit(LOAD_INCREMENTAL)).otherwise(F.col("LoadType")),
    }
    rows = behind.select(*[states.get(c, F.col(quote(c))).alias(c) for c in entities.columns])
    if not rows.isEmpty():
        tables.upsert(rows, lake.entity_table, ["EntityId"])


def bronze_to_silver(
    lake: Lakehouse, names: str | None, all_entities, *, run_time: datetime | None = None
) -> DataFrame:
    """Curate the requested entities; returns the audit rows this run appended."""
    spark = lake.spark
    at = run_time or utc_now()
    if is_blank_request(names, all_entities):
        audit.append(spark, lake.log_table, [
            audit.AuditRecord(audit.STAGE_CURATION, "", audit.OP_VALIDATION, audit.FAILED, at,
                              error="Missing Parameter"),
        ])
        raise MissingParameter("an entity name is required unless all entities are requested")
    settle_load_states(lake)  # of a run that was stopped
    chosen = select_entities(lake.entities(), names, all_entities).orderBy("EntityId").collect()
    by_entity = mappings_by_entity(lake, [r["EntityId"] for r in chosen])
    appended: list[audit.AuditRecord] = []
    try:
        for row in chosen:
            entity = Entity.from_row(row)
            try:
                operation, raw_n, curated_n, _ = curate_entity(lake, entity, by_entity.get(entity.entity_id, []))
            except Exception as error:
                failure = audit.AuditRecord(
                    audit.STAGE_CURATION, entity.name, audit.OP_FAILED, audit.FAILED, at, error=str(error)
                )
                audit.append(spark, lake.log_table, [failure])
                raise
            record = audit.AuditRecord(
                audit.STAGE_CURATION, entity.name, operation, audit.SUCCESS, at,
                bronze_count=raw_n, silver_count=curated_n,
            )
            audit.append(spark, lake.log_table, [record])
            appended.append(record)
    finally:
        if appended:
            settle_load_states(lake)
    return audit.records_frame(spark, appended)


def run_log(lake: Lakehouse, at: datetime) -> DataFrame:
    """Audit rows of the run that started at ``at``."""
    return lake.spark.table(lake.log_table).where(F.col("ExecutionDate") == F.lit(at)).select(
        *[quote(c) for c in audit.records_frame(lake.spark, []).columns]
    )
