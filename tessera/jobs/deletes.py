"""Records that their source no longer holds, removed from silver and gold.

Upserts never remove a row.  A full extract says which records still exist, so silver
rows whose key it lacks go; gold is then made again from what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.jobs import audit
from tessera.jobs.lakehouse import Lakehouse, utc_now
from tessera.jobs.refresh import silver_to_gold
from tessera.operators import buckets, tables
from tessera.operators.cleanse import cleansing_columns
from tessera.plans import gold
from tessera.session import scratch_folder
from tessera.sources.catalog import quote
from tessera.sources.control import collect_mappings, mappings_of
from tessera.sources.raw import scan_recursive

#: The money in each table that holds any.
AMOUNTS = {
    "dim_quarterly_census_amount": "Allocation",
    "fact_budget_spending_by_program": "BudgetAllocation",
    "fact_budget_spending_by_geography": "Allocation",
}
RESULT_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, removed_allocation decimal(23,2)"


def extract_keys(lake: Lakehouse, entity_name: str, path: str) -> DataFrame:
    """The keys that a full extract holds, cleansed as in silver."""
    raw = scan_recursive(lake.spark, path, lake.entity(entity_name).bronze_format)
    keys = [m for m in collect_mappings(mappings_of(lake.entities(), lake.mappings(), entity_name)) if m.is_key]
    if not keys:
        raise ValueError(f"entity {entity_name!r} has no key, so missing records can't be told")
    return raw.select(*cleansing_columns(raw.schema, keys, lenient=lake.lenient)).distinct()


def _without_match(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with a column ``changed``: whether ``keys`` lacks their key."""
    match: Column = F.lit(True)
    for c in keys.columns:
        match = match & F.col(quote(c)).eqNullSafe(F.col(quote(f"_key_{c}")))
    known = keys.select(*[F.col(quote(c)).alias(f"_key_{c}") for c in keys.columns], F.lit(True).alias("_known"))
    columns = [quote(c) for c in rows.columns]
    return rows.join(known, match, "left").select(*columns, F.col("_known").isNull().alias("changed"))


def _totals(name: str, rows: DataFrame) -> tuple:
    """Rows, rows with an amount, and their sum."""
    amount = F.col(AMOUNTS[name]) if name in AMOUNTS else F.lit(None).cast("decimal(13,2)")
    return tuple(rows.agg(F.count(F.lit(1)), F.count(amount), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(23,2)")).first())


def remove_missing(lake: Lakehouse, extracts: dict[str, str]) -> DataFrame:
    """Remove silver rows that the full ``extracts`` (paths by entity) lack, and refresh gold.

    All extracts are read before anything is removed, so a missing one leaves every table as it
    was.  One row per table: its rows before and after, and the money in the removed ones.
    Entities without a silver table are left out.
    """
    spark, at = lake.spark, utc_now()
    silver = {e: lake.entity(e).silver_table for e in extracts if tables.exists(spark, lake.silver_table(lake.entity(e)))}
    before = {name: _totals(name, lake.silver(e)) for e, name in silver.items()}
    before |= {name: _totals(name, lake.gold(name)) for name in gold.CORE_MODELS}
    after = {}
    with scratch_folder(spark, "extract-keys") as work:
        for entity in extracts:
            extract_keys(lake, entity, extracts[entity]).write.parquet(f"{work}/{entity}")
        for entity, name in silver.items():
            keys, target = spark.read.parquet(f"{work}/{entity}"), lake.silver_table(lake.entity(entity))
            nothing = spark.createDataFrame([], buckets.schema(spark, target))
            buckets.exchange(target, lambda rows, k=keys: _without_match(rows, k), nothing)
            after[name] = _totals(name, lake.silver(entity))
            audit.append(spark, lake.log_table, [audit.AuditRecord(
                audit.STAGE_CURATION, entity, audit.OP_DELETE, audit.SUCCESS, at, silver_count=after[name][0],
            )])
    silver_to_gold(lake, run_time=at)
    after |= {name: _totals(name, lake.gold(name)) for name in gold.CORE_MODELS}
    return spark.createDataFrame([
        (name, rows, after[name][0], total - after[name][2] if with_amount > after[name][1] else None)
        for name, (rows, with_amount, total) in before.items()
    ], RESULT_SCHEMA)
