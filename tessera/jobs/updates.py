"""Updates to silver records, carried through to the gold rows that stem from them.

Each update is a whole new version of one record.  The latest version of every
updated record is upserted into silver; the upsert names the ids whose rows are new
or differ, and only gold rows that were made from these are made again.  Gold tables
keep the ids of what a row was made from in their files, so such rows are found
without making the others.

A repeated update changes no silver row, and so no gold row.  If a run stops between
silver and gold, ``silver_to_gold`` brings gold up to date.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.jobs import audit
from tessera.jobs.lakehouse import Lakehouse, utc_now
from tessera.jobs.refresh import STORED_BY
from tessera.operators import buckets, tables
from tessera.operators.cleanse import key_columns, latest_updates
from tessera.plans import gold
from tessera.session import scratch_folder
from tessera.sources.catalog import quote
from tessera.sources.control import collect_mappings, mappings_of

#: The amounts that are added up in each fact.
TOTALS = {"fact_budget_spending_by_program": "BudgetAllocation", "fact_budget_spending_by_geography": "Allocation"}
RESULT_SCHEMA = "EntityName string, removed_rows bigint, inserted_rows bigint, GoldCount bigint, total_allocation decimal(23,2)"


def latest_versions(lake: Lakehouse, entity: str, updates: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """Per id, the update with the greatest ``UpdateId``, cleansed like a raw row; and the id's columns."""
    mappings = collect_mappings(mappings_of(lake.entities(), lake.mappings(), entity))
    return latest_updates(updates, mappings, lenient=lake.lenient), key_columns(mappings)


def with_changed(rows: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with a column ``changed``: whether any of the named columns holds one of its ids."""
    flags = []
    for column, changed in ids.items():
        flags.append(f"_in_{column}")
        one = changed.select(F.col(quote(changed.columns[0])).alias(column)).distinct().withColumn(flags[-1], F.lit(True))
        rows = rows.join(one, column, "left")
    return rows.withColumn("changed", reduce(or_, [F.coalesce(f, F.lit(False)) for f in flags])).drop(*flags)


def _made_from_changed(lake: Lakehouse, name: str, ids: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The source columns of a gold table with their changed ids, and the table's rows that these make now."""
    tracts = lake.silver("CensusTract")
    if name == "fact_budget_spending_by_program":
        projects = lake.silver("Project").join(ids["Project"], "ProjectId", "left_semi")
        return {"ProjectId": ids["Project"]}, gold.fact_budget_spending_by_program(projects, lake.gold("dim_pillar_categories"))
    if name == "dim_district_census_tract":
        changed = tracts.join(ids["CensusTract"], "CensusTractId", "left_semi")
        return {"_TractId": ids["CensusTract"]}, gold.dim_district_census_tract(changed, sources=True)
    sources = {"_AmountId": ids["QuarterlyCensusAmount"], "_TractId": ids["CensusTract"], "_DimensionTractId": ids["CensusTract"]}
    # Amounts in tracts that share a changed tract's GeoId may have rows with it.
    places = tracts.join(ids["CensusTract"], "CensusTractId", "left_semi").select("GeoId").distinct()
    near = tracts.join(places, "GeoId", "left_semi").select("CensusTractId")
    amounts = with_changed(
        lake.silver("QuarterlyCensusAmount"), {"QuarterlyCensusAmountsId": ids["QuarterlyCensusAmount"], "CensusTractId": near}
    ).where("changed").drop("changed")
    rows = gold.fact_budget_spending_by_geography(amounts, tracts, gold.dim_district_census_tract(tracts, sources=True), sources=True)
    return sources, with_changed(rows, sources).where("changed").drop("changed")


def apply_updates(lake: Lakehouse, updates: dict[str, DataFrame], *, run_time: datetime | None = None) -> DataFrame:
    """Load updates of tracts, projects and census amounts into silver, and refresh the core gold tables.

    ``updates`` holds raw updates by entity.  One row per gold table: how many of its rows
    stemmed from changed records before and after, its rows now, and their total amount.
    """
    spark, at, results = lake.spark, run_time or utc_now(), []
    with scratch_folder(spark, "updates") as work:
        ids = {}
        for entity in ("CensusTract", "Project", "QuarterlyCensusAmount"):
            target = lake.silver_table(lake.entity(entity))
            if entity in updates:
                latest, keys = latest_versions(lake, entity, updates[entity])
                rows = tables.upsert(latest, target, keys, changed_to=f"{work}/{entity}")
                audit.append(spark, lake.log_table, [
                    audit.AuditRecord(audit.STAGE_CURATION, entity, audit.OP_MERGE, audit.SUCCESS, at, silver_count=rows),
                ])
                ids[entity] = spark.read.schema(latest.select(*keys).schema).parquet(f"{work}/{entity}")
            else:
                ids[entity] = spark.table(target).select(spark.table(target).columns[0]).where("false")
        for name in gold.CORE_MODELS:
            removed = inserted = 0
            if name in STORED_BY:
                sources, fresh = _made_from_changed(lake, name, ids)
                removed, inserted = buckets.exchange(lake.gold_table(name), lambda rows, s=sources: with_changed(rows, s), fresh)
            total = F.sum(TOTALS[name]) if name in TOTALS else F.lit(None)
            count, amount = lake.gold(name).agg(F.count(F.lit(1)), total.cast("decimal(23,2)")).first()
            results.append((name, removed, inserted, count, amount))
            audit.append(spark, lake.log_table, [
                audit.AuditRecord(audit.STAGE_GOLD, name, audit.OP_REFRESH, audit.SUCCESS, at, gold_count=count),
            ])
    return spark.createDataFrame(results, RESULT_SCHEMA)
