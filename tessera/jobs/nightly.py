"""A nightly run that can be finished after a stop.

A run is everything loaded since its start time.  Each call loads what the log does not
show as loaded since then, silver by rising entity id and gold after all of silver, so a
call after a failure continues where the run stopped, and one after a finished run does
nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.jobs import audit
from tessera.jobs.curation import bronze_to_silver
from tessera.jobs.lakehouse import Lakehouse, utc_now
from tessera.jobs.refresh import silver_to_gold
from tessera.plans import gold
from tessera.sources.control import available

#: The entities from which each core gold table is made.
MADE_FROM = {
    "dim_pillar_categories": {"SpendingGroup", "SpendingCategory"},
    "fact_budget_spending_by_program": {"Project", "SpendingGroup", "SpendingCategory"},
    "dim_district_census_tract": {"CensusTract"},
    "fact_budget_spending_by_geography": {"QuarterlyCensusAmount", "CensusTract"},
}
WRITTEN_SCHEMA = "table_name string, layer string, loaded_in int, row_count bigint"


def finish_run(lake: Lakehouse, started: datetime) -> int:
    """Load the available entities, then the gold tables made from them, that were not loaded since ``started``.

    Returns how many tables were written.  The first failing load is logged and raised.
    """
    at = utc_now()
    log = lake.spark.table(lake.log_table).where((F.col("Status") == audit.SUCCESS) & (F.col("ExecutionDate") >= F.lit(started)))
    done = {(r["Stage"], r["EntityName"]) for r in log.select("Stage", "EntityName").distinct().collect()}
    ready = {r["EntityName"] for r in available(lake.entities()).select("EntityName").collect()}
    entities = [name for name in ready if (audit.STAGE_CURATION, name) not in done]
    if entities:
        bronze_to_silver(lake, ",".join(entities), "no", run_time=at)
    models = [m for m in gold.CORE_MODELS if MADE_FROM[m] <= ready and (audit.STAGE_GOLD, m) not in done]
    if models:
        silver_to_gold(lake, models, run_time=at)
    return len(entities) + len(models)


def written_tables(lake: Lakehouse, started: datetime) -> DataFrame:
    """Every table loaded since ``started``: which call for the run loaded it, and its rows now."""
    spark, rows = lake.spark, []
    log = spark.table(lake.log_table).where(F.col("ExecutionDate") >= F.lit(started)).select(
        "ExecutionDate", "Stage", "EntityName", "Status"
    ).collect()  # a row for each table and call
    calls = sorted({r["ExecutionDate"] for r in log})
    for r in log:
        if r["Status"] == audit.SUCCESS:
            silver = r["Stage"] == audit.STAGE_CURATION
            name = lake.entity(r["EntityName"]).silver_table if silver else r["EntityName"]
            content = lake.silver(r["EntityName"]) if silver else lake.gold(name)
            rows.append((name, "silver" if silver else "gold", calls.index(r["ExecutionDate"]) + 1, content.count()))
    return spark.createDataFrame(rows, WRITTEN_SCHEMA)
