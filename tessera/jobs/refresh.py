"""Silver to gold: rebuild gold tables in dependency order and record each refresh.

Each model is evaluated exactly once: the row count for the audit comes from an
observation on the write itself.  Facts read the dimension just written, so a
refresh always sees a consistent set of keys.  The refresh stops at the first
failure after logging it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.jobs import audit
from tessera.jobs.lakehouse import Lakehouse, utc_now
from tessera.operators import buckets, tables
from tessera.plans import gold

GoldBuilder = Callable[[Lakehouse], DataFrame]

BUILDERS: dict[str, GoldBuilder] = {
    "dim_pillar_categories": lambda lake: gold.dim_pillar_categories(
        lake.silver("SpendingGroup"), lake.silver("SpendingCategory")
    ),
    "fact_budget_spending_by_program": lambda lake: gold.fact_budget_spending_by_program(
        lake.silver("Project"), lake.gold("dim_pillar_categories")
    ),
    "dim_district_census_tract": lambda lake: gold.dim_district_census_tract(lake.silver("CensusTract"), sources=True),
    "fact_budget_spending_by_geography": lambda lake: gold.fact_budget_spending_by_geography(
        lake.silver("QuarterlyCensusAmount"), lake.silver("CensusTract"),
        gold.dim_district_census_tract(lake.silver("CensusTract"), sources=True), sources=True,
    ),
    "dim_treasury_expenditure": lambda lake: gold.dim_treasury_expenditure(
        lake.silver("ExpenditureCategory"), lake.silver("ExpenditureCategoryGroup"), lake.silver("Project")
    ),
    "fact_project_allocation": lambda lake: gold.fact_project_allocation(
        lake.silver("Project"),
        lake.silver("Department"),
        lake.gold("dim_pillar_categories"),
        lake.gold("dim_treasury_expenditure"),
    ),
}


#: Keys by which the rows of a gold table are stored, and the ids kept beside them that say what a row was made from.
STORED_BY: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "fact_budget_spending_by_program": (("ProjectId",), ()),
    "dim_district_census_tract": (("_TractId",), ("_TractId",)),
    "fact_budget_spending_by_geography": (("_AmountId",), ("_AmountId", "_TractId", "_DimensionTractId")),
}


def write_gold(lake: Lakehouse, name: str, frame: DataFrame) -> None:
    """Replace the content of gold table ``name``, or create it."""
    table, (keys, sources) = lake.gold_table(name), STORED_BY.get(name, ((), ()))
    if tables.exists(lake.spark, table):
        if sources and not buckets.layout(lake.spark, table).sources:
            frame = frame.drop(*sources)
        tables.overwrite_merge_schema(frame, table, gather=False)
    elif keys:
        buckets.create(frame, table, keys, lake.buckets, [s for s in sources if s in frame.columns], gather=False)
    else:
        tables.write_new(frame, table)


def silver_to_gold(
    lake: Lakehouse,
    models: Sequence[str] = gold.CORE_MODELS,
    *,
    run_time: datetime | None = None,
    builders: dict[str, GoldBuilder] | None = None,
) -> DataFrame:
    """Rebuild ``models`` in order; returns the audit rows appended."""
    spark = lake.spark
    at = run_time or utc_now()
    builders = builders or BUILDERS
    lake.namespace.ensure_database(*lake.gold_schema)
    appended: list[audit.AuditRecord] = []
    for name in models:
        try:
            rows = Observation(f"gold_rows_{name}")
            frame = builders[name](lake).observe(rows, F.count(F.lit(1)).alias("n"))
            write_gold(lake, name, frame)
            record = audit.AuditRecord(
                audit.STAGE_GOLD, name, audit.OP_REFRESH, audit.SUCCESS, at, gold_count=int(rows.get["n"])
            )
        except Exception as error:
            failure = audit.AuditRecord(audit.STAGE_GOLD, name, audit.OP_FAILED, audit.FAILED, at, error=str(error))
            audit.append(spark, lake.log_table, [failure])
            raise
        audit.append(spark, lake.log_table, [record])
        appended.append(record)
    return audit.records_frame(spark, appended)


#: The keys of each fact with the gold dimension that must hold them; departments are a silver table.
FACT_KEYS = {
    "fact_budget_spending_by_program": {"SpendingGroupCategoryId": "dim_pillar_categories"},
    "fact_budget_spending_by_geography": {"DistrictCensusTractId": "dim_district_census_tract"},
    "fact_project_allocation": {
        "SpendingGroupCategoryId": "dim_pillar_categories",
        "TreasuryExpenditureId": "dim_treasury_expenditure",
        "DepartmentId": None,
    },
}


def reconcile_gold(lake: Lakehouse, models: Sequence[str] = gold.CORE_MODELS + gold.TREASURY_MODELS) -> DataFrame:
    """Per gold table: its last logged row count, the rows it holds, and rows with a key its dimensions lack."""
    log = lake.spark.table(lake.log_table).where(F.col("Stage") == audit.STAGE_GOLD)
    logged = log.groupBy("EntityName").agg(F.max_by("GoldCount", "ExecutionDate").cast("bigint").alias("logged_rows"))
    counts = None
    for name in models:
        rows, missing = lake.gold(name), F.lit(False)
        for key, dimension in FACT_KEYS.get(name, {}).items():
            known = (lake.gold(dimension) if dimension else lake.silver("Department")).select(key).distinct()
            rows = rows.join(known.withColumn(f"_{key}", F.lit(True)), key, "left")
            missing = missing | F.col(f"_{key}").isNull()
        count = rows.agg(F.count(F.lit(1)).alias("table_rows"), F.count_if(missing).alias("missing_keys"))
        count = count.select(F.lit(name).alias("EntityName"), "table_rows", "missing_keys")
        counts = count if counts is None else counts.unionByName(count)
    agree = F.col("logged_rows").eqNullSafe(F.col("table_rows")) & (F.col("missing_keys") == 0)
    return counts.join(logged, "EntityName", "left").select(
        "EntityName", "logged_rows", "table_rows", "missing_keys", agree.alias("consistent")
    )
