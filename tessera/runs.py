"""Ready-made runs over a folder of raw extracts.

Each function takes a session and the folder that holds the raw tables and the
two control tables (``entity``, ``entity_schema``), and returns a DataFrame.
Reports build silver batches lazily (nothing is written); runs that load silver
or gold tables or publish views write into a fresh, isolated set of databases so they never touch other
data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.keys import budget_allocation
from tessera.functions.rules import resolve_rules_column

from tessera.jobs.curation import MissingParameter, bronze_to_silver, curate_entity, mark_loaded, register_bronze, run_log
from tessera.jobs.lakehouse import Lakehouse, utc_now
from tessera.jobs.refresh import silver_to_gold
from tessera.jobs.updates import apply_updates
from tessera.jobs import locations, onboarding, quarantine
from tessera.operators import hierarchy, identity, similarity, tables
from tessera.operators.cleanse import cleansing_columns, latest_updates
from tessera.plans import estimates, follow_up, gold, quality, reports, revisions, views
from tessera.plans.silver import RawLayer
from tessera.session import use_utc
from tessera.sources import control
from tessera.sources.control import LOG_SCHEMA, Entity, collect_mappings
from tessera.sources.raw import RawFolder


LOCATION_SCHEMA = T.StructType([
    T.StructField("LocationId", T.LongType()),
    T.StructField("ServiceLocationAddress", T.StringType()),
])


def layer(spark: SparkSession, raw_dir: str) -> RawLayer:
    use_utc(spark)
    return RawLayer(spark, raw_dir)


# ----------------------------------------------------------------- silver tables

def _silver(entity: str):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        return written_silver(layer(spark, raw_dir), Lakehouse.isolated(spark, raw_dir), entity)

    run.__name__ = f"silver_{entity}"
    run.__doc__ = f"Write the silver table of entity {entity} (typed, cleansed, one row per key) and read it."
    return run


def written_silver(lay: RawLayer, lake: Lakehouse, name: str) -> DataFrame:
    """Load one entity into its silver table; the table."""
    entity = lay.entity(name)
    curate_entity(lake, entity, collect_mappings(control.mappings_of(lay.entities, lay.mappings, name)))
    return lay.spark.table(lake.silver_table(entity))


silver_project = _silver("Project")
silver_project_summary = _silver("ProjectSummary")
silver_spending_group = _silver("SpendingGroup")
silver_spending_category = _silver("SpendingCategory")
silver_department = _silver("Department")
silver_expenditure_category = _silver("ExpenditureCategory")
silver_expenditure_category_group = _silver("ExpenditureCategoryGroup")
silver_census_tract = _silver("CensusTract")
silver_quarterly_report = _silver("QuarterlyReport")
silver_quarterly_census_amount = _silver("QuarterlyCensusAmount")


# ------------------------------------------------------------------ gold models

def _pillars(lay: RawLayer) -> DataFrame:
    return gold.dim_pillar_categories(lay.silver("SpendingGroup"), lay.silver("SpendingCategory"))


def _district_tracts(lay: RawLayer) -> DataFrame:
    return gold.dim_district_census_tract(lay.silver("CensusTract"))


def _treasury(lay: RawLayer) -> DataFrame:
    return gold.dim_treasury_expenditure(
        lay.silver("ExpenditureCategory"), lay.silver("ExpenditureCategoryGroup"), lay.silver("Project")
    )


def _program_budgets(lay: RawLayer) -> DataFrame:
    return gold.fact_budget_spending_by_program(lay.silver("Project"), _pillars(lay))


def _geography_budgets(lay: RawLayer) -> DataFrame:
    return gold.fact_budget_spending_by_geography(
        lay.silver("QuarterlyCensusAmount"), lay.silver("CensusTract"), _district_tracts(lay)
    )


def _allocations(lay: RawLayer) -> DataFrame:
    return gold.fact_project_allocation(lay.silver("Project"), lay.silver("Department"), _pillars(lay), _treasury(lay))


def written_gold(lake: Lakehouse, name: str, rows: DataFrame) -> DataFrame:
    """Replace gold table ``name`` by ``rows``; the table."""
    lake.namespace.ensure_database(*lake.gold_schema)
    tables.overwrite_merge_schema(rows, lake.gold_table(name))
    return lake.gold(name)


def _gold(name: str, build: Callable[[RawLayer], DataFrame]):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        return written_gold(Lakehouse.isolated(spark, raw_dir), name, build(layer(spark, raw_dir)))

    run.__name__ = name
    run.__doc__ = f"Write gold table {name} and read it."
    return run


dim_pillar_categories = _gold("dim_pillar_categories", _pillars)
fact_budget_spending_by_program = _gold("fact_budget_spending_by_program", _program_budgets)
dim_district_census_tract = _gold("dim_district_census_tract", _district_tracts)
fact_budget_spending_by_geography = _gold("fact_budget_spending_by_geography", _geography_budgets)
dim_treasury_expenditure = _gold("dim_treasury_expenditure", _treasury)
fact_project_allocation = _gold("fact_project_allocation", _allocations)


# ------------------------------------------------------------------------ views

def _gold_view(name: str, build: Callable[[RawLayer], DataFrame]):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        lake, table = Lakehouse.isolated(spark, raw_dir), views.RENAMED[name][0]
        written_gold(lake, table, build(layer(spark, raw_dir)))
        return spark.table(views.publish_view(spark, lake.reporting_database, name, views.renaming_sql(name, lake.gold_table(table))))

    run.__name__ = name
    run.__doc__ = f"Publish reporting view {name} over its gold table and read it."
    return run


vw_pillar_categories = _gold_view("vw_pillar_categories", _pillars)
vw_budget_spending_by_program = _gold_view("vw_budget_spending_by_program", _program_budgets)
vw_district_census_tract = _gold_view("vw_district_census_tract", _district_tracts)
vw_budget_spending_by_geography = _gold_view("vw_budget_spending_by_geography", _geography_budgets)


def vw_programs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish reporting view vw_programs over its silver tables and read it."""
    lay, lake = layer(spark, raw_dir), Lakehouse.isolated(spark, raw_dir)
    for name in ("Project", "ProjectSummary"):
        written_silver(lay, lake, name)
    body = views.programs_sql(*[lake.silver_table(lay.entity(name)) for name in ("Project", "ProjectSummary")])
    return spark.table(views.publish_view(spark, lake.reporting_database, "vw_programs", body))


def program_budget_by_pillar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Budget of each program under its pillar and category."""
    lay = layer(spark, raw_dir)
    pillars = _pillars(lay)
    return views.program_budget_by_pillar(
        views.renamed("vw_budget_spending_by_program", gold.fact_budget_spending_by_program(lay.silver("Project"), pillars)),
        views.renamed("vw_pillar_categories", pillars),
        lay.silver("Project").select(F.col("ProjectId").alias("ProgramId"), F.col("ProjectName").alias("Program")),
    )


# ------------------------------------------------------------- loading runs

def loaded_lakehouse(spark: SparkSession, raw_dir: str) -> Lakehouse:
    """A fresh, isolated deployment whose control tables are seeded from ``raw_dir``."""
    lake = Lakehouse.isolated(spark, raw_dir)
    raw = RawFolder(spark, raw_dir)
    lake.seed_control_tables(raw.table("entity"), raw.table("entity_schema"))
    return lake


def curated_lakehouse(spark: SparkSession, raw_dir: str) -> tuple[Lakehouse, DataFrame]:
    """A fresh deployment after curating every available entity, with its audit rows."""
    lake = loaded_lakehouse(spark, raw_dir)
    return lake, bronze_to_silver(lake, None, "yes")


def curate_all_entities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate every available entity on a fresh catalog; the audit rows appended."""
    return curated_lakehouse(spark, raw_dir)[1]


def curate_selected_entities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate a loosely written list of entity names; unknown or unavailable ones are skipped."""
    lake = loaded_lakehouse(spark, raw_dir)
    return bronze_to_silver(lake, ' "project" ,CENSUSTRACT, Tranche,no_such_entity', "no")


def curate_rerun_incremental(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate everything twice; the second run upserts by key. Audit rows of the second run."""
    lake, _ = curated_lakehouse(spark, raw_dir)
    return bronze_to_silver(lake, None, "yes")


def curate_reject_empty_request(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A request naming no entity and not asking for all is logged and refused."""
    lake = loaded_lakehouse(spark, raw_dir)
    at = utc_now()
    try:
        bronze_to_silver(lake, "  ", "No", run_time=at)
    except MissingParameter:
        return run_log(lake, at)
    raise AssertionError("a blank request must be refused")


def curated_counts(lake: Lakehouse) -> DataFrame:
    """Curate every available entity that has a raw folder: raw rows, silver rows, and NULL values in the silver table."""
    placed = control.available(lake.entities()).where(F.col("BronzePath").isNotNull())
    log = bronze_to_silver(lake, ",".join(r["EntityName"] for r in placed.collect()), "no")
    frames = []
    for row in log.collect():
        table = lake.silver(row["EntityName"])
        nulls = F.coalesce(F.sum(sum((F.col(f"`{c}`").isNull().cast("bigint") for c in table.columns), F.lit(0))), F.lit(0))
        frames.append(table.agg(nulls.cast("bigint").alias("null_values")).select(
            F.lit(row["EntityName"]).alias("EntityName"), F.lit(row["BronzeCount"]).cast("bigint").alias("BronzeCount"),
            F.lit(row["SilverCount"]).cast("bigint").alias("SilverCount"), "null_values",
        ))
    return union_all(frames)


def gold_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate, then rebuild the four core gold tables; their audit rows."""
    lake, _ = curated_lakehouse(spark, raw_dir)
    return silver_to_gold(lake)


def gold_refresh_treasury(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate and refresh, then rebuild the treasury dimension and allocation fact on request."""
    lake, _ = curated_lakehouse(spark, raw_dir)
    silver_to_gold(lake)
    return silver_to_gold(lake, gold.TREASURY_MODELS)


def gold_refresh_incremental(spark: SparkSession, raw_dir: str) -> DataFrame:
    """After a full refresh, load all updates and rebuild only the gold rows that stem from changed records."""
    lake, _ = curated_lakehouse(spark, raw_dir)
    silver_to_gold(lake)
    raw = RawFolder(spark, raw_dir)
    return apply_updates(lake, {
        "CensusTract": raw.table("census_tract_update"),
        "Project": raw.table("project_update"),
        "QuarterlyCensusAmount": raw.table("quarterly_census_amount_update"),
    })


def onboard_new_feeds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Describe the three tables of updates, which no entity covers, in the control tables and curate them."""
    return onboarding.onboard(
        loaded_lakehouse(spark, raw_dir), ["census_tract_update", "project_update", "quarterly_census_amount_update"]
    )


def spend_by_service_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load amounts and then their updates by service location; what each location has received."""
    lake, lay = loaded_lakehouse(spark, raw_dir), layer(spark, raw_dir)
    locations.load_amounts(lake, lay.silver("QuarterlyCensusAmount"), 1)
    locations.load_amounts(lake, latest(lay, "QuarterlyCensusAmount", "quarterly_census_amount_update"), 2)
    return locations.spending(lake)


# ------------------------------------------------------------- control metadata

def select_entities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Entities a curation run with flag ' Yes ' processes (all available ones)."""
    lay = layer(spark, raw_dir)
    return control.select_entities(lay.entities, "Project", " Yes ").select(
        "EntityId", "EntityName", "BronzeTableName", "SilverTableName", "LoadType"
    )


def entity_mappings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Column mappings of entity QuarterlyCensusAmount, in mapping order."""
    lay = layer(spark, raw_dir)
    return control.mappings_of(lay.entities, lay.mappings, "QuarterlyCensusAmount").select(
        "EntitySchemaId", "BronzeColumnName", "SilverColumnName", "SilverDataType", "IsPrimaryKey", "CleansingRule"
    )


def resolve_cleansing_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each mapping's rule list resolved to the ordered operations cleansing applies."""
    lay = layer(spark, raw_dir)
    return lay.mappings.select("EntitySchemaId", resolve_rules_column(F.col("CleansingRule")).alias("ops"))


# ----------------------------------------------------------------- data quality

BRONZE_ENTITIES = {
    "project": "Project",
    "project_summary": "ProjectSummary",
    "spending_group": "SpendingGroup",
    "spending_category": "SpendingCategory",
    "department": "Department",
    "expenditure_category": "ExpenditureCategory",
    "expenditure_category_group": "ExpenditureCategoryGroup",
    "census_tract": "CensusTract",
    "quarterly_report": "QuarterlyReport",
    "quarterly_census_amount": "QuarterlyCensusAmount",
}


def _available(lay: RawLayer) -> list:
    return [Entity.from_row(r) for r in control.available(lay.entities).orderBy("EntityId").collect()]


def layer_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows and curated rows of every available entity."""
    lay = layer(spark, raw_dir)
    ents = _available(lay)
    return quality.layer_counts(
        {e.name: lay.bronze(e) for e in ents}, {e.name: lay.silver(e.name) for e in ents}
    )


def column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, NULLs, distinct and padded values of every column of the raw and control tables."""
    lay = layer(spark, raw_dir)
    names = ["entity", "entity_schema", *BRONZE_ENTITIES]
    return quality.column_profile({n: lay.raw(n) for n in names})


def duplicate_key_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw keys occurring in several rows of the re-extracted tables, with their versions."""
    lay = layer(spark, raw_dir)
    names = ["project", "project_summary", "quarterly_report", "quarterly_census_amount"]
    return quality.duplicate_key_report({n: lay.raw(n) for n in names})


def mapping_coverage_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mapped, key, missing and unmapped columns of every available entity."""
    lay = layer(spark, raw_dir)
    cols = {e.name: lay.bronze(e).columns for e in _available(lay)}
    return quality.mapping_coverage_report(spark, lay.entities, lay.mappings, cols)


def orphan_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL and unknown foreign keys per link across the silver tables."""
    lay = layer(spark, raw_dir)
    return quality.orphan_report({t: lay.silver(e) for t, e in BRONZE_ENTITIES.items()})


def quarantine_invalid_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split curated census amounts into valid rows and a quarantine with reasons.

    Both tables are written (with an audit row of their counts) into a fresh
    deployment; the quarantined ids and reasons are returned.
    """
    lake = loaded_lakehouse(spark, raw_dir)
    lay = layer(spark, raw_dir)
    checked = quality.validate_amounts(
        lay.silver("QuarterlyCensusAmount"), lay.silver("CensusTract"), lay.silver("QuarterlyReport")
    )
    return quarantine.split_and_write(lake, checked).select("QuarterlyCensusAmountsId", "reasons")


# ----------------------------------------------------------------------- reports

def rollup_budget_by_pillar(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    pillars = _pillars(lay)
    return reports.rollup_budget_by_pillar(gold.fact_budget_spending_by_program(lay.silver("Project"), pillars), pillars)


def rollup_variance_by_district(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return reports.rollup_variance_by_district(lay.silver("QuarterlyCensusAmount"), lay.silver("CensusTract"))


def budget_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return reports.budget_by_department(lay.silver("Department"), lay.silver("Project"))


def budget_by_expenditure_group(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return reports.budget_by_expenditure_group(
        lay.silver("Project"), lay.silver("ExpenditureCategory"), lay.silver("ExpenditureCategoryGroup")
    )


def spend_by_need_tier(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return reports.spend_by_need_tier(lay.silver("QuarterlyCensusAmount"), lay.silver("CensusTract"))


def quarterly_spend_by_project(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return reports.quarterly_spend_by_project(lay.silver("QuarterlyCensusAmount"), lay.silver("QuarterlyReport"))


def spend_by_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return reports.spend_by_period(lay.silver("QuarterlyCensusAmount"), lay.silver("QuarterlyReport"))


def top_tracts_by_allocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return reports.top_tracts_by_allocation(lay.silver("QuarterlyCensusAmount"), lay.silver("CensusTract"))


def budget_rollup_department_pillar(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    pillars = _pillars(lay)
    return reports.budget_rollup_department_pillar(
        gold.fact_budget_spending_by_program(lay.silver("Project"), pillars), lay.silver("Project"), pillars
    )


def budget_vs_spend_by_project(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return reports.budget_vs_spend_by_project(
        gold.fact_budget_spending_by_program(lay.silver("Project"), _pillars(lay)),
        lay.silver("QuarterlyReport"),
        lay.silver("QuarterlyCensusAmount"),
    )


def budget_revision_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.budget_revision_report(layer(spark, raw_dir).silver("Project"))


def projects_created_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.projects_created_by_month(layer(spark, raw_dir).silver("Project"))


def late_report_submissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.late_report_submissions(layer(spark, raw_dir).silver("QuarterlyReport"))


def locations_per_project(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return reports.locations_per_project(lay.silver("QuarterlyCensusAmount"), lay.silver("QuarterlyReport"))


def tract_coverage_by_district(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return reports.tract_coverage_by_district(lay.silver("CensusTract"), lay.silver("QuarterlyCensusAmount"))


def project_change_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How each program's status, category and allocation changed from update to update."""
    lay = layer(spark, raw_dir)
    updates = lay.raw("project_update")
    mappings = collect_mappings(control.mappings_of(lay.entities, lay.mappings, "Project"))
    return follow_up.project_change_log(
        lay.silver("Project"), updates.select("UpdateId", *cleansing_columns(updates.schema, mappings))
    )


def spend_by_pillar_and_district(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return follow_up.spend_by_pillar_and_district(
        lay.silver("QuarterlyCensusAmount"), lay.silver("QuarterlyReport"), lay.silver("Project"), _pillars(lay),
        lay.silver("CensusTract"),
    )


def missing_quarterly_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return follow_up.missing_quarterly_reports(lay.silver("Project"), lay.silver("QuarterlyReport"))


def latest(lay: RawLayer, entity: str, table: str) -> DataFrame:
    """The last update of each record of ``entity`` in raw table ``table``, cleansed."""
    return latest_updates(lay.raw(table), collect_mappings(control.mappings_of(lay.entities, lay.mappings, entity)))


def double_reported_spending(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Money that a program reported twice in a quarter, after all updates."""
    lay = layer(spark, raw_dir)
    amounts = revisions.current_versions(
        lay.silver("QuarterlyCensusAmount"), latest(lay, "QuarterlyCensusAmount", "quarterly_census_amount_update"),
        ["QuarterlyCensusAmountsId"],
    )
    return revisions.double_reported_spending(amounts, lay.silver("QuarterlyReport"))


def redistricting_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How redrawn districts move tracts, residents and program money."""
    lay = layer(spark, raw_dir)
    return revisions.redistricting_impact(
        lay.silver("CensusTract"), latest(lay, "CensusTract", "census_tract_update"), lay.silver("QuarterlyCensusAmount")
    )


# --------------------------------------------------------------------- estimates

def approx_distinct_projects_per_tract(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return estimates.approx_distinct_projects_per_tract(
        lay.silver("QuarterlyCensusAmount"), lay.silver("QuarterlyReport")
    )


def approx_allocation_quantiles_by_district(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return estimates.approx_allocation_quantiles_by_district(
        lay.silver("QuarterlyCensusAmount"), lay.silver("CensusTract")
    )


def heavy_hitter_tracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return estimates.heavy_hitter_tracts(layer(spark, raw_dir).silver("QuarterlyCensusAmount"))


def audit_sample_by_district(spark: SparkSession, raw_dir: str) -> DataFrame:
    lay = layer(spark, raw_dir)
    return estimates.audit_sample_by_district(lay.silver("QuarterlyCensusAmount"), lay.silver("CensusTract"))


def near_duplicate_summaries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of programs whose full descriptions are near copies (Jaccard of word 3-shingles)."""
    pairs = similarity.near_duplicate_pairs(layer(spark, raw_dir).silver("ProjectSummary"), "ProjectId", "FullSummary")
    return pairs.select(F.col("a").alias("project_a"), F.col("b").alias("project_b"), "similarity")


# ------------------------------------------------------------------- hierarchy

def project_hierarchy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top-level ancestor and depth of every project through parent links; loops flagged."""
    walk = hierarchy.walk_hierarchy(layer(spark, raw_dir).silver("Project"))
    return walk.resolved.select(
        F.col("id").alias("ProjectId"), F.col("root_id").alias("root_project_id"), "depth", "in_cycle"
    )


def subtree_budget_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Budget allocation of each project together with all of its sub-projects."""
    projects = layer(spark, raw_dir).silver("Project")
    walk = hierarchy.walk_hierarchy(projects)
    values = projects.select("ProjectId", budget_allocation().alias("BudgetAllocation"))
    return hierarchy.subtree_totals(walk, values, "ProjectId", "BudgetAllocation").select(
        "ProjectId",
        F.col("descendant_count").cast("bigint").alias("descendant_count"),
        F.col("subtree_total").alias("subtree_allocation"),
    )


# ------------------------------------------------------------ catalog set-up

def create_control_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Create the control and audit tables (twice: the second run changes nothing); their columns.

    The control tables take the columns of the given ones; entity ids are integers in both.
    """
    lake, raw = Lakehouse.isolated(spark, raw_dir), RawFolder(spark, raw_dir)
    mappings = raw.table("entity_schema").withColumn("EntityId", F.col("EntityId").cast("int"))
    for _ in range(2):
        lake.create_control_tables(raw.table("entity").schema, mappings.schema)
    rows = []
    for short, qualified in (
        ("entity", lake.entity_table), ("entity_schema", lake.mapping_table), ("entity_log", lake.log_table),
    ):
        stored = {f.name: f.dataType.simpleString() for f in spark.table(qualified).schema.fields}
        # A table's partition columns are stored last; the log declares its own first.
        order = LOG_SCHEMA.names if short == "entity_log" else list(stored)
        rows += [(short, position, name, stored[name]) for position, name in enumerate(order, start=1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def register_bronze_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register every available entity's raw files under a table name; rows read through each name."""
    lake = loaded_lakehouse(spark, raw_dir)
    frames = []
    for row in control.available(lake.entities()).orderBy("EntityId").collect():
        entity = Entity.from_row(row)
        name = register_bronze(lake, entity)
        register_bronze(lake, entity)
        frames.append(
            spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(entity.bronze_table).alias("table_name"), "row_count"
            )
        )
    return union_all(frames)


def update_load_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mark entity 'Project' incremental and stamp its extraction time; the entity table after."""
    lake = loaded_lakehouse(spark, raw_dir)
    mark_loaded(lake, "Project", utc_now())
    return lake.entities()


def publish_reporting_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curate, refresh gold, publish the five views twice; rows each view returns."""
    lake, _ = curated_lakehouse(spark, raw_dir)
    silver_to_gold(lake)
    for name in ("Project", "ProjectSummary"):  # curation leaves out entities not marked as available
        if not tables.exists(spark, lake.silver_table(lake.entity(name))):
            written_silver(layer(spark, raw_dir), lake, name)
    bodies = {name: views.renaming_sql(name, lake.gold_table(table)) for name, (table, _) in views.RENAMED.items()}
    bodies["vw_programs"] = views.programs_sql(*[
        lake.silver_table(lake.entity(name)) for name in ("Project", "ProjectSummary")
    ])
    views.publish_views(spark, lake.reporting_database, bodies)
    names = views.publish_views(spark, lake.reporting_database, bodies)
    return union_all([
        spark.table(q).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
        for v, q in zip(bodies, names)
    ])


def reconcile_silver_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """After curation: logged rows, table rows and distinct keys of every silver table."""
    lake, log = curated_lakehouse(spark, raw_dir)
    frames = []
    for rec in log.collect():
        entity = lake.entity(rec["EntityName"])
        keys = [m.target for m in control.collect_mappings(
            control.mappings_of(lake.entities(), lake.mappings(), entity.name)) if m.is_key]
        table = spark.table(lake.silver_table(entity))
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        frames.append(table.agg(
            F.count(F.lit(1)).alias("table_rows"),
            F.count_distinct(*[F.col(k) for k in keys]).alias("_non_null_keys"),
            F.max(F.when(null_key, 1).otherwise(0)).alias("_null_key"),
        ).select(
            F.lit(entity.name).alias("EntityName"),
            F.lit(rec["SilverCount"]).cast("bigint").alias("logged_rows"),
            "table_rows",
            (F.col("_non_null_keys") + F.col("_null_key")).cast("bigint").alias("distinct_keys"),
        ))
    out = union_all(frames)
    return out.withColumn(
        "consistent", (F.col("logged_rows") == F.col("table_rows")) & (F.col("table_rows") == F.col("distinct_keys"))
    )


def assign_location_identity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A service-location dimension: each distinct address with a generated identity id."""
    lake = loaded_lakehouse(spark, raw_dir)
    lake.namespace.ensure_database(*lake.gold_schema)
    table = lake.gold_table("dim_service_location")
    tables.create_typed_table(spark, table, LOCATION_SCHEMA)
    addresses = layer(spark, raw_dir).silver("QuarterlyCensusAmount").select("ServiceLocationAddress").where(
        F.col("ServiceLocationAddress").isNotNull()
    )
    identity.assign_identity(addresses, table, "LocationId", ["ServiceLocationAddress"])
    return spark.table(table)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
