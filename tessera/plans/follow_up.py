"""Follow-up on programs: what changed between updates, which reports are missing, and
where each pillar's money goes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.keys import budget_allocation
from tessera.plans.reports import LAST_PERIOD
from tessera.plans.silver import with_silver


def project_change_log(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates that are a project's first version or change its status, category or allocation.

    A project's versions are its row in ``projects``, if any, and then its ``updates`` by
    rising ``UpdateId``; each is compared with the version just before it.
    """
    values = F.struct(
        F.col("StatusId").alias("status"), F.col("SpendingCategoryId").alias("category"),
        budget_allocation().alias("allocation"),
    ).alias("new")
    first = projects.select(F.lit(None).cast("bigint").alias("UpdateId"), "ProjectId", values)
    versions = first.unionByName(updates.select("UpdateId", "ProjectId", values))
    before = F.lag("new").over(Window.partitionBy("ProjectId").orderBy(F.asc_nulls_first("UpdateId")))
    changed = versions.withColumn("old", before).where(
        F.col("UpdateId").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changed.select(
        "UpdateId", "ProjectId", F.col("old").isNull().alias("is_new"),
        *[F.col(f"{age}.{value}").alias(f"{age}_{value}") for value in ("status", "category", "allocation") for age in ("old", "new")],
        (F.col("new.allocation") - F.col("old.allocation")).alias("allocation_change"),
    )


def spend_by_pillar_and_district(
    amounts: DataFrame, reports: DataFrame, projects: DataFrame, pillar_categories: DataFrame, tracts: DataFrame
) -> DataFrame:
    """Programs, allocation and expenditure of each pillar per supervisor district.

    Amounts lead to a pillar through their report and its project, and to a district
    through their tract; those with an unknown link drop out.
    """
    pillars = pillar_categories.select("SpendingCategoryId", "SpendingGroupId", "SpendingGroup")
    placed = (
        amounts.select("QuarterlyReportId", "CensusTractId", "Allocation", "Expenditure")
        .join(tracts.select("CensusTractId", "SupervisorDistrict"), "CensusTractId")
        .join(reports.select("QuarterlyReportId", "ProjectId"), "QuarterlyReportId")
        .join(projects.select("ProjectId", "SpendingCategoryId").join(pillars, "SpendingCategoryId"), "ProjectId")
    )
    # One row per program first: the distinct count then needs no second copy of the amounts.
    programs = placed.groupBy("SpendingGroupId", "SupervisorDistrict", "ProjectId").agg(
        F.max("SpendingGroup").alias("SpendingGroup"), F.sum("Allocation").alias("allocation"), F.sum("Expenditure").alias("expenditure")
    )
    totals = programs.groupBy("SpendingGroupId", "SupervisorDistrict").agg(
        F.max("SpendingGroup").alias("SpendingGroup"), F.count(F.lit(1)).alias("program_count"),
        F.sum("allocation").cast("decimal(23,2)").alias("total_allocation"),
        F.sum("expenditure").cast("decimal(23,2)").alias("total_expenditure"),
    )
    of_pillar = F.sum("total_expenditure").over(Window.partitionBy("SpendingGroupId")).cast("double")
    return totals.withColumn(
        "expenditure_share", F.when(of_pillar != 0, F.col("total_expenditure").cast("double") / of_pillar)
    )


def _period(day: Column) -> Column:
    """The reporting period that holds ``day``; period 1 starts in April 2021."""
    months = (F.year(day) - 2021) * 12 + F.month(day) - 4
    return (F.floor(months / 3) + 1).cast("int")


def missing_quarterly_reports(projects: DataFrame, reports: DataFrame) -> DataFrame:
    """Runs of consecutive periods in which a running project filed no report.

    A project owes reports from the period of its launch to that of its closure or
    withdrawal, whichever is earlier, within the periods of the program.
    """
    filed = reports.where(F.col("QuarterlyPeriodId").between(1, LAST_PERIOD)).groupBy("ProjectId").agg(
        F.collect_set("QuarterlyPeriodId").alias("filed")  # LAST_PERIOD values at most
    )
    owed = projects.where(F.col("LaunchDate").isNotNull()).select(
        "ProjectId", "DepartmentId",
        F.greatest(_period(F.col("LaunchDate")), F.lit(1)).alias("start"),
        F.least(_period(F.least("ClosureDate", "WithdrawlDate")), F.lit(LAST_PERIOD)).alias("end"),
    ).where("start <= end")
    missing = owed.join(filed, "ProjectId", "left").withColumn(
        "missing", F.array_except(F.sequence("start", "end"), F.coalesce("filed", F.array().cast("array<int>")))
    )

    def edges(step: int) -> Column:
        return F.filter("missing", lambda p: ~F.array_contains("missing", p + step))

    runs = missing.select("ProjectId", "DepartmentId", F.explode(F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last"))).alias("run"))
    return runs.select(
        "ProjectId", "DepartmentId", F.col("run.first").alias("first_period"), F.col("run.last").alias("last_period"),
        (F.col("run.last") - F.col("run.first") + 1).alias("missing_periods"),
    )


PROJECT_CHANGE_LOG_SQL = with_silver("""
WITH versions AS (
    SELECT NULL AS UpdateId, ProjectId, StatusId, SpendingCategoryId, coalesce(RevisedAmount, BudgetAmount) AS allocation
    FROM s_project
    UNION ALL
    SELECT UpdateId, ProjectId, StatusId, SpendingCategoryId, coalesce(RevisedAmount, BudgetAmount) FROM project_update),
steps AS (
    SELECT *, row_number() OVER w = 1 AS is_new, lag(StatusId) OVER w AS old_status,
           lag(SpendingCategoryId) OVER w AS old_category, lag(allocation) OVER w AS old_allocation
    FROM versions WINDOW w AS (PARTITION BY ProjectId ORDER BY UpdateId NULLS FIRST))
SELECT UpdateId, ProjectId, is_new, old_status, StatusId AS new_status, old_category, SpendingCategoryId AS new_category,
       old_allocation, allocation AS new_allocation, allocation - old_allocation AS allocation_change
FROM steps
WHERE UpdateId IS NOT NULL AND (is_new OR old_status IS DISTINCT FROM StatusId
      OR old_category IS DISTINCT FROM SpendingCategoryId OR old_allocation IS DISTINCT FROM allocation)""", "project")

SPEND_BY_PILLAR_AND_DISTRICT_SQL = with_silver("""
WITH totals AS (
    SELECT g.SpendingGroupId, t.SupervisorDistrict, any_value(g.GroupName) AS SpendingGroup,
           count(DISTINCT p.ProjectId) AS program_count, sum(a.Allocation) AS total_allocation,
           sum(a.Expenditure) AS total_expenditure
    FROM s_quarterly_census_amount a
    JOIN s_census_tract t ON t.CensusTractId = a.CensusTractId
    JOIN s_quarterly_report r ON r.QuarterlyReportId = a.QuarterlyReportId
    JOIN s_project p ON p.ProjectId = r.ProjectId
    JOIN s_spending_category c ON c.SpendingCategoryId = p.SpendingCategoryId
    JOIN s_spending_group g ON g.SpendingGroupId = c.SpendingGroupId
    GROUP BY g.SpendingGroupId, t.SupervisorDistrict)
SELECT SpendingGroupId, SupervisorDistrict, SpendingGroup, program_count, total_allocation, total_expenditure,
       CAST(total_expenditure AS DOUBLE)
           / nullif(CAST(sum(total_expenditure) OVER (PARTITION BY SpendingGroupId) AS DOUBLE), 0) AS expenditure_share
FROM totals""", "project", "spending_category", "spending_group", "quarterly_report", "quarterly_census_amount", "census_tract")

MISSING_QUARTERLY_REPORTS_SQL = with_silver(f"""
WITH periods AS (
    SELECT CAST(p AS INTEGER) AS p, DATE '2021-04-01' + to_months(CAST(3 * (p - 1) AS INTEGER)) AS starts,
           DATE '2021-04-01' + to_months(CAST(3 * p AS INTEGER)) AS ends
    FROM range(1, {LAST_PERIOD + 1}) r(p)),
running AS (
    SELECT ProjectId, DepartmentId, LaunchDate AT TIME ZONE 'UTC' AS launched,
           date_trunc('quarter', LaunchDate AT TIME ZONE 'UTC') AS first_day,
           least(ClosureDate, WithdrawlDate) AS last_day
    FROM s_project WHERE LaunchDate IS NOT NULL),
missing AS (
    SELECT ProjectId, DepartmentId, p, p - row_number() OVER (PARTITION BY ProjectId ORDER BY p) AS run
    FROM running JOIN periods ON launched < ends AND (last_day IS NULL OR (last_day >= starts AND last_day >= first_day))
    WHERE NOT EXISTS (SELECT 1 FROM s_quarterly_report r WHERE r.ProjectId = running.ProjectId AND r.QuarterlyPeriodId = p))
SELECT ProjectId, DepartmentId, min(p) AS first_period, max(p) AS last_period, CAST(count(*) AS INTEGER) AS missing_periods
FROM missing GROUP BY ProjectId, DepartmentId, run""", "project", "quarterly_report")
