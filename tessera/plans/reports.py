"""Budget and spending reports over silver and gold tables.

All reports are grouped aggregations.  Sums of decimals stay exact (Spark widens
the precision by ten digits), and every aggregation combines partially before
its shuffle, so a group that holds a large share of the rows (the countywide
census tract, a busy project) is reduced map-side instead of landing whole on
one task.  Joins to bounded reference tables are left to the planner, which
broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.keys import budget_allocation
from tessera.plans.silver import with_silver

# Reporting periods: period 1 starts on this date; each period is three months.
FIRST_PERIOD_START = "2021-04-01"
LAST_PERIOD = 23
LATE_AFTER_DAYS = 45


def _sum_or_null(col) -> F.Column:
    """Exact sum ignoring NULLs; NULL when there is nothing to sum."""
    return F.sum(col)


def rollup_budget_by_pillar(budget_by_program: DataFrame, pillar_categories: DataFrame) -> DataFrame:
    """Program count and total allocation per spending group (pillar)."""
    pc = pillar_categories.select("SpendingGroupCategoryId", "SpendingGroupId", "SpendingGroupOrder", "SpendingGroup")
    return (
        budget_by_program.join(pc, "SpendingGroupCategoryId", "inner")
        .groupBy("SpendingGroupId")
        .agg(
            F.first("SpendingGroupOrder", ignorenulls=True).alias("SpendingGroupOrder"),
            F.first("SpendingGroup", ignorenulls=True).alias("SpendingGroup"),
            F.count(F.lit(1)).alias("program_count"),
            _sum_or_null("BudgetAllocation").alias("total_allocation"),
        )
    )


def rollup_variance_by_district(amounts: DataFrame, tracts: DataFrame) -> DataFrame:
    """Allocation, expenditure and variance of census amounts per supervisor district."""
    t = tracts.select("CensusTractId", "SupervisorDistrict")
    a = amounts.select("CensusTractId", "Allocation", "Expenditure")
    return (
        a.join(t, "CensusTractId", "inner")
        .groupBy("SupervisorDistrict")
        .agg(
            F.count(F.lit(1)).alias("amount_rows"),
            F.sum("Allocation").alias("total_allocation"),
            F.sum("Expenditure").alias("total_expenditure"),
            F.sum(F.col("Allocation") - F.col("Expenditure")).alias("total_variance"),
        )
    )


def budget_by_department(departments: DataFrame, projects: DataFrame) -> DataFrame:
    """Projects and allocation per department, departments without projects included."""
    per_dept = (
        projects.where(F.col("DepartmentId").isNotNull())
        .groupBy("DepartmentId")
        .agg(F.count(F.lit(1)).alias("project_count"), F.sum(budget_allocation()).alias("total_allocation"))
    )
    return departments.select("DepartmentId", "DeptName").join(per_dept, "DepartmentId", "left").select(
        "DepartmentId",
        "DeptName",
        F.coalesce(F.col("project_count"), F.lit(0)).cast("bigint").alias("project_count"),
        "total_allocation",
    )


def budget_by_expenditure_group(
    projects: DataFrame, categories: DataFrame, groups: DataFrame
) -> DataFrame:
    """Projects and allocation per expenditure category group (groups without projects included)."""
    c = categories.select("ExpenditureCategoryId", "ExpenditureCategoryGroupId")
    per_group = (
        projects.select("ExpenditureCategoryId", budget_allocation().alias("alloc"))
        .join(c, "ExpenditureCategoryId", "inner")
        .groupBy("ExpenditureCategoryGroupId")
        .agg(F.count(F.lit(1)).alias("project_count"), F.sum("alloc").alias("total_allocation"))
    )
    return groups.select("ExpenditureCategoryGroupId", "GroupName").join(
        per_group, "ExpenditureCategoryGroupId", "left"
    ).select(
        "ExpenditureCategoryGroupId",
        "GroupName",
        F.coalesce(F.col("project_count"), F.lit(0)).cast("bigint").alias("project_count"),
        "total_allocation",
    )


def spend_by_need_tier(amounts: DataFrame, tracts: DataFrame) -> DataFrame:
    """Allocation and expenditure per HPI need tier, and allocation per resident served."""
    t = tracts.select("CensusTractId", "HPINeedTier", "TotalPopulation")
    per_tract = (
        amounts.select("CensusTractId", "Allocation", "Expenditure")
        .groupBy("CensusTractId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("Allocation").alias("alloc"),
            F.sum("Expenditure").alias("spent"),
        )
        .join(t, "CensusTractId", "inner")
    )
    tiers = per_tract.groupBy("HPINeedTier").agg(
        F.count(F.lit(1)).alias("tract_count"),
        F.sum("rows").alias("amount_rows"),
        F.sum("alloc").alias("total_allocation"),
        F.sum("spent").alias("total_expenditure"),
        F.sum("TotalPopulation").alias("_population"),
    )
    per_resident = F.when(
        (F.col("_population") != 0) & F.col("total_allocation").isNotNull(),
        F.col("total_allocation").cast("double") / F.col("_population").cast("double"),
    )
    return tiers.select(
        "HPINeedTier",
        "tract_count",
        F.col("amount_rows").cast("bigint").alias("amount_rows"),
        F.col("total_allocation").cast("decimal(23,2)").alias("total_allocation"),
        F.col("total_expenditure").cast("decimal(23,2)").alias("total_expenditure"),
        per_resident.alias("allocation_per_resident"),
    )


def _amounts_with_reports(amounts: DataFrame, reports: DataFrame) -> DataFrame:
    r = reports.select("QuarterlyReportId", "ProjectId", "QuarterlyPeriodId")
    return amounts.join(r, "QuarterlyReportId", "inner")


def quarterly_spend_by_project(amounts: DataFrame, reports: DataFrame) -> DataFrame:
    """Reports, amount rows, allocation and expenditure per project and quarter."""
    return (
        _amounts_with_reports(amounts, reports)
        .groupBy("ProjectId", "QuarterlyPeriodId")
        .agg(
            F.count_distinct("QuarterlyReportId").alias("report_count"),
            F.count(F.lit(1)).alias("amount_rows"),
            F.sum("Allocation").alias("total_allocation"),
            F.sum("Expenditure").alias("total_expenditure"),
        )
    )


def spend_by_period(amounts: DataFrame, reports: DataFrame) -> DataFrame:
    """Allocation and expenditure per reporting period with a running expenditure total.

    The running total is a window over the (few) period rows after aggregation.
    """
    per_period = (
        _amounts_with_reports(amounts, reports)
        .groupBy("QuarterlyPeriodId")
        .agg(F.sum("Allocation").alias("total_allocation"), F.sum("Expenditure").alias("total_expenditure"))
    )
    running = Window.orderBy("QuarterlyPeriodId").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_period.select(
        "QuarterlyPeriodId",
        "total_allocation",
        "total_expenditure",
        F.sum("total_expenditure").over(running).alias("cumulative_expenditure"),
    )


def top_tracts_by_allocation(amounts: DataFrame, tracts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` tracts with the largest total allocation (ties: smaller tract id first)."""
    t = tracts.select("CensusTractId", "GeoId")
    totals = (
        amounts.select("CensusTractId", "Allocation")
        .groupBy("CensusTractId")
        .agg(F.sum("Allocation").alias("total_allocation"))
        .where(F.col("total_allocation").isNotNull())
        .join(t, "CensusTractId", "inner")
    )
    top = totals.orderBy(F.col("total_allocation").desc(), F.col("CensusTractId").asc()).limit(n)
    ranking = Window.orderBy(F.col("total_allocation").desc(), F.col("CensusTractId").asc())
    return top.select(
        F.row_number().over(ranking).cast("int").alias("rank"), "CensusTractId", "GeoId", "total_allocation"
    )


def budget_rollup_department_pillar(
    budget_by_program: DataFrame, projects: DataFrame, pillar_categories: DataFrame
) -> DataFrame:
    """Allocation subtotals by (department, pillar), by department, and overall."""
    facts = (
        budget_by_program.join(projects.select("ProjectId", "DepartmentId"), "ProjectId", "left")
        .join(pillar_categories.select("SpendingGroupCategoryId", "SpendingGroupId"), "SpendingGroupCategoryId", "inner")
    )
    rolled = facts.rollup("DepartmentId", "SpendingGroupId").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("program_count"),
        F.sum("BudgetAllocation").alias("total_allocation"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("department_pillar"))
        .when(F.col("_gid") == 1, F.lit("department"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "DepartmentId", "SpendingGroupId", "program_count", "total_allocation")


def budget_vs_spend_by_project(
    budget_by_program: DataFrame, reports: DataFrame, amounts: DataFrame
) -> DataFrame:
    """Each program's allocation against the expenditure reported through census amounts."""
    spent = (
        amounts.select("QuarterlyReportId", "Expenditure")
        .groupBy("QuarterlyReportId")
        .agg(F.sum("Expenditure").alias("_spent"))
        .join(reports.select("QuarterlyReportId", "ProjectId"), "QuarterlyReportId", "inner")
        .groupBy("ProjectId")
        .agg(F.sum("_spent").cast("decimal(23,2)").alias("reported_expenditure"))
    )
    ratio = F.when(
        F.col("BudgetAllocation") != 0,
        F.col("reported_expenditure").cast("double") / F.col("BudgetAllocation").cast("double"),
    )
    return budget_by_program.select("ProjectId", "BudgetAllocation").join(spent, "ProjectId", "left").select(
        "ProjectId", "BudgetAllocation", "reported_expenditure", ratio.alias("spend_ratio")
    )


def budget_revision_report(projects: DataFrame) -> DataFrame:
    """Programs whose revised amount differs from the original budget."""
    revision = F.col("RevisedAmount") - F.col("BudgetAmount")
    pct = F.when(
        F.col("BudgetAmount") != 0,
        F.lit(100.0) * revision.cast("double") / F.col("BudgetAmount").cast("double"),
    )
    return projects.where(
        F.col("BudgetAmount").isNotNull() & F.col("RevisedAmount").isNotNull()
        & (F.col("BudgetAmount") != F.col("RevisedAmount"))
    ).select("ProjectId", "BudgetAmount", "RevisedAmount", revision.alias("revision"), pct.alias("revision_pct"))


def projects_created_by_month(projects: DataFrame) -> DataFrame:
    """New projects and their budget per UTC month of creation, with a running count."""
    monthly = (
        projects.select(F.trunc(F.to_date("CreateDate"), "month").alias("month_start"), "BudgetAmount")
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("created"), F.sum("BudgetAmount").alias("total_budget"))
    )
    running = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month_start", "created", F.sum("created").over(running).alias("cumulative_created"), "total_budget"
    )


def period_end(period: F.Column) -> F.Column:
    """End of reporting period ``period`` (start of the next quarter), UTC midnight."""
    return F.add_months(F.to_date(F.lit(FIRST_PERIOD_START)), period * 3).cast("timestamp")


def late_report_submissions(reports: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Quarterly reports submitted more than ``late_after_days`` whole days after their period ended."""
    p = F.col("QuarterlyPeriodId")
    seconds = F.unix_timestamp("SubmitDate") - F.unix_timestamp(period_end(p))
    days_late = F.floor(seconds / F.lit(86400)).cast("int")
    return (
        reports.where(F.col("SubmitDate").isNotNull() & p.between(1, LAST_PERIOD))
        .select("QuarterlyReportId", "ProjectId", "QuarterlyPeriodId", "SubmitDate", days_late.alias("days_late"))
        .where(F.col("days_late") > late_after_days)
    )


def locations_per_project(amounts: DataFrame, reports: DataFrame) -> DataFrame:
    """Distinct service locations (case-insensitive) and tracts each project reports spending in."""
    return (
        _amounts_with_reports(amounts, reports)
        .groupBy("ProjectId")
        .agg(
            F.count_distinct(F.lower("ServiceLocationAddress")).alias("location_count"),
            F.count_distinct("CensusTractId").alias("tract_count"),
            F.count(F.lit(1)).alias("amount_rows"),
        )
    )


def tract_coverage_by_district(tracts: DataFrame, amounts: DataFrame) -> DataFrame:
    """Tracts and population per district, and how many of them funded services reach."""
    served = amounts.select("CensusTractId").where(F.col("CensusTractId").isNotNull()).distinct()
    flagged = tracts.select("CensusTractId", "SupervisorDistrict", "TotalPopulation").join(
        served.withColumn("_served", F.lit(True)), "CensusTractId", "left"
    )
    is_served = F.coalesce(F.col("_served"), F.lit(False))
    return flagged.groupBy("SupervisorDistrict").agg(
        F.count(F.lit(1)).alias("tract_count"),
        F.count(F.when(is_served, 1)).alias("served_tracts"),
        F.sum(F.col("TotalPopulation").cast("bigint")).alias("population"),
        F.coalesce(F.sum(F.when(is_served, F.col("TotalPopulation").cast("bigint"))), F.lit(0)).cast("bigint").alias(
            "served_population"
        ),
    )


# ------------------------------------------------------------ reference SQL
# DuckDB SQL stating each report over the raw tables (silver batches as CTEs).


_ALLOC = "coalesce(p.RevisedAmount, p.BudgetAmount)"
_PROGRAM_FACT = """
    SELECT p.ProjectId, sc.SpendingCategoryId, sg.SpendingGroupId, p.DepartmentId,
           coalesce(p.RevisedAmount, p.BudgetAmount) AS BudgetAllocation
    FROM s_project p
    JOIN s_spending_category sc ON sc.SpendingCategoryId = p.SpendingCategoryId
    JOIN s_spending_group sg ON sg.SpendingGroupId = sc.SpendingGroupId"""

ROLLUP_BUDGET_BY_PILLAR_SQL = with_silver(f"""
SELECT f.SpendingGroupId,
       CASE upper(left(sg.GroupName, 18))
            WHEN 'STRATEGIC PILLAR 1' THEN 'FIRST PILLAR'
            WHEN 'STRATEGIC PILLAR 2' THEN 'SECOND PILLAR'
            WHEN 'STRATEGIC PILLAR 3' THEN 'THIRD PILLAR' END AS SpendingGroupOrder,
       sg.GroupName AS SpendingGroup,
       count(*) AS program_count, sum(f.BudgetAllocation) AS total_allocation
FROM ({_PROGRAM_FACT}) f JOIN s_spending_group sg ON sg.SpendingGroupId = f.SpendingGroupId
GROUP BY f.SpendingGroupId, sg.GroupName""", "project", "spending_category", "spending_group")

ROLLUP_VARIANCE_BY_DISTRICT_SQL = with_silver("""
SELECT t.SupervisorDistrict, count(*) AS amount_rows, sum(a.Allocation) AS total_allocation,
       sum(a.Expenditure) AS total_expenditure, sum(a.Allocation - a.Expenditure) AS total_variance
FROM s_quarterly_census_amount a JOIN s_census_tract t ON t.CensusTractId = a.CensusTractId
GROUP BY t.SupervisorDistrict""", "quarterly_census_amount", "census_tract")

BUDGET_BY_DEPARTMENT_SQL = with_silver(f"""
SELECT d.DepartmentId, d.DeptName, count(p.ProjectId) AS project_count, sum({_ALLOC}) AS total_allocation
FROM s_department d LEFT JOIN s_project p ON p.DepartmentId = d.DepartmentId
GROUP BY d.DepartmentId, d.DeptName""", "department", "project")

BUDGET_BY_EXPENDITURE_GROUP_SQL = with_silver(f"""
SELECT g.ExpenditureCategoryGroupId, g.GroupName, count(p.ProjectId) AS project_count,
       sum({_ALLOC}) AS total_allocation
FROM s_expenditure_category_group g
LEFT JOIN s_expenditure_category c ON c.ExpenditureCategoryGroupId = g.ExpenditureCategoryGroupId
LEFT JOIN s_project p ON p.ExpenditureCategoryId = c.ExpenditureCategoryId
GROUP BY g.ExpenditureCategoryGroupId, g.GroupName""", "expenditure_category_group", "expenditure_category", "project")

SPEND_BY_NEED_TIER_SQL = with_silver("""
WITH served AS (
    SELECT a.CensusTractId, count(*) AS n, sum(a.Allocation) AS alloc, sum(a.Expenditure) AS spent
    FROM s_quarterly_census_amount a GROUP BY a.CensusTractId)
SELECT t.HPINeedTier, count(*) AS tract_count, sum(s.n) AS amount_rows,
       sum(s.alloc) AS total_allocation, sum(s.spent) AS total_expenditure,
       CASE WHEN sum(t.TotalPopulation) <> 0 AND sum(s.alloc) IS NOT NULL
            THEN CAST(sum(s.alloc) AS DOUBLE) / CAST(sum(t.TotalPopulation) AS DOUBLE) END AS allocation_per_resident
FROM served s JOIN s_census_tract t ON t.CensusTractId = s.CensusTractId
GROUP BY t.HPINeedTier""", "quarterly_census_amount", "census_tract")

QUARTERLY_SPEND_BY_PROJECT_SQL = with_silver("""
SELECT r.ProjectId, r.QuarterlyPeriodId, count(DISTINCT a.QuarterlyReportId) AS report_count, count(*) AS amount_rows,
       sum(a.Allocation) AS total_allocation, sum(a.Expenditure) AS total_expenditure
FROM s_quarterly_census_amount a JOIN s_quarterly_report r ON r.QuarterlyReportId = a.QuarterlyReportId
GROUP BY r.ProjectId, r.QuarterlyPeriodId""", "quarterly_census_amount", "quarterly_report")

SPEND_BY_PERIOD_SQL = with_silver("""
SELECT QuarterlyPeriodId, total_allocation, total_expenditure,
       sum(total_expenditure) OVER (ORDER BY QuarterlyPeriodId) AS cumulative_expenditure
FROM (SELECT r.QuarterlyPeriodId, sum(a.Allocation) AS total_allocation, sum(a.Expenditure) AS total_expenditure
      FROM s_quarterly_census_amount a JOIN s_quarterly_report r ON r.QuarterlyReportId = a.QuarterlyReportId
      GROUP BY r.QuarterlyPeriodId)""", "quarterly_census_amount", "quarterly_report")

TOP_TRACTS_BY_ALLOCATION_SQL = with_silver("""
SELECT CAST(row_number() OVER (ORDER BY total_allocation DESC, CensusTractId) AS INTEGER) AS rank,
       CensusTractId, GeoId, total_allocation
FROM (SELECT t.CensusTractId, t.GeoId, sum(a.Allocation) AS total_allocation
      FROM s_quarterly_census_amount a JOIN s_census_tract t ON t.CensusTractId = a.CensusTractId
      GROUP BY t.CensusTractId, t.GeoId HAVING sum(a.Allocation) IS NOT NULL)
QUALIFY rank <= 10""", "quarterly_census_amount", "census_tract")

BUDGET_ROLLUP_DEPARTMENT_PILLAR_SQL = with_silver(f"""
SELECT CASE GROUPING(DepartmentId, SpendingGroupId) WHEN 0 THEN 'department_pillar'
            WHEN 1 THEN 'department' ELSE 'total' END AS level,
       DepartmentId, SpendingGroupId, count(*) AS program_count, sum(BudgetAllocation) AS total_allocation
FROM ({_PROGRAM_FACT}) f
GROUP BY ROLLUP (DepartmentId, SpendingGroupId)""", "project", "spending_category", "spending_group")

BUDGET_VS_SPEND_BY_PROJECT_SQL = with_silver(f"""
WITH spent AS (
    SELECT r.ProjectId, sum(a.Expenditure) AS reported_expenditure
    FROM s_quarterly_census_amount a JOIN s_quarterly_report r ON r.QuarterlyReportId = a.QuarterlyReportId
    GROUP BY r.ProjectId)
SELECT f.ProjectId, f.BudgetAllocation, s.reported_expenditure,
       CASE WHEN f.BudgetAllocation <> 0
            THEN CAST(s.reported_expenditure AS DOUBLE) / CAST(f.BudgetAllocation AS DOUBLE) END AS spend_ratio
FROM ({_PROGRAM_FACT}) f LEFT JOIN spent s ON s.ProjectId = f.ProjectId""",
    "project", "spending_category", "spending_group", "quarterly_census_amount", "quarterly_report")

BUDGET_REVISION_REPORT_SQL = with_silver("""
SELECT ProjectId, BudgetAmount, RevisedAmount, RevisedAmount - BudgetAmount AS revision,
       CASE WHEN BudgetAmount <> 0
            THEN 100.0 * CAST(RevisedAmount - BudgetAmount AS DOUBLE) / CAST(BudgetAmount AS DOUBLE) END AS revision_pct
FROM s_project WHERE BudgetAmount <> RevisedAmount""", "project")

PROJECTS_CREATED_BY_MONTH_SQL = with_silver("""
SELECT month_start, created, sum(created) OVER (ORDER BY month_start) AS cumulative_created, total_budget
FROM (SELECT CAST(date_trunc('month', CreateDate AT TIME ZONE 'UTC') AS DATE) AS month_start,
             count(*) AS created, sum(BudgetAmount) AS total_budget
      FROM s_project GROUP BY 1)""", "project")

LATE_REPORT_SUBMISSIONS_SQL = with_silver("""
SELECT * FROM (
    SELECT QuarterlyReportId, ProjectId, QuarterlyPeriodId, SubmitDate,
           CAST(floor((epoch(SubmitDate) - epoch(CAST(DATE '2021-04-01' + to_months(3 * QuarterlyPeriodId) AS TIMESTAMP)
                       AT TIME ZONE 'UTC')) / 86400) AS INTEGER) AS days_late
    FROM s_quarterly_report
    WHERE SubmitDate IS NOT NULL AND QuarterlyPeriodId BETWEEN 1 AND 23)
WHERE days_late > 45""", "quarterly_report")

LOCATIONS_PER_PROJECT_SQL = with_silver("""
SELECT r.ProjectId, count(DISTINCT lower(a.ServiceLocationAddress)) AS location_count,
       count(DISTINCT a.CensusTractId) AS tract_count, count(*) AS amount_rows
FROM s_quarterly_census_amount a JOIN s_quarterly_report r ON r.QuarterlyReportId = a.QuarterlyReportId
GROUP BY r.ProjectId""", "quarterly_census_amount", "quarterly_report")

TRACT_COVERAGE_BY_DISTRICT_SQL = with_silver("""
WITH served AS (SELECT DISTINCT CensusTractId FROM s_quarterly_census_amount WHERE CensusTractId IS NOT NULL)
SELECT t.SupervisorDistrict, count(*) AS tract_count, count(s.CensusTractId) AS served_tracts,
       sum(t.TotalPopulation) AS population,
       coalesce(sum(CASE WHEN s.CensusTractId IS NOT NULL THEN t.TotalPopulation END), 0) AS served_population
FROM s_census_tract t LEFT JOIN served s ON s.CensusTractId = t.CensusTractId
GROUP BY t.SupervisorDistrict""", "census_tract", "quarterly_census_amount")
