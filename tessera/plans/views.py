"""Reporting views: business names over gold and silver tables.

Published views are inlined by the analyzer when read, so filters and pruning
still reach the table scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.catalog import quote
from tessera.plans.silver import with_silver

#: Views that only rename: the gold table read, and its columns (None: same name) by business name.
RENAMED: dict[str, tuple[str, dict[str, str | None]]] = {
    "vw_pillar_categories": ("dim_pillar_categories", {
        "PillarCategoryId": "SpendingGroupCategoryId", "PillarOrder": "SpendingGroupOrder", "Pillar": "SpendingGroup",
        "CategoryOrder": None, "Category": None,
    }),
    "vw_budget_spending_by_program": ("fact_budget_spending_by_program", {
        "ProgramId": "ProjectId", "PillarCategoryId": "SpendingGroupCategoryId", "BudgetAllocation": None,
    }),
    "vw_district_census_tract": ("dim_district_census_tract", {
        "DistrictCensusTractId": None, "GeoId": None, "District": None, "CensusTract": None,
    }),
    "vw_budget_spending_by_geography": ("fact_budget_spending_by_geography", {
        "DistrictCensusTractId": None, "BudgetAllocation": "Allocation", "BudgetExpenditure": "Expenditure", "Variance": None,
    }),
}


def _renamings(view: str) -> list[str]:
    return [f"{quote(source or name)} AS {quote(name)}" for name, source in RENAMED[view][1].items()]


def renamed(view: str, rows: DataFrame) -> DataFrame:
    """What ``view`` shows of the rows of its gold table."""
    return rows.selectExpr(*_renamings(view))


def renaming_sql(view: str, table: str) -> str:
    """The body of ``view`` over its gold table."""
    return f"SELECT {', '.join(_renamings(view))} FROM {table}"


def programs_sql(projects: str, summaries: str) -> str:
    """The body of vw_programs: every program with its name and full description (NULL when there is none)."""
    return (
        "SELECT ProjectId AS ProgramId, ProjectName AS Program, FullSummary AS ProgramDescription "
        f"FROM {projects} LEFT JOIN (SELECT ProjectId, FullSummary FROM {summaries}) USING (ProjectId)"
    )


def program_budget_by_pillar(
    budget_view: DataFrame, pillar_view: DataFrame, programs_view: DataFrame
) -> DataFrame:
    """What budget each program has, and under which pillar and category."""
    return (
        budget_view.join(pillar_view, "PillarCategoryId", "inner")
        .join(programs_view.select("ProgramId", "Program"), "ProgramId", "left")
        .select("ProgramId", "Program", "PillarOrder", "Pillar", "CategoryOrder", "Category", "BudgetAllocation")
    )


def publish_view(spark: SparkSession, view_db: str, name: str, body: str) -> str:
    """Create or replace one view; its qualified name."""
    return publish_views(spark, view_db, {name: body})[0]


def publish_views(spark: SparkSession, view_db: str, bodies: dict[str, str]) -> list[str]:
    """Create or replace each view in ``view_db``; re-running replaces, never fails."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(view_db)}")
    names = []
    for name, body in bodies.items():
        qualified = f"{quote(view_db)}.{quote(name)}"
        spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {body}")
        names.append(qualified)
    return names


# ------------------------------------------------------------ reference SQL


VW_PROGRAMS_SQL = with_silver("""
SELECT p.ProjectId AS ProgramId, p.ProjectName AS Program, ps.FullSummary AS ProgramDescription
FROM s_project p LEFT JOIN s_project_summary ps ON ps.ProjectId = p.ProjectId""", "project", "project_summary")

PROGRAM_BUDGET_BY_PILLAR_SQL = with_silver("""
SELECT p.ProjectId AS ProgramId, p.ProjectName AS Program,
       CASE upper(left(sg.GroupName, 18))
            WHEN 'STRATEGIC PILLAR 1' THEN 'FIRST PILLAR'
            WHEN 'STRATEGIC PILLAR 2' THEN 'SECOND PILLAR'
            WHEN 'STRATEGIC PILLAR 3' THEN 'THIRD PILLAR' END AS PillarOrder,
       sg.GroupName AS Pillar,
       left(sc.CategoryName, greatest(instr(sc.CategoryName, ' ') - 1, 0)) AS CategoryOrder,
       right(sc.CategoryName, length(sc.CategoryName) - instr(sc.CategoryName, ' ')) AS Category,
       coalesce(p.RevisedAmount, p.BudgetAmount) AS BudgetAllocation
FROM s_project p
JOIN s_spending_category sc ON sc.SpendingCategoryId = p.SpendingCategoryId
JOIN s_spending_group sg ON sg.SpendingGroupId = sc.SpendingGroupId""", "project", "spending_category", "spending_group")
