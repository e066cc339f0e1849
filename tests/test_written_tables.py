"""Queries that load a table or publish a view leave it in the catalog, with the rows that they return."""

from __future__ import annotations

import pytest
from helpers import as_bag, spark_rows

from tessera import runs
from tessera.plans import estimates, gold, quality, views


def _catalog(spark) -> dict[str, str]:
    return {f"{d.name}.{t.name}": t.tableType for d in spark.catalog.listDatabases() for t in spark.catalog.listTables(d.name)}


@pytest.mark.parametrize("query, table, kind", [
    ("silver_project", "dim_project", "MANAGED"),
    ("silver_quarterly_census_amount", "dim_quarterly_census_amount", "MANAGED"),
    ("dim_pillar_categories", "dim_pillar_categories", "MANAGED"),
    ("fact_budget_spending_by_geography", "fact_budget_spending_by_geography", "MANAGED"),
    ("dim_treasury_expenditure", "dim_treasury_expenditure", "MANAGED"),
    ("fact_project_allocation", "fact_project_allocation", "MANAGED"),
    ("vw_district_census_tract", "vw_district_census_tract", "VIEW"),
    ("vw_programs", "vw_programs", "VIEW"),
])
def test_result_is_stored(spark, odd_dir, query, table, kind):
    before = _catalog(spark)
    rows = as_bag(spark_rows(getattr(runs, query)(spark, odd_dir)))
    made = [name for name in _catalog(spark).keys() - before.keys() if name.endswith(f".{table}")]
    assert [_catalog(spark)[name] for name in made] == [kind]
    assert rows and as_bag(spark_rows(spark.table(made[0]))) == rows


def test_control_tables_take_the_given_columns(spark, small_dir):
    got = [tuple(r) for r in runs.create_control_tables(spark, small_dir).collect()]
    for name in ("entity", "entity_schema"):
        given = spark.read.parquet(f"{small_dir}/{name}.parquet").schema
        expected = [
            (name, i, f.name, "int" if f.name == "EntityId" else f.dataType.simpleString()) for i, f in enumerate(given, start=1)
        ]
        assert [r for r in got if r[0] == name] == expected
    assert [r[2] for r in got if r[0] == "entity_log"][:3] == ["LogDate", "ExecutionDate", "Stage"]


def test_views_show_business_names(spark):
    rows = spark.createDataFrame([(7, "1", "2", None)], "DistrictCensusTractId long, Allocation string, Expenditure string, Variance string")
    shown = views.renamed("vw_budget_spending_by_geography", rows)
    assert shown.columns == ["DistrictCensusTractId", "BudgetAllocation", "BudgetExpenditure", "Variance"]
    assert tuple(shown.first()) == (7, "1", "2", None)


def test_column_profile_counts_texts_exactly(spark):
    rows = [(1, " a"), (1, "a"), (2, "a"), (None, None), (3, "")]
    profile = quality.column_profile({"t": spark.createDataFrame(rows, "n int, s string")})
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count, r.padded_count) for r in profile.collect()}
    assert got == {"n": (5, 1, 3, None), "s": (5, 1, 3, 1)}


def test_bridge_resolves_repeated_and_unknown_names(spark):
    triples = spark.createDataFrame([("g", "t", "p"), ("g", "t", "p"), ("other", "t", "p"), ("g", "t", None)],
                                    "FunctionGroup string, FunctionType string, ProjectName string")
    groups = spark.createDataFrame([(1, "g")], "FunctionGroupId long, FunctionGroup string")
    types = spark.createDataFrame([(2, "t"), (None, "t")], "FunctionTypeId long, FunctionType string")
    projects = spark.createDataFrame([(3, "p"), (4, "p"), (5, None)], "ProjectId long, ProjectName string")
    assert sorted(map(tuple, gold.taxonomy_bridge(triples, groups, types, projects).collect())) == [(1, 2, 3), (1, 2, 4)]


def test_distinct_projects_of_small_tracts(spark):
    rows = [(tract * 100 + i, tract) for tract in range(1, 60) for i in range(tract)]
    amounts = spark.createDataFrame(rows + rows + [(1, None)], "QuarterlyReportId long, CensusTractId long")
    reports = spark.createDataFrame([(r, r) for r, _ in rows], "QuarterlyReportId long, ProjectId long")
    got = {r.CensusTractId: r.distinct_projects for r in estimates.approx_distinct_projects_per_tract(amounts, reports).collect()}
    assert got.keys() == set(range(1, 60)) and all(abs(n - tract) <= tract / 10 for tract, n in got.items())
