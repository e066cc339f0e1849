"""Runs that continue after a stop, new feeds, records that a source dropped, and location ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera import runs
from tessera.jobs import deletes, locations, nightly, onboarding
from tessera.jobs.lakehouse import utc_now
from tessera.jobs.refresh import silver_to_gold
from tessera.plans import gold
from tests.helpers import as_bag, spark_rows


def content(lake, entities=(), models=()) -> dict:
    return {e: as_bag(spark_rows(lake.silver(e))) for e in entities} | {m: as_bag(spark_rows(lake.gold(m))) for m in models}


def test_a_stopped_run_loads_only_what_is_left(spark, small_dir):
    lake, started = runs.loaded_lakehouse(spark, small_dir), utc_now()
    locate = lake.locate
    lake.locate = lambda entity: locate(entity) + (".absent" if entity.name == "Department" else "")
    with pytest.raises(Exception, match="infer schema"):  # there are no files to take it from
        nightly.finish_run(lake, started)
    first = {r.table_name for r in nightly.written_tables(lake, started).collect()}
    states = {r.EntityName: r.LastExtractionDate for r in lake.entities().collect()}
    assert "dim_project" in first and "dim_department" not in first and states["Department"] is None
    lake.locate = locate
    nightly.finish_run(lake, started)
    rows = {r.table_name: r for r in nightly.written_tables(lake, started).collect()}
    assert {name for name, r in rows.items() if r.loaded_in == 1} == first
    assert {name for name, r in rows.items() if r.layer == "gold"} == set(gold.CORE_MODELS)
    assert {r.EntityName: r.LastExtractionDate for r in lake.entities().collect()}["Project"] == states["Project"]
    logged = spark.table(lake.log_table).count()
    assert nightly.finish_run(lake, started) == 0 and spark.table(lake.log_table).count() == logged == len(rows) + 1


def test_the_key_is_the_first_column_without_nulls_and_repeats(spark):
    rows = spark.createDataFrame([(1, None, "a", 7), (1, 2, "b", 8), (2, 3, " b", 9)], "repeated int, holed int, text string, number int")
    assert onboarding.find_key(rows) == "text"
    assert onboarding.find_key(rows.select("repeated", "holed")) is None


def test_new_feeds_are_described_once(spark, small_dir):
    lake = runs.loaded_lakehouse(spark, small_dir)
    old = as_bag(spark_rows(lake.mappings()))
    first = spark_rows(onboarding.onboard(lake, ["census_tract_update"]))
    stored, control = content(lake, ["CensusTractUpdate"]), lake.mappings().count()
    assert spark_rows(onboarding.onboard(lake, ["census_tract_update"])) == first
    assert content(lake, ["CensusTractUpdate"]) == stored and lake.mappings().count() == control == sum(old.values()) + len(first)
    assert not old - as_bag(spark_rows(lake.mappings()))
    raw = spark.read.parquet(f"{small_dir}/census_tract_update.parquet")
    assert [r[2] for r in first] == raw.columns and [r[2] for r in first if r[4]] == ["UpdateId"]
    district = raw.agg(F.count_if(F.col("SupervisorDistrict").isNull()), F.count_distinct(F.trim("SupervisorDistrict"))).first()
    assert next(r[6:] for r in first if r[2] == "SupervisorDistrict") == tuple(district)


def test_records_that_an_extract_lacks_go_from_silver_and_gold(spark, small_dir, tmp_path):
    lake, _ = runs.curated_lakehouse(spark, small_dir)
    silver_to_gold(lake)
    raw = spark.read.parquet(f"{small_dir}/project.parquet")
    kept = raw.where("ProjectId % 3 <> 0")
    kept.write.parquet(f"{tmp_path}/project")
    before = content(lake, ["Project"], gold.CORE_MODELS)
    with pytest.raises(Exception, match="absent"):
        deletes.remove_missing(lake, {"Project": f"{tmp_path}/project", "QuarterlyReport": f"{tmp_path}/absent"})
    assert content(lake, ["Project"], gold.CORE_MODELS) == before
    budget = lake.gold("fact_budget_spending_by_program")
    lost = budget.where("ProjectId % 3 = 0").agg(F.sum("BudgetAllocation")).first()[0]
    expected = as_bag(spark_rows(lake.silver("Project").where("ProjectId % 3 <> 0")))
    result = {r.table_name: r for r in deletes.remove_missing(lake, {"Project": f"{tmp_path}/project"}).collect()}
    assert content(lake, ["Project"])["Project"] == expected
    assert result["fact_budget_spending_by_program"].removed_allocation == lost and lost > 0
    assert lake.gold("fact_budget_spending_by_program").where("ProjectId % 3 = 0").isEmpty()
    again = deletes.remove_missing(lake, {"Project": f"{tmp_path}/project"}).collect()
    assert all(r.rows_before == r.rows_after and r.removed_allocation is None for r in again)


def test_locations_keep_their_ids(spark, small_dir):
    columns = "QuarterlyCensusAmountsId bigint, QuarterlyReportId bigint, CensusTractId bigint, ServiceLocationAddress string, Allocation decimal(13,2), Expenditure decimal(13,2)"
    lake = runs.loaded_lakehouse(spark, small_dir)
    first = spark.createDataFrame([(1, 1, 5, "a", 10, 1), (2, 1, None, None, 20, None), (3, 1, 5, "a", 30, 3), (4, 1, None, "a", 40, 4)],
                                  "a bigint, b bigint, c bigint, d string, e int, f int")
    second = spark.createDataFrame([(4, 1, None, None, 41, 5), (5, 1, 6, "a", 50, 6), (6, 1, 6, "b", 60, 7)], first.schema)
    typed = [f"{old} AS {c.split()[0]}" if "decimal" not in c else f"CAST({old} AS decimal(13,2)) AS {c.split()[0]}"
             for old, c in zip("abcdef", columns.split(", "))]
    locations.load_amounts(lake, first.selectExpr(*typed), 1)
    ids = {(r.ServiceLocationAddress, r.CensusTractId): r.LocationId for r in locations.spending(lake).collect()}
    assert sorted(ids.values()) == [1, 2, 3]
    for _ in range(2):
        locations.load_amounts(lake, second.selectExpr(*typed), 2)
        rows = {(r.ServiceLocationAddress, r.CensusTractId): r for r in locations.spending(lake).collect()}
        assert {place: rows[place].LocationId for place in ids} == ids and sorted(r.LocationId for r in rows.values()) == [1, 2, 3, 4, 5]
        assert {place: (r.first_load, r.amount_rows, r.total_allocation, r.total_expenditure) for place, r in rows.items()} == {
            ("a", 5): (1, 2, 40, 4), (None, None): (1, 2, 61, 5), ("a", None): (1, 0, None, None), ("a", 6): (2, 1, 50, 6), ("b", 6): (2, 1, 60, 7)}
