"""Bucketed tables, and updates carried through to gold."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tessera import runs
from tessera.jobs.lakehouse import Lakehouse
from tessera.jobs.refresh import silver_to_gold, write_gold
from tessera.jobs.updates import apply_updates
from tessera.operators import buckets, identity, tables
from tessera.plans import gold
from tessera.sources.raw import RawFolder
from tests.helpers import as_bag, spark_rows


@pytest.fixture()
def table(spark):
    database = f"b_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    return f"{database}.target"


def numbered(spark, start: int, end: int, text: str):
    return spark.range(start, end).select(F.col("id").alias("k"), F.lit(text).alias("v"))


def files(spark, name: str) -> set[str]:
    return set(spark.table(name).inputFiles())


@pytest.mark.parametrize("load", [tables.upsert, tables.merge_greatest])
def test_a_batch_for_one_bucket_leaves_all_other_files(spark, table, load):
    buckets.create(numbered(spark, 0, 1000, "a"), table, ["k"], 8)
    before = files(spark, table)
    load(spark.createDataFrame([(7, "b")], "k bigint, v string"), table, ["k"])
    after = files(spark, table)
    assert spark.table(table).columns == ["k", "v"]
    assert len(before - after) == 1 and len(after - before) == 1
    assert {r.k for r in spark.table(table).where("v = 'b'").collect()} == {7} and spark.table(table).count() == 1000
    load(spark.createDataFrame([(7, "b")], "k bigint, v string"), table, ["k"])
    assert spark.table(table).count() == 1000


def test_large_loads_are_written_without_a_shuffle(spark, table):
    rows = spark.range(0, 1000, numPartitions=4).select(F.col("id").alias("k"), F.lit("a").alias("v"))
    buckets.create(rows, table, ["k"], 2, gather=False)
    assert len(files(spark, table)) == 8  # one for each task and bucket
    tables.upsert(numbered(spark, 0, 10, "b"), table, ["k"])
    assert spark.table(table).count() == 1000 and spark.table(table).where("v = 'b'").count() == 10


def test_bucket_files_take_less_room_than_plain_ones(spark, table, tmp_path):
    rows = spark.range(0, 20000, numPartitions=1).select(F.col("id").alias("k"), F.concat(F.col("id") % 997, F.lit(" Main Street")).alias("v"))
    rows.write.parquet(str(tmp_path / "plain"))
    buckets.create(rows, table, ["k"], 1)
    stored, plain = ([os.path.getsize(f.removeprefix("file://")) for f in frame.inputFiles()] for frame in (
        spark.table(table), spark.read.parquet(str(tmp_path / "plain"))
    ))
    assert sum(stored) < 0.9 * sum(plain)


def test_gold_rows_are_written_by_the_tasks_that_make_them(spark, tmp_path):
    lake = Lakehouse.isolated(spark, str(tmp_path), buckets=2)
    lake.namespace.ensure_database(*lake.gold_schema)
    rows = spark.range(0, 1000, numPartitions=4).select(F.col("id").alias("ProjectId"), F.lit(1).alias("BudgetAllocation"))
    for _ in range(2):
        write_gold(lake, "fact_budget_spending_by_program", rows)
        assert len(files(spark, lake.gold_table("fact_budget_spending_by_program"))) == 8
    assert lake.gold("fact_budget_spending_by_program").count() == 1000


def test_repeating_an_upsert_writes_nothing(spark, table, tmp_path):
    buckets.create(numbered(spark, 0, 100, "a"), table, ["k"], 4)
    batch = numbered(spark, 50, 120, "a")
    assert tables.upsert(batch, table, ["k"], changed_to=str(tmp_path / "first")) == 70
    assert sorted(r.k for r in spark.read.parquet(str(tmp_path / "first")).collect()) == list(range(100, 120))
    before = files(spark, table)
    assert tables.upsert(batch, table, ["k"], changed_to=str(tmp_path / "second")) == 70
    assert files(spark, table) == before and spark.read.parquet(str(tmp_path / "second")).count() == 0


def test_bucketed_tables_start_and_end_empty(spark, table):
    buckets.create(numbered(spark, 0, 0, "a"), table, ["k"], 4)
    assert spark.table(table).count() == 0
    tables.upsert(numbered(spark, 0, 3, "a"), table, ["k"])
    assert spark.table(table).count() == 3
    tables.overwrite_merge_schema(numbered(spark, 0, 0, "a"), table)
    assert spark.table(table).count() == 0
    tables.overwrite_merge_schema(numbered(spark, 0, 9, "a").withColumn("more", F.lit(1)), table)
    assert spark.table(table).columns == ["k", "v", "more"] and spark.table(table).count() == 9


def test_running_queries_finish_and_replaced_folders_go_later(spark, table, monkeypatch):
    buckets.create(numbered(spark, 0, 100, "a"), table, ["k"], 2)
    running = spark.table(table)
    assert running.count() == 100
    for i in range(3):
        tables.upsert(numbered(spark, 0, 100, f"b{i}"), table, ["k"])
    assert {r.v for r in running.collect()} == {"a"}  # it reads the files it began with
    assert len(buckets.unused_folders(spark, table)) == 6
    monkeypatch.setattr(buckets, "KEEP_SECONDS", 0)
    for i in range(10):
        tables.upsert(numbered(spark, 0, 100, f"c{i}"), table, ["k"])
    assert buckets.unused_folders(spark, table) == []
    assert {r.v for r in spark.table(table).collect()} == {"c9"}


def test_rows_are_exchanged_by_what_they_come_from(spark, table):
    rows = spark.createDataFrame([(10, 1, 5), (11, 1, 6), (12, 2, 5), (13, 3, None)], "v int, a int, b int")
    buckets.create(rows, table, ["a"], 4, ["a", "b"])
    assert spark.table(table).columns == ["v"]
    fresh = spark.createDataFrame([(20, 2, 7)], "v int, a int, b int")
    count = buckets.exchange(table, lambda r: r.withColumn("changed", F.coalesce(F.col("b") == 5, F.lit(False))), fresh)
    assert count == (2, 1)
    assert sorted(r.v for r in spark.table(table).collect()) == [11, 13, 20]


@pytest.mark.parametrize("more", [False, True])
def test_a_null_key_keeps_one_identity(spark, table, more):
    spark.createDataFrame([], "Id bigint, name string, note string").write.saveAsTable(table)
    rows = spark.createDataFrame([("a", "x"), (None, "y"), (None, "y")], "name string, note string")
    for _ in range(2):
        identity.assign_identity(rows if more else rows.select("name"), table, "Id", ["name"])
    stored = {r.name: (r.Id, r.note) for r in spark.table(table).collect()}
    assert spark.table(table).count() == 2 and sorted(i for i, _ in stored.values()) == [1, 2]
    assert {note for _, note in stored.values()} == ({"x", "y"} if more else {None})


@pytest.fixture(scope="module")
def updated(spark, small_dir):
    """A refreshed deployment after all updates, and what the updates reported."""
    lake, _ = runs.curated_lakehouse(spark, small_dir)
    silver_to_gold(lake)
    raw = RawFolder(spark, small_dir)
    updates = {
        "CensusTract": raw.table("census_tract_update"), "Project": raw.table("project_update"),
        "QuarterlyCensusAmount": raw.table("quarterly_census_amount_update"),
    }
    return lake, updates, apply_updates(lake, updates).collect()


def contents(lake) -> dict:
    return {name: as_bag(spark_rows(lake.gold(name))) for name in gold.CORE_MODELS}


def test_updated_gold_equals_a_full_refresh(updated):
    lake, _, result = updated
    changed = contents(lake)
    for row in result:
        assert row.GoldCount == sum(changed[row.EntityName].values())
    silver_to_gold(lake)
    assert contents(lake) == changed
    counts = {r.EntityName: (r.removed_rows, r.inserted_rows) for r in result}
    assert counts["dim_pillar_categories"] == (0, 0)
    assert all(inserted for name, (_, inserted) in counts.items() if name != "dim_pillar_categories")


def test_repeated_updates_change_nothing(updated):
    lake, updates, _ = updated
    before = {name: files(lake.spark, lake.gold_table(name)) for name in gold.CORE_MODELS}
    again = apply_updates(lake, updates).collect()
    assert {(r.removed_rows, r.inserted_rows) for r in again} == {(0, 0)}
    assert {name: files(lake.spark, lake.gold_table(name)) for name in gold.CORE_MODELS} == before
    assert all(os.path.basename(f) for f in before["fact_budget_spending_by_program"])
