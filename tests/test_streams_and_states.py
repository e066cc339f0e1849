"""Streaming totals and audit rows across stops and new checkpoints, load states, declared columns, checked amounts."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import runs
from tessera.jobs import curation
from tessera.operators import buckets, tables
from tessera.sources.control import collect_mappings, mappings_of
from tessera.sources.raw import scan_declared
from tessera.streaming import checked_amounts, incremental, rollups

SCHEMA = "k int, g string, v int"


@pytest.fixture()
def rollup(spark):
    database = f"r_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    return rollups.KeyedRollup(["k"], ["g"], ["v"], lambda rows: rows.select("g", "v"), f"{database}.state", f"{database}.totals")


def totals(spark, rollup) -> dict:
    return {r.g: (r.rows, r.v) for r in rollup.current(spark).collect()}


def run_stream(spark, rollup, folder: str, checkpoint: str) -> None:
    stream = incremental.file_stream(spark, folder, T.StructType.fromDDL(SCHEMA), files_per_batch=1)
    incremental.run_to_end(rollups.run_rollup(stream, rollup, checkpoint, lambda batch: batch))


def test_totals_survive_a_new_checkpoint(spark, rollup, tmp_path):
    folder = str(tmp_path / "in")
    for rows in ([(1, "a", 5), (2, "b", 7)], [(1, "b", 6), (3, None, None)]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    run_stream(spark, rollup, folder, str(tmp_path / "first"))
    expected = {"b": (2, 13), None: (1, None)}
    assert totals(spark, rollup) == expected
    spark.createDataFrame([(4, "b", 1)], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    run_stream(spark, rollup, folder, str(tmp_path / "second"))  # reads all files again, from batch 0
    assert totals(spark, rollup) == expected | {"b": (3, 14)}


def test_totals_survive_a_stop_between_the_two_tables(spark, rollup, monkeypatch):
    rollup.apply(spark.createDataFrame([(1, "a", 5)], SCHEMA))
    batch = spark.createDataFrame([(1, "b", 6), (2, "b", 1)], SCHEMA)
    put = buckets.point_to

    def stop(spark, name, place):
        if name == rollup.state_table:
            raise RuntimeError("stopped")
        put(spark, name, place)

    monkeypatch.setattr(buckets, "point_to", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        rollup.apply(batch)
    monkeypatch.setattr(buckets, "point_to", put)
    rollup.apply(batch)
    assert totals(spark, rollup) == {"b": (2, 7)}


def test_each_stream_logs_its_own_batches(spark, small_dir, tmp_path):
    lake = runs.loaded_lakehouse(spark, small_dir)
    mappings = collect_mappings(mappings_of(lake.entities(), lake.mappings(), "Department"))
    raw, target = spark.read.parquet(f"{small_dir}/department.parquet"), lake.silver_table(lake.entity("Department"))
    lake.namespace.ensure_database("budget", "silver")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.split('.')[0]}")
    raw.coalesce(1).write.parquet(str(tmp_path / "in"))
    for checkpoint in ("first", "first", "second"):
        incremental.run_to_end(incremental.curate_stream(
            spark, str(tmp_path / "in"), raw.schema, mappings, target, str(tmp_path / checkpoint),
            entity="Department", log_table=lake.log_table,
        ))
    logged = [r.Operation for r in spark.table(lake.log_table).where(F.col("EntityName") == "Department").collect()]
    assert len(logged) == len(set(logged)) == 2 and not any("None" in operation for operation in logged)


def test_a_stop_between_entities_leaves_the_right_states(spark, small_dir, monkeypatch):
    lake = runs.loaded_lakehouse(spark, small_dir)
    load, settle = curation.curate_entity, curation.settle_load_states

    def stop(lake, entity, mappings=None):
        if entity.name == "SpendingGroup":
            raise KeyboardInterrupt
        return load(lake, entity, mappings)

    monkeypatch.setattr(curation, "curate_entity", stop)
    monkeypatch.setattr(curation, "settle_load_states", lambda lake: None)  # the process is gone before it can do so
    with pytest.raises(KeyboardInterrupt):
        curation.bronze_to_silver(lake, "SpendingCategory,SpendingGroup", "no")
    monkeypatch.setattr(curation, "curate_entity", load)
    monkeypatch.setattr(curation, "settle_load_states", settle)
    again = {r.EntityName: r.Operation for r in curation.bronze_to_silver(lake, "SpendingCategory,SpendingGroup", "no").collect()}
    assert again == {"SpendingCategory": "Incremental Merge", "SpendingGroup": "Delta Table Created"}
    states = {r.EntityName: (r.LoadType, r.LastExtractionDate is not None) for r in lake.entities().collect()}
    assert {name for name, state in states.items() if state == ("Incremental", True)} == set(again)
    assert all(state == ("Full Load", False) for name, state in states.items() if name not in again)


def test_declared_columns_of_older_files(spark, tmp_path):
    root = str(tmp_path / "raw")
    spark.createDataFrame([(1, "x")], "k int, extra string").write.parquet(f"{root}/year=2020/old")
    spark.createDataFrame([(2, 5)], "k int, late bigint").write.parquet(f"{root}/new")
    declared = {"k": T.LongType(), "late": T.LongType(), "never": T.StringType()}
    rows = scan_declared(spark, root, declared)
    assert [(f.name, f.dataType) for f in rows.schema.fields] == [("k", T.LongType()), ("late", T.LongType())]
    assert sorted(map(tuple, rows.collect())) == [(1, None), (2, 5)]


def test_amounts_move_between_valid_and_quarantine(spark, small_dir):
    columns = (
        "QuarterlyCensusAmountsId bigint, UpdateId bigint, QuarterlyReportId bigint, CensusTractId bigint, "
        "Allocation decimal(13,2), Expenditure decimal(13,2)"
    )
    one = Decimal(1)
    versions = [
        (1, None, 1, None, one, one), (1, 5, 1, 1, one, one), (1, 3, 1, None, one, one),  # mended by its latest update
        (2, None, 1, 1, one, one), (2, 4, 9, 9, None, -one),  # spoilt
        (3, None, 1, 1, one, one), (4, 6, 1, None, one, one),
    ]
    tracts, reports = spark.createDataFrame([(1,)], "CensusTractId bigint"), spark.createDataFrame([(1,)], "QuarterlyReportId bigint")
    for order in (versions, versions[::-1]):
        lake = runs.loaded_lakehouse(spark, small_dir)
        for start in range(0, len(order), 3):
            checked_amounts.place_amounts(lake, spark.createDataFrame(order[start : start + 3], columns), tracts, reports)
        bad = {r[0]: (r.UpdateId, r.reasons) for r in lake.gold(checked_amounts.QUARANTINE_TABLE).collect()}
        assert bad == {
            2: (4, ["unknown_tract", "unknown_report", "missing_allocation", "negative_expenditure"]), 4: (6, ["missing_tract"]),
        }
        assert {r[0]: r.UpdateId for r in lake.gold(checked_amounts.VALID_TABLE).collect()} == {1: 5, 3: None}


@pytest.fixture()
def many_tasks(spark):
    """Small results stay dealt over all tasks, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def files_per_bucket(spark, name: str) -> float:
    return len(buckets.read(spark, name).inputFiles()) / len(buckets.folders(spark, name))


def test_several_tasks_write_each_bucket_of_a_merge(spark, many_tasks):
    name = f"m_{uuid.uuid4().hex[:8]}"
    for first in (0, 500):
        rows = spark.range(first, first + 1000).select(F.col("id").alias("k"), F.lit(first).alias("v"))
        assert tables.merge_greatest(rows.unionByName(rows), name, ["k"], count=2) == 1000
        assert files_per_bucket(spark, name) > 1
    assert spark.table(name).groupBy("v").count().orderBy("v").collect() == [(0, 500), (500, 1000)]


def test_several_tasks_write_each_bucket_of_checked_amounts(spark, small_dir, many_tasks):
    lake = runs.loaded_lakehouse(spark, small_dir)
    lake.buckets = 2
    amounts = spark.range(1000).select(
        F.col("id").alias("QuarterlyCensusAmountsId"), F.lit(None).cast("bigint").alias("UpdateId"), F.lit(1).alias("QuarterlyReportId"),
        F.lit(1).alias("CensusTractId"), F.lit(1).alias("Allocation"), F.lit(1).alias("Expenditure"),
    )
    known = spark.range(1, 2).select(F.col("id").alias("CensusTractId"), F.col("id").alias("QuarterlyReportId"))
    assert checked_amounts.place_amounts(lake, amounts.unionByName(amounts), known, known) == (1000, 0)
    assert files_per_bucket(spark, lake.gold_table(checked_amounts.VALID_TABLE)) > 1


def test_several_tasks_write_each_bucket_of_the_state(spark, rollup, many_tasks):
    rows = spark.range(4000).select(F.col("id").cast("int").alias("k"), F.lit("a").alias("g"), F.lit(1).alias("v"))
    rollup.apply(rows.unionByName(rows))
    assert files_per_bucket(spark, rollup.state_table) > 1
    rollup.apply(rows.where("k < 1000").withColumn("g", F.lit("b")))
    assert totals(spark, rollup) == {"a": (3000, 3000), "b": (1000, 1000)}
