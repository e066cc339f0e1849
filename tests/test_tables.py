"""Table operations: upsert, schema growth, idempotent inserts, identities, nested scans."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.operators import identity, tables
from tessera.sources.raw import scan_recursive


@pytest.fixture()
def db(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_upsert_replaces_whole_rows_and_never_matches_null_keys(spark, db):
    t = f"{db}.target"
    spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string").write.saveAsTable(t)
    batch = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], "k int, v string")
    assert tables.upsert(batch, t, ["k"]) == 3
    got = sorted(spark.table(t).collect(), key=lambda r: (r.k is None, r.k or 0, r.v or ""))
    assert got == [(1, "a"), (2, None), (3, "c"), (None, "m"), (None, "n")]


def test_upsert_rejects_repeated_keys_and_leaves_target(spark, db):
    t = f"{db}.target"
    spark.createDataFrame([(1, "a")], "k int, v string").write.saveAsTable(t)
    with pytest.raises(tables.DuplicateKeys):
        tables.upsert(spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string"), t, ["k"])
    assert spark.table(t).collect() == [(1, "a")]


def test_upsert_is_idempotent(spark, db):
    t = f"{db}.target"
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").write.saveAsTable(t)
    batch = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    tables.upsert(batch, t, ["k"])
    first = sorted(spark.table(t).collect())
    tables.upsert(batch, t, ["k"])
    assert sorted(spark.table(t).collect()) == first


def test_overwrite_grows_schema_and_rejects_type_conflicts(spark, db):
    t = f"{db}.target"
    spark.createDataFrame([(1, "a")], "k int, a string").write.saveAsTable(t)
    tables.overwrite_merge_schema(spark.createDataFrame([(2, "b")], "k int, b string"), t)
    assert spark.table(t).columns == ["k", "a", "b"]
    assert spark.table(t).collect() == [(2, None, "b")]
    with pytest.raises(tables.SchemaConflict):
        tables.overwrite_merge_schema(spark.createDataFrame([("x",)], "k string"), t)
    assert spark.table(t).collect() == [(2, None, "b")]


def test_overwrite_from_the_table_itself(spark, db):
    t = f"{db}.target"
    spark.createDataFrame([(1,), (2,), (3,)], "k int").write.saveAsTable(t)
    tables.overwrite_merge_schema(spark.table(t).where("k > 1"), t)
    assert sorted(r.k for r in spark.table(t).collect()) == [2, 3]


def test_insert_if_absent_never_updates(spark, db):
    t = f"{db}.target"
    spark.createDataFrame([(1, "old")], "k int, v string").write.saveAsTable(t)
    batch = spark.createDataFrame([(1, "new"), (2, "two")], "k int, v string")
    tables.insert_if_absent(batch, t, ["k"])
    tables.insert_if_absent(batch, t, ["k"])
    assert sorted(spark.table(t).collect()) == [(1, "old"), (2, "two")]


def test_update_where_changes_only_matching_rows(spark, db):
    t = f"{db}.target"
    spark.createDataFrame([("Project", "Full Load"), ("project", "Full Load")], "n string, l string").write.saveAsTable(t)
    tables.update_where(spark, t, F.col("n") == "Project", {"l": F.lit("Incremental")})
    assert sorted(spark.table(t).collect()) == [("Project", "Incremental"), ("project", "Full Load")]


def test_identity_numbers_rows_densely_and_keeps_existing_ids(spark, db):
    t = f"{db}.dim"
    spark.createDataFrame([], "Id bigint, name string").write.saveAsTable(t)
    names = spark.range(0, 1000, numPartitions=7).select(F.concat(F.lit("n"), F.col("id").cast("string")).alias("name"))
    identity.assign_identity(names, t, "Id", ["name"])
    first = {r.name: r.Id for r in spark.table(t).collect()}
    assert sorted(first.values()) == list(range(1, 1001))
    more = spark.range(500, 1500, numPartitions=3).select(F.concat(F.lit("n"), F.col("id").cast("string")).alias("name"))
    identity.assign_identity(more, t, "Id", ["name"])
    second = {r.name: r.Id for r in spark.table(t).collect()}
    assert all(second[k] == v for k, v in first.items())
    assert sorted(second.values()) == list(range(1, 1501))


def test_recursive_scan_ignores_folder_names(spark, tmp_path):
    root = str(tmp_path / "raw")
    spark.createDataFrame([(1,), (2,)], "k int").write.parquet(f"{root}/top")
    spark.createDataFrame([(3,), (4,), (5,)], "k int").write.parquet(f"{root}/year=2024/deep")
    os.makedirs(f"{root}/empty")
    df = scan_recursive(spark, root)
    assert df.columns == ["k"]
    assert sorted(r.k for r in df.collect()) == [1, 2, 3, 4, 5]


def _stored(spark, rows, name):
    spark.sql("CREATE DATABASE IF NOT EXISTS safe")
    tables.write_new(spark.createDataFrame(rows, "k int, v string"), name)


def _failing(spark):
    """New rows of which one cannot be cast."""
    return spark.createDataFrame([(1, "7"), (9, "x")], "k int, v string").selectExpr(
        "k", "cast(if(v = 'x', raise_error('bad value'), v) as string) AS v"
    )


@pytest.mark.parametrize("load", ["overwrite", "upsert", "merge"])
def test_failed_load_leaves_the_table_as_it_was(spark, load):
    name = f"safe.failed_{load}"
    _stored(spark, [(1, "a"), (2, "b")], name)
    loads = {
        "overwrite": lambda rows: tables.overwrite_merge_schema(rows, name),
        "upsert": lambda rows: tables.upsert(rows, name, ["k"]),
        "merge": lambda rows: tables.merge_greatest(rows, name, ["k"]),
    }
    with pytest.raises(Exception, match="bad value"):
        loads[load](_failing(spark))
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "a"), (2, "b")]
    loads[load](spark.createDataFrame([(1, "z")], "k int, v string"))
    assert (1, "z") in set(map(tuple, spark.table(name).collect()))


def test_failed_overwrite_with_a_new_column_keeps_the_table(spark):
    name = "safe.failed_growth"
    _stored(spark, [(1, "a")], name)
    with pytest.raises(Exception, match="bad value"):
        tables.overwrite_merge_schema(_failing(spark).selectExpr("*", "1 AS more"), name)
    assert spark.table(name).columns == ["k", "v"]
    assert spark.table(name).count() == 1
