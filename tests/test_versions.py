"""Earlier contents of a table: read, restored, compared and cleared."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.jobs import recovery
from tessera.operators import buckets, tables, versions
from tests.helpers import as_bag, spark_rows


def numbered(spark, start: int, end: int, text: str):
    return spark.range(start, end).select(F.col("id").alias("k"), F.lit(text).alias("v"))


@pytest.fixture()
def table(spark):
    """A table with three versions: 100 rows, one of them changed, and all replaced by five."""
    database = f"v_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    name = f"{database}.target"
    buckets.create(numbered(spark, 0, 100, "a"), name, ["k"], 4)
    versions.note(spark, name, "created")
    tables.upsert(numbered(spark, 7, 8, "b"), name, ["k"])
    versions.note(spark, name, "merged")
    tables.overwrite_merge_schema(numbered(spark, 0, 5, "c"), name)
    versions.note(spark, name, "replaced")
    return name


def folders_on_disk(spark, name: str) -> set[str]:
    # Spark names each file by its URL.
    return {path for path in buckets.held_folders(spark, name) if os.path.isdir(path.removeprefix("file:"))}


def test_a_restored_version_has_exactly_its_rows(spark, table):
    merged = as_bag(spark_rows(versions.read(spark, table, 1)))
    assert spark.table(table).count() == 5
    assert versions.restore(spark, table, 1, "restored") == 3
    assert as_bag(spark_rows(spark.table(table))) == merged and len(merged) == 100
    assert versions.known(spark, table) == {0: "created", 1: "merged", 2: "replaced", 3: "restored"}
    tables.upsert(numbered(spark, 100, 101, "d"), table, ["k"])
    assert spark.table(table).count() == 101 and versions.read(spark, table, 3).count() == 100


def test_clearing_deletes_only_what_no_other_version_uses(spark, table):
    versions.restore(spark, table, 1, "restored")
    running = versions.read(spark, table, 0)
    before = folders_on_disk(spark, table)
    versions.clear(spark, table, [0, 1])
    assert running.count() == 100  # its files stay for a while
    buckets.clear_replaced(spark, keep_seconds=0)
    assert [path for path in before if not os.path.isdir(path.removeprefix("file:"))] and len(folders_on_disk(spark, table)) == len(before) - 1
    assert versions.read(spark, table, 2).count() == 5 and spark.table(table).count() == versions.read(spark, table, 3).count() == 100
    with pytest.raises(versions.UnknownVersion):
        versions.read(spark, table, 1)
    assert versions.note(spark, table, "again") == 4


def test_differences_between_versions(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "n")], "k int, v string")
    new = spark.createDataFrame([(1, "b"), (2, None), (4, "d"), (None, "n")], "k int, v string")
    assert tuple(versions.differences(old, new, ["k"]).first()) == (4, 1, 1, 1)
    assert tuple(versions.differences(None, new, ["k"]).first()) == (4, 4, 0, 0)
    assert tuple(versions.differences(old, new.where("false"), ["k"]).first()) == (0, 0, 4, 0)


def test_a_report_compares_restored_rows_only_once(spark, table, monkeypatch):
    class Lake:
        def __init__(self):
            self.spark = spark

        def entity(self, name):
            return name

        silver_table = entity

    buckets.create(numbered(spark, 0, 9, "1"), f"{table}_numbers", ["k"], 2)
    for batch, load in ((numbered(spark, 5, 12, "2"), tables.upsert), (numbered(spark, 8, 10, "3"), None)):
        versions.note(spark, f"{table}_numbers", "before")
        load(batch, f"{table}_numbers", ["k"]) if load else tables.overwrite_merge_schema(batch, f"{table}_numbers")
    versions.note(spark, f"{table}_numbers", "replaced")
    versions.restore(spark, f"{table}_numbers", 1, "restored")
    compared, differences = [], versions.differences
    monkeypatch.setattr(versions, "differences", lambda *sides: compared.append(1) or differences(*sides))
    rows = [tuple(r)[2:6] for r in recovery.version_report(Lake(), f"{table}_numbers", ["k"], "k").collect()]
    assert rows == [(9, 9, 0, 0), (12, 3, 0, 4), (2, 0, 10, 2), (12, 10, 0, 2)]
    assert len(compared) == 3
