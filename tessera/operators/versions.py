"""Earlier contents of a table: noted after a write, read, restored and cleared.

A write puts new files beside the old ones, so a version is only the place of the
table's content at that time; buckets that a write did not touch belong to both
versions.  Restoring a version points the table back to its files and copies nothing.
Noted versions keep their files until they are cleared.  Files that only cleared
versions use are deleted like replaced ones, after the time that running queries need.

For Parquet tables written by upserts and overwrites: an append adds to the files of the
version before it.  Columns that the table gained after a version are NULL in it.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import buckets
from tessera.sources.catalog import quote

COUNTS = ("table_rows", "added_rows", "removed_rows", "changed_rows")


class UnknownVersion(KeyError):
    """A version that was never noted, or has been cleared."""


def note(spark: SparkSession, name: str, operation: str) -> int:
    """Keep the table's present content as its next version; the version's number, from 0."""
    last = buckets.properties(spark, name).get(buckets.LAST_VERSION)
    number = 0 if last is None else int(last) + 1
    entry = json.dumps({"operation": operation, "place": buckets.location(spark, name)}).replace("'", "\\'")
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{buckets.VERSION}{number}' = '{entry}', '{buckets.LAST_VERSION}' = '{number}')"
    )
    return number


def read(spark: SparkSession, name: str, number: int) -> DataFrame:
    """The rows of a version."""
    paths = list(buckets.folders_at(_entry(spark, name, number)["place"]).values())
    schema = spark.table(name).schema
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def restore(spark: SparkSession, name: str, number: int, operation: str) -> int:
    """Make a version the table's content again, and note that as a new version; its number."""
    buckets.point_to(spark, name, _entry(spark, name, number)["place"])
    return note(spark, name, operation)


def clear(spark: SparkSession, name: str, numbers: Collection[int]) -> None:
    """Forget versions; files that no other version and not the table itself uses may go."""
    before = buckets.held_folders(spark, name)
    keys = ", ".join(f"'{buckets.VERSION}{n}'" for n in numbers)
    if keys:
        spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ({keys})")
        buckets.retire(spark, before - buckets.held_folders(spark, name) - set(buckets.folders(spark, name).values()))


def known(spark: SparkSession, name: str) -> dict[int, str]:
    """The versions that can be read, with the operation that made each."""
    return {n: entry["operation"] for n, entry in sorted(buckets.noted(spark, name).items())}


def differences(before: DataFrame | None, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows of ``after``; and keys only in it, only in ``before``, and in both with another row."""
    def packed(rows: DataFrame, side: str) -> DataFrame:
        values = F.struct(*[quote(c) for c in after.columns]).alias(side)
        return rows.select(*[F.col(quote(k)).alias(f"{side}_{k}") for k in keys], values)

    old = packed(after.where("false") if before is None else before, "old")
    same_key = reduce(and_, [F.col(quote(f"old_{k}")).eqNullSafe(F.col(quote(f"new_{k}"))) for k in keys])
    both = old.join(packed(after, "new"), same_key, "full")
    was, now = F.col("old").isNotNull(), F.col("new").isNotNull()
    counts = (now, now & ~was, was & ~now, was & now & ~F.col("old").eqNullSafe(F.col("new")))
    return both.agg(*[F.count_if(c).alias(label) for c, label in zip(counts, COUNTS)])


def _entry(spark: SparkSession, name: str, number: int) -> dict[str, str]:
    entries = buckets.noted(spark, name)
    if number not in entries:
        raise UnknownVersion(f"{name} has no version {number}; it has {sorted(entries)}")
    return entries[number]
