"""Table operations on Parquet catalog tables: create, overwrite with a growing
schema, keyed upsert, conditional update, idempotent insert and partitioned append.

Stock Spark cannot overwrite a table while the same job reads it, and Parquet
tables have no MERGE or UPDATE.  A rewrite therefore writes new content beside the
old and then points the table at it, for the touched buckets only
(``tessera.operators.buckets``).  A load that fails midway leaves the table as it
was, and can simply be repeated.  There must be a single writer per table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import buckets
from tessera.session import checkpoint_root, run_token, scratch_folder
from tessera.sources.catalog import quote

STAGING_DATABASE = "tessera_staging"


class SchemaConflict(ValueError):
    """A column exists in both the table and the new rows with different types."""


class DuplicateKeys(ValueError):
    """An upsert batch holds a key more than once."""


def replace_content(df: DataFrame, name: str, fmt: str = "parquet", *, gather: bool = True) -> None:
    """Make ``df`` the whole content of table ``name``; ``df`` may be computed from the table.

    ``df`` starts with the table's columns; further ones are added to the table.
    """
    buckets.replace(df, name, fmt=fmt, gather=gather)


def exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_typed_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    *,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> bool:
    """Create an empty table with a declared schema unless it exists; True if created."""
    if exists(spark, name):
        return False
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f" PARTITIONED BY ({', '.join(quote(c) for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt}{partitioned}")
    buckets.own(spark, name)
    return True


def _staging_name(spark: SparkSession, label: str) -> str:
    root = checkpoint_root(spark)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote(STAGING_DATABASE)} "
        f"LOCATION '{root}/{STAGING_DATABASE}'"
    )
    return f"{quote(STAGING_DATABASE)}.{quote(f'{label}_{run_token()}')}"


def stage(df: DataFrame, label: str, fmt: str = "parquet") -> str:
    """Write ``df`` once to a new staging table."""
    name = _staging_name(df.sparkSession, label)
    df.write.format(fmt).saveAsTable(name)
    return name


def drop(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_new(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Create ``name`` from ``df`` (the table must not exist)."""
    df.write.format(fmt).mode("errorifexists").saveAsTable(name)
    buckets.own(df.sparkSession, name)


def widen_to_table(table_schema: T.StructType, df: DataFrame) -> DataFrame:
    """Rows of ``df`` in the union schema: the table's columns in order, then new ones.

    Table columns absent from ``df`` become typed NULLs.  A shared column with a
    different type raises ``SchemaConflict``.
    """
    incoming = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for f in table_schema.fields:
        if f.name in incoming:
            if incoming[f.name] != f.dataType:
                raise SchemaConflict(
                    f"column {f.name!r} is {f.dataType.simpleString()} in the table "
                    f"but {incoming[f.name].simpleString()} in the new rows"
                )
            cols.append(F.col(quote(f.name)))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    known = {f.name for f in table_schema.fields}
    cols += [F.col(quote(c)) for c in df.columns if c not in known]
    return df.select(*cols)


def overwrite_merge_schema(df: DataFrame, name: str, fmt: str = "parquet", *, gather: bool = True) -> None:
    """Replace all rows of ``name``; its schema becomes the union of old and new columns.

    Creates the table when absent.  On a type conflict nothing is written.
    """
    spark = df.sparkSession
    if exists(spark, name):
        replace_content(widen_to_table(spark.table(name).schema, df), name, fmt, gather=gather)
    else:
        write_new(df, name, fmt)


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeys`` when a non-NULL key occurs more than once."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(quote(k)).isNotNull()
    repeated = (
        df.where(not_null).groupBy(*[quote(k) for k in keys]).count().where(F.col("count") > 1).limit(1)
    )
    if repeated.take(1):
        raise DuplicateKeys(f"the batch holds a key of {list(keys)} more than once")


def upsert(batch: DataFrame, name: str, keys: Sequence[str], *, changed_to: str | None = None) -> int:
    """Upsert ``batch`` into table ``name`` by ``keys`` and return the batch row count.

    Matched target rows are replaced whole (NULLs included), new keys are
    inserted, other target rows stay.  Keys compare with ``=``, so a NULL key
    never matches: NULL-key batch rows are added and NULL-key target rows stay.
    The batch is projected onto the target's columns and types; a batch missing a
    target column, or holding a key twice, is rejected before anything is
    written.

    Only buckets with new or different rows are written.  ``changed_to`` names a new
    folder for the keys of these rows.
    """
    spark, keys = batch.sparkSession, list(keys)
    schema = spark.table(name).schema
    missing = [f.name for f in schema.fields if f.name not in batch.columns]
    if missing:
        raise ValueError(f"the batch lacks target columns {missing}")
    counter = Observation("batch_rows")
    projected = batch.select(*[F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])
    how = buckets.layout(spark, name)
    with scratch_folder(spark, "upsert") as work:
        projected.observe(counter, F.count(F.lit(1)).alias("rows")).write.parquet(f"{work}/batch")
        source = spark.read.schema(schema).parquet(f"{work}/batch")
        assert_unique_keys(source, keys)
        _different(source, buckets.read(spark, name, buckets.touched(source, how)), keys).write.parquet(f"{work}/changed")
        changed = spark.read.schema(schema).parquet(f"{work}/changed")
        if changed_to:
            changed.select(*[quote(k) for k in keys]).write.parquet(changed_to)
        touched = buckets.touched(changed, how)
        if touched:
            kept = buckets.read(spark, name, touched).join(changed.select(*[quote(k) for k in keys]), keys, "left_anti")
            rows = kept.unionByName(changed).select(*[quote(f.name) for f in schema.fields])
            buckets.replace(rows, name, touched, gather=len(touched) == 1)
    return int(counter.get["rows"])


def _different(source: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source`` that ``stored`` lacks; NULL equals NULL except in keys."""
    from tessera.operators.cleanse import orderable

    if not all(orderable(f.dataType) for f in source.schema.fields):
        return source  # maps cannot be compared
    same = [
        F.col(f"s.{quote(c)}") == F.col(f"t.{quote(c)}") if c in keys else F.col(f"s.{quote(c)}").eqNullSafe(F.col(f"t.{quote(c)}"))
        for c in source.columns
    ]
    return source.alias("s").join(stored.alias("t"), reduce(and_, same), "left_anti")


def merge_greatest(batch: DataFrame, name: str, keys: Sequence[str], count: int = buckets.BUCKETS) -> int:
    """Merge ``batch`` into ``name`` keeping, per key, the greatest version of the other columns.

    The result does not depend on how rows are split into batches or on their
    order, and merging the same batch again changes nothing.  The first batch creates
    the table in ``count`` buckets; later ones write only the buckets they touch.

    Returns how many keys the batch holds.  The batch is computed twice, the first time for its keys only.
    """
    from tessera.operators.cleanse import keep_greatest_version

    spark, stored = batch.sparkSession, exists(batch.sparkSession, name)
    how = buckets.layout(spark, name) if stored else buckets.Layout(tuple(keys), count)
    found = buckets.rows_in(batch.select(*[quote(k) for k in keys]).distinct(), how)
    if not stored:
        buckets.create(keep_greatest_version(batch, keys), name, keys, count, gather=len(found) == 1)
    elif found:
        columns = [quote(c) for c in spark.table(name).columns]
        combined = buckets.read(spark, name, found).select(*columns).unionByName(batch.select(*columns))
        buckets.replace(keep_greatest_version(combined, keys).select(*columns), name, found, gather=len(found) == 1)
    return sum(found.values())


def update_where(spark: SparkSession, name: str, condition: Column, assignments: dict[str, Column]) -> None:
    """``UPDATE name SET col = value WHERE condition`` as a conditional projection."""
    table = spark.table(name)
    cols = []
    for f in table.schema.fields:
        if f.name in assignments:
            new = assignments[f.name].cast(f.dataType)
            cols.append(F.when(condition, new).otherwise(F.col(quote(f.name))).alias(f.name))
        else:
            cols.append(F.col(quote(f.name)))
    replace_content(table.select(*cols), name)


def insert_columns(df: DataFrame, name: str) -> None:
    """Append rows that give only some columns; the others are typed NULLs."""
    spark = df.sparkSession
    schema = spark.table(name).schema
    given = set(df.columns)
    cols = [
        F.col(quote(f.name)).cast(f.dataType).alias(f.name) if f.name in given
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    df.select(*cols).write.insertInto(name)


def insert_if_absent(batch: DataFrame, name: str, keys: Sequence[str]) -> None:
    """Insert each batch row whose key the table lacks; existing rows never change.

    The batch is first made key-unique (the greatest version per key), so a
    repeated seeding adds nothing.
    """
    from tessera.operators.cleanse import keep_greatest_version

    spark = batch.sparkSession
    target = spark.table(name)
    aligned = batch.select(
        *[F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in target.schema.fields if f.name in batch.columns]
    )
    unique = keep_greatest_version(aligned, keys)
    fresh = unique.join(target.select(*[quote(k) for k in keys]), list(keys), "left_anti")
    staged = stage(fresh, "insert")
    try:
        insert_columns(spark.table(staged), name)
    finally:
        drop(spark, staged)


def append_partitioned(df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
    """Append rows to a table partitioned by ``partition_by`` (nothing for no rows)."""
    schema = df.sparkSession.table(name).schema
    df.select(*[F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]).write.insertInto(name)
