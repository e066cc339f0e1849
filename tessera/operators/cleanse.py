"""Cleansing: one projection that applies each mapping's rules, cast and name,
then one de-duplication by key.

The whole entity becomes a single ``select`` (every mapping reads the original
raw column, so mappings never see each other's output) and, for keyed entities,
a single aggregation.  The aggregation keeps, per key, the greatest version of
the other columns compared left to right (NULL lowest, text by code point,
false before true).  Being a plain ``max`` it combines partially before the
shuffle, so a key that holds a large share of the rows (or the NULL key) is
reduced map-side and never lands whole on one task; and the chosen row does not
depend on partitioning or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.rules import apply_rules
from tessera.sources.control import ColumnMapping

_VERSION = "_version"
#: Orders the updates of a record.
UPDATE_ID = "UpdateId"


@dataclass(frozen=True)
class Curated:
    """A cleansed batch and the key columns it is unique on (empty: no key)."""

    frame: DataFrame
    keys: tuple[str, ...]


def parse_type(type_name: str) -> T.DataType:
    return T.DataType.fromDDL(type_name.strip())


def cleansing_columns(
    schema: T.StructType, mappings: Sequence[ColumnMapping], *, lenient: bool = False
) -> list[Column]:
    """The projection that turns raw columns into typed, named silver columns."""
    fields = {f.name: f.dataType for f in schema.fields}
    columns = []
    for m in mappings:
        if m.source not in fields:
            raise ValueError(
                f"mapped column {m.source!r} is not in the raw table (columns: {sorted(fields)})"
            )
        expr = apply_rules(
            F.col(_quoted(m.source)), fields[m.source], m.rules, parse_type(m.data_type), lenient=lenient
        )
        columns.append(expr.alias(m.target))
    return columns


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.ArrayType):
        return orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(orderable(f.dataType) for f in dtype.fields)
    return True


def keep_greatest_version(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the greatest version of the other columns, in column order.

    NULL keys form one group.  Columns keep their order.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*[F.col(_quoted(k)) for k in keys]).distinct()
    if all(orderable(df.schema[c].dataType) for c in others):
        packed = F.struct(*[F.col(_quoted(c)) for c in others])
        reduced = df.groupBy(*[F.col(_quoted(k)) for k in keys]).agg(F.max(packed).alias(_VERSION))
        return reduced.select(
            *[F.col(_quoted(c)) if c in keys else F.col(f"{_VERSION}.{_quoted(c)}").alias(c) for c in df.columns]
        )
    # Columns without an ordering (maps): rank the orderable ones instead.
    order = [F.col(_quoted(c)).desc_nulls_last() for c in others if orderable(df.schema[c].dataType)]
    window = Window.partitionBy(*[F.col(_quoted(k)) for k in keys]).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def key_columns(mappings: Sequence[ColumnMapping]) -> tuple[str, ...]:
    """Target names of every mapping flagged as key, in mapping order."""
    return tuple(m.target for m in mappings if m.is_key)


def cleanse(
    df: DataFrame, mappings: Sequence[ColumnMapping], *, lenient: bool = False
) -> Curated:
    """Apply the mappings of one entity to its raw rows and keep one row per key.

    Without a key every row stays, exact repeats included.
    """
    if not mappings:
        raise ValueError("an entity needs at least one column mapping")
    projected = df.select(*cleansing_columns(df.schema, mappings, lenient=lenient))
    keys = key_columns(mappings)
    if keys:
        projected = keep_greatest_version(projected, keys)
    return Curated(projected, keys)


def latest_updates(updates: DataFrame, mappings: Sequence[ColumnMapping], *, lenient: bool = False) -> DataFrame:
    """Per key, the update with the greatest ``UpdateId``, cleansed like a raw row and without that id."""
    keys = key_columns(mappings)
    rows = updates.select(UPDATE_ID, *cleansing_columns(updates.schema, mappings, lenient=lenient))
    values = F.struct(*[F.col(_quoted(c)) for c in rows.columns if c not in (UPDATE_ID, *keys)])
    latest = rows.groupBy(*[_quoted(k) for k in keys]).agg(F.max_by(values, UPDATE_ID).alias(_VERSION))
    return latest.select(*[_quoted(k) for k in keys], f"{_VERSION}.*")
