"""Feeds that no entity describes yet: derive their control rows from the data and load them.

A mapping keeps its column's name and type.  The key is the first column that holds no
NULL and no value twice; columns are tried one after the other, so a table whose first
column is its key is read only once for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.jobs.curation import bronze_to_silver
from tessera.jobs.lakehouse import Lakehouse
from tessera.operators.cleanse import orderable
from tessera.sources.catalog import quote
from tessera.sources.control import ENTITY_SCHEMA, LOAD_FULL, MAPPING_SCHEMA, Entity
from tessera.sources.raw import scan_recursive

PROFILE_SCHEMA = (
    "BronzeTableName string, position int, SilverColumnName string, SilverDataType string, IsPrimaryKey boolean, "
    "CleansingRule string, null_values bigint, distinct_values bigint"
)


def rule_for(dtype: T.DataType) -> str:
    """The cleansing rule of a new column."""
    if isinstance(dtype, (T.StringType, T.CharType, T.VarcharType)):
        return "trim"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "to_timestamp"
    return "to_date" if isinstance(dtype, T.DateType) else ""


def find_key(rows: DataFrame) -> str | None:
    """The first column without NULLs and repeated values."""
    for field in rows.schema.fields:
        if orderable(field.dataType):
            values = rows.groupBy(F.col(quote(field.name)).alias("v")).count()
            if values.where("v IS NULL OR count > 1").isEmpty():
                return field.name
    return None


def entity_name(table: str) -> str:
    """``census_tract_update`` is entity ``CensusTractUpdate``."""
    return "".join(word[:1].upper() + word[1:] for word in table.split("_"))


def describe_feeds(lake: Lakehouse, feeds: Sequence[str]) -> list[str]:
    """Add the control rows of raw tables that have none; the entity names of all ``feeds``.

    New entities lie in the catalogs and schemas of the entity with the lowest id.
    """
    spark, known = lake.spark, {r["BronzeTableName"]: r["EntityName"] for r in lake.entities().collect()}
    model = lake.entities().orderBy("EntityId").first()
    if model is None:
        raise ValueError("the entity table is empty, so nothing says where new tables belong")
    next_entity = lake.entities().agg(F.max("EntityId")).first()[0] + 1
    next_mapping = (lake.mappings().agg(F.max("EntitySchemaId")).first()[0] or 0) + 1
    entities, mappings = [], []
    for feed in [f for f in dict.fromkeys(feeds) if f not in known]:
        row = model.asDict() | {
            "EntityId": next_entity, "EntityName": entity_name(feed), "BronzeFileName": f"{feed}.parquet",
            "BronzePath": f"{model['BronzeSchema']}/{feed}/", "BronzeTableName": feed, "SilverTableName": f"dim_{feed}",
            "LoadType": LOAD_FULL, "LastExtractionDate": None, "IsFileAvailableInBronze": True,
        }
        entities.append(tuple(row[c] for c in ENTITY_SCHEMA.names))
        entity = Entity.from_row(Row(**row))
        rows = scan_recursive(spark, lake.locate(entity), entity.bronze_format)
        key = find_key(rows)
        for field in rows.schema.fields:
            kind = field.dataType.simpleString()
            mappings.append((
                next_mapping, next_entity, field.name, kind, field.name, kind, field.name == key, rule_for(field.dataType),
            ))
            next_mapping += 1
        known[feed] = entity_name(feed)
        next_entity += 1
    if entities:
        lake.seed_control_tables(spark.createDataFrame(entities, ENTITY_SCHEMA), spark.createDataFrame(mappings, MAPPING_SCHEMA))
    return [known[f] for f in feeds]


def onboard(lake: Lakehouse, feeds: Sequence[str]) -> DataFrame:
    """Describe and curate ``feeds``; their mappings with the NULLs and distinct values of each silver column."""
    names = describe_feeds(lake, feeds)
    bronze_to_silver(lake, ",".join(names), "no")
    rows = []
    for name in names:
        entity, silver = lake.entity(name), lake.silver(name)
        mappings = lake.mappings().where(F.col("EntityId") == entity.entity_id).orderBy("EntitySchemaId").collect()
        for position, m in enumerate(mappings, start=1):
            # Column by column: one query for all of them would copy each row once per column.
            column = F.col(quote(m["SilverColumnName"])).alias("v")
            counts = silver.groupBy(column).count().agg(
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("count"))), F.lit(0)), F.count("v")
            ).first()
            rows.append((
                entity.bronze_table, position, m["SilverColumnName"], m["SilverDataType"], m["IsPrimaryKey"],
                m["CleansingRule"], *counts,
            ))
    return lake.spark.createDataFrame(rows, PROFILE_SCHEMA)
