"""Control tables: which datasets exist (``entity``), how their columns map
(``entity_schema``), and the audit log (``entity_log``).

Only control rows ever come to the driver: a few dozen entities and their column
mappings, which decide how the cleansing projection is built.  Business rows
stay in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.rules import resolve_rules

ENTITY_SCHEMA = T.StructType([
    T.StructField("EntityId", T.IntegerType()),
    T.StructField("EntityName", T.StringType()),
    T.StructField("BronzeFileName", T.StringType()),
    T.StructField("BronzePath", T.StringType()),
    T.StructField("BronzeFormat", T.StringType()),
    T.StructField("BronzeCatalog", T.StringType()),
    T.StructField("BronzeSchema", T.StringType()),
    T.StructField("BronzeTableName", T.StringType()),
    T.StructField("SilverFormat", T.StringType()),
    T.StructField("SilverCatalog", T.StringType()),
    T.StructField("SilverSchema", T.StringType()),
    T.StructField("SilverTableName", T.StringType()),
    T.StructField("LoadType", T.StringType()),
    T.StructField("LastExtractionDate", T.TimestampType()),
    T.StructField("IsFileAvailableInBronze", T.BooleanType()),
])

MAPPING_SCHEMA = T.StructType([
    T.StructField("EntitySchemaId", T.IntegerType()),
    T.StructField("EntityId", T.IntegerType()),
    T.StructField("BronzeColumnName", T.StringType()),
    T.StructField("BronzeDataType", T.StringType()),
    T.StructField("SilverColumnName", T.StringType()),
    T.StructField("SilverDataType", T.StringType()),
    T.StructField("IsPrimaryKey", T.BooleanType()),
    T.StructField("CleansingRule", T.StringType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("LogDate", T.DateType()),
    T.StructField("ExecutionDate", T.TimestampType()),
    T.StructField("Stage", T.StringType()),
    T.StructField("EntityName", T.StringType()),
    T.StructField("Operation", T.StringType()),
    T.StructField("Status", T.StringType()),
    T.StructField("BronzeCount", T.LongType()),
    T.StructField("SilverCount", T.LongType()),
    T.StructField("GoldCount", T.LongType()),
    T.StructField("ErrorMessage", T.StringType()),
])

LOAD_INCREMENTAL = "Incremental"
LOAD_FULL = "Full Load"


@dataclass(frozen=True)
class ColumnMapping:
    """One mapped column: source name, target name and type, key flag, rules."""

    source: str
    target: str
    data_type: str
    is_key: bool = False
    rules: tuple[str, ...] = ()
    order: int | None = None

    @staticmethod
    def from_row(row) -> ColumnMapping:
        d = row.asDict()
        flag = d.get("IsPrimaryKey")
        return ColumnMapping(
            source=d["BronzeColumnName"],
            target=d["SilverColumnName"],
            data_type=d["SilverDataType"],
            is_key=str(flag).strip().lower() == "true",
            rules=tuple(resolve_rules(d.get("CleansingRule"))),
            order=d.get("EntitySchemaId"),
        )


@dataclass(frozen=True)
class Entity:
    """One dataset as the entity table describes it."""

    entity_id: int
    name: str
    bronze_file: str | None
    bronze_path: str | None
    bronze_format: str
    bronze_catalog: str | None
    bronze_schema: str | None
    bronze_table: str
    silver_format: str
    silver_catalog: str | None
    silver_schema: str | None
    silver_table: str
    load_type: str | None

    @staticmethod
    def from_row(row) -> Entity:
        d = row.asDict()
        return Entity(
            entity_id=d["EntityId"],
            name=d["EntityName"],
            bronze_file=d.get("BronzeFileName"),
            bronze_path=d.get("BronzePath"),
            bronze_format=(d.get("BronzeFormat") or "parquet"),
            bronze_catalog=d.get("BronzeCatalog"),
            bronze_schema=d.get("BronzeSchema"),
            bronze_table=d["BronzeTableName"],
            silver_format=(d.get("SilverFormat") or "parquet"),
            silver_catalog=d.get("SilverCatalog"),
            silver_schema=d.get("SilverSchema"),
            silver_table=d["SilverTableName"],
            load_type=d.get("LoadType"),
        )


def available(entities: DataFrame) -> DataFrame:
    """Entities whose raw files are available."""
    return entities.where(F.col("IsFileAvailableInBronze"))


def wants_all(flag) -> bool:
    """A request flag means 'all entities' only when it reads ``yes`` (stripped, any case)."""
    return isinstance(flag, str) and flag.strip().lower() == "yes"


def requested_names(names: str | None) -> list[str]:
    """Requested entity names: comma list, each stripped, lower-cased, then unquoted."""
    if not names:
        return []
    out = []
    for name in names.split(","):
        cleaned = name.strip().lower().strip('"')
        out.append(cleaned)
    return out


def is_blank_request(names: str | None, flag) -> bool:
    """True when a request names no entity and does not ask for all."""
    return not wants_all(flag) and not (names or "").strip()


def select_entities(entities: DataFrame, names: str | None, flag) -> DataFrame:
    """Available entities chosen by a request: all when the flag is 'yes', else by name.

    Names match the lower-cased entity name; unknown or unavailable names are
    skipped silently.
    """
    chosen = available(entities)
    if wants_all(flag):
        return chosen
    wanted = requested_names(names)
    return chosen.where(F.lower(F.col("EntityName")).isin(wanted))


def mappings_of(entities: DataFrame, mappings: DataFrame, entity_name: str) -> DataFrame:
    """Mapping rows of one entity found by its exact name, in mapping order.

    ``entity_schema.EntityId`` may be stored as text; it is compared with the
    entity id written as text, so both storage types work.
    """
    ids = entities.where(F.col("EntityName") == F.lit(entity_name)).select(
        F.col("EntityId").cast("string").alias("_entity_id")
    )
    joined = mappings.join(
        ids, F.trim(mappings["EntityId"].cast("string")) == ids["_entity_id"], "left_semi"
    )
    return joined.orderBy("EntitySchemaId")


def collect_mappings(mapping_rows: DataFrame) -> list[ColumnMapping]:
    """Mapping rows of one entity brought to the driver (they decide the plan)."""
    rows = mapping_rows.collect()
    return sorted(
        (ColumnMapping.from_row(r) for r in rows),
        key=lambda m: (m.order is None, m.order if m.order is not None else 0),
    )


def log_row_columns() -> list[Column]:
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields]


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the control tables (registered as views under their names).

SELECT_ENTITIES_SQL = """
SELECT EntityId, EntityName, BronzeTableName, SilverTableName, LoadType
FROM entity WHERE IsFileAvailableInBronze"""

ENTITY_MAPPINGS_SQL = """
SELECT s.EntitySchemaId, s.BronzeColumnName, s.SilverColumnName, s.SilverDataType, s.IsPrimaryKey, s.CleansingRule
FROM entity_schema s JOIN entity e ON CAST(e.EntityId AS VARCHAR) = s.EntityId
WHERE e.EntityName = 'QuarterlyCensusAmount'
ORDER BY s.EntitySchemaId"""
