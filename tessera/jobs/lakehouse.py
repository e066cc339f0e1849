"""A deployment: where control, bronze, silver, gold and reporting tables live,
and where each entity's raw files are found."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import tables
from tessera.operators.buckets import BUCKETS, table
from tessera.plans.silver import BronzeLocator, locate_by_file_name
from tessera.session import run_token, use_utc
from tessera.sources.catalog import Namespace
from tessera.sources.control import ENTITY_SCHEMA, LOG_SCHEMA, MAPPING_SCHEMA, Entity


def utc_now() -> datetime:
    """One clock reading, in UTC, truncated to whole microseconds."""
    return datetime.now(timezone.utc)


@dataclass
class Lakehouse:
    """Names and locations of one deployment's tables."""

    spark: SparkSession
    locate: BronzeLocator
    namespace: Namespace = None  # type: ignore[assignment]
    control: tuple[str, str] = ("budget", "control")
    gold_schema: tuple[str, str] = ("budget", "gold")
    reporting: tuple[str, str] = ("budget", "reporting")
    lenient: bool = False
    #: Buckets of each new table that is written by key.
    buckets: int = BUCKETS
    _entities: dict[str, Entity] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        use_utc(self.spark)
        if self.namespace is None:
            self.namespace = Namespace(self.spark)

    @classmethod
    def isolated(cls, spark: SparkSession, raw_dir: str, **kwargs) -> Lakehouse:
        """A deployment with its own fresh databases, reading raw files below ``raw_dir``."""
        prefix = f"t{run_token()}_"
        return cls(spark, locate_by_file_name(raw_dir), Namespace(spark, prefix), **kwargs)

    # ------------------------------------------------------------ table names
    @property
    def entity_table(self) -> str:
        return self.namespace.table(*self.control, "entity")

    @property
    def mapping_table(self) -> str:
        return self.namespace.table(*self.control, "entity_schema")

    @property
    def log_table(self) -> str:
        return self.namespace.table(*self.control, "entity_log")

    def bronze_table(self, entity: Entity) -> str:
        return self.namespace.table(entity.bronze_catalog, entity.bronze_schema, entity.bronze_table)

    def silver_table(self, entity: Entity) -> str:
        return self.namespace.table(entity.silver_catalog, entity.silver_schema, entity.silver_table)

    def gold_table(self, name: str) -> str:
        return self.namespace.table(*self.gold_schema, name)

    @property
    def gold_database(self) -> str:
        return self.namespace.database(*self.gold_schema)

    @property
    def reporting_database(self) -> str:
        return self.namespace.database(*self.reporting)

    # ---------------------------------------------------------------- readers
    def entities(self) -> DataFrame:
        return self.spark.table(self.entity_table)

    def mappings(self) -> DataFrame:
        return self.spark.table(self.mapping_table)

    def entity(self, name: str) -> Entity:
        rows = self.entities().where(F.col("EntityName") == F.lit(name)).collect()
        if not rows:
            raise KeyError(f"no entity named {name!r}")
        return Entity.from_row(rows[0])

    def silver(self, entity_name: str) -> DataFrame:
        """The written silver table of an entity."""
        return table(self.spark, self.silver_table(self.entity(entity_name)))

    def gold(self, name: str) -> DataFrame:
        return table(self.spark, self.gold_table(name))

    # ----------------------------------------------------------- control set-up
    def create_control_tables(self, entity: T.StructType = ENTITY_SCHEMA, mapping: T.StructType = MAPPING_SCHEMA) -> None:
        """Create entity, entity_schema and the day-partitioned entity_log if absent."""
        self.namespace.ensure_database(*self.control)
        tables.create_typed_table(self.spark, self.entity_table, entity)
        tables.create_typed_table(self.spark, self.mapping_table, mapping)
        tables.create_typed_table(self.spark, self.log_table, LOG_SCHEMA, partition_by=["LogDate"])

    def seed_control_tables(self, entities: DataFrame, mappings: DataFrame) -> None:
        """Insert control rows whose key is absent; existing rows never change."""
        self.create_control_tables()
        tables.insert_if_absent(entities, self.entity_table, ["EntityName"])
        tables.insert_if_absent(
            mappings.withColumn("EntityId", F.trim(F.col("EntityId").cast("string")).cast("int")),
            self.mapping_table,
            ["EntityId", "BronzeColumnName"],
        )
