"""Table names in Spark's session catalog.

Control rows name tables by three parts (catalog, schema, table).  Stock Spark
has one session catalog, so each (catalog, schema) pair maps to one database,
``<prefix><catalog>_<schema>``.  A prefix keeps the tables of one deployment (or
one isolated run) apart from all others.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

_UNSAFE = re.compile(r"[^0-9A-Za-z_]")


def quote(identifier: str) -> str:
    """A back-quoted identifier, with embedded back quotes doubled."""
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class Namespace:
    """Maps (catalog, schema, table) names onto databases of the session catalog."""

    spark: SparkSession
    prefix: str = ""

    def database(self, catalog: str | None, schema: str | None) -> str:
        parts = [p for p in (catalog, schema) if p]
        name = "_".join(_UNSAFE.sub("_", p.strip().lower()) for p in parts) or "default"
        return f"{self.prefix}{name}"

    def table(self, catalog: str | None, schema: str | None, table: str) -> str:
        """Fully quoted ``database.table`` for a three-part name."""
        return f"{quote(self.database(catalog, schema))}.{quote(table)}"

    def ensure_database(self, catalog: str | None, schema: str | None) -> str:
        db = self.database(catalog, schema)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)}")
        return db

    def exists(self, qualified: str) -> bool:
        return self.spark.catalog.tableExists(qualified)
