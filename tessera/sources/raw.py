"""Raw (bronze) sources: recursive file scans and folders of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Stored types that can be read as a declared one, so that older files may hold the narrower type.
WIDER = {("int", "bigint"), ("float", "double"), ("int", "double")}


def scan_recursive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every file of ``fmt`` below ``path`` at any depth, as one table.

    Folder names such as ``year=2024`` do not become columns: recursive lookup
    turns partition discovery off.  A path that is a single file reads that file.
    """
    return spark.read.format(fmt.lower()).option("recursiveFileLookup", "true").load(path)


def scan_declared(spark: SparkSession, path: str, columns: dict[str, T.DataType], fmt: str = "parquet") -> DataFrame:
    """Every file below ``path`` at any depth, with the declared columns and types.

    A column that some files lack is NULL in their rows.  One that all files lack is left
    out, as no file can be meant by it.  Where files hold another kind of value than declared
    (text for a date, say), the column keeps their type.
    """
    found = scan_recursive(spark, path, fmt).schema  # from one file
    if not columns.keys() <= set(found.names):
        found = spark.read.format(fmt.lower()).option("recursiveFileLookup", "true").option("mergeSchema", "true").load(path).schema
    fields = []
    for name in [c for c in columns if c in found.names]:
        stored = found[name].dataType
        wider = (stored.simpleString(), columns[name].simpleString()) in WIDER
        fields.append(T.StructField(name, columns[name] if wider else stored))
    return spark.read.schema(T.StructType(fields)).format(fmt.lower()).option("recursiveFileLookup", "true").load(path)


def join_path(root: str, name: str) -> str:
    """``root`` and a relative ``name`` joined by one slash."""
    return f"{root.rstrip('/')}/{name.lstrip('/')}"


class RawFolder:
    """A folder that holds raw extracts, one Parquet file or folder per table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, file_name: str) -> str:
        return join_path(self.root, file_name)

    def table(self, name: str) -> DataFrame:
        """Raw table ``name`` (``<root>/<name>.parquet``)."""
        return scan_recursive(self.spark, self.path(f"{name}.parquet"))
