"""Generated identity ids: dense BIGINT ids for new rows, continuing after the
largest id already assigned.

Numbering rows 1..n without funnelling them through one task: the rows are
checkpointed once (so their partitioning is fixed), each partition's row count
is taken (one small row per partition comes to the driver), and each row's id
is its partition's offset plus its position inside the partition, which
``monotonically_increasing_id`` already carries in its lower 33 bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators import tables
from tessera.session import checkpointed
from tessera.sources.catalog import quote

_ROW_BITS = 33


def with_identity(df: DataFrame, id_column: str, start_after: int = 0) -> DataFrame:
    """``df`` with ``id_column`` numbering its rows ``start_after + 1`` .. ``start_after + n``."""
    spark = df.sparkSession
    fixed = checkpointed(df).withColumn("_pid", F.spark_partition_id())
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], start_after
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["_n"]
    offset_table = spark.createDataFrame(offsets or [(0, start_after)], "_pid int, _offset bigint")
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = fixed.withColumn("_pos", position).join(F.broadcast(offset_table), "_pid", "inner")
    return numbered.select(
        (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint").alias(id_column),
        *[quote(c) for c in df.columns],
    )


def assign_identity(
    new_rows: DataFrame, table: str, id_column: str, natural_key: Sequence[str]
) -> None:
    """Append rows whose natural key the table lacks, with ids after the table's largest id.

    Existing rows keep their ids; repeated keys in ``new_rows`` get one id, and so does a NULL key.
    """
    from tessera.operators.cleanse import keep_greatest_version

    spark = new_rows.sparkSession
    existing = spark.table(table)
    keys = [quote(k) for k in natural_key]

    def same(a: str, b: str) -> Column:
        return reduce(and_, [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys])

    start = existing.agg(F.coalesce(F.max(quote(id_column)), F.lit(0))).first()[0]
    rest = [c for c in new_rows.columns if c not in natural_key and c != id_column]
    latest = keep_greatest_version(new_rows.select(*keys, *[quote(c) for c in rest]), natural_key)
    fresh = latest.alias("n").join(existing.select(*keys).alias("e"), same("n", "e"), "left_anti")
    tables.insert_columns(with_identity(fresh, id_column, int(start)), table)
