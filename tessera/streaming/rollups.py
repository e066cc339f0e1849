"""Streaming rollups whose inputs get corrected: totals per group kept current
while new versions of keyed rows keep arriving.

Built-in streaming aggregation cannot withdraw a row it has counted, so each
micro-batch is applied in ``foreachBatch`` against two tables:

* ``state``: the current (greatest) version of every key;
* ``totals``: per group, the summed measures, the number of non-NULL values
  behind each sum (a sum over no values is NULL), and the location of the state
  that they belong to.

For a micro-batch, one grouping by key finds the versions that beat the stored ones and
writes the next state.  Its files note, beside each row that won, the version it replaced,
so the old contributions are withdrawn and the new ones added without another shuffle of the
state: as signed deltas, aggregated per group (map-side first), and folded into the totals.  The next state is not yet put in place when it is written; then follow the totals
that name it, and then the state table is pointed to it.  A run that starts after a
stop in between does that last step first.  So totals and state always belong
together, and rows that arrive again, in a repeated micro-batch or through a stream
with a new checkpoint, beat nothing and change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import buckets, tables
from tessera.sources.catalog import quote

_STATE = "_state"
#: In the files of the state only: whether the last write brought the row, and the version that it replaced.
_WON, _BEFORE = "_won", "_before"


@dataclass
class KeyedRollup:
    """How a keyed row contributes to a group.

    ``contribute`` maps versions (all columns) to rows with ``group`` columns and
    the ``measures`` columns (NULL allowed); rows it drops contribute nothing.
    """

    keys: Sequence[str]
    group: Sequence[str]
    measures: Sequence[str]
    contribute: Callable[[DataFrame], DataFrame]
    state_table: str
    totals_table: str

    def _deltas(self, rows: DataFrame, sign: int) -> DataFrame:
        c = self.contribute(rows)
        cols = [F.col(quote(g)) for g in self.group] + [F.lit(sign).cast("bigint").alias("_rows")]
        for m in self.measures:
            value = F.col(quote(m)) if sign > 0 else -F.col(quote(m))
            cols.append(value.alias(m))
            cols.append(F.when(F.col(quote(m)).isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias(f"_n_{m}"))
        return c.select(*cols)

    def apply(self, batch: DataFrame) -> None:
        """Fold one micro-batch of versions into state and totals."""
        spark = batch.sparkSession
        self._finish_last(spark)
        if not tables.exists(spark, self.state_table):
            buckets.create(batch.where("false"), self.state_table, self.keys, buckets.BUCKETS)
        touched = buckets.touched(batch, buckets.layout(spark, self.state_table))
        stored = buckets.read(spark, self.state_table, touched).select(*[quote(c) for c in batch.columns])
        following = self._next_state(stored, batch)
        place = buckets.prepare(following, self.state_table, touched, gather=len(touched) == 1)
        written = [path for bucket, path in buckets.folders_at(place).items() if bucket in touched]
        if written:
            self._fold(spark, spark.read.schema(following.schema).parquet(*written).where(_WON), place)
        buckets.point_to(spark, self.state_table, place)

    def _next_state(self, stored: DataFrame, fresh: DataFrame) -> DataFrame:
        """The greatest version of every key, whether it is a new one, and the version that it then replaces."""
        others = [quote(c) for c in fresh.columns if c not in self.keys]
        both = stored.withColumn("_fresh", F.lit(False)).unionByName(fresh.withColumn("_fresh", F.lit(True)))
        old, new = (F.max(F.when(F.col("_fresh") == side, F.struct(*others))) for side in (False, True))
        latest = both.groupBy(*[quote(k) for k in self.keys]).agg(old.alias("_old"), new.alias("_new"))
        won = F.col("_new").isNotNull() & (F.col("_old").isNull() | (F.col("_new") > F.col("_old")))
        state = latest.withColumn(_WON, won).select(
            "*", F.when(F.col(_WON), F.col("_new")).otherwise(F.col("_old")).alias("_version"),
            F.when(F.col(_WON), F.col("_old")).alias(_BEFORE),
        )
        return state.select(
            *[F.col(quote(c)) if c in self.keys else F.col(f"_version.{quote(c)}").alias(c) for c in fresh.columns], _WON, _BEFORE
        )

    def _finish_last(self, spark: SparkSession) -> None:
        """Put the state in place that the totals belong to, if a run stopped before it did."""
        if tables.exists(spark, self.totals_table):
            row = spark.table(self.totals_table).select(_STATE).first()
            if row and row[0] != buckets.location(spark, self.state_table):
                buckets.point_to(spark, self.state_table, row[0])

    def _fold(self, spark: SparkSession, winners: DataFrame, place: str) -> None:
        added = winners.drop(_WON, _BEFORE)
        withdrawn = winners.where(F.col(_BEFORE).isNotNull()).select(*[quote(k) for k in self.keys], f"{_BEFORE}.*")
        deltas = self._deltas(added, 1).unionByName(self._deltas(withdrawn, -1))
        sums = [F.sum("_rows").alias("_rows")]
        for m in self.measures:
            sums += [F.sum(m).alias(m), F.sum(f"_n_{m}").alias(f"_n_{m}")]
        per_group = deltas.groupBy(*[quote(g) for g in self.group]).agg(*sums)
        if tables.exists(spark, self.totals_table):
            old = spark.table(self.totals_table).drop(_STATE)
            cond = None
            for g in self.group:
                c = old[quote(g)].eqNullSafe(per_group[quote(g)])
                cond = c if cond is None else cond & c
            joined = old.alias("o").join(per_group.alias("d"), cond, "full_outer")
            cols = [F.coalesce(F.col(f"o.{quote(g)}"), F.col(f"d.{quote(g)}")).alias(g) for g in self.group]
            for c in ["_rows"] + [x for m in self.measures for x in (m, f"_n_{m}")]:
                o, d = F.col(f"o.{quote(c)}"), F.col(f"d.{quote(c)}")
                total = F.when(o.isNull(), d).when(d.isNull(), o).otherwise(o + d)
                cols.append(total.cast(per_group.schema[c].dataType).alias(c))
            merged = joined.select(*cols)
        else:
            merged = per_group
        merged = merged.withColumn(_STATE, F.lit(place))
        tables.overwrite_merge_schema(merged, self.totals_table)

    def current(self, spark: SparkSession) -> DataFrame:
        """Totals per group with rows, each sum NULL when no non-NULL value is behind it."""
        t = buckets.table(spark, self.totals_table).where(F.col("_rows") > 0)
        cols: list[Column] = [F.col(quote(g)) for g in self.group] + [F.col("_rows").alias("rows")]
        for m in self.measures:
            cols.append(F.when(F.col(f"_n_{m}") > 0, F.col(quote(m))).alias(m))
        return t.select(*cols)


def run_rollup(
    stream: DataFrame, rollup: KeyedRollup, checkpoint_dir: str,
    prepare: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Start an ``availableNow`` run folding every new micro-batch into ``rollup``.

    ``prepare`` turns a raw micro-batch into keyed versions (cleansing), of which a key may have several.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        rollup.apply(prepare(batch))

    return (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def district_contribution(tracts: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Amount versions as contributions to their tract's supervisor district."""
    t = tracts.select("CensusTractId", "SupervisorDistrict")

    def contribute(rows: DataFrame) -> DataFrame:
        return rows.join(t, "CensusTractId", "inner").select(
            "SupervisorDistrict",
            "Allocation",
            "Expenditure",
            (F.col("Allocation") - F.col("Expenditure")).alias("Variance"),
        )

    return contribute


def week_contribution(rows: DataFrame) -> DataFrame:
    """Report versions as contributions to their Monday-based UTC submission week."""
    return rows.where(F.col("SubmitDate").isNotNull()).select(
        F.date_trunc("week", F.col("SubmitDate")).alias("week_start"), "PositionTotal"
    )
