"""Census amounts validated as they stream in, each in one of two stored tables.

Raw amounts and their updates are one stream.  An amount's current version is the
update with the greatest ``UpdateId``; without updates, the greatest raw version.  Its
place is the table of valid amounts, or the quarantine with the reasons.  When a newer
version arrives, the amount moves if its reasons ask for it.

Each micro-batch writes only the buckets it touches.  The two tables change one after
the other.  If a run stops in between, an amount may be in both or in none of them until
the micro-batch is repeated, which brings the version that moved it.  So the order
of arrival, the batches and restarts do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.jobs.lakehouse import Lakehouse
from tessera.operators import buckets, tables
from tessera.operators.cleanse import cleansing_columns
from tessera.plans.quality import validate_amounts
from tessera.sources.catalog import quote
from tessera.sources.control import ColumnMapping
from tessera.streaming.incremental import log_batch

KEY = "QuarterlyCensusAmountsId"
UPDATE_ID = "UpdateId"
VALID_TABLE = "stream_census_amount_valid"
QUARANTINE_TABLE = "stream_census_amount_quarantine"


def place_amounts(lake: Lakehouse, versions: DataFrame, tracts: DataFrame, reports: DataFrame) -> tuple[int, int]:
    """Take in cleansed versions (the id first, ``UpdateId``, other silver columns); valid and quarantined amounts among them."""
    spark = lake.spark
    valid, quarantine = lake.gold_table(VALID_TABLE), lake.gold_table(QUARANTINE_TABLE)
    if not tables.exists(spark, quarantine):
        lake.namespace.ensure_database(*lake.gold_schema)
        none = versions.where("false")
        buckets.create(none, valid, [KEY], lake.buckets)
        buckets.create(none.withColumn("reasons", F.array().cast("array<string>")), quarantine, [KEY], lake.buckets)
    touched = buckets.touched(versions, buckets.layout(spark, valid))
    columns = [quote(c) for c in versions.columns]
    stored = buckets.read(spark, valid, touched).unionByName(buckets.read(spark, quarantine, touched).select(*columns))
    both = stored.withColumn("_fresh", F.lit(False)).unionByName(versions.withColumn("_fresh", F.lit(True)))
    version = F.max(F.struct(*[c for c in columns if c != quote(KEY)])).alias("_version")
    latest = both.groupBy(KEY).agg(version, F.max("_fresh").alias("_fresh")).select(KEY, "_version.*", "_fresh")
    checked = tables.stage(validate_amounts(latest, tracts, reports), "checked_amounts")
    try:
        rows, bad, gather = spark.table(checked), F.size("reasons") > 0, len(touched) == 1
        buckets.replace(rows.where(bad).drop("_fresh"), quarantine, touched, gather=gather)
        buckets.replace(rows.where(~bad).select(*columns), valid, touched, gather=gather)
        mine = rows.where("_fresh").agg(F.count_if(~bad), F.count_if(bad)).first()
    finally:
        tables.drop(spark, checked)
    return mine[0], mine[1]


def amount_versions(rows: DataFrame, mappings: list[ColumnMapping]) -> DataFrame:
    """Cleansed versions with ``UpdateId`` right after the id, so that the greatest version is the latest update."""
    cleansed = rows.select(UPDATE_ID, *cleansing_columns(rows.schema, mappings))
    return cleansed.select(KEY, UPDATE_ID, *[quote(c) for c in cleansed.columns if c not in (KEY, UPDATE_ID)])


def check_amount_stream(
    lake: Lakehouse, amounts: DataFrame, updates: DataFrame, mappings: list[ColumnMapping], tracts: DataFrame,
    reports: DataFrame, checkpoint_dir: str,
) -> StreamingQuery:
    """Start a run that places every amount and update not yet consumed, and then stops."""
    def place(batch: DataFrame, batch_id: int) -> None:
        good, bad = place_amounts(lake, amount_versions(batch, mappings), tracts, reports)
        log_batch(lake.spark, lake.log_table, VALID_TABLE, batch_id, silver_count=good)
        log_batch(lake.spark, lake.log_table, QUARANTINE_TABLE, batch_id, silver_count=bad)

    both = amounts.withColumn(UPDATE_ID, F.lit(None).cast("bigint")).unionByName(updates)
    return (
        both.writeStream.foreachBatch(place).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
