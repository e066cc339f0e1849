"""Estimates that stay cheap at any scale: sketches, heavy hitters and a
stratified audit sample.

* distinct projects per tract: a HyperLogLog sketch per tract, merged from partial
  sketches, so only one sketch per tract and task is shuffled.  Small groups are
  counted nearly exactly, large ones to about one percent;
* allocation quantiles per district: ``percentile_approx`` (a mergeable
  quantile summary), rank error 1/accuracy;
* heavy hitters: exact per-tract counts by partial aggregation (the number of
  tracts is small compared with the rows), shares against a scalar total;
* stratified sample: an exact, seeded radix-select per stratum that never sorts a
  whole stratum in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed

# Accuracy of the quantile summary: rank error at most 1/QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000
# A sketch has 2 ** SKETCH_BITS registers.
SKETCH_BITS = 14
# A tract is reported as a heavy hitter from this share of rows on.
HEAVY_SHARE = 0.015
# Buckets of the radix select that draws the stratified sample.
SAMPLE_BUCKETS = 4096
# Strata whose cut-offs are sent to every task, so that the rows themselves are not shuffled.
MOST_BROADCAST = 100_000


def approx_distinct_projects_per_tract(amounts: DataFrame, reports: DataFrame) -> DataFrame:
    """Estimated number of distinct projects reporting amounts in each census tract."""
    return (
        amounts.select("QuarterlyReportId", "CensusTractId")
        .where(F.col("CensusTractId").isNotNull())
        .join(reports.select("QuarterlyReportId", "ProjectId"), "QuarterlyReportId", "inner")
        .groupBy("CensusTractId")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ProjectId", SKETCH_BITS)).cast("double").alias("distinct_projects"))
    )


def approx_allocation_quantiles_by_district(amounts: DataFrame, tracts: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile allocation per supervisor district."""
    t = tracts.select("CensusTractId", "SupervisorDistrict")
    q = F.percentile_approx(F.col("Allocation"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        amounts.select("CensusTractId", "Allocation")
        .where(F.col("Allocation").isNotNull())
        .join(t, "CensusTractId", "inner")
        .groupBy("SupervisorDistrict")
        .agg(q.alias("_q"))
        .select(
            "SupervisorDistrict",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def heavy_hitter_tracts(amounts: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Census tracts holding at least ``min_share`` of the amount rows, with their share."""
    rows = amounts.select("CensusTractId").where(F.col("CensusTractId").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    per_tract = rows.groupBy("CensusTractId").agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n").cast("double") / total.cast("double")
    return per_tract.select("CensusTractId", share.alias("share")).where(F.col("share") >= min_share)


def stratified_sample(
    df: DataFrame, stratum: str, key: str, *, fraction: float = 0.01, seed: int = 7,
    buckets: int = SAMPLE_BUCKETS,
) -> DataFrame:
    """Exactly ``ceil(n * fraction)`` distinct-key rows from each stratum of ``n`` rows.

    Each row gets a seeded hash of its key; a stratum keeps its rows with the
    smallest hashes (ties by key), so the same seed gives the same rows.  The
    hash range is cut into ``buckets``; bucket counts (small) locate, per
    stratum, the bucket holding the cut-off.  Rows below it are kept outright
    and only the rows of that one bucket are ranked, so no task ever sorts a
    whole stratum, however skewed the strata are.
    """
    scale = float(2 ** 62)
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(2 ** 62))
    hashed = df.withColumn("_h", h).withColumn("_b", F.floor(F.col("_h") / F.lit(scale / buckets)).cast("int"))
    counts = hashed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_n"))
    per_stratum = Window.partitionBy(stratum)
    upto = per_stratum.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Per stratum (a few thousand bucket rows at most): the cut-off bucket and how many of it to keep.
    cut = (
        counts.select(
            stratum, "_b", "_n",
            F.sum("_n").over(per_stratum).alias("_total"),
            F.sum("_n").over(upto).alias("_upto"),
        )
        .withColumn("_want", F.ceil(F.col("_total") / F.lit(1.0 / fraction)).cast("bigint"))
        .where((F.col("_upto") >= F.col("_want")) & (F.col("_upto") - F.col("_n") < F.col("_want")))
        .select(
            F.col(stratum).alias("_s"), F.col("_b").alias("_cut"),
            (F.col("_want") - (F.col("_upto") - F.col("_n"))).alias("_need"),
        )
    )
    cut = checkpointed(cut)
    if cut.count() <= MOST_BROADCAST:  # otherwise Spark shuffles both sides by stratum
        cut = F.broadcast(cut)
    joined = hashed.join(cut, hashed[stratum].eqNullSafe(cut["_s"]), "inner")
    below = joined.where(F.col("_b") < F.col("_cut"))
    edge = joined.where(F.col("_b") == F.col("_cut"))
    ranked = edge.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_s", "_cut").orderBy("_h", key))
    ).where(F.col("_r") <= F.col("_need")).drop("_r")
    return below.unionByName(ranked).select(*df.columns)


def audit_sample_by_district(
    amounts: DataFrame, tracts: DataFrame, *, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """One percent of census amounts (rounded up) from each supervisor district, seeded."""
    t = tracts.select("CensusTractId", "SupervisorDistrict")
    joined = amounts.select("QuarterlyCensusAmountsId", "CensusTractId", "Allocation", "Expenditure").join(
        t, "CensusTractId", "inner"
    )
    sample = stratified_sample(joined, "SupervisorDistrict", "QuarterlyCensusAmountsId", fraction=fraction, seed=seed)
    return sample.select("QuarterlyCensusAmountsId", "SupervisorDistrict", "Allocation", "Expenditure")


def expected_sample_size(n: int, fraction: float = 0.01) -> int:
    return math.ceil(n * fraction)
