"""Spending by service location.

A location is an address and a tract, either of which may be NULL.  Its id is given once
and stays the same however many loads follow; amounts are stored under it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.jobs import audit
from tessera.jobs.lakehouse import Lakehouse, utc_now
from tessera.operators import buckets, identity, tables
from tessera.session import scratch_folder
from tessera.sources.catalog import quote

DIMENSION, FACT = "dim_spending_location", "fact_location_spending"
PLACE = ("ServiceLocationAddress", "CensusTractId")
AMOUNT_ID = "QuarterlyCensusAmountsId"
DIMENSION_DDL = "LocationId bigint, ServiceLocationAddress string, CensusTractId bigint, first_load int"


def load_amounts(lake: Lakehouse, amounts: DataFrame, load: int) -> None:
    """Store amounts under their location's id; amounts stored before are replaced whole.

    Locations that are new get ids after the largest one, and ``load`` as their first load.
    """
    spark = lake.spark
    lake.namespace.ensure_database(*lake.gold_schema)
    dimension, fact = lake.gold_table(DIMENSION), lake.gold_table(FACT)
    tables.create_typed_table(spark, dimension, spark.createDataFrame([], DIMENSION_DDL).schema)
    with scratch_folder(spark, "amounts") as work:
        amounts.write.parquet(work)  # computed once, read for the places and for the fact
        amounts = spark.read.schema(amounts.schema).parquet(work)
        places = amounts.select(*PLACE).distinct().withColumn("first_load", F.lit(load))
        identity.assign_identity(places, dimension, "LocationId", PLACE)
        known = lake.gold(DIMENSION).select("LocationId", *[F.col(c).alias(f"_{c}") for c in PLACE])
        here = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE]
        placed = amounts.join(known, here[0] & here[1]).select(AMOUNT_ID, "QuarterlyReportId", "LocationId", "Allocation", "Expenditure")
        if tables.exists(spark, fact):
            tables.upsert(placed, fact, [AMOUNT_ID])
        else:
            buckets.create(placed, fact, [AMOUNT_ID], lake.buckets, gather=False)
    at = utc_now()
    audit.append(spark, lake.log_table, [
        audit.AuditRecord(audit.STAGE_GOLD, name, audit.OP_REFRESH, audit.SUCCESS, at, gold_count=lake.gold(name).count())
        for name in (DIMENSION, FACT)
    ])


def spending(lake: Lakehouse) -> DataFrame:
    """Every location with the amounts that are stored under it now."""
    totals = lake.gold(FACT).groupBy("LocationId").agg(
        F.count(F.lit(1)).alias("amount_rows"),
        *[F.sum(c).cast("decimal(23,2)").alias(f"total_{c.lower()}") for c in ("Allocation", "Expenditure")],
    )
    columns = [quote(c) for c in lake.gold(DIMENSION).columns]
    return lake.gold(DIMENSION).join(totals, "LocationId", "left").select(
        *columns, F.coalesce("amount_rows", F.lit(0)).cast("bigint").alias("amount_rows"), "total_allocation", "total_expenditure"
    )
