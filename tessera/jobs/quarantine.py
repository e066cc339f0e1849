"""Quarantine: keep curated census amounts that fail validation out of the valid table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.jobs import audit
from tessera.jobs.lakehouse import Lakehouse, utc_now
from tessera.operators import tables

VALID_TABLE = "quarterly_census_amount_valid"
QUARANTINE_TABLE = "quarterly_census_amount_quarantine"


def split_and_write(lake: Lakehouse, checked: DataFrame) -> DataFrame:
    """Write rows without reasons to the valid table and the others (with reasons) to quarantine.

    ``checked`` carries every silver column plus ``reasons``.  The checked rows
    are staged once so both tables come from the same evaluation; an audit row
    records both counts.  Returns the quarantine table.
    """
    spark = lake.spark
    lake.namespace.ensure_database(*lake.gold_schema)
    staged = tables.stage(checked, "validated")
    try:
        rows = spark.table(staged)
        valid_n, bad_n = Observation("valid_rows"), Observation("quarantined_rows")
        valid = rows.where(F.size("reasons") == 0).drop("reasons").observe(valid_n, F.count(F.lit(1)).alias("n"))
        bad = rows.where(F.size("reasons") > 0).observe(bad_n, F.count(F.lit(1)).alias("n"))
        tables.overwrite_merge_schema(valid, lake.gold_table(VALID_TABLE))
        tables.overwrite_merge_schema(bad, lake.gold_table(QUARANTINE_TABLE))
    finally:
        tables.drop(spark, staged)
    audit.append(spark, lake.log_table, [
        audit.AuditRecord("quarantine", VALID_TABLE, "Validation", audit.SUCCESS, utc_now(),
                          silver_count=int(valid_n.get["n"])),
        audit.AuditRecord("quarantine", QUARANTINE_TABLE, "Validation", audit.SUCCESS, utc_now(),
                          silver_count=int(bad_n.get["n"])),
    ])
    return spark.table(lake.gold_table(QUARANTINE_TABLE))
