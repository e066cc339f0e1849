"""Loads of silver tables that can be undone: each keeps the version that it made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.jobs import audit
from tessera.jobs.curation import write_silver
from tessera.jobs.lakehouse import Lakehouse, utc_now
from tessera.operators import buckets, versions


def load_version(lake: Lakehouse, entity_name: str, batch: DataFrame, keys) -> int:
    """Write a curated batch to the entity's silver table and log it; the number of the new version."""
    entity, rows = lake.entity(entity_name), Observation()
    operation = write_silver(lake, entity, batch.observe(rows, F.count(F.lit(1)).alias("n")), keys)
    _log(lake, entity_name, operation, int(rows.get["n"]))
    return versions.note(lake.spark, lake.silver_table(entity), operation)


def undo_to(lake: Lakehouse, entity_name: str, version: int) -> int:
    """Put the entity's silver table back to ``version`` and log it; the number of the new version."""
    restored = versions.restore(lake.spark, lake.silver_table(lake.entity(entity_name)), version, audit.OP_RESTORE)
    _log(lake, entity_name, audit.OP_RESTORE, lake.silver(entity_name).count())
    return restored


def _log(lake: Lakehouse, entity_name: str, operation: str, rows: int) -> None:
    audit.append(lake.spark, lake.log_table, [
        audit.AuditRecord(audit.STAGE_CURATION, entity_name, operation, audit.SUCCESS, utc_now(), silver_count=rows),
    ])


def version_report(lake: Lakehouse, entity_name: str, keys, total: str) -> DataFrame:
    """Each version that is kept: what made it, its rows against the version before, and the sum of column ``total``.

    A restored version has the files of an earlier one, so a step back is the reverse of the step there.
    """
    spark, name = lake.spark, lake.silver_table(lake.entity(entity_name))
    places = {number: entry["place"] for number, entry in buckets.noted(spark, name).items()}
    before, last, rows, steps = None, None, [], {}
    for number, operation in versions.known(spark, name).items():
        after = versions.read(spark, name, number)
        amount = after.agg(F.sum(total).cast("decimal(23,2)")).first()[0]
        step = (last, places[number])
        if step[::-1] in steps:
            there, added, removed, changed = steps[step[::-1]]
            steps[step] = (there - added + removed, removed, added, changed)
        else:
            steps[step] = tuple(versions.differences(before, after, keys).first())
        rows.append((number, operation, *steps[step], amount))
        before, last = after, places[number]
    counts = ", ".join(f"{c} bigint" for c in versions.COUNTS)
    return spark.createDataFrame(rows, f"version int, operation string, {counts}, total_{total.lower()} decimal(23,2)")
