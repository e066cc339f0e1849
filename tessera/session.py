"""Session settings and shared scratch locations.

Jobs run with UTC as the session time zone: timestamps are stored in UTC and the
date and second-truncation rules are defined in UTC.  Scratch data (staged
upserts, checkpoints that cut long lineages, stream state) lives below the
shared folder the cluster names in ``spark.checkpoint.dir``.  A local session
that names none gets one below its warehouse folder; on a cluster, where that
folder may be private to one machine, a missing setting is an error.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


class NoSharedFolder(RuntimeError):
    """A cluster session without ``spark.checkpoint.dir``."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise NoSharedFolder("set spark.checkpoint.dir to a folder that every executor can reach")
            configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir() or configured
    return current.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder; its lineage ends there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new path below the shared checkpoint folder, removed with all it holds at the end."""
    path = scratch_path(spark, label)
    try:
        yield path
    finally:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def run_token() -> str:
    """A short random token that keeps the names of one run apart from others."""
    return uuid.uuid4().hex[:10]
