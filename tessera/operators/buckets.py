"""Tables stored in buckets, of which a write replaces only those it touches.

A row's bucket follows from the hash of its key.  Each bucket is a folder, and the
table's location is a pattern that names the folders of all its buckets.  A write puts
new folders beside the old ones and then changes the location in one step, so a load
that fails midway leaves the table as it was, a query that is already running reads
the folders it started with, and the files of other buckets are never touched.

Files may hold columns that the table does not declare.  They are its sources: ids of
the rows that a row was made from, which later writes need to find it again.

A table made in any other way is one with a single bucket.  There must be a single
writer per table.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import run_token, scratch_folder
from tessera.sources.catalog import quote

BUCKET = "_bucket"
#: Buckets of a new table.  A bucket should hold about a gigabyte, so tables that will be large need more.
BUCKETS = 16
#: Every write makes new files, so they should be small: zstd takes less room for keys and addresses than Spark's default.
CODEC = "zstd"
PROPERTY = "tessera.buckets"
#: Properties that keep earlier contents of a table (``tessera.operators.versions``).
VERSION, LAST_VERSION = "tessera.version.", "tessera.last_version"
#: Seconds for which replaced folders stay, so that queries reading them can finish.
KEEP_SECONDS = 600
#: Folders that this process made and has replaced since, with the time.
_replaced: dict[str, float] = {}
#: Folders of table content that this process made and that are in use.
_made: set[str] = set()


@dataclass(frozen=True)
class Layout:
    """Keys that decide a row's bucket, the number of buckets, and the source columns in the files."""

    keys: tuple[str, ...] = ()
    count: int = 1
    sources: str = ""

    def bucket(self) -> Column:
        if not self.keys:
            return F.lit(0)
        return F.pmod(F.xxhash64(*[quote(k) for k in self.keys]), F.lit(self.count)).cast("int")


def location(spark: SparkSession, name: str) -> str:
    """The folder, or the pattern of folders, that holds the table's files."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[-1]["data_type"].rstrip("/")


def table(spark: SparkSession, name: str) -> DataFrame:
    """The table as it is now, also if another session (such as a stream's) has written it since this one read it."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def layout(spark: SparkSession, name: str) -> Layout:
    found = properties(spark, name)
    if PROPERTY not in found:
        return Layout()
    stored = json.loads(found[PROPERTY])
    return Layout(tuple(stored["keys"]), stored["count"], stored["sources"])


def folders(spark: SparkSession, name: str) -> dict[int, str]:
    """The folder of each bucket that has rows."""
    return folders_at(location(spark, name))


def folders_at(place: str) -> dict[int, str]:
    """The bucket folders that a location names."""
    pattern = re.fullmatch(r"(.*)/\{(.*)\}", place)
    if not pattern:
        return {} if place.endswith("/empty") else {0: place}
    root, names = pattern.groups()
    return {int(folder.rsplit("=", 1)[-1]): f"{root}/{folder}" for folder in names.split(",") if folder}


def noted(spark: SparkSession, name: str) -> dict[int, dict[str, str]]:
    """The versions that are kept: the operation that made each, and its place."""
    found = properties(spark, name)
    return {int(k.removeprefix(VERSION)): json.loads(v) for k, v in found.items() if k.startswith(VERSION)}


def held_folders(spark: SparkSession, name: str) -> set[str]:
    """Folders that kept versions use."""
    return {path for entry in noted(spark, name).values() for path in folders_at(entry["place"]).values()}


def schema(spark: SparkSession, name: str) -> T.StructType:
    """The table's columns, then its sources."""
    sources = layout(spark, name).sources
    return T.StructType([*spark.table(name).schema.fields, *(T.StructType.fromDDL(sources).fields if sources else [])])


def read(spark: SparkSession, name: str, buckets: Collection[int] | None = None) -> DataFrame:
    """Rows of some buckets (by default all), with their sources."""
    if not layout(spark, name).keys:
        return table(spark, name)
    chosen = [path for b, path in folders(spark, name).items() if buckets is None or b in buckets]
    reader = spark.read.schema(schema(spark, name))
    return reader.parquet(*chosen) if chosen else spark.createDataFrame([], schema(spark, name))


def touched(rows: DataFrame, how: Layout) -> list[int]:
    """The buckets in which ``rows`` lie."""
    return [r[0] for r in rows.select(how.bucket()).distinct().collect()]  # as many numbers as buckets at most


def rows_in(rows: DataFrame, how: Layout) -> dict[int, int]:
    """How many of ``rows`` lie in each bucket that has any."""
    return dict(map(tuple, rows.select(how.bucket().alias(BUCKET)).groupBy(BUCKET).count().collect()))  # one row for each bucket


def create(
    df: DataFrame, name: str, keys: Sequence[str], count: int, sources: Sequence[str] = (), *, gather: bool = True
) -> None:
    """Create table ``name`` from ``df`` in ``count`` buckets by ``keys``; ``sources`` are kept in its files only.

    Without ``gather``, rows are not shuffled for the write (see ``replace``).
    """
    spark = df.sparkSession
    hidden = ", ".join(f"{quote(c)} {df.schema[c].dataType.simpleString()}" for c in sources)
    visible = [f for f in df.schema.fields if f.name not in sources]
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in visible)
    how = json.dumps({"keys": list(keys), "count": count, "sources": hidden}).replace("'", "\\'")
    root = f"{_database_folder(spark, name)}/{_plain(name)}-{run_token()}"
    # The rows come first: if they fail, there is no table.
    fresh = _write(df.select(*[quote(f.name) for f in visible], *[quote(c) for c in sources]), f"{root}/{run_token()}", Layout(tuple(keys), count, hidden), gather)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet TBLPROPERTIES ('{PROPERTY}' = '{how}')")
    point_to(spark, name, _pattern(root, fresh))


def prepare(
    rows: DataFrame, name: str, buckets: Iterable[int] | None = None, fmt: str = "parquet", *, gather: bool = True
) -> str:
    """Write ``rows`` as the next content of some buckets (by default all); the location to give to ``point_to``."""
    spark = rows.sparkSession
    before, how = folders(spark, name), layout(spark, name)
    gone = set(before if buckets is None else buckets)
    if not how.keys:
        old = location(spark, name)
        place = f"{old.rsplit('/', 1)[0]}/{_plain(name)}-{run_token()}"
        rows.write.format(fmt).save(place)
        _made.add(place)
        return place
    root = _root(location(spark, name))
    after = {b: path for b, path in before.items() if b not in gone} | _write(rows, f"{root}/{run_token()}", how, gather)
    return _pattern(root, after)


def replace(
    rows: DataFrame, name: str, buckets: Iterable[int] | None = None, fmt: str = "parquet", *, gather: bool = True
) -> None:
    """Make ``rows`` the whole content of some buckets (by default all); they may be computed from the table.

    ``rows`` hold the table's columns and sources; further ones are added to the table if all buckets are replaced.

    The rows of a bucket are gathered in few files, which shuffles all rows once.  Without ``gather``,
    each task writes the rows that it has: for large loads, whose files are large enough anyway.
    """
    spark = rows.sparkSession
    place = prepare(rows, name, buckets, fmt, gather=gather)
    known = set(schema(spark, name).names)
    added = [f for f in rows.schema.fields if f.name not in known]
    if added:
        columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
    point_to(spark, name, place)


def own(spark: SparkSession, name: str) -> None:
    """Remember that this process made the folders of table ``name``."""
    _made.update(folders(spark, name).values())


def exchange(name: str, mark: Callable[[DataFrame], DataFrame], fresh: DataFrame) -> tuple[int, int]:
    """Replace the rows for which ``mark`` adds a true column ``changed`` by ``fresh``.

    Only buckets that lose or gain rows are written.  Returns how many rows went and came.
    """
    spark = fresh.sparkSession
    how, columns = layout(spark, name), schema(spark, name)
    with scratch_folder(spark, "exchange") as work:
        fresh.select(*[F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in columns.fields]).write.parquet(work)
        fresh = spark.read.schema(columns).parquet(work)
        gone, come = rows_in(mark(read(spark, name)).where("changed"), how), rows_in(fresh, how)
        hit = gone.keys() | come.keys()
        if hit:
            kept = mark(read(spark, name, hit)).where("NOT changed").select(*[quote(c) for c in columns.names])
            replace(kept.unionByName(fresh), name, hit, gather=len(hit) == 1)
    return sum(gone.values()), sum(come.values())


def point_to(spark: SparkSession, name: str, place: str) -> None:
    """Let the table hold what lies at ``place``, a location that it has or had; what it no longer uses ages from now."""
    before = set(folders(spark, name).values())
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{_escaped(place)}'")
    spark.catalog.refreshTable(name)
    after = set(folders(spark, name).values())
    for path in after:
        _replaced.pop(path, None)
    retire(spark, before - after - held_folders(spark, name))


def retire(spark: SparkSession, unused: set[str]) -> None:
    """Let folders that nothing uses any more age from now; delete those that have aged long enough."""
    for path in unused & _made:
        _replaced[path] = time.monotonic()
    clear_replaced(spark)


def clear_replaced(spark: SparkSession, keep_seconds: float | None = None) -> None:
    """Delete folders that this process made and replaced more than ``keep_seconds`` ago."""
    oldest = time.monotonic() - (KEEP_SECONDS if keep_seconds is None else keep_seconds)
    for path in [p for p, since in _replaced.items() if since <= oldest]:
        _files(spark, path).delete(_path(spark, path), True)
        del _replaced[path]
        _made.discard(path)


def unused_folders(spark: SparkSession, name: str) -> list[str]:
    """Folders beside the table's buckets that it no longer uses, whoever made them: an operator may delete old ones."""
    root, used = _root(location(spark, name)), set(folders(spark, name).values()) | held_folders(spark, name)
    found = [str(s.getPath()) for s in _files(spark, root).globStatus(_path(spark, f"{root}/*/{BUCKET}=*"))]
    plain = {re.sub("^file:/*", "/", path) for path in used}
    return sorted(path for path in found if re.sub("^file:/*", "/", path) not in plain)


# ------------------------------------------------------------------ files

def _write(rows: DataFrame, folder: str, how: Layout, gather: bool) -> dict[int, str]:
    """Write ``rows`` by bucket below the new ``folder``; the folder of each bucket."""
    spark = rows.sparkSession
    rows = rows.withColumn(BUCKET, how.bucket())
    if gather:  # full buckets are spread over several tasks, small ones share a task
        rows = rows.hint("rebalance", F.col(BUCKET))
    rows.write.partitionBy(BUCKET).parquet(folder, compression=CODEC)
    names = [s.getPath().getName() for s in _files(spark, folder).listStatus(_path(spark, folder)) if s.isDirectory()]
    written = {int(n.rsplit("=", 1)[-1]): f"{folder}/{n}" for n in names}
    _made.update(written.values())
    return written


def _pattern(root: str, buckets: dict[int, str]) -> str:
    if not buckets:
        return f"{root}/empty"
    return f"{root}/{{{','.join(path.removeprefix(f'{root}/') for _, path in sorted(buckets.items()))}}}"


def _root(place: str) -> str:
    return place.split("/{", 1)[0].removesuffix("/empty")


def _database_folder(spark: SparkSession, name: str) -> str:
    database = name.rsplit(".", 1)[0] if "." in name else quote(spark.catalog.currentDatabase())
    rows = spark.sql(f"DESCRIBE DATABASE {database}").where("info_name = 'Location'").collect()
    return rows[0]["info_value"].rstrip("/")


def _plain(name: str) -> str:
    return name.rsplit(".", 1)[-1].strip("`")


def _escaped(place: str) -> str:
    return place.replace("'", "\\'")


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _files(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
