"""Near copies: a similarity join on word n-grams by prefix filtering.

A document's set holds the hashes of its distinct n-grams.  Two documents link
when the Jaccard index of their sets reaches the threshold; linked documents,
directly or through others, form a component.

* Documents with equal sets are one node from the start.
* All documents' n-grams are ordered alike, rare first, by counts over the whole
  corpus in a table of fixed size.  Two sets that link share an n-gram among the
  first ``size - ceil(threshold * size) + 1`` of each (the prefix), so only these
  are shuffled.
* Nodes that share a prefix n-gram are candidates if their sizes allow a link
  (length filter) and enough n-grams follow the shared one (positional filter).
* Of an n-gram's nodes, only those that these two filters leave a partner take part.
* Before pairs are made and full sets fetched, the n-grams counted by class bound
  how much two sets must differ (suffix filter).  What passes is compared exactly, each pair once.

A group of linked copies never expands into all of its pairs.  In a few turns
every node is compared with nodes that lead many of its n-grams, and the links
found are closed to components.  Then pairs are formed only between different
components, which loses no link: a pair inside a component is connected already.

NULL texts and texts without words have an empty set and link with nothing.
Rows with a NULL id take part, and a component's name is the smallest id that is
not NULL.  Repeated rows are copies of each other.
"""

from __future__ import annotations

import gc
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.word_hashes import ngram_sets, node_of
from tessera.session import checkpointed, scratch_folder

#: The table of counts has 2 ** BITS entries, whatever the corpus holds.
BITS = 21
_PART = 1 << 17
#: N-grams with at least so many documents are split.
HOT = 20_000
CLASSES = 128
#: Classes of which only the parity is kept, one bit each.  The more, the longer the texts that they tell apart.
PARITIES = 1024
#: Turns in which nodes are compared with leaders, and leaders per node and turn, before the remaining pairs are formed.
TURNS = 3
LEADERS = 4
#: N-grams of a set by which pairs are recognized that were made before.
FIRST = 16


@dataclass(frozen=True)
class Join:
    """Words of an n-gram, the threshold in hundredths, and the number of documents from which an n-gram is split."""

    words: int = 5
    percent: int = 75
    hot: int = HOT

    def prefix(self, size: int) -> int:
        return size - -(-self.percent * size // 100) + 1


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - BITS)).astype(np.int64)


def _parts(counts: np.ndarray) -> pa.RecordBatch:
    blocks = [zlib.compress(b.tobytes(), 1) for b in counts.reshape(-1, _PART)]
    return pa.RecordBatch.from_pydict({"part": pa.array(range(len(blocks)), pa.int32()), "counts": pa.array(blocks, pa.binary())})


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
    if sums:
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(list(sums), pa.int32()), "counts": pa.array([zlib.compress(s.tobytes(), 1) for s in sums.values()], pa.binary()),
        })


def _count(rows: DataFrame, values: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> np.ndarray:
    """How many of the values fall into each entry of the table; tasks add up their own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for each in values(batch):
                np.add.at(counts, _bucket(each), 1)
        yield _parts(counts)

    schema = "part int, counts binary"
    summed = rows.mapInArrow(count, schema)
    for key in (["part", F.pmod(F.xxhash64("counts"), F.lit(32))], ["part"]):
        summed = summed.repartition(*key).mapInArrow(_add_parts, schema)
    total = np.zeros((1 << BITS) // _PART * _PART, np.int64).reshape(-1, _PART)
    for row in summed.collect():  # 2 ** BITS numbers at most
        total[row["part"]] += np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    return total.ravel()


def _classes(grams: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    return np.bincount((grams % np.uint64(classes)).astype(np.int64), minlength=classes)


def _odd(grams: np.ndarray) -> list[int]:
    """Which of ``PARITIES`` classes have an odd count, as bits of whole numbers."""
    return np.packbits((_classes(grams, PARITIES) & 1).astype(bool)).view(np.int64).tolist()


def _members(docs: DataFrame, join: Join) -> DataFrame:
    """doc_id, size of the set, node, n-grams counted by class, and classes with an odd count of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(ngram_sets(batch["text"], join.words))
            counts = list(map(_classes, sets))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "size": pa.array(map(len, sets), pa.int32()),
                "node": pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                "classes": pa.array([np.minimum(c, 255).astype(np.uint8).tobytes() for c in counts], pa.binary()),
                "odd": pa.array(map(_odd, sets), pa.list_(pa.int64())),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, size int, node bigint, classes binary, odd array<bigint>")


def _postings(docs: DataFrame, join: Join, counts: np.ndarray) -> DataFrame:
    """The prefix of every set: gram, node, size, position, the number of the gram's parts, and the own part."""
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = shared.value, set()
        for batch in batches:
            for start in range(0, len(batch), 500):
                columns: list[list[np.ndarray]] = [[], [], [], [], [], []]
                for grams in ngram_sets(batch["text"].slice(start, 500), join.words):
                    node = node_of(grams)
                    if not len(grams) or node in seen:
                        continue
                    seen.add(node)
                    often = counts[_bucket(grams)]
                    first = np.argsort(often, kind="stable")[: join.prefix(len(grams))]
                    parts = often[first] // join.hot + 1
                    for column, values in zip(columns, (
                        grams[first].view(np.int64), np.full(len(first), node), np.full(len(first), len(grams)),
                        np.arange(len(first)), parts, (node & 0xFFFFFF) % parts,
                    ), strict=True):
                        column.append(values)
                if columns[0]:
                    arrays = [np.concatenate(c) for c in columns]
                    yield pa.RecordBatch.from_pydict({
                        name: pa.array(a, kind) for name, a, kind in zip(
                            ("gram", "node", "size", "position", "parts", "split"), arrays,
                            (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32()), strict=True,
                        )
                    })

    return docs.select("text").mapInArrow(run, "gram bigint, node bigint, size int, position int, parts int, split int")


def _may_link(a: str, b: str, join: Join) -> Column:
    """Length filter, and positional filter for the first n-gram that two prefixes share."""
    x, y = F.col(f"{a}.size").cast("bigint"), F.col(f"{b}.size").cast("bigint")
    rest = F.least(x - F.col(f"{a}.position"), y - F.col(f"{b}.position"))
    lengths = (100 * x >= join.percent * y) & (100 * y >= join.percent * x)
    return lengths & ((100 + join.percent) * rest >= join.percent * (x + y))


def _key() -> Column:
    """A number for a document's id; documents without an id share one."""
    return F.xxhash64("doc_id").alias("key")


def _free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps now.

    Spark deletes them once the JVM has collected the plans that made them, which a
    session with a large heap may not do before its disks are full.
    """
    gc.collect()
    spark._jvm.System.gc()


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` written to a new place below ``folder`` and read again; what made them is no longer needed.

    Files are read in as few tasks as their size asks for, so steps on few rows stay cheap.
    """
    spark, path = rows.sparkSession, f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    _free_shuffles(spark)
    return spark.read.schema(rows.schema).parquet(path)


def _sets(docs: DataFrame, join: Join, nodes: DataFrame) -> DataFrame:
    """The set of every node in ``nodes``, which also holds the key of a document with that set.

    Only documents whose key may be wanted are split into n-grams again.
    """
    wanted = _count(nodes.select("node", "key"), lambda batch: [c.to_numpy().view(np.uint64) for c in batch.columns])
    shared = docs.sparkSession.sparkContext.broadcast(wanted > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = shared.value, set()
        for batch in batches:
            batch = batch.filter(pa.array(wanted[_bucket(batch["key"].to_numpy().view(np.uint64))]))
            found = []
            for grams in ngram_sets(batch["text"], join.words):
                node = node_of(grams)
                if len(grams) and node not in seen and wanted[_bucket(np.array([node]).view(np.uint64))[0]]:
                    seen.add(node)
                    found.append((node, grams.tobytes()))
            nodes, sets = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "grams": pa.array(sets, pa.binary())})

    found = docs.select("text", _key()).mapInArrow(run, "node bigint, grams binary")
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _compare(pairs: DataFrame, sets: DataFrame, column: Column, accept: Callable[[Any, Any], bool]) -> DataFrame:
    """The pairs (a, b) whose values of ``column`` are accepted."""
    both = pairs.join(sets.select(F.col("node").alias("a"), column.alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), column.alias("y")), "b"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [accept(x.as_py(), y.as_py()) for x, y in zip(batch["x"], batch["y"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return both.select("a", "b", "x", "y").mapInArrow(run, "a bigint, b bigint")


def _links(docs: DataFrame, pairs: DataFrame, members: DataFrame, join: Join, folder: str) -> DataFrame:
    """The pairs that link, stored in ``folder``.  Full sets are made only for pairs that the classes leave open."""
    def near(x: dict, y: dict) -> bool:
        odd = np.bitwise_count(np.array(x["odd"]).view(np.uint64) ^ np.array(y["odd"]).view(np.uint64)).sum(dtype=np.int64)
        size = x["size"] + y["size"]
        if (100 + join.percent) * odd > (100 - join.percent) * size:
            return False
        x, y = (np.frombuffer(z["classes"], np.uint8).astype(np.int64) for z in (x, y))
        return max(x.max(), y.max()) == 255 or (100 + join.percent) * np.abs(x - y).sum() <= (100 - join.percent) * size

    def equal(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        common = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * common >= join.percent * (len(x) + len(y) - common)

    nodes = members.where(F.col("node").isNotNull()).dropDuplicates(["node"])
    with scratch_folder(docs.sparkSession, "pairs") as own:
        open_ = _stored(_compare(pairs, nodes, F.struct("size", "classes", "odd"), near), own)
        ends = open_.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = _stored(nodes.select("node", _key()).join(ends, "node"), own)
        sets = _stored(_sets(docs, join, wanted), own)
        return _stored(_compare(open_, sets, F.col("grams"), equal), folder)


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), stored in ``folder``; the component is its smallest node.

    Each round hangs every node's neighbours on the smallest node around it and
    then follows the pointers, so chains shrink by more than half.
    """
    edges = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = _stored(edges, folder)
    state = _stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), folder)
    while True:
        near = edges.join(state.select(F.col("node").alias("b"), "component"), "b").select(F.col("a").alias("node"), "component")
        # A node's root learns what the node's neighbours know.
        roots = near.join(state.select("node", F.col("component").alias("root")), "node").select(F.col("root").alias("node"), "component")
        jumps = state.join(state.select(F.col("node").alias("component"), F.col("component").alias("up")), "component").select(
            "node", F.col("up").alias("component"), F.col("component").alias("before")
        )
        after = _stored(
            jumps.unionByName(near.unionByName(roots), allowMissingColumns=True).groupBy("node")
            .agg(F.min("component").alias("component"), F.max("before").alias("before")), folder
        )
        state = after.select("node", "component")
        if after.where("component != before").isEmpty():
            return state


def _shared_postings(docs: DataFrame, join: Join) -> DataFrame:
    """Postings of n-grams with more than one node, and all postings of n-grams that are split."""
    counts = _count(docs.select("text"), lambda batch: ngram_sets(batch["text"], join.words))
    _free_shuffles(docs.sparkSession)
    group = Window.partitionBy("gram", "split")
    # A node that is alone in its part, the first one included, may meet others of the n-gram's nodes in another part.
    shared = (F.min("node").over(group) != F.max("node").over(group)) | (F.col("parts") > 1)
    return _postings(docs, join, counts).withColumn("shared", shared).where("shared").select("gram", "node", "size", "position")


def _still_open(postings: DataFrame, join: Join) -> DataFrame:
    """Postings by which their node may still link with a node of another component.

    Most n-grams that texts share come from common passages, at places where the positional filter
    leaves no pair.  Each posting is tested against the first position of every size among the n-gram's
    nodes, not against all nodes, so frequent n-grams stay cheap.  What has no partner now gets none later,
    as components only grow.
    """
    sizes = postings.groupBy("gram", "size").agg(
        F.min("position").alias("position"), F.min("component").alias("least"), F.max("component").alias("greatest")
    )
    other = (F.col("x.component") != F.col("y.least")) | (F.col("x.component") != F.col("y.greatest"))
    return postings.alias("x").join(
        sizes.alias("y"), (F.col("x.gram") == F.col("y.gram")) & other & _may_link("x", "y", join), "left_semi"
    )


def _led_pairs(postings: DataFrame, join: Join, turn: int) -> DataFrame:
    """For every node, up to ``LEADERS`` nodes of other components that lead most of its n-grams this turn."""
    leaders = postings.groupBy("gram").agg(
        F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("order"), "node", "size", "position", "component")).alias("y")
    )
    pairs = postings.select("gram", F.struct("node", "size", "position", "component").alias("x")).join(leaders, "gram")
    often = (
        pairs.where("x.component != y.component").where(_may_link("x", "y", join))
        .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("n"), "b"))
    led = often.withColumn("rank", rank).where(F.col("rank") <= LEADERS)
    return led.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _open_pairs(postings: DataFrame, members: DataFrame, join: Join) -> DataFrame:
    """All pairs of nodes with a common n-gram that lie in different components and may link.

    Every n-gram that only one of two sets holds turns one class from odd to even or back.
    So the sets differ in at least as many n-grams as there are classes that are odd in one of them
    only, and texts that merely share a passage are told apart before they make a pair.

    A pair is made at its first common n-gram only.  To know it, postings carry the first
    ``FIRST`` of the node's n-grams that are still open; a pair with nothing in common there is made at each n-gram it shares.
    """
    odd = members.where(F.col("node").isNotNull()).dropDuplicates(["node"]).select("node", "odd")
    grams = F.slice(F.array_sort(F.collect_list(F.struct("position", "gram"))), 1, FIRST)["gram"]
    firsts = postings.groupBy("node").agg(grams.alias("firsts"))
    postings = postings.join(odd, "node").join(firsts, "node")
    across = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") < F.col("y.component"))
    differ = reduce(add, [F.bit_count(F.col("x.odd")[i].bitwiseXOR(F.col("y.odd")[i])) for i in range(PARITIES // 64)])
    close = (100 + join.percent) * differ <= (100 - join.percent) * (F.col("x.size") + F.col("y.size")).cast("bigint")
    common = F.array_intersect("x.firsts", "y.firsts")
    once = F.coalesce(F.get(common, F.lit(0)) == F.col("x.gram"), F.lit(True))
    a, b = F.col("x.node"), F.col("y.node")
    return postings.alias("x").join(postings.alias("y"), across & close & _may_link("x", "y", join) & once).select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    ).distinct()


def find_near_copies(docs: DataFrame, join: Join = Join()) -> DataFrame:
    """doc_id, n_shingles and component_id of every document."""
    spark = docs.sparkSession
    with scratch_folder(spark, "near-copies") as folder:
        members = _stored(_members(docs, join), folder)
        with scratch_folder(spark, "postings") as own:
            postings = _stored(_shared_postings(docs, join), own).withColumn("component", F.col("node"))
            postings = _stored(_still_open(postings, join), folder)
        pairs = _stored(_led_pairs(postings, join, 0), folder)
        compared, links = pairs, _links(docs, pairs, members, join, folder)
        joined = components(links, folder)
        for turn in range(1, TURNS + 1):
            placed = postings.drop("component").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
            postings = _stored(_still_open(placed, join), folder)
            pairs = _led_pairs(postings, join, turn) if turn < TURNS else _open_pairs(postings, members, join)
            pairs = _stored(pairs.join(compared, ["a", "b"], "left_anti"), folder)
            compared = compared.unionByName(pairs)
            found = None if pairs.isEmpty() else _links(docs, pairs, members, join, folder)
            if found is not None and not found.isEmpty():
                links = links.unionByName(found)
                joined = components(links, folder)
        named = members.drop("classes", "odd").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
        names = named.where(F.col("node").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("component_id"))
        return checkpointed(named.join(names, "component", "left").select(
            "doc_id", F.col("size").cast("bigint").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
        ))


def keep_one_of_each(docs: DataFrame, join: Join = Join()) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Documents without an id cannot be told apart and stay.
    """
    dropped = find_near_copies(docs, join).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
