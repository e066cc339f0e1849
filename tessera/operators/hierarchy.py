"""Parent-link hierarchies: top-level ancestor, depth and loops, and subtree totals.

The walk from a node follows its parent while the parent exists.  Instead of one
join per level (as many rounds as the deepest chain), pointers are doubled: in
round k every unfinished node jumps to the ancestor 2^k steps up by one join
with the jump table of the previous round, so chains of any length resolve in
about log2(depth) rounds.  Round k finishes the nodes at depths from 2^(k-1) to
2^k - 1, so a round that finishes none leaves only nodes on, or behind, a loop,
and the walk ends.  Each round's table is checkpointed to the shared checkpoint
folder, so lineage stays short and a lost executor does not replay earlier rounds.

Subtree totals double sums in the same way: in round k every node adds its sum so
far to its ancestor 2^k steps up.  There is one row per node, however deep the
chains are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed


@dataclass
class Walk:
    """Result of a hierarchy walk.

    ``resolved``: node, root, depth, in_cycle (one row per node).
    ``parents``: (id, anc), every node with a known parent and that parent.
    """

    resolved: DataFrame
    parents: DataFrame


def walk_hierarchy(nodes: DataFrame, node: str = "ProjectId", parent: str = "ParentProjectId") -> Walk:
    """Resolve every node's top-level ancestor and depth; flag nodes on or into loops.

    ``nodes`` must hold one row per non-NULL ``node``.  A parent that is NULL or
    names no node ends the walk at the current node.
    """
    ids = nodes.select(F.col(node).alias("id")).where(F.col("id").isNotNull())
    links = nodes.select(F.col(node).alias("id"), F.col(parent).alias("p")).where(F.col("id").isNotNull())
    known = ids.select(F.col("id").alias("p"))
    # First pointer: the parent when it exists, else none (the node is a root).
    step = checkpointed(
        links.join(known.withColumn("_ok", F.lit(True)), "p", "left").select(
            "id",
            F.when(F.col("_ok"), F.col("p")).alias("up"),
        )
    )
    # state: id, anc (current ancestor), dist (steps to it), done (anc is a root)
    state = step.select(
        "id",
        F.coalesce("up", "id").alias("anc"),
        F.when(F.col("up").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("up").isNull().alias("done"),
    )
    state = checkpointed(state)
    finished = [state.where("done")]
    active = state.where(~F.col("done"))
    while not active.isEmpty():
        # Ancestor pointers of every node (finished ones point at their root).
        table = state.select(F.col("id").alias("anc"), F.col("anc").alias("anc2"),
                             F.col("dist").alias("dist2"), F.col("done").alias("done2"))
        moved = active.join(table, "anc", "inner").select(
            "id", F.col("anc2").alias("anc"), (F.col("dist") + F.col("dist2")).alias("dist"), F.col("done2").alias("done")
        )
        moved = checkpointed(moved)
        if moved.where("done").isEmpty():
            break
        finished.append(moved.where("done"))
        active = moved.where(~F.col("done"))
        state = _union(finished).unionByName(active)
    done = _union(finished)
    looped = active.select("id").withColumn("_loop", F.lit(True))
    resolved = ids.join(done, "id", "left").join(looped, "id", "left").select(
        F.col("id"),
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.coalesce(F.col("_loop"), F.lit(False)) | F.col("done").isNull(),
    ).toDF("id", "root_id", "depth", "in_cycle")
    return Walk(resolved, step.where(F.col("up").isNotNull()).select("id", F.col("up").alias("anc")))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def subtree_totals(walk: Walk, values: DataFrame, node: str, value: str) -> DataFrame:
    """Per loop-free node: descendants at any depth and the sum of ``value`` over it and them.

    A node's descendants are the loop-free nodes whose walk visits it.  NULL
    values are left out of a sum; a sum of nothing else is NULL.
    """
    total = values.agg(F.sum(value)).schema[0].dataType
    free = walk.resolved.where(~F.col("in_cycle")).select("id")
    sums = checkpointed(free.join(values.select(F.col(node).alias("id"), F.col(value).cast(total).alias("total")), "id", "left")
                        .withColumn("nodes", F.lit(1).cast("long")))
    jumps = checkpointed(walk.parents.join(free, "id"))
    while not jumps.isEmpty():
        lifted = jumps.join(sums, "id").select(F.col("anc").alias("id"), "total", "nodes")
        sums = checkpointed(
            sums.unionByName(lifted).groupBy("id").agg(F.sum("total").cast(total).alias("total"), F.sum("nodes").alias("nodes"))
        )
        further = jumps.select(F.col("id").alias("anc"), F.col("anc").alias("far"))
        jumps = checkpointed(jumps.join(further, "anc").select("id", F.col("far").alias("anc")))
    return sums.select(F.col("id").alias(node), (F.col("nodes") - 1).alias("descendant_count"), F.col("total").alias("subtree_total"))
