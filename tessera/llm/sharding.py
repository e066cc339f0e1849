"""Weighted rendezvous sharding of records by a stable key.

Every (key, shard) pair gets a hash that is turned into a score
``-weight / ln(u)``, ``u`` uniform in (0, 1); a record lives in the shard with
its highest score.  The scores of existing shards do not depend on how many
shards there are, so a further shard only takes records into itself (its share
by weight), and removing one only moves the records it held.

Records of a shard are numbered without gaps.  No task ever numbers a whole
shard: keys are spread over a fixed number of blocks, rows are numbered within
(shard, block), and the block's offset comes from a table of at most
``shards * blocks`` counts, which is small enough to broadcast.

NULL keys count as one more key value.  Rows with equal keys go to the same
shard and get different slots; among fully equal rows the order is arbitrary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 1024
#: Hashes are cut to this many bits, so that they are exact as doubles.
_BITS = 52


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 .. len(weights) - 1) of a key; a weight of 0 takes no records."""
    if not any(w > 0 for w in weights):
        raise ValueError("no shard has a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        if weight < 0:
            raise ValueError("weights cannot be negative")
        if weight:
            # The key comes second: it is the part that must be mixed into the seeded state last.
            bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 64 - _BITS)
            uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << _BITS))
            scores.append(F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(rows: DataFrame, shard: str, key: str, slot: str, blocks: int = BLOCKS) -> DataFrame:
    """``rows`` with ``slot`` numbering the rows of each shard from 0 without gaps."""
    block = F.pmod(F.xxhash64(F.lit("block"), F.col(key)), F.lit(blocks)).cast("int")
    blocked = rows.withColumn("_block", block)
    before = Window.partitionBy("_shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        blocked.groupBy(F.col(shard).alias("_shard"), "_block")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy(shard, "_block").orderBy(key)
    numbered = blocked.withColumn("_at", F.row_number().over(inside) - 1)
    same = (F.col(shard) == F.col("_shard")) & (numbered["_block"] == offsets["_block"])
    return numbered.join(F.broadcast(offsets), same).select(
        *[numbered[c] for c in rows.columns], (F.col("_offset") + F.col("_at")).cast("bigint").alias(slot)
    )


def shard_documents(docs: DataFrame, shards: int, *, weights: Sequence[float] | None = None) -> DataFrame:
    """Shard, slot and size of every document, and its shard if there were one more.

    ``size`` is the text's UTF-8 bytes plus 1 (NULL text: 1).  The further
    shard of ``grown_shard`` has the weight 1.
    """
    weights = list(weights or [1.0] * shards)
    if len(weights) != shards:
        raise ValueError("give one weight for each shard")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), weights).alias("shard"),
        shard_of(F.col("doc_id"), [*weights, 1.0]).alias("grown_shard"),
    )
    return with_slots(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
