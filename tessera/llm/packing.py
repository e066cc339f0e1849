"""Packing of documents into training sequences of a fixed size: best fit under conflicts.

A sequence must not hold two documents of one source, nor two of one cluster of
duplicates.  Documents are taken largest first.  The open sequences (bins) are
kept in the order of their free room, each with a bitmap of its sources and one
of its clusters; the search starts at the tightest bin that has room and goes on
to the next until the bitmaps allow the document, or opens a new bin.

Blocks of ``BLOCK`` documents are packed independently, so memory and search are
bounded and the work spreads over tasks.  Documents are dealt out by a hash of
their id, which mixes sources evenly: a source with a third of all rows has a
third of each block.  Only ids, sizes and marks are shuffled, not texts.

A document larger than a sequence is cut: full pieces fill sequences of their
own and the rest is packed, so nothing is lost.  NULL texts count as empty and
take no room.  A NULL source or cluster conflicts with nothing.  Repeated rows
are packed like other documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 8192


@dataclass
class _Bin:
    sources: int = 0
    clusters: int = 0
    used: int = 0
    items: int = 0


def _bits(marks: list) -> list[int]:
    """A bit for each mark that occurs more than once; marks that cannot conflict get none."""
    shared = [m for m, n in Counter(marks).items() if n > 1 and m is not None]
    bit = {m: 1 << i for i, m in enumerate(shared)}
    return [bit.get(m, 0) for m in marks]


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int, int]]:
    """Bin, position in the bin and offset of each item; no size may exceed ``capacity``."""
    source_bits, cluster_bits = _bits(sources), _bits(clusters)
    bins: list[_Bin] = []
    rooms: list[tuple[int, int]] = []  # (free room, bin), sorted
    placed = [(0, 0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(rooms, (sizes[i], -1))
        while at < len(rooms):
            b = bins[rooms[at][1]]
            if not (b.sources & source_bits[i] or b.clusters & cluster_bits[i]):
                break
            at += 1
        if at < len(rooms):
            number = rooms.pop(at)[1]
        else:
            number = len(bins)
            bins.append(_Bin())
        b = bins[number]
        placed[i] = (number, b.items, b.used)
        b.sources |= source_bits[i]
        b.clusters |= cluster_bits[i]
        b.used += sizes[i]
        b.items += 1
        insort(rooms, (capacity - b.used, number))
    return placed


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        while len(batch):
            part = batch.slice(0, BLOCK - rows)
            waiting.append(part)
            rows += len(part)
            batch = batch.slice(len(part))
            if rows == BLOCK:
                yield pa.Table.from_batches(waiting)
                waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting)


def pack(docs: DataFrame, size: Column, cluster: Column, capacity: int) -> DataFrame:
    """Where each piece of each document goes.

    Returns doc_id, piece (from 0), piece_start and piece_size within the
    document, sequence (its number), position and offset within the sequence.
    """
    sized = docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), cluster.cast("string").alias("cluster"),
        size.cast("bigint").alias("size"),
    )
    full = F.floor(F.col("size") / capacity)
    pieces = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("size") / capacity) - 1, F.lit(0)))
    cut = sized.withColumn("piece", F.explode(pieces)).select(
        "doc_id", "source", "cluster", F.col("piece").cast("int").alias("piece"),
        (F.col("piece") * capacity).alias("piece_start"),
        F.when(F.col("piece") < full, F.lit(capacity)).otherwise(F.col("size") % capacity).cast("bigint").alias("piece_size"),
    )
    # Sorted, so that a repeated task packs the same blocks again.
    dealt = cut.repartition(F.xxhash64("doc_id", "piece")).sortWithinPartitions(
        F.xxhash64("doc_id", "piece"), "doc_id", "piece", "cluster", "source", "piece_size"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for block in _blocks(batches):
            columns = [block[name].to_pylist() for name in ("piece_size", "source", "cluster")]
            bins, positions, offsets = zip(*best_fit(*columns, capacity), strict=True)
            out = block.drop_columns(["source", "cluster"])
            out = out.append_column("sequence", pa.array([first + b for b in bins], pa.int64()))
            out = out.append_column("position", pa.array(positions, pa.int32()))
            out = out.append_column("offset", pa.array(offsets, pa.int64()))
            first += max(bins) + 1
            yield from out.to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.mapInArrow(
        run, f"doc_id {kind}, piece int, piece_start bigint, piece_size bigint, sequence bigint, position int, offset bigint"
    )
