"""Benchmark decontamination: training texts that contain passages of test items.

Words are runs of a-z, 0-9 and anything beyond ASCII; A-Z count as a-z.  Every run
of ten words of an item is a window; an item with fewer words is one window.  A word
of a training text is hit if it lies in an occurrence of any window.

The windows are broadcast as a set of hashes and scanned for in every text; words
are compared wherever a hash agrees.  One broadcast holds at most ``BLOCK`` windows.
A benchmark with more is taken in several blocks, with one scan of the texts for each.

NULL texts and texts without words have no windows and are never hit.  Items
without an id hit words but are not listed.  Repeated items count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.word_hashes import ngram_sets, run_hashes, word_hashes
from tessera.session import checkpointed

WINDOW = 10
#: Pairs of a window and an item that are broadcast at once.
BLOCK = 200_000
#: Words, once A-Z are written as a-z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CHUNK = 1 << 20
_BETWEEN = np.array([re.fullmatch(WORD, chr(b).lower()) is None for b in range(128)] + [False] * 128)
_FILTER_BITS = 22


class Windows:
    """A block of windows with the items they come from."""

    def __init__(self, windows: list[str], items: list):
        self.items: dict[str, set] = {}
        for window, item in zip(windows, items, strict=True):
            self.items.setdefault(window, set()).update([] if item is None else [item])
        hashes = np.array([int(h[0]) for h in ngram_sets(pa.array(self.items, pa.string()), WINDOW)], np.uint64)
        sizes = np.array([window.count(" ") + 1 for window in self.items])
        self.by_size = {int(n): np.unique(hashes[sizes == n]) for n in np.unique(sizes)}
        self.filters = {}
        for n, known in self.by_size.items():
            self.filters[n] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[n][known >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """By text, the first word and the size of each run of words whose hash is that of a window."""
        found: dict[int, list[tuple[int, int]]] = {}
        for n, known in self.by_size.items():
            if len(hashes) < n:
                continue
            runs = run_hashes(hashes, n)
            at = np.flatnonzero(self.filters[n][runs >> np.uint64(64 - _FILTER_BITS)])
            at = at[np.isin(runs[at], known)]
            text = np.searchsorted(bounds, at, "right") - 1
            inside = at + n <= bounds[text + 1]
            for t, first in zip(text[inside].tolist(), (at - bounds[text])[inside].tolist(), strict=True):
                found.setdefault(t, []).append((first, n))
        return found

    def confirm(self, text: bytes, candidates: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], set]:
        """Runs of words that are windows, joined where they touch, and the items of these windows."""
        words = re.findall(WORD, text.decode().translate(_LOWER))
        spans: list[tuple[int, int]] = []
        items: set = set()
        for first, n in candidates:
            window = " ".join(words[first : first + n])
            if window in self.items:
                spans.append((first, first + n))
                items |= self.items[window]
        return joined(spans), items


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def joined(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as fewest spans, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(window, item_id): the windows of every item, each once."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = benchmark.select("item_id", F.regexp_extract_all(lower, F.lit(f"({WORD})")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    windows = F.transform(starts, lambda i: F.array_join(F.slice("words", i, WINDOW), " "))
    return words.select(F.explode(windows).alias("window"), "item_id").distinct()


def _scan(rows: DataFrame, windows: Windows) -> DataFrame:
    """``rows`` (doc, text, n_words, spans, items) with what ``windows`` adds to the last three."""
    shared = rows.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = pc.fill_null(batch["text"], "").cast(pa.large_binary())
            n_words, all_spans, all_items = [], batch["spans"].to_pylist(), batch["items"].to_pylist()
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(texts):
                before = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, before + _CHUNK, "right")))
                chunk = texts.slice(start, end - start)
                offsets = np.append(0, ends[start:end] - before)
                hashes, bounds = word_hashes(np.frombuffer(b"".join(chunk.to_pylist()), np.uint8), offsets, _BETWEEN)
                n_words += np.diff(bounds).tolist()
                for t, candidates in known.candidates(hashes, bounds).items():
                    spans, items = known.confirm(chunk[t].as_py(), candidates)
                    spans += [(s["start"], s["end"]) for s in all_spans[start + t]]
                    all_spans[start + t] = [{"start": s, "end": e} for s, e in joined(spans)]
                    all_items[start + t] = list(items.union(all_items[start + t]))
                start = end
            yield pa.RecordBatch.from_arrays([
                batch["doc"], batch["text"], pa.array(n_words, pa.int64()),
                pa.array(all_spans, batch["spans"].type), pa.array(all_items, batch["items"].type),
            ], names=["doc", "text", "n_words", "spans", "items"])

    return rows.mapInArrow(run, rows.schema)


def _scanned(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str], block: int) -> DataFrame:
    windows = item_windows(benchmark)
    blocks = -(-windows.count() // block)
    item = benchmark.schema["item_id"].dataType.simpleString()
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in keep]).alias("doc"), F.col("text"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"), F.array().cast(f"array<{item}>").alias("items"),
    )
    for i in range(max(blocks, 1)):
        chosen = windows.where(F.pmod(F.xxhash64("window", "item_id"), F.lit(max(blocks, 1))) == i).toArrow()  # about ``block`` rows
        rows = _scan(rows, Windows(chosen["window"].to_pylist(), chosen["item_id"].to_pylist()))
        if i + 1 < blocks:
            rows = checkpointed(rows)
    return rows


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",), block: int = BLOCK) -> DataFrame:
    """The columns ``keep`` of every document, then n_words, n_hit, the hit spans (by word, end exclusive) and the items hit."""
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return _scanned(docs, benchmark, keep, block).select("doc.*", "n_words", hit.alias("n_hit"), "spans", "items")


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text: str | None, spans: list) -> str | None:
        if not len(spans):
            return text
        words = [m.span() for m in re.finditer(WORD, text.translate(_LOWER))]
        pieces, last = [], 0
        for span in spans:
            pieces.append(text[last : words[span["start"]][0]])
            last = words[span["end"] - 1][1]
        return "".join([*pieces, text[last:]])

    return pd.Series([cut(*pair) for pair in zip(texts, spans, strict=True)], dtype=object)


def remove_passages(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.5, block: int = BLOCK) -> DataFrame:
    """``docs`` without the passages found in ``benchmark``.

    A document goes if more than ``max_share`` of its words are hit; the others lose the hit words
    and what stands between these.
    """
    rows = _scanned(docs, benchmark, docs.columns, block)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    kept = rows.where(hit <= F.col("n_words") * max_share).withColumn("text", _without("text", "spans"))
    return kept.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
