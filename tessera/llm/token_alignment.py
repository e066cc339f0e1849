"""Alignment of two tokenizers over a corpus, with the most frequent partner of every token.

Each text is encoded by a byte-level BPE (side A) and by a piece model (side B).
Where a token of both sides ends at the same byte, the two are linked, and the
tokens since the last such byte form a group.  How often each pair of ids is
linked in the whole corpus tells which A id stands best for a B id.

Counting spills to the shared folder and never holds the corpus:

* Documents are encoded in runs of bounded size.  A run stores, compressed, its
  links and its distinct pairs with their own counts, dealt over radix partitions
  by B id and sorted B id first.
* Each radix partition merges the sorted pairs of all runs with a heap, at most
  ``FAN_IN`` runs at a time.  A run names a pair once, however frequent it is, so
  no pair makes a partition heavy.  As all pairs of a B id follow each other, its
  highest count is known when they end.
* The counts go back to each run in the order in which it named its pairs, and
  the run's links turn them into sums per document.

NULL and empty texts, and texts that either tokenizer does not give back byte for
byte after one leading space, have no tokens and count nowhere.  Repeated rows
count each time.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import SPLIT_PATTERN
from tessera.session import checkpointed, scratch_folder

#: Characters of text in a run, and characters whose links are found at once; a longer text is taken whole.
RUN_SIZE = 16 << 20
CALL_SIZE = 1 << 18
FAN_IN = 256
#: Radix partitions at least and at most, and the bytes of text for which there is one more.
RADIXES = (64, 4096)
RADIX_BYTES = 256 << 20
#: Ids take this many bits in the key of a pair.
_ID_BITS = 24
_ID = (1 << _ID_BITS) - 1


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def _written(ids: int, end: str) -> np.ndarray:
    out = np.empty(ids, object)
    out[:] = [f"{i}{end}" for i in range(ids)]
    return out


class TokenPair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in entry): i for entry, i in json.loads(byte_level)["model"]["vocab"].items()}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b_tokens = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.b_sizes = np.array([len(token) for token in self.b_tokens], np.int64)
        self.a_written = [_written(len(self.a_sizes), end) for end in (",", "|")]
        self.b_written = [_written(len(self.b_sizes), end) for end in (",", ";")]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both sides, or none if a side does not give the text back."""
        if text:
            whole = f" {text}".encode()
            a, b = self.a.encode_ordinary(f" {text}"), self.b.encode(text)
            if self.a.decode_bytes(a) == whole == b"".join(map(self.b_tokens.__getitem__, b)):
                return a, b
        return [], []

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int, str]]]:
        """A ids and B ids of all links in ``texts``, and per text: A tokens, B tokens, groups, digest of the groups."""
        encoded = [self.encode(text) for text in texts]
        a, b = (np.array([i for ids in side for i in ids], np.int64) for side in zip(*encoded, strict=True))
        if not len(a):
            return a, b, [(0, 0, 0, "")] * len(texts)
        # Both sides of every text have equally many bytes, so ends can be compared over all texts at once.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        at = np.searchsorted(b_ends, a_ends)
        last_a = np.flatnonzero(b_ends[at] == a_ends)
        last_b = at[last_a]
        # A group's A tokens are written before its B tokens.
        group_a, group_b = (np.searchsorted(last, np.arange(n)) for last, n in ((last_a, len(a)), (last_b, len(b))))
        place_a = np.arange(len(a)) + np.append(0, last_b + 1)[group_a]
        place_b = np.arange(len(b)) + last_a[group_b] + 1
        written = np.empty(len(a) + len(b), object)
        written[place_a], written[place_b] = self.a_written[0][a], self.b_written[0][b]
        written[place_a[last_a]], written[place_b[last_b]] = self.a_written[1][a[last_a]], self.b_written[1][b[last_b]]
        digests, a_end, b_end, groups = [], 0, 0, 0
        for ids_a, ids_b in encoded:
            start, a_end, b_end = a_end + b_end, a_end + len(ids_a), b_end + len(ids_b)
            before, groups = groups, int(np.searchsorted(last_a, a_end))
            joined = "".join(written[start : a_end + b_end])[:-1]
            digests.append((len(ids_a), len(ids_b), groups - before, hashlib.sha256(joined.encode()).hexdigest() if joined else ""))
        return a[last_a], b[last_b], digests


@lru_cache(maxsize=1)
def _token_pair(byte_level: bytes, pieces: bytes) -> TokenPair:
    return TokenPair(byte_level, pieces)


def _pack(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.tobytes())


def _unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def _run(links: list[tuple[np.ndarray, np.ndarray]], docs: list[dict], radixes: int) -> dict:
    """A run's documents, its links as places in the list of its distinct pairs, and that list by radix partition."""
    a, b = (np.concatenate(side) for side in zip(*links, strict=True))
    pairs, places, counts = np.unique((b % radixes << 2 * _ID_BITS) + (b << _ID_BITS) + a, return_inverse=True, return_counts=True)
    starts = np.searchsorted(pairs >> 2 * _ID_BITS, np.arange(radixes + 1))
    pairs &= (1 << 2 * _ID_BITS) - 1
    parts = [
        {"radix": r, "pairs": _pack(np.append(np.diff(pairs[s:e], prepend=0), counts[s:e]))}
        for r, (s, e) in enumerate(zip(starts[:-1], starts[1:], strict=True)) if s < e
    ]
    return {"run": uuid.uuid4().hex, "docs": docs, "links": _pack(places.astype(np.uint32)), "parts": parts}


def _part(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Pairs and counts of one run in one radix partition."""
    steps, counts = np.split(_unpack(packed), 2)
    return np.cumsum(steps), counts


def _merge(runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of sorted runs, each once, with summed counts."""
    def read(pairs: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
        for start in range(0, len(pairs), 1024):
            yield from zip(pairs[start : start + 1024].tolist(), counts[start : start + 1024].tolist(), strict=True)

    merged = heapq.merge(*(read(*run) for run in runs), key=itemgetter(0))
    sums = [(pair, sum(n for _, n in same)) for pair, same in groupby(merged, key=itemgetter(0))]
    return tuple(np.array(sums, np.int64).reshape(-1, 2).T)


def _count(table: pa.Table) -> pa.Table:
    """Corpus-wide counts for each run of a radix partition: twice the count, plus one if no pair of the B id has more."""
    packed = table["pairs"].to_pylist()
    merged = [_merge(map(_part, some)) for some in batched(packed, FAN_IN)]
    while len(merged) > 1:
        merged = [_merge(some) for some in batched(merged, FAN_IN)]
    pairs, counts = merged[0]
    firsts = np.flatnonzero(np.diff(pairs >> _ID_BITS, prepend=-1))
    best = np.repeat(np.maximum.reduceat(counts, firsts), np.diff(firsts, append=len(pairs)))
    answers = 2 * counts + (counts == best)
    back = [_pack(answers[np.searchsorted(pairs, _part(p)[0])]) for p in packed]
    return pa.table({"run": table["run"], "radix": table["radix"], "counts": pa.array(back, pa.binary())})


def _credit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each run with what their links count in the corpus."""
    for batch in batches:
        for docs, links, parts in zip(batch["docs"], batch["links"], batch["parts"].to_pylist(), strict=True):
            parts = sorted(parts or [], key=itemgetter("radix"))
            answers = np.concatenate([np.empty(0, np.int64), *(_unpack(p["counts"]) for p in parts)])
            found = answers[_unpack(links.as_py(), np.uint32)]
            rows = pa.RecordBatch.from_struct_array(docs.values)
            ends = np.append(0, np.cumsum(rows["n_links"].to_numpy()))
            for name, values in (("n_best", found & 1), ("count_sum", found >> 1)):
                rows = rows.append_column(name, pa.array(np.diff(np.append(0, np.cumsum(values))[ends]), pa.int64()))
            yield rows


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str, run_size: int = RUN_SIZE) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum.

    ``n_best`` counts the links whose pair is the most frequent one of its B id, ties
    included, and ``count_sum`` adds up the corpus-wide counts of all links.  The
    paths name a byte-level tokenizer in JSON and a piece model.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    radixes = min(RADIXES[0] + size // RADIX_BYTES, RADIXES[1])
    files = []
    for path in (byte_level_path, pieces_path):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = spark.sparkContext.broadcast(tuple(files))  # two vocabularies of some megabytes

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id:{kind},n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string"
    schema = f"run string, docs array<struct<{columns}>>, links binary, parts array<struct<radix:int,pairs:binary>>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, links, rows, held = _token_pair(*shared.value), [], [], 0
        target = None
        for batch in batches:
            target = target or _arrow_schema(batch.schema.field("doc_id").type)
            ids, texts = batch["doc_id"].to_pylist(), [text or "" for text in batch["text"].to_pylist()]
            start = 0
            while start < len(texts):
                end, called = start, 0
                while end < len(texts) and called < CALL_SIZE:
                    called += len(texts[end])
                    end += 1
                a, b, found = both.align(texts[start:end])
                links.append((a, b))
                rows += [
                    {"doc_id": i, "n_a": n_a, "n_b": n_b, "n_groups": n, "n_links": n, "groups_sha256": digest}
                    for i, (n_a, n_b, n, digest) in zip(ids[start:end], found, strict=True)
                ]
                held, start = held + called, end
                if held >= run_size:
                    yield pa.RecordBatch.from_pylist([_run(links, rows, radixes)], target)
                    links, rows, held = [], [], 0
        if rows:
            yield pa.RecordBatch.from_pylist([_run(links, rows, radixes)], target)

    with scratch_folder(spark, "token-runs") as folder:
        docs.select("doc_id", "text").mapInArrow(encode, schema).write.parquet(folder)
        runs = spark.read.parquet(folder)
        parts = runs.select("run", F.inline("parts"))
        counted = parts.groupBy("radix").applyInArrow(_count, "run string, radix int, counts binary")
        back = counted.groupBy("run").agg(F.collect_list(F.struct("radix", "counts")).alias("parts"))
        return checkpointed(
            runs.select("run", "docs", "links").join(back, "run", "left").select("docs", "links", "parts")
            .mapInArrow(_credit, f"{columns.replace(':', ' ')}, n_best bigint, count_sum bigint")
        )


def _arrow_schema(doc_id: pa.DataType) -> pa.Schema:
    counts = [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    docs = pa.struct([("doc_id", doc_id), *counts, ("groups_sha256", pa.string())])
    return pa.schema([
        ("run", pa.string()), ("docs", pa.list_(docs)), ("links", pa.binary()),
        ("parts", pa.list_(pa.struct([("radix", pa.int32()), ("pairs", pa.binary())]))),
    ])
