"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

A text is split by the tokenizer's pattern and each piece is merged on its own.
The merges of a piece run on a segment tree over its byte positions: a leaf
holds the rank of the pair that starts there, an inner node the smallest
(rank, position) below it, so the root is always the leftmost pair of lowest
rank.  A merge changes the pairs of two live neighbours and removes one; each
is an update of one path, so a piece of n bytes takes O(n log n), also when it
is one very long run.

The ranks file is read once on the driver and broadcast (a vocabulary has a
fixed size of about a megabyte).  Pieces repeat, so each Python worker keeps the
ids of recent pieces in a cache of bounded size.

NULL texts count as empty; empty texts have no ids.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Pre-tokenization pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 400_000


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self._packed = _PackedPieces(self)

    @classmethod
    def from_ranks_file(cls, content: bytes) -> ByteBpe:
        """Read lines of a token in base64 and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())})

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        none = len(self.tokens) * (n + 1) << 1  # greater than any pair's key
        leaves = 1 << (n - 1).bit_length()
        tree = [none] * (2 * leaves)
        # Key of a pair: its rank, then its position, in one number.
        for i in range(n - 1):
            rank = ranks.get(piece[i : i + 2])
            if rank is not None:
                tree[leaves + i] = rank * n + i
        for node in range(leaves - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        end = list(range(1, n + 1))  # where the part that starts here ends
        start = list(range(-1, n))  # where the part that ends here starts

        def put(i: int, key: int) -> None:
            node = leaves + i
            tree[node] = key
            while node > 1:
                other = tree[node ^ 1]
                if other < key:
                    key = other
                node >>= 1
                if tree[node] == key:
                    return
                tree[node] = key

        while (best := tree[1]) < none:
            i = best % n
            middle = end[i]
            stop = end[middle]
            end[i], start[stop] = stop, i
            put(middle, none)
            rank = ranks.get(piece[i : end[stop]]) if stop < n else None
            put(i, none if rank is None else rank * n + i)
            if i:
                left = start[i]
                rank = ranks.get(piece[left:stop])
                put(left, none if rank is None else rank * n + left)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def encode_packed(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._packed.__getitem__, self.split(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<u4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _PackedPieces(dict):
    """Packed ids by piece; it starts anew when it is full."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self.bpe.merge(piece.encode())
        packed = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return packed


_loaded: dict[bytes, ByteBpe] = {}


def _encoder(content: bytes) -> ByteBpe:
    """The encoder of a ranks file, built once in each Python worker."""
    key = hashlib.sha256(content).digest()
    if key not in _loaded:
        _loaded[key] = ByteBpe.from_ranks_file(content)
    return _loaded[key]


def encode_documents(docs: DataFrame, ranks_path: str, *, with_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    Returns doc_id, n_tokens, the SHA-256 of the packed ids and of the decoded
    bytes, and the ids themselves if ``with_ids``.
    """
    with open(ranks_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(content.value)
        for batch in batches:
            counts, id_sums, text_sums, all_ids = [], [], [], []
            for text in batch["text"]:
                packed = bpe.encode_packed(text.as_py() or "")
                ids = np.frombuffer(packed, "<u4")
                counts.append(len(ids))
                id_sums.append(hashlib.sha256(packed).hexdigest())
                text_sums.append(hashlib.sha256(bpe.decode(ids.tolist())).hexdigest())
                if with_ids:
                    all_ids.append(ids.astype(np.int32))
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(id_sums, pa.string()),
                "decoded_sha256": pa.array(text_sums, pa.string()),
            }
            if with_ids:
                columns["ids"] = pa.array(all_ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema + (", ids array<int>" if with_ids else ""))
