"""Quality rules for documents, with lines that recur across a source removed.

Per document: words, symbols, repeated lines and repeated three-word windows.
Across documents: every line is normalised (case and white space folded, digits
as one sign) and hashed, and each source's distinct documents are counted per
line; copies of one text count once, so copying alone makes no line frequent, nor a
frequent line rare.  A line found in at least ``min_documents`` distinct documents
of a source and in at least ``min_share`` of them is boilerplate of that source
and is removed from its texts.  A document is depleted, and rejected, when less than
``min_words_left`` words and less than ``min_share_left`` of its words remain.

Lines are counted by their hashes, with a map-side combine, so a line that stands in
a third of all documents costs one row per task.  Then each text is read again
together with the hashes of the lines that it loses.  Documents are read from files,
and a document's place is its file and row there.

NULL texts count as empty and stay NULL.  A document without words has no lines and fails the
word count.  Rows are documents: a repeated row is counted and returned again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 3
_DIGITS = re.compile(rb"[0-9]+")


@dataclass(frozen=True)
class Rules:
    """Limits of the rules."""

    min_words: int = 50
    max_repeated_share: float = 0.5
    min_documents: int = 5
    min_share: float = 0.01
    min_words_left: int = 20
    min_share_left: float = 0.2


@dataclass(frozen=True)
class TextStatistics:
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text has at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, reach = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + WINDOW - max(i, reach)
            reach = i + WINDOW
    return covered


def statistics(text: str) -> TextStatistics:
    data = text.encode()
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    words = data.split()
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - (len(data) - len(data.translate(None, WHITE_SPACE))),
        n_symbols=len(data) - len(data.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeated_words(words),
    )


def line_hash(line: bytes) -> int | None:
    """Hash of a normalised line; None for a line without words."""
    words = line.lower().split()
    return xxhash.xxh3_64_intdigest(_DIGITS.sub(b"0", b" ".join(words))) - (1 << 63) if words else None


def without_lines(text: str, removed: list[int]) -> str:
    """``text`` without the lines that have these hashes."""
    gone = set(removed)
    return b"\n".join(line for line in text.encode().split(b"\n") if line_hash(line) not in gone).decode()


_FIELDS = tuple(TextStatistics.__dataclass_fields__)


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() or "" for text in batch["text"]]
        lines = [{line_hash(line) for line in text.encode().split(b"\n")} - {None} for text in texts]
        yield pa.RecordBatch.from_pydict({
            "file": batch["file"], "row": batch["row"], "source": batch["source"],
            "text_hash": pa.array([xxhash.xxh3_64_intdigest(text) - (1 << 63) for text in texts], pa.int64()),
            "lines": pa.array(map(list, lines), pa.list_(pa.int64())),
        })


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = batch["text"].to_pylist(), batch["removed"].to_pylist()
        measured = [statistics(text or "") for text in texts]
        cleaned = [without_lines(text, lines) if lines else text for text, lines in zip(texts, removed, strict=True)]
        columns = {"doc_id": batch["doc_id"]}
        for name in _FIELDS:
            columns[name] = pa.array([getattr(counts, name) for counts in measured], pa.int64())
        columns["n_words_left"] = pa.array([len((text or "").encode().split()) for text in cleaned], pa.int64())
        columns["text"] = pa.array(cleaned, pa.string())
        yield pa.RecordBatch.from_pydict(columns)


def frequent_lines(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """file, row and ``removed``, the hashes of its source's frequent lines, for every document that has any."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    # Stored once: the rows get an id that no later read can change.
    hashed = checkpointed(
        docs.select(*place, source, "text")
        .mapInArrow(_hash_lines, "file string, row bigint, source string, text_hash bigint, lines array<bigint>")
        .withColumn("id", F.monotonically_increasing_id())
    )
    lines = hashed.select("id", "source", "text_hash", F.explode("lines").alias("line"))
    sizes = hashed.select("source", "text_hash").distinct().groupBy("source").agg(F.count(F.lit(1)).alias("of"))
    frequent = (
        lines.select("source", "line", "text_hash").distinct()
        .groupBy("source", "line").agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") >= rules.min_documents)
        .join(sizes, "source")
        .where(F.col("documents") >= rules.min_share * F.col("of"))
        .select("source", "line")
    )
    removed = lines.join(frequent, ["source", "line"]).groupBy("id").agg(F.collect_list("line").alias("removed"))
    return hashed.select("id", "file", "row").join(removed, "id").select("file", "row", "removed")


def apply_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Statistics and verdicts of every document, and its text without frequent lines.

    ``base_failed`` and the statistics are of the whole text, ``n_words_left`` is of the
    text that is left, and ``kept`` takes both into account.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{name} bigint' for name in _FIELDS)}, n_words_left bigint, text string"
    texts = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    cleaned = texts.join(frequent_lines(docs, rules), ["file", "row"], "left").select("doc_id", "text", "removed").mapInArrow(_clean, schema)
    left = F.col("n_words_left")
    failed = (F.col("n_words") < rules.min_words) | (F.col("n_repeat_words") > rules.max_repeated_share * F.col("n_words"))
    depleted = (left < rules.min_words_left) & (left < rules.min_share_left * F.col("n_words"))
    return cleaned.select(
        "doc_id", *_FIELDS, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "n_words_left", "text"
    )
