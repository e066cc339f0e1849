"""Token alignment, benchmark passages and whitening against plain Python versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import corpus, decontamination, token_alignment, whitening

ODD = [None, "", " \n\t ", "a", "é日😀", "x" * 30_000, "one two\tthree\nfour  five", "<|endoftext|> <0x41> </s>", "with ▁ inside"]
WORDS = "the of and Token tokens alignment naïve 12 345 straße don't, end. \n 日本語 über".split(" ")


def texts(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS, k=pick.randrange(1, 60))) for _ in range(n)]


def paths() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(values: list) -> dict[int, tuple]:
    """The same by dictionaries of byte offsets, with the tokenizers' own libraries."""
    side_a, side_b = Tokenizer.from_file(paths()[0]), sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    side_a.encode_special_tokens = True
    with open(paths()[0]) as file:
        entries = {i: e for e, i in json.load(file)["model"]["vocab"].items()}
    letters = token_alignment._byte_letters()

    def piece(i: int) -> bytes:
        return bytes([int(side_b.id_to_piece(i)[3:5], 16)]) if side_b.is_byte(i) else side_b.id_to_piece(i).replace("▁", " ").encode()

    def ends(tokens: list[bytes]) -> list[int]:
        return np.cumsum([len(t) for t in tokens]).tolist()

    links, rows = defaultdict(list), {}
    for doc, text in enumerate(values):
        a, b = side_a.encode(f" {text}", add_special_tokens=False).ids if text else [], side_b.encode(text) if text else []
        bytes_a, bytes_b = [bytes(letters[c] for c in entries[i]) for i in a], [piece(i) for i in b]
        if b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b, groups, i, j = ends(bytes_a), ends(bytes_b), [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links[doc].append((a[x - 1], b[y - 1]))
            i, j = x, y
        rows[doc] = (len(a), len(b), len(groups), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    counts, best = Counter(pair for found in links.values() for pair in found), Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {
        doc: (*row, sum(counts[p] == best[p[1]] for p in links[doc]), sum(counts[p] for p in links[doc])) for doc, row in rows.items()
    }


@pytest.mark.parametrize("run_size", [token_alignment.RUN_SIZE, 200])
def test_token_alignment_matches_plain_version(documents, monkeypatch, run_size):
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    values = [*ODD, *texts(60, 1), *texts(3, 1)]
    rows = token_alignment.align_tokenizers(documents(values).repartition(3), *paths(), run_size).collect()
    assert {r[0]: tuple(r[1:3]) + (r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in rows} == plain_alignment(values)
    assert len(rows) == len(values)


def test_token_alignment_keeps_rows_without_id_and_empty_tables(documents):
    rows = token_alignment.align_tokenizers(documents(["a b", "a b", None], [None, None, 3]), *paths()).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in rows) == [(0, 2, 4), (0, 2, 4), (3, 0, 0)]
    assert token_alignment.align_tokenizers(documents([]), *paths()).count() == 0


def plain_passages(values: list, items: list[tuple]) -> dict[int, tuple]:
    def split(text: str | None) -> list[str]:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    out = {}
    for doc, text in enumerate(values):
        words, hit, listed = split(text), set(), set()
        for item, passage in items:
            whole = split(passage)
            n = min(10, len(whole))
            windows = {tuple(whole[i : i + n]) for i in range(len(whole) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    listed |= {item} - {None}
        out[doc] = (len(words), len(hit), listed)
    return out


@pytest.mark.parametrize("block", [decontamination.BLOCK, 7])
def test_passages_match_plain_version(spark, documents, block):
    pick, words = random.Random(3), ["Ab", "c", "Dé", "42", "Ä", "f"]
    passages = [" ".join(pick.choices(words, k=k)) for k in (3, 9, 10, 11, 25, 25)]
    items = [*enumerate(passages), (1, passages[1]), (None, "c c c c"), (8, None), (9, "-- !"), (10, passages[4])]
    values = [*ODD, *passages, *(", ".join([*pick.choices(words, k=20), *p.split(), *pick.choices(words, k=5)]) for p in passages)]
    values += [" ".join(pick.choices(words, k=300)) for _ in range(20)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = decontamination.find_passages(documents(values), benchmark, block=block).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in rows} == plain_passages(values, items)
    assert all(len(r["items"]) == len(set(r["items"])) for r in rows)


def test_passages_are_removed(spark, documents):
    passage = " ".join(f"w{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, passage)], "item_id int, text string")
    clean = " ".join(f"é{i}" for i in range(20))
    docs = documents([f"{clean}. {passage.upper()}! {clean}", passage, clean, None, ""])
    left = decontamination.remove_passages(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {0: f"{clean}. ! {clean}", 2: clean, 3: None, 4: ""}
    assert decontamination.remove_passages(docs, benchmark.where("false")).count() == 5
    assert decontamination.find_passages(docs.where("false"), benchmark).count() == 0


def vectors(spark, values: list):
    return spark.createDataFrame(list(enumerate(values)), "vec_id bigint, embedding array<float>")


def test_whitening_matches_numpy(spark):
    random_ = np.random.default_rng(4)
    good = (random_.normal(size=(300, 7)) @ random_.normal(size=(7, 7)) + 3).astype(np.float32)
    good[:, 5] = 0.25  # an entry without variance
    bad = [None, [], [1.0] * 3, [None, *[1.0] * 6], [float("nan"), *[1.0] * 6], [float("inf"), *[1.0] * 6]]
    rows = whitening.whiten(vectors(spark, [*good.tolist(), *bad])).toPandas()
    x = np.floor(64 * good.astype(float)) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:6]
    expected = (x - x.mean(0)) @ axes[:, order] / np.sqrt(values[order])
    got = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert got.shape == (300, 6)
    np.testing.assert_allclose(np.abs(got), np.abs(expected), rtol=1e-8, atol=1e-9)
    np.testing.assert_allclose(rows.groupby("component").explained.first(), values[order] / values.sum(), rtol=1e-10)
    exact = [sum((300 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0), strict=True)) for row in x]
    assert rows.groupby("vec_id").deviation.first().tolist() == exact
    assert set(rows.n) == {300} and rows.identity_error.max() < 1e-9


def test_whitening_of_odd_tables(spark):
    assert whitening.whiten(vectors(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whitening.whiten(vectors(spark, [None])).count() == 0
    assert whitening.whiten(vectors(spark, [[1.0]]).where("false")).count() == 0
    far = whitening.whiten(vectors(spark, [[1e8, 0.0], [-1e8, 1e7], [0.0, 2e7]] * 2)).collect()
    assert {r.deviation for r in far if r.vec_id == 0} == {None} and len(far) == 12
    assert max(r.identity_error for r in far) < 1e-4


def test_factor_columns_become_eigenvectors():
    v = np.diag([1e8, 1.0, 1e-6]) + 1e-7
    rotated = whitening.orthogonal_columns(whitening.pivoted_cholesky(v))
    norms = np.sort((rotated**2).sum(0))
    np.testing.assert_allclose(norms, np.linalg.eigvalsh(v), rtol=1e-7)


def test_runs_over_a_folder_have_declared_columns(spark, small_dir):
    found = corpus.benchmark_passages(spark, small_dir)
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert found.where("contaminated").count() > 0
    assert found.where((F.col("n_items") == 0) & (F.col("items_sha256") != hashlib.sha256(b"").hexdigest())).count() == 0
