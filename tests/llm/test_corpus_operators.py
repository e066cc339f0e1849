"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests, also those that look like personal data or credentials.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import (
    byte_bpe, exact_copies, line_frequency, near_copies, packing, page_text, passage_attention, personal_data, secrets,
    sharding, word_hashes,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta") for b in ("ba", "do", "fi", "go", "le", "su", "ve")]


def prose(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


ODD = [None, "", " \n\t ", "a", "a", "é日😀", "x" * 30_000, "one two\tthree\nfour  five", "one two three four five"]


def test_byte_bpe_matches_tiktoken_and_round_trips(documents):
    with open(ranks_path(), "rb") as file:
        bpe = byte_bpe.ByteBpe.from_ranks_file(file.read())
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = [*ODD, "I'll say <|endoftext|> 12345", *(prose(50, i) for i in range(20))]
    rows = byte_bpe.encode_documents(documents(texts), ranks_path(), with_ids=True).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == other.encode_ordinary(text)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_bpe.encode_documents(documents([]), ranks_path()).count() == 0


def test_personal_data_matches_plain_patterns(documents):
    pieces = ["a@b.c", "x_", "@", "1.2.3.4", ".5", "é😀", "+49 (30) 123456-78", "4111 1111 1111 1111", "-", " ", "\n", "999.1.1.1", "7"]
    pick = random.Random(1)
    texts = [*ODD, *("".join(pick.choices(pieces, k=20)) for _ in range(200))]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    checks = {
        "email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "phone": lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15,
    }
    for row in personal_data.find_personal_data(documents(texts)).collect():
        found = {(s.kind, s.start, s.end) for s in row.spans if s.kind in patterns}
        text = texts[row.doc_id] or ""
        assert found == {(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if checks[k](m[0])}


def test_personal_data_checksums_and_context(documents):
    texts = ["pay GB82WEST12345698765432 now", "pay GB83WEST12345698765432 now", "my SSN 123-45-6789", "part 123-45-6789", "4111111111111111", "4111111111111112"]
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(documents(texts)).collect()}
    assert kinds == {0: ["iban"], 1: [], 2: ["national_id"], 3: [], 4: ["card"], 5: []}


def test_line_frequency_rejects_depleted_documents(documents):
    boilerplate = prose(60, 0)
    texts = [f"{boilerplate}\nid {i}" for i in range(12)] + [f"{boilerplate}\n{prose(80, i)}" for i in range(1, 4)] + [prose(60, 9)] * 12 + ODD
    rules = line_frequency.Rules(min_documents=3, min_share=0.1)
    docs = documents(texts).withColumn("source", F.lit("s"))
    rows = {r.doc_id: r for r in line_frequency.apply_rules(docs, rules).collect()}
    assert len(rows) == len(texts)
    assert not any(rows[i].kept or rows[i].base_failed for i in range(12))
    assert all(rows[i].kept for i in range(12, 27))  # enough is left; mere copies make no line frequent
    assert rows[27].n_words == 0 and rows[27].base_failed


def test_line_frequency_counts_distinct_texts_of_small_and_copied_sources(documents):
    boilerplate = prose(60, 0)
    small = [f"{boilerplate}\nid {chr(97 + i)}" for i in range(6)] + [prose(60, i) for i in range(1, 20)]
    copied = small + [prose(60, 99)] * 1000  # six rows are less than a hundredth of all, but not of the distinct texts
    for texts in (small, copied):
        rows = line_frequency.apply_rules(documents(texts).withColumn("source", F.lit("s"))).collect()
        assert {r.doc_id for r in rows if not r.kept} == set(range(6))


def test_frequent_lines_are_removed_from_texts_of_their_source(documents):
    own = [f"{prose(60, i)}\n\n{prose(5, i)}" for i in range(12)]
    texts = [f"Read {i}  MORE here\n{text}\nread 7 more here" for i, text in enumerate(own)] + ODD
    docs = documents(texts).withColumn("source", F.when(F.col("doc_id") < 8, "a").when(F.col("doc_id") < 12, "b"))
    rows = {r.doc_id: r for r in line_frequency.apply_rules(docs).collect()}
    assert [rows[i].text for i in range(len(texts))] == own[:8] + texts[8:]  # four documents make no line frequent
    assert all(rows[i].n_words_left == len((rows[i].text or "").split()) for i in range(len(texts)))


def test_repeated_words_matches_brute_force():
    pick = random.Random(3)
    for _ in range(300):
        words = [pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randint(0, 14))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        want = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        assert line_frequency.repeated_words(words) == len(want)


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.unhex(F.hex(F.length(text) % 3))])
def test_exact_copies_also_with_colliding_digests(documents, digest):
    texts = [*ODD, "a\n b", "a b", "a  b", "c d", prose(30, 1), prose(30, 1)]
    rows = exact_copies.find_copies(documents(texts), digest=digest).collect()
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(i)
    want = {i: (g[0], len(g), i == g[0]) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == want


def test_exact_copies_state_lasts_between_runs(documents, tmp_path):
    state = str(tmp_path / "state")
    exact_copies.find_copies(documents(["a", "b"]), state)
    groups = exact_copies.find_copies(documents(["b"], [7]), state)
    assert groups.where("doc_id = 7").select("keep_id", "group_size", "kept").first() == (1, 2, False)


def test_exact_copies_compare_texts_with_those_of_earlier_runs(documents, tmp_path):
    def digest(text):
        return F.unhex(F.hex(F.length(text) % 2))

    state = str(tmp_path / "state")
    exact_copies.find_copies(documents(["a", "b", "cc"]), state, digest)
    rows = exact_copies.find_copies(documents(["b", "d", "ee"], [7, 8, 9]), state, digest).collect()
    want = {0: (0, 1), 1: (1, 2), 2: (2, 1), 7: (1, 2), 8: (8, 1), 9: (9, 1)}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == want


@pytest.mark.parametrize("leaders", [near_copies.LEADERS, 0])  # without leaders, all pairs are left to the last turn
def test_near_copies_match_brute_force(documents, monkeypatch, leaders):
    monkeypatch.setattr(near_copies, "LEADERS", leaders)
    pick, texts = random.Random(4), list(ODD)
    for group in range(6):
        words = prose(60, group).split()
        for _ in range(8):
            copy = [w if pick.random() > 0.03 else "edit" for w in words]
            texts.append(" ".join(copy[: pick.randint(50, 60)]))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    rows = near_copies.find_near_copies(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_copies_leave_out_common_passages_that_allow_no_link(documents, monkeypatch):
    """Made-up texts, each pair of which shares one passage."""
    texts = [
        " ".join(f"w{min(i, j)}.{max(i, j)}.{k}" for j in range(8) if j != i for k in range(60)) for i in range(8)
    ]
    seen = []
    open_pairs = near_copies._open_pairs

    def watched(postings, *rest):
        seen.extend(postings.collect())
        return open_pairs(postings, *rest)

    monkeypatch.setattr(near_copies, "_open_pairs", watched)
    rows = near_copies.find_near_copies(documents(texts)).collect()
    assert all(r["component_id"] == r["doc_id"] for r in rows)
    # Sets of one size that meet so late have too few n-grams left in common.
    assert seen and all(7 * p["position"] <= p["size"] for p in seen)


def test_near_copies_meet_when_their_ngrams_are_split(documents):
    texts = [f"{prose(60, pair)} {end}" for pair in range(24) for end in ("one", "two")]
    rows = near_copies.find_near_copies(documents(texts), near_copies.Join(hot=1)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(len(texts))}


def test_ngram_sets_do_not_depend_on_the_chunk():
    texts = [*ODD, *(prose(40, i) for i in range(5))]
    whole = [s.tolist() for s in word_hashes.ngram_sets(pa.array(texts, pa.string()), 5)]
    assert whole == [next(word_hashes.ngram_sets(pa.array([t], pa.string()), 5)).tolist() for t in texts]


def test_packing_keeps_everything_without_conflicts(documents):
    texts = [prose(n % 40, n) for n in range(120)] + [None, "", "y" * 1000, "same", "same"]
    rows = packing.pack(documents(texts), F.length(F.coalesce("text", F.lit(""))), F.col("text"), 300).collect()
    assert sum(r.piece_size for r in rows) == sum(len(t or "") for t in texts)
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    bins: dict[int, list] = {}
    for row in rows:
        bins.setdefault(row.sequence, []).append(row)
    for items in bins.values():
        assert sum(r.piece_size for r in items) <= 300
        sources = [f"src{r.doc_id % 3}" for r in items if r.doc_id % 5]
        assert len(sources) == len(set(sources))


def test_best_fit_takes_the_tightest_bin_that_allows_the_item():
    placed = packing.best_fit([7, 6, 3], ["a", "b", "a"], [None, None, None], 10)
    assert [p[0] for p in placed] == [0, 1, 1]


def test_sharding_moves_records_only_into_a_new_shard(documents):
    docs = documents([*ODD, *(prose(3, i) for i in range(300))], [None, 1, 1, *range(2, 308)])
    rows = sharding.shard_documents(docs, 4, weights=[1, 1, 2, 0]).collect()
    assert len(rows) == 309
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    assert not any(r.shard == 3 for r in rows)


def test_quality_model_finds_one_bad_passage_among_good_ones(spark, documents):
    junk = " ".join("###" + w + "$$$" for w in prose(100, 5).split())
    texts = [f"{prose(200, i)} {junk if i % 2 else prose(100, 1000 + i)} {prose(100, i + 500)}" for i in range(120)]
    docs = documents([*texts, *ODD])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(81, None)], "doc_id bigint, quality int")
    model = passage_attention.train(docs, labels, "quality", passage_attention.Settings(steps=150))
    scores = {r.doc_id: r.likely for r in passage_attention.score(docs, model, ["doc_id"], "likely").collect()}
    assert len(scores) == len(texts) + len(ODD)
    assert np.mean([(scores[i] > 0.5) == (i % 2 == 0) for i in range(80, 120)]) > 0.9


def test_secrets_are_replaced_and_other_values_stay(documents):
    # Invented values in the shape of credentials, checksums and numbers.
    def value(i: int) -> str:
        return hashlib.sha1(str(i).encode()).hexdigest()

    texts = [f'see token = "{value(i)}" here' for i in range(20)] + [f"commit {value(-i - 1)} and {10**15 + i}" for i in range(20)] + ODD
    cleaned = {r.doc_id: r for r in secrets.replace_secrets(documents(texts)).collect()}
    assert len(cleaned) == len(texts)
    assert all(cleaned[i].text == 'see token = "<secret>" here' and cleaned[i].n_chars == 27 for i in range(20))
    assert all(cleaned[i].text == texts[i] for i in range(20, len(texts)))


@pytest.mark.parametrize("others", [0, 20])
def test_secrets_in_settings_with_prefixed_names(documents, others):
    # Invented values in the shape of credentials; with enough other values there is a forest.
    def value(i: int) -> str:
        return hashlib.sha1(str(i).encode()).hexdigest()

    names = ["DB_PASSWORD", "AWS_ACCESS_KEY_ID", "GITHUB_TOKEN", "DB2_REPLICA_PASSWORD", "APP_SECRET_KEY"]
    shapes = [value, lambda i: "AKIA" + value(i)[:16].upper(), lambda i: "ghp_" + value(i)[:36], value, value]
    settings = [f"export {name}={shape(i)}\nPORT=80" for i in range(6) for name, shape in zip(names, shapes, strict=True)]
    texts = settings + [f"commit {value(-i - 1)} and size={10**15 + i}" for i in range(others)]
    cleaned = {r.doc_id: r.text for r in secrets.replace_secrets(documents(texts)).collect()}
    assert [cleaned[i] for i in range(len(settings))] == [f"export {name}=<secret>\nPORT=80" for name in names] * 6
    assert [cleaned[i] for i in range(len(settings), len(texts))] == texts[len(settings):]


def test_secret_candidates_keep_padding_and_leave_names_out(documents):
    # Invented values in the shape of keys.
    texts = ["x QUJDREVGR0hJSktMTU5PUFFSU1Q0NQ== y", "key1=QUJDREVGR0hJ5A= y", "see abcdef123456token: no", "a/b?id=abcdef123456&n=1"]
    found = {r.doc_id: r.value for r in secrets.find_candidates(documents(texts)).collect()}
    assert found == {0: "QUJDREVGR0hJSktMTU5PUFFSU1Q0NQ==", 1: "QUJDREVGR0hJ5A=", 2: "abcdef123456token", 3: "abcdef123456"}


def test_page_text_removes_frames_and_templates(spark):
    frame = '<div><span>Subscribe to our letter</span></div>'
    pages = [
        (i, "https://site.example/p", f'<nav>Menu</nav>{frame}<p>Text&nbsp;{i} &amp; <b>mo</b>re<br>end<p>Same line</p>'
         f'<div class="comments">Nice!</div><script>var a="</p>"</script>') for i in range(8)
    ] + [(90, None, None), (91, "x", ""), (92, "https://b.example", "<article><h1>T</h1> a <p>b</article><footer>c</footer><a")]
    rows = page_text.extract_text(spark.createDataFrame(pages, "page_id int, url string, html string"), min_pages=5).collect()
    texts = {r.page_id: r.text for r in rows}
    assert texts == {**{i: f"Text {i} & more end Same line" for i in range(8)}, 90: "", 91: "", 92: "T a b"}


def test_templates_of_a_section_are_found_on_a_large_host(spark):
    notice = "<div>Tickets are sold here</div>"
    pages = [(i, "https://site.example/p", f"{notice if i < 20 else ''}<p>Text {i}</p>") for i in range(2100)]
    rows = page_text.extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: f"Text {i}" for i in range(2100)}


def test_counting_alone_removes_a_frame_without_telling_names(spark):
    top, side, end = '<div class="a1"><p>Home<p>News</div>', '<section id="b2"><ul><li>Latest</ul></section>', "<div><span>All rights</span></div>"
    pages = [(i, "https://site.example/p", f'{top}<div class="c3"><h1>Title {i}</h1><p>Text {i}</div>{side}{end}') for i in range(12)]
    pages += [(90, "https://other.example/p", f"{top}<p>Alone")]
    rows = page_text.extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {**{i: f"Title {i} Text {i}" for i in range(12)}, 90: "Home News Alone"}


@pytest.mark.parametrize(("source", "want"), [
    ('<div class="content has-sidebar"><p>Ad<article><p>Long text</article></div><p>Much more text beside the article</p>', ["Long text"]),
    ('<h1>T</h1><div class="content has-sidebar"><p>Long text<div class="share">Send</div></div>', ["T", "Long text"]),
    ('<article>Long text</article><div class="comments"><article class="comment">Nice</article></div>', ["Long text"]),
    ('<article class="notice">Long text<div class="related">More</div></article>', ["Long text"]),
    ('<article><p>Long text<p class="share-price">It rose to 5<div class="menu-review">Soup</div></article>', ["Long text", "It rose to 5", "Soup"]),
    ('<article>Long text<div class="post-comments"><p>Nice</div><div class="ad box">Buy</div></article>', ["Long text"]),
    ('<article>Long text<div hidden>Gone</div><p style="display: none">Gone</p><p title="a hidden word">Seen</article>', ["Long text", "Seen"]),
])
def test_layouts_named_for_their_parts_keep_their_text(source, want):
    page = page_text.parse(source)
    blocks = list(zip(page.texts, page.frame, page.main, strict=True))
    shown = [(text, main) for text, frame, main in blocks if not frame]
    assert [text for text, main in shown if main or not any(page.main)] == want


def test_empty_tables(documents):
    empty = documents([])
    for result in (
        personal_data.find_personal_data(empty), line_frequency.apply_rules(empty), exact_copies.find_copies(empty),
        near_copies.find_near_copies(empty), sharding.shard_documents(empty, 2), secrets.find_secrets(empty),
        packing.pack(empty, F.length("text"), F.col("text"), 10),
    ):
        assert result.count() == 0
