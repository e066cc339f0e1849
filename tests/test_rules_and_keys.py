"""Cleansing rules, casts, de-duplication and surrogate keys on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.functions import keys as K
from tessera.functions.rules import resolve_rules
from tessera.operators.cleanse import cleanse, keep_greatest_version
from tessera.sources.control import ColumnMapping


def mapping(src, dst, dtype, rule=None, key=False):
    return ColumnMapping(src, dst, dtype, key, tuple(resolve_rules(rule)))


@pytest.mark.parametrize("text, ops", [
    (" TRIM , lowercase", ["trim", "lowercase"]),
    ("trim lowercase", ["trim"]),
    ("lower", []),
    ("ltrim", ["trim"]),
    ("To_Timestamp ", ["to_timestamp"]),
    ("trim, uppercase", ["trim", "uppercase"]),
    ("", []),
    (None, []),
])
def test_rule_resolution(text, ops):
    assert resolve_rules(text) == ops


def test_rule_chain_and_cast(spark):
    df = spark.createDataFrame([(" Ab ",)], "s string")
    out = cleanse(df, [
        mapping("s", "a", "string", " TRIM , lowercase"),
        mapping("s", "b", "string", "trim lowercase"),
        mapping("s", "c", "string", "lower"),
    ]).frame.first()
    assert (out.a, out.b, out.c) == ("ab", "Ab", " Ab ")


def test_trim_removes_spaces_only(spark):
    # A tab and a no-break space at the ends stay.
    df = spark.createDataFrame([("\t x  ",), ("  y  ",)], "s string")
    got = sorted(r.t for r in cleanse(df, [mapping("s", "t", "string", "trim")]).frame.collect())
    assert got == ["\t x  ", "y"]


def test_timestamp_rule_cuts_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 678901),)], "ts timestamp")
    got = cleanse(df, [mapping("ts", "ts", "timestamp", "to_timestamp")]).frame.first().ts
    assert got == dt.datetime(2024, 1, 2, 3, 4, 5)
    text = cleanse(df, [mapping("ts", "ts", "string", "to_timestamp")]).frame.first().ts
    assert text == "2024-01-02 03:04:05"


def test_strict_and_lenient_casts(spark):
    df = spark.createDataFrame([("x", 1e11)], "s string, d double")
    maps = [mapping("s", "i", "int"), mapping("d", "m", "decimal(12,2)")]
    with pytest.raises(Exception):
        cleanse(df, maps).frame.collect()
    row = cleanse(df, maps, lenient=True).frame.first()
    assert row.i is None and row.m is None


def test_mappings_read_original_columns(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    row = cleanse(df, [mapping("a", "b", "int"), mapping("b", "a", "int")]).frame.first()
    assert (row.b, row.a) == (1, 2)


def test_dedup_trimmed_keys_and_null_keys(spark):
    df = spark.createDataFrame([(" a", 1), ("a ", 2), (None, 3), (None, 4)], "k string, v int")
    out = cleanse(df, [mapping("k", "k", "string", "trim", key=True), mapping("v", "v", "int")]).frame
    assert sorted(out.collect(), key=lambda r: (r.k is None, r.k or "")) == [("a", 2), (None, 4)]


def test_greatest_version_null_lowest_false_before_true(spark):
    df = spark.createDataFrame(
        [(1, None, True), (1, "a", False), (1, "a", None), (2, "b", False), (2, "b", True)],
        "k int, s string, f boolean",
    )
    got = {r.k: (r.s, r.f) for r in keep_greatest_version(df, ["k"]).collect()}
    assert got == {1: ("a", False), 2: ("b", True)}


def test_no_key_keeps_exact_repeats(spark):
    # Two rows with known keys, padded on purpose.
    df = spark.createDataFrame([("  Test1  ", 100), ("  Test1  ", 100)], "name string, value bigint")
    out = cleanse(df, [mapping("name", "name_clean", "string", "trim,lowercase"), mapping("value", "amount", "int", "")])
    assert out.keys == ()
    assert out.frame.collect() == [("test1", 100), ("test1", 100)]
    assert out.frame.dtypes == [("name_clean", "string"), ("amount", "int")]


def _xxh(text: str) -> int:
    v = xxhash.xxh64(text.encode("utf-8"), seed=42).intdigest()
    return v - (1 << 64) if v >= (1 << 63) else v


@pytest.mark.parametrize("a, b, expected", [
    (1, 1, 7149937496908081110),
    ("3", "06037101110", 5112376232353820251),
    (None, 1, -928762887014768240),
    (1, None, -928762887014768240),
    (None, None, -7444071767201028348),
])
def test_surrogate_key(spark, a, b, expected):
    df = spark.createDataFrame([(None if a is None else str(a), None if b is None else str(b))], "a string, b string")
    got = df.select(K.surrogate_key("a", "b")).first()[0]
    assert got == expected
    parts = [str(x) for x in (a, b) if x is not None]
    assert got == _xxh("|".join(parts))


def test_pillar_labels_and_category_split(spark):
    groups = spark.createDataFrame(
        [("strategic pillar 2: x",), ("Strategic Pillar 10",), ("Other",), (None,)], "g string")
    labels = [r[0] for r in groups.select(K.pillar_label("g")).collect()]
    assert labels == ["SECOND PILLAR", "FIRST PILLAR", None, None]
    cats = spark.createDataFrame([("1.1 Food aid",), ("Housing",), (None,), ("2.1  Two",)], "c string")
    split = [(r[0], r[1]) for r in cats.select(K.text_before_first_space("c"), K.text_after_first_space("c")).collect()]
    assert split == [("1.1", "Food aid"), ("", "Housing"), (None, None), ("2.1", " Two")]


def test_allocation_prefers_revised_amount(spark):
    df = spark.createDataFrame(
        [(Decimal("0.00"), Decimal("50.00")), (None, Decimal("50.00")), (None, None)],
        "RevisedAmount decimal(12,2), BudgetAmount decimal(12,2)",
    )
    got = [r[0] for r in df.select(K.budget_allocation()).collect()]
    assert got == [Decimal("0.00"), Decimal("50.00"), None]


def test_rule_columns_match_driver_resolution(spark):
    from tessera.functions.rules import resolve_rules_column

    texts = [" TRIM , lowercase", "trim lowercase", "lower", None, "", "To_Timestamp ", "trim,,uppercase"]
    df = spark.createDataFrame([(t,) for t in texts], "r string")
    got = [r[0] for r in df.select(resolve_rules_column(F.col("r"))).collect()]
    assert got == [resolve_rules(t) for t in texts]
