"""Matches of a regular expression with their positions, as SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lengths are summed by blocks of this many matches, so that texts with very many matches stay cheap.
_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _starts(gaps: Column, matches: Column) -> Column:
    """Where each match starts, from the lengths of all gaps and matches before it."""
    before = F.slice(gaps, F.lit(1), F.size(matches))
    steps = F.zip_with(matches, before, lambda match, gap: F.length(gap) + F.length(match))

    def starts(steps: Column) -> Column:
        last = F.floor((F.size(steps) - 1) / _BLOCK).cast("int")
        blocks = F.transform(
            F.sequence(F.lit(0), last), lambda b: _total(F.slice(steps, b * _BLOCK + 1, F.lit(_BLOCK)))
        )

        def start(blocks: Column, gap: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            own = _total(F.slice(steps, block * _BLOCK + 1, i % _BLOCK))
            return _total(F.slice(blocks, F.lit(1), block)) + own + F.length(gap)

        return let(blocks, lambda blocks: F.transform(before, lambda gap, i: start(blocks, gap, i)))

    return let(steps, starts)


def map_matches(text: Column, pattern: str, body: Callable[[Column, Column], Column]) -> Column:
    """``body(match, start)`` for each match in ``text``, in order; starts are code points from 0.

    Matches are leftmost and do not overlap.  A text without a match gives NULL
    elements nowhere: the array is empty.
    """
    def located(matches: Column) -> Column:
        return let(F.split(text, pattern, -1), lambda gaps: F.zip_with(matches, _starts(gaps, matches), body))

    # Without a match, the empty lists below keep the type of the result and cost nothing.
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda matches: F.when(F.size(matches) > 0, located(matches)).otherwise(
            F.zip_with(matches, F.array().cast("array<int>"), body)
        ),
    )
