"""Scalar expressions of the gold models: hashed surrogate keys and text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def key_text(*parts: Column | str) -> Column:
    """Key parts as text joined by a vertical bar; NULL parts are skipped with their bar."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(KEY_SEPARATOR, *[c.cast("string") for c in cols])


def surrogate_key(*parts: Column | str) -> Column:
    """Signed 64-bit XXH64 (seed 42) of ``key_text(parts)``: a stable surrogate key."""
    return F.xxhash64(key_text(*parts))


# Pillar labels: the upper-cased 18-character prefix of a group name and its label.
PILLAR_LABELS = (
    ("STRATEGIC PILLAR 1", "FIRST PILLAR"),
    ("STRATEGIC PILLAR 2", "SECOND PILLAR"),
    ("STRATEGIC PILLAR 3", "THIRD PILLAR"),
)


def pillar_label(group_name: Column | str) -> Column:
    """The pillar order label of a spending group name, NULL when it is no pillar."""
    name = F.col(group_name) if isinstance(group_name, str) else group_name
    prefix = F.upper(F.left(name, F.lit(18)))
    label = None
    for text, value in PILLAR_LABELS:
        hit = prefix == F.lit(text)
        label = F.when(hit, F.lit(value)) if label is None else label.when(hit, F.lit(value))
    return label


def text_before_first_space(text: Column | str) -> Column:
    """Text before the first space; '' when there is none (``LEFT(s, INSTR(s,' ')-1)``)."""
    s = F.col(text) if isinstance(text, str) else text
    return F.left(s, F.instr(s, " ") - 1)


def text_after_first_space(text: Column | str) -> Column:
    """Text after the first space; the whole text when there is none."""
    s = F.col(text) if isinstance(text, str) else text
    return F.right(s, F.length(s) - F.instr(s, " "))


def budget_allocation(revised: Column | str = "RevisedAmount", budget: Column | str = "BudgetAmount") -> Column:
    """A program's allocation: the revised amount when present (0 stays 0), else the budget."""
    r = F.col(revised) if isinstance(revised, str) else revised
    b = F.col(budget) if isinstance(budget, str) else budget
    return F.coalesce(r, b)
