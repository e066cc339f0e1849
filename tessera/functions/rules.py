"""Cleansing rules: parse the free-text rule list of a mapping and turn it into
column expressions.

A rule list is a comma-separated text such as ``" TRIM , uppercase"``.  Each
token is stripped and lower-cased and becomes the first rule name it contains as
a substring, in the order of ``RULES``; so ``ltrim`` means ``trim`` and
``trim lowercase`` means only ``trim``.  Tokens that contain no rule name
(``lower``, the empty token) do nothing.  Rules apply left to right, before the
cast to the mapped type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The rule names, in the order a token is tested against them.
RULES = ("trim", "lowercase", "uppercase", "to_date", "to_timestamp")

# Text formats the date and timestamp rules produce.
DATE_TEXT = "yyyy-MM-dd"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def resolve_rules(rule_text: str | None) -> list[str]:
    """The ordered rule names a rule list stands for (driver-side, for control rows)."""
    if not rule_text:
        return []
    ops = []
    for token in rule_text.split(","):
        token = token.strip().lower()
        for name in RULES:
            if name in token:
                ops.append(name)
                break
    return ops


def resolve_rules_column(rule_text: Column) -> Column:
    """The same resolution as a Spark expression: ``array<string>`` of rule names."""
    def resolve_token(token: Column) -> Column:
        token = F.lower(F.trim(token))
        picked = None
        for name in RULES:
            hit = F.instr(token, name) > 0
            picked = F.when(hit, F.lit(name)) if picked is None else picked.when(hit, F.lit(name))
        return picked

    tokens = F.split(F.coalesce(rule_text, F.lit("")), ",")
    return F.filter(F.transform(tokens, resolve_token), lambda op: op.isNotNull())


def _is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.CharType, T.VarcharType))


def _is_timestamp(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))


def apply_rules(
    column: Column,
    input_type: T.DataType,
    ops: Sequence[str],
    target_type: T.DataType,
    *,
    lenient: bool = False,
) -> Column:
    """Apply resolved rules to ``column`` and cast the result to ``target_type``.

    The date and timestamp rules format their input as ISO text, which the final
    cast parses again.  When the input already is a date or timestamp and the
    rule is the last one before a cast to the same kind, the round trip through
    text is replaced by the exact equivalent (``date_trunc('second')`` or a
    plain date cast), which keeps the expression cheap and independent of the
    session time zone.  With ``lenient`` every cast that could fail is a
    ``try_cast``, so bad values become NULL instead of failing the load.
    """
    def cast(col: Column, dtype: T.DataType) -> Column:
        return col.try_cast(dtype) if lenient else col.cast(dtype)

    current, current_type = column, input_type
    last = len(ops) - 1
    for i, op in enumerate(ops):
        if op in ("trim", "lowercase", "uppercase"):
            text = current if _is_string(current_type) else cast(current, T.StringType())
            fn = {"trim": F.trim, "lowercase": F.lower, "uppercase": F.upper}[op]
            current, current_type = fn(text), T.StringType()
        elif op == "to_timestamp":
            if _is_timestamp(current_type) or isinstance(current_type, T.DateType):
                ts = current if _is_timestamp(current_type) else cast(current, T.TimestampType())
                if i == last and _is_timestamp(target_type):
                    current, current_type = F.date_trunc("second", ts), T.TimestampType()
                    continue
            else:
                ts = cast(current, T.TimestampType())
            current, current_type = F.date_format(ts, TIMESTAMP_TEXT), T.StringType()
        elif op == "to_date":
            if isinstance(current_type, T.DateType) and i == last and isinstance(target_type, T.DateType):
                continue
            if _is_timestamp(current_type) or isinstance(current_type, T.DateType):
                src = current
            else:
                src = cast(current, T.TimestampType())
            current, current_type = F.date_format(src, DATE_TEXT), T.StringType()
    if current_type == target_type:
        return current
    if isinstance(current_type, T.TimestampType) and isinstance(target_type, T.TimestampType):
        return current
    return cast(current, target_type)
