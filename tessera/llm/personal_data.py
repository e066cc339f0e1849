"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Each kind has a regular expression; its matches are leftmost and do not overlap.
A match must pass the kind's check (Luhn for cards, mod 97 for IBANs, value
ranges, digit counts).  What passes starts with the score of its kind, raised
when one of the kind's context words stands nearby, and is reported when the
score reaches ``THRESHOLD``.  E-mail addresses, IP addresses, payment cards and
international phone numbers need no context; national ids and phone numbers
without a country code do.

Everything is built from SQL functions and runs inside the scan of the
documents: no shuffle and no Python.  The patterns take time linear in the text:
where a run of characters could be entered at every position, the pattern only
starts at the run's first character or right after the previous match.

Positions are code points, the end exclusive.  NULL texts count as empty and
have no spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.matches import let, map_matches

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
THRESHOLD = 0.6
CONTEXT_BONUS = 0.3
#: Code points on either side of a span that are searched for context words.
CONTEXT_REACH = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return let(_digits(match), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d))


def _has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_digits(match)).between(least, most)


def _is_iban(match: Column) -> Column:
    """Mod 97 of the code with its first four characters moved to the end and letters as 10 .. 35."""
    code = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.length(code).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), add) == 1)


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; texts without a match of ``hint`` are not searched for it."""

    name: str
    pattern: str
    hint: str
    check: Callable[[Column], Column]
    score: float
    context: str


BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", lambda m: F.lit(True), 0.7, "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         r"[0-9]\.[0-9]", lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         r"[0-9][\x20-]?[0-9]", _is_card, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         r"\+[0-9]", _has_digits(9, 15), 0.6, "phone|tel|call|mobile|fax"),
)
ADDED_KINDS = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+\b",
         r"\b[A-Z]{2}[0-9]{2}", _is_iban, 0.7, "iban|account|bank"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         r"[0-9]-[0-9]", lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.4, r"\bssn\b|social security|national id"),
    Kind("local_phone", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
         r"[0-9][\x20.)-]", _has_digits(10, 10), 0.4, r"phone|\btel\b|\bcall\b|mobile|\bfax\b"),
)


def find_kind(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind: array of (start, rank, end, kind, score)."""
    def scored(match: Column, start: Column) -> Column:
        end = start + F.length(match)
        begin = F.greatest(start - CONTEXT_REACH, F.lit(0))
        around = F.concat_ws(" ", F.substr(text, begin + 1, start - begin), F.substr(text, end + 1, F.lit(CONTEXT_REACH)))
        bonus = F.when(F.lower(around).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"),
            F.when(kind.check(match), F.lit(kind.score) + bonus).otherwise(0.0).alias("score"),
        )

    spans = F.filter(map_matches(text, kind.pattern, scored), lambda span: span["score"] >= THRESHOLD)
    return F.when(text.rlike(kind.hint), spans).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, kinds: Sequence[Kind] = BASE_KINDS + ADDED_KINDS) -> DataFrame:
    """doc_id and the sorted spans of every document."""
    text = F.coalesce("text", F.lit(""))
    found = [find_kind(F.col("_text"), kind, rank) for rank, kind in enumerate(kinds)]
    return docs.select("doc_id", text.alias("_text")).select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def summarize(found: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as text."""
    base = [kind.name for kind in BASE_KINDS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")

    return found.select(
        "doc_id",
        *[count(name) for name in base],
        F.sha2(listed(F.filter("spans", lambda s: s["rank"] < len(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
