"""Secrets in texts, with false positives removed by a random forest.

A pattern finds candidates: values assigned to a credential's name, and long
runs of key characters with a digit.  Most of them are no secrets: checksums,
identifiers, placeholders.  A random forest decides, from a candidate's length,
the changes between kinds of characters, the share covered by dictionary words,
the words nearby, and the path of its document.

The forest learns from labelled findings.  ``label_findings`` gives a label to the
candidates whose context leaves no doubt (an issuer's format, or a random value
assigned to a credential's name; a value named as a checksum or version, a
placeholder, plain words or numbers) and none to the others.  Findings labelled by hand
can be used instead.  At most ``SAMPLE`` of each class are used, drawn by hash.

Everything runs as SQL functions and Spark's own forest.  Texts are never
shuffled; only documents with candidates are read a second time when secrets are
replaced.

NULL texts have no candidates.  Where the labelled findings lack a class there
is no forest to train: then what is labelled as a secret is reported.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.matches import map_matches
from tessera.session import checkpointed

SAMPLE = 4000
THRESHOLD = 0.5
REACH = 40
REPLACEMENT = "<secret>"
_NAMES = r"(?:passw(?:or)?d|pwd|secret|token|credential|access[_-]?key[_-]?id|(?:api|access|private|auth|secret)[_-]?key)s?"
_ASSIGNED = rf"(?i:{_NAMES}[\"']?\x20?[:=]\x20?[\"']?)"
#: In NAME=value, the name is no part of the second alternative's run: "=" only ends one, as padding.  A run that ends
#: with a credential's name and is assigned a value is left to the first alternative, which starts at that name.
CANDIDATE = (
    rf"{_ASSIGNED}[^\s\"']{{8,}}+"
    r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+"
    rf"(?!(?<=(?i:{_NAMES}))[\"']?\x20?[:=]\x20?[\"']?[^\s\"']{{8}})(?:={{1,2}}+(?![A-Za-z0-9+/_=-]))?+"
)
#: Every candidate holds one of these; most texts are ruled out by this quick search.
_HINT = "[0-9:=]"
#: Formats that issuers of keys and tokens publish.
ISSUED = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|[sr]k_live_[A-Za-z0-9]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_.-]+)"
#: Words that name harmless random values.
HARMLESS = r"(?i)\b(?:sha-?(?:1|256|512)?|md5|commit|checksum|hash|digest|etag|uuid|guid|revision|version|build|isbn|doi|id)\b"
PLACEHOLDER = r"(?i)example|sample|your|dummy|changeme|placeholder|xxxx|0000|1234567|\*\*\*|<|\$\{|\{\{"
#: Common words of texts, code and settings, for the share of a candidate that they cover.
DICTIONARY = (
    "access account action address admin after agent alpha article author base before beta body book build button "
    "cache call change check city class click client cloud code color comment common config content control copy "
    "count country create custom data date default delete demo design dev document domain down edit email event "
    "example file filter first font form free from function group guide head help here high home host html http "
    "image index info item java json just label language last layout left level light line link list local login "
    "main make media menu message method model module month more name news next node note number object open option "
    "order page param parent part pass path people phone photo place plain play policy post press price print "
    "private product profile project public query read release report request reset response result return right "
    "root rule sample save search section secret select send server service session share show side site size some "
    "source start state status step stock store string style summary support system table target team temp test text "
    "that theme this time title token tool total track type update upload user valid value version video view web "
    "week window with word work world year your"
).split()
FEATURES = (
    "length", "changes", "distinct", "digits", "upper", "hexadecimal", "dictionary", "assigned", "harmless", "quoted",
    "path_code", "path_example",
)


def _value(match: Column) -> Column:
    return F.regexp_replace(match, f"^{_ASSIGNED}", "")


def has_candidates(text: Column) -> Column:
    return F.coalesce(text.rlike(_HINT) & text.rlike(CANDIDATE), F.lit(False))


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: doc_id, its number in the text, start and end, value, and what stands around it."""
    text = F.col("text")
    found = map_matches(text, CANDIDATE, lambda match, start: F.struct(match.alias("match"), start.alias("start")))
    key = [c for c in ("file", "row") if c in docs.columns]
    named = docs.select("doc_id", *key, F.col(path).cast("string").alias("path"), "text").where(has_candidates(text))
    each = named.select("doc_id", *key, "path", "text", F.posexplode(found).alias("number", "m"))
    value = _value(F.col("m.match"))
    start = F.col("m.start") + F.length("m.match") - F.length(value)
    return each.select("doc_id", *key, "path", "number", value.alias("value"), start.alias("start"), "text").select(
        "doc_id", *key, "path", "number", "start", (F.col("start") + F.length("value")).alias("end"), "value",
        F.substr("text", F.greatest(F.col("start") - REACH, F.lit(0)) + 1, F.least(F.col("start"), F.lit(REACH))).alias("before"),
    )


def describe(candidates: DataFrame) -> DataFrame:
    """``candidates`` with the columns in ``FEATURES``."""
    value, before = F.col("value"), F.col("before")
    size = F.greatest(F.length(value), F.lit(1))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]++", "a"), "[A-Z]++", "A"), "[0-9]++", "0")

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / size

    words = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
    path = F.coalesce("path", F.lit(""))
    return candidates.withColumns({
        "length": F.least(size, F.lit(200)).cast("double"),
        "changes": F.length(kinds) / size,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "hexadecimal": value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "dictionary": share(words),
        "assigned": before.rlike(f"{_ASSIGNED}$").cast("double"),
        "harmless": before.rlike(HARMLESS).cast("double"),
        "quoted": before.rlike("[\"']$").cast("double"),
        "path_code": path.rlike(r"(?i)\.(?:env|ini|cfg|conf|json|ya?ml|py|js|java|sh|tf)$|config|deploy").cast("double"),
        "path_example": path.rlike(r"(?i)test|example|sample|docs?/|fixture|mock").cast("double"),
    })


def label_findings(described: DataFrame) -> DataFrame:
    """``described`` with ``label``: 1 for certain secrets, 0 for certain others, NULL where it is open."""
    value = F.col("value")
    random = (F.col("digits") > 0.1) & (F.col("digits") < 0.95) & (F.col("length") >= 16) & (F.col("dictionary") < 0.3)
    other = value.rlike(PLACEHOLDER) | (F.col("digits") == 0) | (F.col("digits") > 0.95) | (F.col("dictionary") > 0.5)
    secret = value.rlike(ISSUED) | ((F.col("assigned") == 1) & random)
    harmless = (F.col("assigned") == 0) & ((F.col("harmless") == 1) | (F.col("changes") < 0.15))
    return described.withColumn("label", F.when(secret & ~value.rlike(PLACEHOLDER), 1.0).when(other | harmless, 0.0))


def train(findings: DataFrame, trees: int = 20, depth: int = 6, seed: int = 7) -> Transformer | None:
    """A forest fitted to labelled findings; None where a class is missing."""
    order = F.xxhash64("value", "before")
    classes = [findings.where(F.col("label") == y).select(*FEATURES, "label").orderBy(order).limit(SAMPLE) for y in (0.0, 1.0)]
    sample = checkpointed(_assembled(classes[0].unionByName(classes[1])).select("features", "label"))
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(sample)


def _assembled(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)


def find_secrets(docs: DataFrame, path: str = "source", forest: Transformer | None = None) -> DataFrame:
    """Every candidate with its score and whether it is a secret.

    Trains a forest on the labelled findings among the candidates unless one is given.
    """
    findings = checkpointed(label_findings(describe(find_candidates(docs, path))))
    forest = forest or train(findings)
    if forest is None:
        scored = findings.withColumn("score", F.coalesce("label", F.lit(0.0)))
    else:
        scored = forest.transform(_assembled(findings)).withColumn("score", vector_to_array("probability")[1])
    key = [c for c in ("file", "row") if c in docs.columns]
    return scored.select("doc_id", *key, "number", "start", "end", "score", (F.col("score") >= THRESHOLD).alias("is_secret"))


def replace_secrets(docs: DataFrame, path: str = "source") -> DataFrame:
    """``docs``, read from files, with ``REPLACEMENT`` in place of each secret.

    A column ``n_chars`` is set to the new length.
    """
    text = F.col("text")
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    suspect = docs.where(has_candidates(text))
    secrets = (
        find_secrets(suspect.select("doc_id", "text", path, *place), path).where("is_secret")
        .groupBy("file", "row").agg(F.collect_set("number").alias("numbers"))
    )
    named = suspect.select(F.struct(*docs.columns).alias("doc"), *place)
    joined = named.join(secrets, ["file", "row"], "left").select("doc.*", F.col("numbers").alias("_numbers"))
    kept = F.split(text, CANDIDATE, -1)
    matches = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    cleaned = F.transform(matches, lambda match, i: F.when(
        F.array_contains("_numbers", i),
        F.concat(F.substr(match, F.lit(1), F.length(match) - F.length(_value(match))), F.lit(REPLACEMENT)),
    ).otherwise(match))
    whole = F.array_join(F.flatten(F.zip_with(kept, cleaned, lambda gap, match: F.array(gap, F.coalesce(match, F.lit(""))))), "")
    changed = joined.withColumn("text", F.when(F.col("_numbers").isNotNull(), whole).otherwise(F.col("text"))).drop("_numbers")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.where(~has_candidates(text)).unionByName(changed)
