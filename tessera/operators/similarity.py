"""Near-duplicate texts by word shingles, MinHash and banded locality-sensitive hashing.

A text's tokens are its maximal runs of letters or digits, lower-cased; its
shingles are the set of 3 consecutive tokens.  Similarity is the Jaccard index
of two shingle sets.  Comparing every pair is quadratic, so:

1. each shingle is hashed to 64 bits and each text gets a MinHash signature
   of ``BANDS * ROWS`` values (one hash aggregation over the exploded shingles,
   combined map-side);
2. the signature is cut into ``BANDS`` bands of ``ROWS`` values; texts that
   agree on a whole band become candidate pairs (an equi-join on the band hash);
3. candidates are verified with the exact Jaccard index of their shingle sets.

With 16 bands of 4 rows a pair of similarity 0.9 becomes a candidate with
probability above 1 - 1e-7, one of 0.7 with about 0.988, one of 0.3 with 0.12
and one of 0.1 with 0.0016, so the candidate set stays close to the true result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
SHINGLE_TOKENS = 3
# 16 bands of 4 rows: 64 signature columns stay under the whole-stage codegen
# field limit (100), so the signature aggregation runs as generated code.
BANDS = 16
ROWS = 4
MIN_SIMILARITY = 0.8


def shingle_sets(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and the set of 64-bit hashes of its text's shingles (texts with a shingle only)."""
    tokens = F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN_PATTERN), 0)
    n = SHINGLE_TOKENS
    # Guarded by the size test: filters may be evaluated after this projection.
    shingles = F.when(F.size("_tok") >= n, F.transform(
        F.sequence(F.lit(0), F.size("_tok") - F.lit(n)),
        lambda i: F.xxhash64(F.concat_ws(" ", *[F.element_at("_tok", i + F.lit(j + 1)) for j in range(n)])),
    ))
    return (
        df.select(F.col(key).alias("_key"), tokens.alias("_tok"))
        .where(F.size("_tok") >= n)
        .select("_key", F.array_distinct(shingles).alias("_shingles"))
    )


def minhash_bands(sets: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(key, band, band hash) for every text: the banded MinHash signature."""
    exploded = sets.select("_key", F.explode("_shingles").alias("_h"))
    mins = [F.min(F.xxhash64(F.col("_h"), F.lit(i))).alias(f"_m{i}") for i in range(bands * rows)]
    signature = exploded.groupBy("_key").agg(*mins)
    band_hashes = F.array(*[
        F.struct(
            F.lit(b).alias("band"),
            F.xxhash64(*[F.col(f"_m{b * rows + r}") for r in range(rows)]).alias("bucket"),
        )
        for b in range(bands)
    ])
    return signature.select("_key", F.explode(band_hashes).alias("_b")).select("_key", "_b.band", "_b.bucket")


def near_duplicate_pairs(
    df: DataFrame, key: str, text: str, *, min_similarity: float = MIN_SIMILARITY,
    bands: int = BANDS, rows: int = ROWS,
) -> DataFrame:
    """Pairs (a < b) of keys whose texts' shingle sets have Jaccard at least ``min_similarity``."""
    # Texts are few in bytes but costly to tokenize and hash: spread them over
    # all shuffle partitions (an explicit count, which adaptive execution keeps).
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.select(key, text).repartition(parts, key)
    # Materialized once (reliable checkpoint): both sides of the band join and
    # the scoring read the sets, and tokenizing is the costly step.
    sets = checkpointed(shingle_sets(spread, key, text))
    banded = checkpointed(minhash_bands(sets, bands, rows))
    left = banded.select(F.col("_key").alias("a"), "band", "bucket")
    right = banded.select(F.col("_key").alias("b"), "band", "bucket")
    candidates = left.join(right, ["band", "bucket"], "inner").where(F.col("a") < F.col("b")).select("a", "b").distinct()
    sa = sets.select(F.col("_key").alias("a"), F.col("_shingles").alias("sa"))
    sb = sets.select(F.col("_key").alias("b"), F.col("_shingles").alias("sb"))
    scored = candidates.join(sa, "a").join(sb, "b").select(
        "a",
        "b",
        (F.size(F.array_intersect("sa", "sb")).cast("double") / F.size(F.array_union("sa", "sb")).cast("double")).alias(
            "similarity"
        ),
    )
    return scored.where(F.col("similarity") >= min_similarity)
