"""Data-quality reports: raw column profiles, repeated keys, mapping coverage,
orphaned references, per-layer counts and a quarantine of invalid amounts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.silver import with_silver
from tessera.sources.catalog import quote

# Characters that count as padding at either end of a text value: space, tab, no-break space.
PADDING = " \t "


def _padded(col: Column) -> Column:
    first, last = F.substring(col, 1, 1), F.right(col, F.lit(1))
    chars = [F.lit(c) for c in PADDING]
    return first.isin(*chars) | last.isin(*chars)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct non-NULL values and padded text values of every column.

    One pass per table: all columns of a table are profiled by one aggregation
    (distinct counts are exact; texts are told apart by their SHA-256 digests, so
    long ones are not shuffled).
    """
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(quote(f.name))
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"_n{i}"))
            value = F.unhex(F.sha2(c, 256)) if isinstance(f.dataType, T.StringType) else c
            aggs.append(F.count_distinct(value).alias(f"_d{i}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count(F.when(_padded(c), 1)).alias(f"_p{i}"))
        stats = df.agg(*aggs)
        entries = []
        for i, f in enumerate(df.schema.fields):
            padded = F.col(f"_p{i}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("bigint")
            entries.append(F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"_n{i}").alias("null_count"),
                F.col(f"_d{i}").alias("distinct_count"),
                padded.alias("padded_count"),
            ))
        frames.append(
            stats.select(F.col("_rows"), F.explode(F.array(*entries)).alias("_c")).select(
                F.lit(name).alias("table_name"),
                F.col("_c.column_name").alias("column_name"),
                F.col("_rows").alias("row_count"),
                F.col("_c.null_count").alias("null_count"),
                F.col("_c.distinct_count").alias("distinct_count"),
                F.col("_c.padded_count").alias("padded_count"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Keys (first column) that occur in more than one raw row, and their distinct versions."""
    frames = []
    for name, df in tables.items():
        key = df.columns[0]
        versions = (
            df.select(F.col(quote(key)).alias("key_value"), *[F.col(quote(c)) for c in df.columns[1:]])
            .groupBy(*["key_value"] + [quote(c) for c in df.columns[1:]])
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        per_key = versions.groupBy("key_value").agg(
            F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("version_count")
        )
        frames.append(
            per_key.where(F.col("row_count") > 1).select(
                F.lit(name).alias("table_name"),
                F.col("key_value").cast("bigint").alias("key_value"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.col("version_count").cast("bigint").alias("version_count"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def mapping_coverage_report(
    spark: SparkSession, entities: DataFrame, mappings: DataFrame, raw_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Mapped, key, missing and unmapped columns per available entity.

    ``raw_columns`` maps each entity name to the column names of its raw table
    (read from file footers, not from the data).
    """
    catalog = spark.createDataFrame(
        [(name, col) for name, cols in raw_columns.items() for col in cols],
        "EntityName string, RawColumn string",
    )
    ents = entities.where(F.col("IsFileAvailableInBronze")).select(
        F.col("EntityId").cast("string").alias("_eid"), "EntityName"
    )
    maps = mappings.select(
        F.trim(F.col("EntityId").cast("string")).alias("_eid"), "BronzeColumnName", "IsPrimaryKey"
    ).join(ents, "_eid", "inner")
    mapped = maps.join(
        catalog.withColumn("_present", F.lit(True)),
        (maps["EntityName"] == catalog["EntityName"]) & (maps["BronzeColumnName"] == catalog["RawColumn"]),
        "left",
    ).select(maps["EntityName"], "IsPrimaryKey", "_present")
    per_entity = mapped.groupBy("EntityName").agg(
        F.count(F.lit(1)).alias("mapped_columns"),
        F.count(F.when(F.col("IsPrimaryKey"), 1)).alias("key_columns"),
        F.count(F.when(F.col("_present").isNull(), 1)).alias("missing_columns"),
    )
    unmapped = (
        catalog.join(
            maps.select("EntityName", F.col("BronzeColumnName").alias("RawColumn")),
            ["EntityName", "RawColumn"],
            "left_anti",
        )
        .groupBy("EntityName")
        .agg(F.count(F.lit(1)).alias("unmapped_columns"))
    )
    return (
        ents.select("EntityName")
        .join(per_entity, "EntityName", "left")
        .join(unmapped, "EntityName", "left")
        .select(
            "EntityName",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("mapped_columns", "key_columns", "missing_columns", "unmapped_columns")],
        )
    )


# Links checked by the orphan report: (child table, column, parent table, parent key).
ORPHAN_LINKS = (
    ("project", "SpendingCategoryId", "spending_category", "SpendingCategoryId"),
    ("project", "DepartmentId", "department", "DepartmentId"),
    ("project", "ExpenditureCategoryId", "expenditure_category", "ExpenditureCategoryId"),
    ("project", "ParentProjectId", "project", "ProjectId"),
    ("spending_category", "SpendingGroupId", "spending_group", "SpendingGroupId"),
    ("expenditure_category", "ExpenditureCategoryGroupId", "expenditure_category_group", "ExpenditureCategoryGroupId"),
    ("project_summary", "ProjectId", "project", "ProjectId"),
    ("quarterly_report", "ProjectId", "project", "ProjectId"),
    ("quarterly_census_amount", "QuarterlyReportId", "quarterly_report", "QuarterlyReportId"),
    ("quarterly_census_amount", "CensusTractId", "census_tract", "CensusTractId"),
)


def orphan_report(silver: Mapping[str, DataFrame], links=ORPHAN_LINKS) -> DataFrame:
    """NULL and unknown foreign keys per link: what the gold inner joins drop silently.

    References are first reduced to (value, rows) per link, so a value held by
    many rows is counted map-side; only distinct values meet the parent keys.
    """
    frames = []
    for child, column, parent, key in links:
        refs = silver[child].groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        keys = silver[parent].select(F.col(key).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        marked = refs.join(keys.withColumn("_known", F.lit(True)), "_v", "left")
        orphan = F.col("_v").isNotNull() & F.col("_known").isNull()
        frames.append(
            marked.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
                F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_refs"),
                F.count(F.when(orphan, 1)).cast("bigint").alias("orphan_values"),
            ).select(F.lit(f"{child}.{column}").alias("link"), "*")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Validation reasons for census amounts, in reporting order.
QUARANTINE_REASONS = (
    "missing_tract",
    "unknown_tract",
    "unknown_report",
    "missing_allocation",
    "negative_expenditure",
)


def validate_amounts(amounts: DataFrame, tracts: DataFrame, reports: DataFrame) -> DataFrame:
    """Every silver amount with ``reasons``: the list of failed checks, empty when valid."""
    known_tracts = tracts.select("CensusTractId").distinct().withColumn("_tract_ok", F.lit(True))
    known_reports = reports.select("QuarterlyReportId").distinct().withColumn("_report_ok", F.lit(True))
    checked = amounts.join(known_tracts, "CensusTractId", "left").join(known_reports, "QuarterlyReportId", "left")
    reasons = F.array(
        F.when(F.col("CensusTractId").isNull(), F.lit(QUARANTINE_REASONS[0])),
        F.when(F.col("CensusTractId").isNotNull() & F.col("_tract_ok").isNull(), F.lit(QUARANTINE_REASONS[1])),
        F.when(F.col("_report_ok").isNull(), F.lit(QUARANTINE_REASONS[2])),
        F.when(F.col("Allocation").isNull(), F.lit(QUARANTINE_REASONS[3])),
        F.when(F.col("Expenditure") < 0, F.lit(QUARANTINE_REASONS[4])),
    )
    return checked.select(
        *[quote(c) for c in amounts.columns],
        F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"),
    )


def layer_counts(raw: Mapping[str, DataFrame], curated: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows and curated rows per entity."""
    frames = []
    for name, df in raw.items():
        silver_rows = curated[name].agg(F.count(F.lit(1))).scalar()
        frames.append(
            df.agg(F.count(F.lit(1)).alias("bronze_rows")).select(
                F.lit(name).alias("EntityName"), "bronze_rows", silver_rows.alias("silver_rows")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables (registered as views under their names).

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k} AS key_value, sum(n) AS row_count, count(*) AS version_count
FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY {k} HAVING sum(n) > 1"""
    .replace("GROUP BY ALL", "GROUP BY " + cols)
    for t, k, cols in [
        ("project", "ProjectId", "ProjectId, " + ", ".join([
            "ProjectName", "ProjectCode", "DepartmentId", "StatusId", "SpendingCategoryId", "ProgramTypeId",
            "ExpenditureCategoryId", "TrancheID", "ParentProjectId", "CreateDate", "ApprovedDate", "LaunchDate",
            "PlannedEndDate", "BudgetAmount", "RevisedAmount", "ExpenditureAmount", "IsARPA", "IsSubproject",
            "IsArchived", "ClosureDate", "WithdrawlDate", "PlanZAmount"])),
        ("project_summary", "ProjectId",
         "ProjectId, ExecutiveSummary, BroaderImpactStatement, FullSummary, ShortSummary"),
        ("quarterly_report", "QuarterlyReportId",
         "QuarterlyReportId, ProjectId, QuarterlyPeriodId, SubmitterId, LocationDocId, SubmitDate, PositionTotal"),
        ("quarterly_census_amount", "QuarterlyCensusAmountsId",
         "QuarterlyCensusAmountsId, QuarterlyReportId, CensusTractId, ServiceLocationAddress, Allocation, Expenditure"),
    ]
)

ORPHAN_REPORT_SQL = with_silver("\nUNION ALL\n".join(
    f"""SELECT '{child}.{column}' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE c.{column} IS NULL) AS null_refs,
       count(*) FILTER (WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {key} FROM s_{parent} WHERE {key} IS NOT NULL)) AS orphan_refs,
       count(DISTINCT c.{column}) FILTER (WHERE c.{column} NOT IN (SELECT {key} FROM s_{parent} WHERE {key} IS NOT NULL)) AS orphan_values
FROM s_{child} c"""
    for child, column, parent, key in ORPHAN_LINKS
), *sorted({t for link in ORPHAN_LINKS for t in (link[0], link[2])}))
