"""Gold models: dimensions and facts over silver tables, with hashed surrogate keys.

Every model is a ``DataFrame -> DataFrame`` function; callers pass the silver
(or gold) inputs, so the same code runs over written tables or lazily built
batches.  Dimensions are small, bounded reference tables; the facts join them to
large silver tables with plain equi-joins and leave the join strategy to the
planner (broadcast when the measured size of a side is under the threshold,
sort-merge with adaptive skew handling otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import (
    budget_allocation,
    pillar_label,
    surrogate_key,
    text_after_first_space,
    text_before_first_space,
)

# Gold tables rebuilt by the core refresh, in dependency order.
CORE_MODELS = (
    "dim_pillar_categories",
    "fact_budget_spending_by_program",
    "dim_district_census_tract",
    "fact_budget_spending_by_geography",
)
# Gold tables rebuilt on request, in dependency order.
TREASURY_MODELS = ("dim_treasury_expenditure", "fact_project_allocation")


def dim_pillar_categories(groups: DataFrame, categories: DataFrame) -> DataFrame:
    """Spending categories under their strategic pillar (one row per category with a group)."""
    g = groups.select("SpendingGroupId", "GroupName")
    c = categories.select("SpendingCategoryId", "CategoryName", "SpendingGroupId")
    joined = c.join(g, "SpendingGroupId", "inner")
    return joined.select(
        surrogate_key(F.col("SpendingGroupId"), F.col("SpendingCategoryId")).alias("SpendingGroupCategoryId"),
        F.col("SpendingGroupId"),
        pillar_label("GroupName").alias("SpendingGroupOrder"),
        F.col("GroupName").alias("SpendingGroup"),
        F.col("SpendingCategoryId"),
        text_before_first_space("CategoryName").alias("CategoryOrder"),
        text_after_first_space("CategoryName").alias("Category"),
    )


def fact_budget_spending_by_program(projects: DataFrame, pillar_categories: DataFrame) -> DataFrame:
    """Each program's budget allocation keyed to its pillar category."""
    pc = pillar_categories.select("SpendingCategoryId", "SpendingGroupCategoryId")
    p = projects.select("ProjectId", "SpendingCategoryId", "RevisedAmount", "BudgetAmount")
    return p.join(pc, "SpendingCategoryId", "inner").select(
        "ProjectId", "SpendingGroupCategoryId", budget_allocation().alias("BudgetAllocation")
    )


def dim_district_census_tract(tracts: DataFrame, sources: bool = False) -> DataFrame:
    """Census tracts with their supervisor district and a hashed district-tract key.

    With ``sources``, a last column ``_TractId`` names the tract that a row comes from.
    """
    return tracts.select(
        surrogate_key(F.col("SupervisorDistrict"), F.col("GeoId")).alias("DistrictCensusTractId"),
        F.col("GeoId"),
        F.col("SupervisorDistrict").alias("District"),
        F.right(F.col("GeoId"), F.lit(6)).alias("CensusTract"),
        *([F.col("CensusTractId").alias("_TractId")] if sources else []),
    )


def fact_budget_spending_by_geography(
    amounts: DataFrame, tracts: DataFrame, district_tracts: DataFrame, sources: bool = False
) -> DataFrame:
    """Allocation, expenditure and variance per census amount, keyed to the district-tract dimension.

    Not aggregated: an amount whose tract shares its GeoId with n dimension rows
    yields n rows; NULL or unknown tracts and NULL GeoIds drop out.

    With ``sources``, for which the dimension needs its own, the last columns ``_AmountId``,
    ``_TractId`` and ``_DimensionTractId`` name what a row comes from.
    """
    amount, tract, other = F.col("QuarterlyCensusAmountsId"), F.col("CensusTractId"), F.col("_TractId")
    a = amounts.select("CensusTractId", "Allocation", "Expenditure", *([amount.alias("_AmountId")] if sources else []))
    t = tracts.select("CensusTractId", "GeoId", *([tract.alias("_TractId")] if sources else []))
    d = district_tracts.select("GeoId", "DistrictCensusTractId", *([other.alias("_DimensionTractId")] if sources else []))
    return (
        a.join(t, "CensusTractId", "inner")
        .join(d, "GeoId", "inner")
        .select(
            "DistrictCensusTractId",
            "Allocation",
            "Expenditure",
            (F.col("Allocation") - F.col("Expenditure")).alias("Variance"),
            *(["_AmountId", "_TractId", "_DimensionTractId"] if sources else []),
        )
    )


def dim_treasury_expenditure(
    categories: DataFrame, groups: DataFrame, projects: DataFrame
) -> DataFrame:
    """Expenditure categories used by at least one project, with their group and a hashed key."""
    g = groups.select("ExpenditureCategoryGroupId", F.col("GroupName").alias("ExpenditureCategoryGroup"))
    c = categories.select(
        "ExpenditureCategoryId", "ExpenditureCategoryGroupId", F.col("CategoryName").alias("ExpenditureCategory")
    )
    used = projects.select("ExpenditureCategoryId")
    return (
        c.join(g, "ExpenditureCategoryGroupId", "inner")
        .join(used, "ExpenditureCategoryId", "left_semi")
        .select(
            surrogate_key(F.col("ExpenditureCategoryGroupId"), F.col("ExpenditureCategoryId")).alias(
                "TreasuryExpenditureId"
            ),
            "ExpenditureCategoryGroupId",
            "ExpenditureCategoryGroup",
            "ExpenditureCategoryId",
            "ExpenditureCategory",
        )
    )


def fact_project_allocation(
    projects: DataFrame, departments: DataFrame, pillar_categories: DataFrame, treasury: DataFrame
) -> DataFrame:
    """Each project's allocation keyed to department, pillar category and expenditure category."""
    p = projects.select(
        "ProjectId", "DepartmentId", "SpendingCategoryId", "ExpenditureCategoryId", "RevisedAmount", "BudgetAmount"
    )
    d = departments.select("DepartmentId")
    pc = pillar_categories.select("SpendingCategoryId", "SpendingGroupCategoryId")
    te = treasury.select("ExpenditureCategoryId", "TreasuryExpenditureId")
    return (
        p.join(d, "DepartmentId", "inner")
        .join(pc, "SpendingCategoryId", "inner")
        .join(te, "ExpenditureCategoryId", "inner")
        .select(
            "ProjectId",
            "DepartmentId",
            "SpendingGroupCategoryId",
            "TreasuryExpenditureId",
            budget_allocation().alias("BudgetAllocation"),
        )
    )


def taxonomy_bridge(
    triples: DataFrame, function_groups: DataFrame, function_types: DataFrame, projects: DataFrame
) -> DataFrame:
    """Resolve (FunctionGroup, FunctionType, ProjectName) name triples to ids.

    An unknown name gives no row; a name held by several rows gives every
    combination; NULL ids are dropped.  A repeated triple counts once.
    """
    fg = function_groups.select("FunctionGroupId", "FunctionGroup").where(F.col("FunctionGroupId").isNotNull())
    ft = function_types.select("FunctionTypeId", "FunctionType").where(F.col("FunctionTypeId").isNotNull())
    pr = projects.select("ProjectId", "ProjectName").where(F.col("ProjectId").isNotNull())
    return (
        triples.distinct().join(fg, "FunctionGroup", "inner")
        .join(ft, "FunctionType", "inner")
        .join(pr, "ProjectName", "inner")
        .select("FunctionGroupId", "FunctionTypeId", "ProjectId")
    )
