"""Gold tables and views hold the expected values for rows that the tests write out."""

from __future__ import annotations

from decimal import Decimal

import xxhash

from tessera.plans import gold, views


def key(*parts) -> int:
    value = xxhash.xxh64("|".join(str(p) for p in parts if p is not None).encode(), seed=42).intdigest()
    return value - (1 << 64) if value >= 1 << 63 else value


def rows(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def ordered(*expected: tuple) -> list[tuple]:
    return sorted(expected, key=repr)


def test_district_tracts_and_their_view(spark):
    tracts = spark.createDataFrame(
        [(1, "06037101110", "3"), (2, "123", None), (3, None, "1"), (4, "06037101110", "4")],
        "CensusTractId int, GeoId string, SupervisorDistrict string",
    )
    dimension = gold.dim_district_census_tract(tracts)
    want = ordered(
        (key("3", "06037101110"), "06037101110", "3", "101110"), (key("123"), "123", None, "123"),
        (key("1"), None, "1", None), (key("4", "06037101110"), "06037101110", "4", "101110"),
    )
    assert rows(dimension) == want
    view = views.renamed("vw_district_census_tract", dimension)
    assert view.columns == ["DistrictCensusTractId", "GeoId", "District", "CensusTract"]
    assert rows(view) == want


def test_spending_by_geography_and_its_view(spark):
    tracts = spark.createDataFrame(
        [(1, "A", "3"), (2, "A", "4"), (3, None, "1"), (4, "B", "2")], "CensusTractId int, GeoId string, SupervisorDistrict string"
    )
    amounts = spark.createDataFrame(
        [(1, 1, Decimal("10.50"), Decimal("4.25")), (2, 4, None, Decimal("1.00")), (3, 3, Decimal("7.00"), Decimal("7.00")),
         (4, None, Decimal("8.00"), Decimal("8.00")), (5, 99, Decimal("9.00"), Decimal("9.00"))],
        "QuarterlyCensusAmountsId int, CensusTractId int, Allocation decimal(18,2), Expenditure decimal(18,2)",
    )
    fact = gold.fact_budget_spending_by_geography(amounts, tracts, gold.dim_district_census_tract(tracts))
    # Two dimension rows share the first amount's GeoId; amounts without a known tract and GeoId have none.
    want = ordered(
        (key("3", "A"), Decimal("10.50"), Decimal("4.25"), Decimal("6.25")),
        (key("4", "A"), Decimal("10.50"), Decimal("4.25"), Decimal("6.25")),
        (key("2", "B"), None, Decimal("1.00"), None),
    )
    assert rows(fact) == want
    view = views.renamed("vw_budget_spending_by_geography", fact)
    assert view.columns == ["DistrictCensusTractId", "BudgetAllocation", "BudgetExpenditure", "Variance"]
    assert rows(view) == want


def test_pillars_programs_treasury_and_project_allocation(spark):
    groups = spark.createDataFrame([(1, "Strategic Pillar 2: Homes"), (2, "Other")], "SpendingGroupId int, GroupName string")
    categories = spark.createDataFrame(
        [(10, "2.1 Food aid", 1), (11, "Housing", 2), (12, "3.1 Lost", None)], "SpendingCategoryId int, CategoryName string, SpendingGroupId int"
    )
    pillars = gold.dim_pillar_categories(groups, categories)
    assert rows(views.renamed("vw_pillar_categories", pillars)) == ordered(
        (key(1, 10), "SECOND PILLAR", "Strategic Pillar 2: Homes", "2.1", "Food aid"), (key(2, 11), None, "Other", "", "Housing"),
    )

    projects = spark.createDataFrame(
        [(1, 5, 10, 20, Decimal("0.00"), Decimal("9.00")), (2, 5, 11, 20, None, Decimal("3.00")), (3, None, 10, 20, None, Decimal("1.00")),
         (4, 5, 12, 20, None, Decimal("1.00")), (5, 5, 10, None, Decimal("2.00"), None)],
        "ProjectId int, DepartmentId int, SpendingCategoryId int, ExpenditureCategoryId int, "
        "RevisedAmount decimal(18,2), BudgetAmount decimal(18,2)",
    )
    programs = gold.fact_budget_spending_by_program(projects, pillars)
    # A revised amount of 0 stays; only a missing one gives way to the budget.
    assert rows(views.renamed("vw_budget_spending_by_program", programs)) == ordered(
        (1, key(1, 10), Decimal("0.00")), (2, key(2, 11), Decimal("3.00")), (3, key(1, 10), Decimal("1.00")), (5, key(1, 10), Decimal("2.00")),
    )

    expenditure = spark.createDataFrame(
        [(20, 7, "1.1 Testing"), (21, 7, "1.2 Unused"), (22, None, "No group")],
        "ExpenditureCategoryId int, ExpenditureCategoryGroupId int, CategoryName string",
    )
    kinds = spark.createDataFrame([(7, "Health")], "ExpenditureCategoryGroupId int, GroupName string")
    treasury = gold.dim_treasury_expenditure(expenditure, kinds, projects)
    assert rows(treasury) == [(key(7, 20), 7, "Health", 20, "1.1 Testing")]

    departments = spark.createDataFrame([(5,), (6,)], "DepartmentId int")
    assert rows(gold.fact_project_allocation(projects, departments, pillars, treasury)) == ordered(
        (1, 5, key(1, 10), key(7, 20), Decimal("0.00")), (2, 5, key(2, 11), key(7, 20), Decimal("3.00")),
    )
