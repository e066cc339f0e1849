"""Silver batches built lazily from a folder of raw extracts and its control tables.

``RawLayer`` answers "what would silver hold for entity X" without writing
anything: the raw table is scanned once and cleansed by the entity's mappings.
Reports and gold models take these frames (or the written silver tables) as
plain DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cleanse import Curated, cleanse
from tessera.sources.control import Entity, collect_mappings, mappings_of
from tessera.sources.raw import RawFolder, join_path, scan_recursive

BronzeLocator = Callable[[Entity], str]


def locate_by_file_name(root: str) -> BronzeLocator:
    """Raw data of an entity lives at ``<root>/<BronzeFileName>``."""
    return lambda entity: join_path(root, entity.bronze_file or f"{entity.bronze_table}.parquet")


def locate_by_path(root: str) -> BronzeLocator:
    """Raw data of an entity lives below ``<root>/<BronzePath>`` (absolute paths kept)."""
    def locate(entity: Entity) -> str:
        path = entity.bronze_path or entity.bronze_table
        return path if "://" in path or path.startswith("/") else join_path(root, path)
    return locate


class RawLayer:
    """A raw folder with its control tables; builds curated (silver) batches."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        *,
        entities: DataFrame | None = None,
        mappings: DataFrame | None = None,
        locate: BronzeLocator | None = None,
        lenient: bool = False,
    ):
        self.spark = spark
        self.folder = RawFolder(spark, raw_dir)
        self.entities = entities if entities is not None else self.folder.table("entity")
        self.mappings = mappings if mappings is not None else self.folder.table("entity_schema")
        self.locate = locate or locate_by_file_name(raw_dir)
        self.lenient = lenient
        self._curated: dict[str, Curated] = {}

    def entity(self, name: str) -> Entity:
        rows = self.entities.where(F.col("EntityName") == F.lit(name)).collect()
        if not rows:
            raise KeyError(f"no entity named {name!r}")
        return Entity.from_row(rows[0])

    def bronze(self, entity: Entity) -> DataFrame:
        return scan_recursive(self.spark, self.locate(entity), entity.bronze_format)

    def curated(self, name: str) -> Curated:
        if name not in self._curated:
            entity = self.entity(name)
            mapping = collect_mappings(mappings_of(self.entities, self.mappings, name))
            self._curated[name] = cleanse(self.bronze(entity), mapping, lenient=self.lenient)
        return self._curated[name]

    def silver(self, name: str) -> DataFrame:
        """The cleansed, de-duplicated batch of entity ``name``."""
        return self.curated(name).frame

    def raw(self, table: str) -> DataFrame:
        return self.folder.table(table)


# ------------------------------------------------------------ reference SQL
# DuckDB SQL stating each silver batch over the raw tables (registered as views
# under their names): trimmed text ('trim' removes spaces only), timestamps cut
# to whole seconds, and per key the greatest version of the other columns in
# column order (NULL lowest).

def _greatest_per_key(select: str, table: str, key: str, others: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in others)
    return (
        f"SELECT * FROM (SELECT {select} FROM {table}) "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"
    )


SILVER_PROJECT_SQL = _greatest_per_key(
    "ProjectId, trim(ProjectName, ' ') AS ProjectName, upper(trim(ProjectCode, ' ')) AS ProjectCode, "
    "DepartmentId, StatusId, SpendingCategoryId, ProgramTypeId, ExpenditureCategoryId, TrancheID, ParentProjectId, "
    "date_trunc('second', CreateDate) AS CreateDate, date_trunc('second', ApprovedDate) AS ApprovedDate, "
    "date_trunc('second', LaunchDate) AS LaunchDate, date_trunc('second', PlannedEndDate) AS PlannedEndDate, "
    "BudgetAmount, RevisedAmount, ExpenditureAmount, IsARPA, IsSubproject, IsArchived, ClosureDate, WithdrawlDate, "
    "PlanZAmount",
    "project", "ProjectId",
    ["ProjectName", "ProjectCode", "DepartmentId", "StatusId", "SpendingCategoryId", "ProgramTypeId",
     "ExpenditureCategoryId", "TrancheID", "ParentProjectId", "CreateDate", "ApprovedDate", "LaunchDate",
     "PlannedEndDate", "BudgetAmount", "RevisedAmount", "ExpenditureAmount", "IsARPA", "IsSubproject",
     "IsArchived", "ClosureDate", "WithdrawlDate", "PlanZAmount"],
)
SILVER_PROJECT_SUMMARY_SQL = _greatest_per_key(
    "ProjectId, trim(ExecutiveSummary, ' ') AS ExecutiveSummary, "
    "trim(BroaderImpactStatement, ' ') AS BroaderImpactStatement, trim(FullSummary, ' ') AS FullSummary, "
    "trim(ShortSummary, ' ') AS ShortSummary",
    "project_summary", "ProjectId", ["ExecutiveSummary", "BroaderImpactStatement", "FullSummary", "ShortSummary"],
)
SILVER_SPENDING_GROUP_SQL = _greatest_per_key(
    "SpendingGroupId, trim(GroupName, ' ') AS GroupName", "spending_group", "SpendingGroupId", ["GroupName"]
)
SILVER_SPENDING_CATEGORY_SQL = _greatest_per_key(
    "SpendingCategoryId, trim(CategoryName, ' ') AS CategoryName, SpendingGroupId",
    "spending_category", "SpendingCategoryId", ["CategoryName", "SpendingGroupId"],
)
SILVER_DEPARTMENT_SQL = _greatest_per_key(
    "DepartmentId, trim(DeptName, ' ') AS DeptName, trim(DeptNameAD, ' ') AS DeptNameAD, "
    "upper(trim(DeptAbbreviation, ' ')) AS DeptAbbreviation",
    "department", "DepartmentId", ["DeptName", "DeptNameAD", "DeptAbbreviation"],
)
SILVER_EXPENDITURE_CATEGORY_SQL = _greatest_per_key(
    "ExpenditureCategoryId, ExpenditureCategoryGroupId, DisplayOrder, trim(CategoryNumber, ' ') AS CategoryNumber, "
    "trim(CategoryName, ' ') AS CategoryName",
    "expenditure_category", "ExpenditureCategoryId",
    ["ExpenditureCategoryGroupId", "DisplayOrder", "CategoryNumber", "CategoryName"],
)
SILVER_EXPENDITURE_CATEGORY_GROUP_SQL = _greatest_per_key(
    "ExpenditureCategoryGroupId, trim(GroupNumber, ' ') AS GroupNumber, trim(GroupName, ' ') AS GroupName",
    "expenditure_category_group", "ExpenditureCategoryGroupId", ["GroupNumber", "GroupName"],
)
SILVER_CENSUS_TRACT_SQL = _greatest_per_key(
    "CensusTractId, trim(GeoId, ' ') AS GeoId, trim(SupervisorDistrict, ' ') AS SupervisorDistrict, "
    "trim(SPA, ' ') AS SPA, trim(HPINeedTier, ' ') AS HPINeedTier, MedianIncome, IsIncomeAboveMedian, "
    "AvgHouseholdSize, TotalPopulation, BelowFPL",
    "census_tract", "CensusTractId",
    ["GeoId", "SupervisorDistrict", "SPA", "HPINeedTier", "MedianIncome", "IsIncomeAboveMedian",
     "AvgHouseholdSize", "TotalPopulation", "BelowFPL"],
)
SILVER_QUARTERLY_REPORT_SQL = _greatest_per_key(
    "QuarterlyReportId, ProjectId, QuarterlyPeriodId, SubmitterId, LocationDocId, "
    "date_trunc('second', SubmitDate) AS SubmitDate, PositionTotal",
    "quarterly_report", "QuarterlyReportId",
    ["ProjectId", "QuarterlyPeriodId", "SubmitterId", "LocationDocId", "SubmitDate", "PositionTotal"],
)
SILVER_QUARTERLY_CENSUS_AMOUNT_SQL = _greatest_per_key(
    "QuarterlyCensusAmountsId, QuarterlyReportId, CensusTractId, "
    "trim(ServiceLocationAddress, ' ') AS ServiceLocationAddress, Allocation, Expenditure",
    "quarterly_census_amount", "QuarterlyCensusAmountsId",
    ["QuarterlyReportId", "CensusTractId", "ServiceLocationAddress", "Allocation", "Expenditure"],
)

_SILVER_SQL = {
    "project": SILVER_PROJECT_SQL,
    "project_summary": SILVER_PROJECT_SUMMARY_SQL,
    "spending_group": SILVER_SPENDING_GROUP_SQL,
    "spending_category": SILVER_SPENDING_CATEGORY_SQL,
    "department": SILVER_DEPARTMENT_SQL,
    "expenditure_category": SILVER_EXPENDITURE_CATEGORY_SQL,
    "expenditure_category_group": SILVER_EXPENDITURE_CATEGORY_GROUP_SQL,
    "census_tract": SILVER_CENSUS_TRACT_SQL,
    "quarterly_report": SILVER_QUARTERLY_REPORT_SQL,
    "quarterly_census_amount": SILVER_QUARTERLY_CENSUS_AMOUNT_SQL,
}


def with_silver(body: str, *tables: str) -> str:
    """``body`` preceded by CTEs ``s_<table>`` holding the silver batches of ``tables``."""
    ctes = ",\n".join(f"s_{t} AS ({_SILVER_SQL[t]})" for t in tables)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{body}"
