"""Amounts stored under the ids of their locations."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.jobs import locations
from tessera.jobs.lakehouse import Lakehouse

AMOUNTS = (
    "QuarterlyCensusAmountsId bigint, QuarterlyReportId bigint, CensusTractId bigint, ServiceLocationAddress string, "
    "Allocation decimal(13,2), Expenditure decimal(13,2)"
)


def test_amounts_are_computed_once_and_keep_their_location_ids(spark, tmp_path):
    lake = Lakehouse.isolated(spark, str(tmp_path))
    lake.create_control_tables()
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(address):
        computed.add(1)
        return address

    def load(rows, number):
        amounts = spark.createDataFrame(rows, AMOUNTS)
        place = counted.asNondeterministic()("ServiceLocationAddress")
        locations.load_amounts(lake, amounts.withColumn("ServiceLocationAddress", place), number)

    load([(1, 1, 5, "a", None, None), (2, 1, 5, "a", None, None), (3, 1, None, None, None, None)], 1)
    assert computed.value == 3
    load([(2, 1, 6, "a", None, None), (4, 1, None, None, None, None)], 2)
    found = {(r.ServiceLocationAddress, r.CensusTractId): r for r in locations.spending(lake).collect()}
    assert {place: (r.first_load, r.amount_rows) for place, r in found.items()} == {
        ("a", 5): (1, 1), (None, None): (1, 2), ("a", 6): (2, 1),
    }
    assert found["a", 6].LocationId == 3
