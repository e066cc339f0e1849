"""Loading jobs, audit behaviour, hierarchy walk, near duplicates and estimates,
checked against brute-force computations on the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera import runs
from tessera.jobs.curation import MissingParameter, bronze_to_silver
from tessera.operators import hierarchy, similarity
from tessera.plans import estimates


def test_curation_creates_then_merges_and_logs(spark, small_dir):
    lake = runs.loaded_lakehouse(spark, small_dir)
    first = {r.EntityName: r for r in bronze_to_silver(lake, ' "project" ,CENSUSTRACT, Tranche,nope', "no").collect()}
    assert set(first) == {"Project", "CensusTract"}
    assert {r.Operation for r in first.values()} == {"Delta Table Created"}
    before = sorted(lake.silver("Project").collect())
    second = {r.EntityName: r for r in bronze_to_silver(lake, "Project", "no").collect()}
    assert second["Project"].Operation == "Incremental Merge"
    assert second["Project"].SilverCount == first["Project"].SilverCount
    assert sorted(lake.silver("Project").collect()) == before
    states = {r.EntityName: r.LoadType for r in lake.entities().collect()}
    assert states["Project"] == "Incremental" and states["Tranche"] == "Full Load"


def test_blank_requests_are_logged_once_each(spark, small_dir):
    lake = runs.loaded_lakehouse(spark, small_dir)
    for _ in range(2):
        with pytest.raises(MissingParameter):
            bronze_to_silver(lake, "  ", "No")
    log = spark.table(lake.log_table).collect()
    assert len(log) == 2
    assert {(r.EntityName, r.Operation, r.Status, r.ErrorMessage) for r in log} == {
        ("", "Parameter Validation", "Failed", "Missing Parameter")
    }


def test_boolean_true_is_not_a_yes(spark, small_dir):
    lake = runs.loaded_lakehouse(spark, small_dir)
    with pytest.raises(MissingParameter):
        bronze_to_silver(lake, "", True)


def test_gold_refresh_counts_match_tables(spark, small_dir):
    lake, _ = runs.curated_lakehouse(spark, small_dir)
    log = runs.silver_to_gold(lake).collect()
    assert [r.EntityName for r in log] == [
        "dim_pillar_categories", "fact_budget_spending_by_program",
        "dim_district_census_tract", "fact_budget_spending_by_geography",
    ]
    for r in log:
        assert r.GoldCount == lake.gold(r.EntityName).count()
    again = runs.silver_to_gold(lake).collect()
    assert [r.GoldCount for r in again] == [r.GoldCount for r in log]


def _walk_brute(parents: dict):
    out = {}
    for start in parents:
        seen, node, depth = {start}, start, 0
        while True:
            p = parents[node]
            if p is None or p not in parents:
                out[start] = (node, depth, False)
                break
            if p in seen:
                out[start] = (None, None, True)
                break
            seen.add(p)
            node, depth = p, depth + 1
    return out


def test_hierarchy_walk_matches_brute_force(spark):
    # Made-up links: a long chain, a self-loop, a two-node loop with a tail, a missing parent.
    links = [(i, i - 1 if i > 1 else None) for i in range(1, 60)]
    links += [(100, 100), (200, 201), (201, 200), (202, 200), (300, 999), (301, 300)]
    df = spark.createDataFrame(links, "ProjectId long, ParentProjectId long")
    walk = hierarchy.walk_hierarchy(df)
    got = {r.id: (r.root_id, r.depth, r.in_cycle) for r in walk.resolved.collect()}
    assert got == _walk_brute(dict(links))
    values = df.select("ProjectId", F.lit(Decimal("1.00")).cast("decimal(12,2)").alias("v"))
    totals = {r.ProjectId: (r.descendant_count, r.subtree_total)
              for r in hierarchy.subtree_totals(walk, values, "ProjectId", "v").collect()}
    assert totals[1] == (58, Decimal("59.00"))
    assert totals[59] == (0, Decimal("1.00"))
    assert totals[300] == (1, Decimal("2.00"))
    assert 100 not in totals and 202 not in totals


def test_hierarchy_on_real_projects(spark, medium_dir):
    projects = runs.layer(spark, medium_dir).silver("Project")
    parents = {r.ProjectId: r.ParentProjectId for r in projects.select("ProjectId", "ParentProjectId").collect()}
    got = {r.ProjectId: (r.root_project_id, r.depth, r.in_cycle)
           for r in runs.project_hierarchy(spark, medium_dir).collect()}
    assert got == _walk_brute(parents)


def _shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {" ".join(tokens[i:i + 3]) for i in range(len(tokens) - 2)}


def test_near_duplicates_against_all_pairs(spark, small_dir):
    summaries = runs.layer(spark, small_dir).silver("ProjectSummary")
    rows = [(r.ProjectId, _shingles(r.FullSummary)) for r in summaries.collect()]
    rows = [(k, s) for k, s in rows if s]
    exact = {}
    for i, (a, sa) in enumerate(rows):
        for b, sb in rows[i + 1:]:
            lo, hi = min(a, b), max(a, b)
            exact[(lo, hi)] = len(sa & sb) / len(sa | sb)
    got = {(r.project_a, r.project_b): r.similarity for r in runs.near_duplicate_summaries(spark, small_dir).collect()}
    for pair, sim in exact.items():
        if sim >= 0.9:
            assert pair in got
    for pair, sim in got.items():
        assert exact[pair] >= 0.7 and abs(exact[pair] - sim) <= 0.05


def test_estimates_within_bounds(spark, medium_dir):
    lay = runs.layer(spark, medium_dir)
    amounts, reports, tracts = lay.silver("QuarterlyCensusAmount"), lay.silver("QuarterlyReport"), lay.silver("CensusTract")
    joined = amounts.join(reports.select("QuarterlyReportId", "ProjectId"), "QuarterlyReportId").where(
        F.col("CensusTractId").isNotNull())
    exact = {r.CensusTractId: r.n for r in joined.groupBy("CensusTractId").agg(F.count_distinct("ProjectId").alias("n")).collect()}
    approx = {r.CensusTractId: r.distinct_projects for r in runs.approx_distinct_projects_per_tract(spark, medium_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.1 * exact[k] for k in exact)

    tract_rows = Counter(r.CensusTractId for r in amounts.select("CensusTractId").collect() if r.CensusTractId is not None)
    total = sum(tract_rows.values())
    hh = {r.CensusTractId: r.share for r in runs.heavy_hitter_tracts(spark, medium_dir).collect()}
    for k, n in tract_rows.items():
        if n / total >= 0.02:
            assert k in hh
    for k, s in hh.items():
        assert tract_rows[k] / total >= 0.01 and abs(s - tract_rows[k] / total) <= 0.005

    districts = {r.CensusTractId: r.SupervisorDistrict for r in tracts.collect()}
    per = defaultdict(list)
    for r in amounts.select("CensusTractId", "Allocation").collect():
        if r.Allocation is not None and r.CensusTractId in districts:
            per[districts[r.CensusTractId]].append(float(r.Allocation))
    got = {r.SupervisorDistrict: r for r in runs.approx_allocation_quantiles_by_district(spark, medium_dir).collect()}
    assert set(got) == set(per)
    for d, values in per.items():
        values.sort()
        n = len(values)

        def exact_q(q):
            q = min(max(q, 0.0), 1.0)
            return values[max(math.ceil(q * n), 1) - 1]

        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            assert exact_q(q - 0.01) <= v <= exact_q(q + 0.01)


def test_stratified_sample_sizes_and_seed(spark, medium_dir):
    lay = runs.layer(spark, medium_dir)
    tracts = lay.silver("CensusTract")
    amounts = lay.silver("QuarterlyCensusAmount")
    joined = amounts.join(tracts.select("CensusTractId", "SupervisorDistrict"), "CensusTractId")
    sizes = {r.SupervisorDistrict: r["count"] for r in joined.groupBy("SupervisorDistrict").count().collect()}
    a = estimates.audit_sample_by_district(amounts, tracts, seed=3).collect()
    b = estimates.audit_sample_by_district(amounts, tracts, seed=3).collect()
    assert sorted(a) == sorted(b)
    got = Counter(r.SupervisorDistrict for r in a)
    assert dict(got) == {d: math.ceil(n / 100) for d, n in sizes.items()}
    assert len({r.QuarterlyCensusAmountsId for r in a}) == len(a)


def test_similarity_minhash_candidates_keep_identical_texts(spark):
    # Made-up texts: two identical, one near copy, one unrelated, one too short.
    base = " ".join(f"word{i}" for i in range(60))
    rows = [(1, base), (2, base), (3, base + " extra words here"), (4, "something else entirely here and there"), (5, "too short")]
    df = spark.createDataFrame(rows, "k long, t string")
    got = {(r.a, r.b) for r in similarity.near_duplicate_pairs(df, "k", "t").collect()}
    assert {(1, 2), (1, 3), (2, 3)} <= got
    assert not any(4 in p or 5 in p for p in got)


def test_published_views_show_all_rows(spark, odd_dir):
    counts = {r.view_name: r.row_count for r in runs.publish_reporting_views(spark, odd_dir).collect()}
    lay = runs.layer(spark, odd_dir)
    assert len(counts) == 5
    assert counts["vw_programs"] == lay.silver("Project").count()
    assert counts["vw_district_census_tract"] == runs.dim_district_census_tract(spark, odd_dir).count()
