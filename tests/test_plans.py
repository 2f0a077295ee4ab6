"""Plan checks: no full-data single-partition exchange, Python only in landing jobs,
filters and column pruning reaching the scans."""

from __future__ import annotations

import pytest

from compare import data_dir
from tallystar.plans import jobs

READ_ONLY = [
    "star_view", "slice_star", "births_over_time", "births_by_state", "births_by_state_year",
    "origin_births_by_year", "trending_names", "top_names_by_state_year", "name_rank_history",
    "anonymized_share_by_year", "feed_profile", "distinct_values",
    "null_counts", "yearly_totals", "duplicate_feed_rows", "repeated_feed_keys",
    "state_name_diversity", "regional_concentration", "suppression_gap_by_year",
    "name_lifecycle", "name_peak_year", "unisex_names", "new_names_per_year",
    "name_moving_average", "gender_share_by_year", "name_spread_by_state", "coarsen_grain",
    "share_of_total",
    "reconcile_feeds", "filter_popular", "filter_rare", "reconciliation_series",
    "state_feed_rejects", "national_totals", "loaded_totals", "feed_version_diff",
    "constraint_violations", "origin_list_coverage", "approx_distinct_names_by_state_year",
    "approx_count_quantiles", "approx_heavy_hitters", "file_checksums", "manifest_changes",
]
# Top-k results and yearly totals are a handful of rows; ordering them needs one partition.
BOUNDED_SINGLE_PARTITION = {"top_discrepancies", "top_discrepancies_popular", "drill_back",
                            "year_over_year_growth"}
PYTHON_OPERATORS = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _full_data_single_partition(plan: str) -> list[str]:
    """Single-partition exchanges whose input is not a keyless partial aggregate.

    A global aggregate sends one partial result per partition to one task, which is
    bounded; any other single-partition exchange moves whole data.
    """
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("Aggregate(keys=[]" in child and "partial_" in child):
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("name", READ_ONLY + sorted(BOUNDED_SINGLE_PARTITION))
def test_no_single_partition_exchange_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    if name not in BOUNDED_SINGLE_PARTITION:
        assert not _full_data_single_partition(plan), plan
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_slice_pushes_date_filter_to_fact_scan(spark):
    plan = _plan(jobs.slice_star(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(Date,1950-01-01)" in plan
    assert "LessThanOrEqual(Date,1959-12-31)" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.births_by_state(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<StateId:smallint,Count:bigint>" in plan
    assert "ReadSchema: struct<Id:smallint,State:string,StateLong:string>" in plan


def test_seed_dimensions_are_broadcast(spark):
    plan = _plan(jobs.births_by_state(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
