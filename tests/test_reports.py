"""Dashboard questions against their DuckDB statements, on clean and dirty tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir, duck
from tallystar.operators import reports
from tallystar.plans import jobs

CASES = [
    (jobs.star_view, reports.STAR_VIEW_SQL),
    (jobs.slice_star, reports.SLICE_STAR_SQL),
    (jobs.births_over_time, reports.BIRTHS_OVER_TIME_SQL),
    (jobs.births_by_state, reports.BIRTHS_BY_STATE_SQL),
    (jobs.births_by_state_year, reports.BIRTHS_BY_STATE_YEAR_SQL),
    (jobs.origin_births_by_year, reports.ORIGIN_BIRTHS_BY_YEAR_SQL),
    (jobs.trending_names, reports.TRENDING_NAMES_SQL),
    (jobs.top_names_by_state_year, reports.TOP_NAMES_BY_STATE_YEAR_SQL),
    (jobs.name_rank_history, reports.NAME_RANK_HISTORY_SQL),
    (jobs.year_over_year_growth, reports.YEAR_OVER_YEAR_GROWTH_SQL),
    (jobs.anonymized_share_by_year, reports.ANONYMIZED_SHARE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    tables = data_dir(dataset)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_slice_keeps_only_requested_members(spark):
    rows = jobs.slice_star(spark, data_dir("odd")).collect()
    assert rows
    assert {r.State for r in rows} <= {"CA", "NY", "anonymized"}
    assert {r.Gender for r in rows} == {"F"}
    assert all(1950 <= r.Date.year <= 1959 for r in rows)


def test_slicer_forms_agree(spark):
    from tallystar.sources.tables import read_star
    star = read_star(spark, data_dir("odd"))
    args = dict(states=["CA", "TX"], genders=["M"], origins=["Jewish"])
    a = reports.slice_star(reports.star_view(star), **args)
    b = reports.slice_star_of(star, **args)
    assert sorted(a.collect()) == sorted(b.collect())


def test_facts_are_spread_before_they_are_summed_by_state(spark):
    from tallystar.sources.tables import read_star
    top = reports.top_names_by_state_year(read_star(spark, data_dir("sf0.001")))
    plan = top._jdf.queryExecution().optimizedPlan().toString()
    below = plan.rsplit("Aggregate [NameId#", 1)[1]
    assert "RepartitionByExpression [NameId#" in below
