"""Staging, dimension and fact loads against DuckDB statements, plus rerun safety."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir, duck
from tallystar.operators import dimensions, facts
from tallystar.plans import jobs, loads
from tallystar.plans.warehouse import warehouse_over
from tallystar.session import scratch_path
from tallystar.sources.tables import read_feeds

CASES = [
    (jobs.stage_state_feed, loads.STAGE_STATE_FEED_SQL),
    (jobs.stage_national_feed, loads.STAGE_NATIONAL_FEED_SQL),
    (jobs.stage_origin_list, loads.STAGE_ORIGIN_LIST_SQL),
    (jobs.load_name_dimension, loads.LOAD_NAME_DIMENSION_SQL),
    (jobs.state_feed_rejects, loads.STATE_FEED_REJECTS_SQL),
    (jobs.register_national_names, loads.REGISTER_NATIONAL_NAMES_SQL),
    (jobs.surrogate_keys, loads.SURROGATE_KEYS_SQL),
    (jobs.tag_origin, loads.TAG_ORIGIN_SQL),
    (jobs.national_totals, facts.NATIONAL_TOTALS_SQL),
    (jobs.loaded_totals, facts.LOADED_TOTALS_SQL),
    (jobs.feed_version_diff, facts.FEED_VERSION_DIFF_SQL),
    (jobs.origin_list_coverage, dimensions.ORIGIN_LIST_COVERAGE_SQL),
]

# Their ids may be any new ones.
FACT_CASES = [
    (jobs.load_state_facts, loads.LOAD_STATE_FACTS_SQL),
    (jobs.resume_interrupted_load, loads.RESUME_INTERRUPTED_LOAD_SQL),
    (jobs.backfill_national_facts, loads.BACKFILL_NATIONAL_FACTS_SQL),
    (jobs.backfill_national_residual, loads.BACKFILL_NATIONAL_RESIDUAL_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", FACT_CASES, ids=[c[0].__name__ for c in FACT_CASES])
def test_new_facts_match_sql_and_have_new_ids(spark, dataset, job, sql):
    tables = data_dir(dataset)
    added = job(spark, tables)
    assert_same_rows(added.drop("Id"), duck(tables), f"SELECT * EXCLUDE (Id) FROM ({sql})")
    ids = [row.Id for row in added.select("Id").collect()]
    highest = spark.read.parquet(f"{tables}/name_facts.parquet").agg({"Id": "max"}).first()[0]
    assert len(set(ids)) == len(ids) and min(ids) > highest


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    tables = data_dir(dataset)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_upsert_keeps_ids_and_fixes_names(spark):
    rows = {r.Id: (r.State, r.StateLong) for r in
            jobs.upsert_dimension(spark, data_dir("odd")).collect()}
    assert len(rows) == 52
    assert rows[0] == ("anonymized", "anonymized")
    assert rows[32] == ("NJ", "New Jersey")
    assert rows[51] == ("WY", "Wyoming")


def test_whole_load_twice_changes_nothing(spark):
    tables = data_dir("sf0.001")
    root = scratch_path(spark, "test-load")
    first = sorted(loads.load_warehouse(warehouse_over(spark, root, tables),
                                        read_feeds(spark, tables)).collect())
    second = sorted(loads.load_warehouse(warehouse_over(spark, root, tables),
                                         read_feeds(spark, tables)).collect())
    assert first == second
    by_table = {r.table_name: r for r in first}
    assert by_table["gender_dim"].rows == 3 and by_table["state_dim"].rows == 52
    assert by_table["name_facts"].count_sum > 0 and by_table["name_dim"].tagged > 0
    wh = warehouse_over(spark, root, tables)
    assert not wh.has("raw_StateNames") and not wh.has("raw_data")


def test_new_ids_do_not_depend_on_partitioning(spark):
    tables = data_dir("odd")
    a = jobs.surrogate_keys(spark, tables)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.surrogate_keys(spark, tables)
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_resume_twice_adds_nothing_the_second_time(spark):
    tables = data_dir("odd")
    wh = loads.prepare(warehouse_over(spark, scratch_path(spark, "resume-twice"), tables))
    state = read_feeds(spark, tables).state
    loads.register_names(wh, state)
    first = loads.load_state_facts(wh, state, guard="grain").count()
    assert first > 0
    loads.register_names(wh, state)
    assert loads.load_state_facts(wh, state, guard="grain").count() == 0
    ids = [r.Id for r in wh.read("name_facts").select("Id").collect()]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("job", [jobs.load_state_facts, jobs.backfill_national_facts,
                                 jobs.trending_names, jobs.name_rank_history,
                                 jobs.top_discrepancies])
def test_results_do_not_depend_on_partitioning(spark, job):
    tables = data_dir("odd")
    ids = ["Id"] if "facts" in job.__name__ else []
    wide = sorted(job(spark, tables).drop(*ids).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        narrow = sorted(job(spark, tables).drop(*ids).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert wide == narrow
