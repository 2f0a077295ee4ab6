"""A hand-worked load and reconciliation on a tiny star, with options of each step.

All feed rows below are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from tallystar.operators import reconcile, reports
from tallystar.plans import loads
from tallystar.plans.warehouse import Warehouse
from tallystar.session import scratch_path
from tallystar.sources import sql
from tallystar.sources.tables import NATIONAL_FEED, ORIGIN_LIST, STATE_FEED, Feeds

STATE = [
    (1, "Mary", 1910, "F", "CA", 300), (2, "Mary", 1910, "F", "NY", 200),
    (3, "Noah", 1910, "M", "NJ", 20), (4, "Noah", 1911, "M", "NJ", 30),
    (5, "Sarah", 1911, "F", "NY", 250), (6, "Alex", 1911, "U", "CA", 5),
    (7, "Luis", 1911, "M", "PR", 10), (8, "Nan", 1910, "F", "TX", 5),
]
NATIONAL = [
    (1, "Mary", 1880, "F", 70), (2, "Mary", 1910, "F", 520), (3, "Noah", 1910, "M", 25),
    (4, "Noah", 1911, "M", 30), (5, "Sarah", 1911, "F", 255), (6, "Alex", 1911, "U", 8),
    (7, "Luis", 1911, "M", 12), (8, "Zelda", 1880, "F", 80),
]
ORIGINS = [("Sarah",), ("Sarah",), ("noah",), ("Miriam",), ("Zelda",)]


def feeds(spark) -> Feeds:
    return Feeds(state=spark.createDataFrame(STATE, STATE_FEED),
                 national=spark.createDataFrame(NATIONAL, NATIONAL_FEED),
                 origins=spark.createDataFrame(ORIGINS, ORIGIN_LIST))


def fresh(spark) -> Warehouse:
    return loads.create_star(Warehouse(spark, scratch_path(spark, "golden")))


def test_first_load_step_by_step(spark):
    wh = fresh(spark)
    f = feeds(spark)
    names = loads.register_names(wh, f.state)
    assert sorted((r.Id, r.Name, r.Origin) for r in names.collect()) == [
        (1, "Alex", "unknown"), (2, "Luis", "unknown"), (3, "Mary", "unknown"),
        (4, "Nan", "unknown"), (5, "Noah", "unknown"), (6, "Sarah", "unknown")]
    state_facts = loads.load_state_facts(wh, f.state).collect()
    assert len(state_facts) == 6 and sum(r.Count for r in state_facts) == 805
    rejected = {r.Name: r.reason for r in wh.read("rejects_state_load").collect()}
    assert rejected == {"Alex": "unknown_gender", "Luis": "unknown_state"}
    backfill = loads.backfill_national_facts(wh, f.national).collect()
    by_name = {(r.NameId, r.Date.year, r.GenderId): r.Count for r in backfill}
    assert by_name == {(3, 1880, 1): 70, (1, 1911, 2): 8, (2, 1911, 0): 12}
    assert {r.StateId for r in backfill} == {0}
    tagged = loads.tag_origin(wh, f.origins).collect()
    assert len(tagged) == 6
    assert {r.Name for r in tagged if r.Origin == "Jewish"} == {"Sarah"}
    star = loads.star_of(wh)
    by_state = {r.State: r.births for r in reports.births_by_state(star).collect()}
    assert by_state == {"CA": 300, "NJ": 50, "NY": 450, "TX": 5, "anonymized": 90}


def test_residual_mode(spark):
    wh = fresh(spark)
    f = feeds(spark)
    loads.register_names(wh, f.state)
    loads.load_state_facts(wh, f.state)
    rows = loads.backfill_national_facts(wh, f.national, mode="residual").collect()
    assert len(rows) == 6 and sum(r.Count for r in rows) == 120


def test_whole_load_rerun_and_register_option(spark):
    wh = fresh(spark)
    first = {r.table_name: tuple(r) for r in loads.load_warehouse(wh, feeds(spark)).collect()}
    again = {r.table_name: tuple(r) for r in loads.load_warehouse(wh, feeds(spark)).collect()}
    assert first == again
    assert first["name_facts"][1:3] == (9, 895)
    assert first["name_dim"][1] == 6 and first["name_dim"][3] == 1
    wh2 = fresh(spark)
    summary = {r.table_name: tuple(r) for r in loads.load_warehouse(
        wh2, feeds(spark), loads.LoadOptions(register_names=True)).collect()}
    assert summary["name_facts"][1:3] == (10, 975)
    assert summary["name_dim"][3] == 2  # Sarah and Zelda


@pytest.mark.parametrize("guard,expected", [("period", {"Emma"}), ("grain", {"Emma", "Mary"})])
def test_second_batch_guards(spark, guard, expected):
    wh = fresh(spark)
    loads.load_warehouse(wh, feeds(spark))
    batch = spark.createDataFrame([(9, "Mary", 1911, "F", "CA", 40),
                                   (10, "Mary", 1880, "F", "CA", 6),
                                   (11, "Emma", 1912, "F", "CA", 9),
                                   (11, "Emma", 1912, "F", "CA", 9)],
                                  STATE_FEED)
    new_names = loads.register_names(wh, batch).collect()
    assert [(r.Id, r.Name) for r in new_names] == [(7, "Emma")]
    loaded = loads.load_state_facts(wh, batch, guard=guard).collect()
    names = {r.Id: r.Name for r in wh.read("name_dim").collect()}
    assert {names[r.NameId] for r in loaded} == expected
    assert len(loaded) == (2 if guard == "period" else 4)


def test_reconciliation(spark):
    f = feeds(spark)
    rec = reconcile.reconcile(f.state, f.national)
    top = reconcile.top_discrepancies(rec).collect()
    got = [(r.Name, r.Year, r.Gender, r.Count_state, r.Count_national,
            None if r.ProportionCountRelDiff is None else round(r.ProportionCountRelDiff, 4))
           for r in top]
    assert got == [
        ("Alex", 1911, "U", 5, 8, 0.312), ("Noah", 1911, "M", 30, 30, -0.18),
        ("Sarah", 1911, "F", 250, 255, -0.1636), ("Mary", 1910, "F", 500, 520, -0.1472),
        ("Noah", 1910, "M", 20, 25, 0.025), ("Luis", 1911, "M", 10, 12, -0.016),
        ("Mary", 1880, "F", None, 70, None), ("Nan", 1910, "F", 5, None, None),
        ("Zelda", 1880, "F", None, 80, None)]
    assert [r.Name for r in reconcile.filter_popular(rec).collect()] == ["Mary"]
    assert reconcile.filter_rare(rec).count() == 6
    keys = reconcile.top_discrepancies(rec, k=4)
    drilled = reconcile.drill_back(f.state, f.national, keys).collect()
    assert sum(r.feed == "state" for r in drilled) == 5
    assert sum(r.feed == "national" for r in drilled) == 4


def test_sql_over_the_warehouse(spark):
    wh = fresh(spark)
    loads.load_warehouse(wh, feeds(spark))
    sql.register_views(wh, ["name_dim", "name_facts"])
    empty = sql.query_to_frame(spark, "SELECT Name, Origin FROM name_dim WHERE Name = 'nobody'")
    assert empty.columns == ["Name", "Origin"] and empty.count() == 0
    with pytest.raises(Exception):
        sql.run_statements(spark, ["SELECT * FROM no_such_table"])


def test_compaction_keeps_content(spark):
    wh = fresh(spark)
    loads.load_warehouse(wh, feeds(spark))
    before = sorted(wh.read("name_facts").collect())
    wh.compact("name_facts")
    assert sorted(wh.read("name_facts").collect()) == before
    start, appends = wh.current_paths("name_facts")
    assert "snapshot" in start and appends == []
    batch = spark.createDataFrame([(20, "Emma", 1990, "F", "CA", 9)], STATE_FEED)
    loads.register_names(wh, batch)
    assert len(loads.load_state_facts(wh, batch).collect()) == 1
    assert wh.read("name_facts").count() == len(before) + 1


def test_uncommitted_part_is_ignored_and_load_can_be_repeated(spark):
    wh = fresh(spark)
    f = feeds(spark)
    loads.register_names(wh, f.state)
    # A fact batch whose job died before committing: files written, no _SUCCESS marker.
    crashed = wh._next_part("name_facts", "append")
    spark.createDataFrame([(99, 1, None, 0, 5, 1000)], "Id long, NameId long, Date date, "
                          "GenderId short, StateId short, Count long") \
        .write.parquet(crashed)
    os.remove(os.path.join(crashed.replace("file:", ""), "_SUCCESS"))
    assert wh.read("name_facts").count() == 0
    loaded = loads.load_state_facts(wh, f.state).collect()
    assert len(loaded) == 6 and min(r.Id for r in loaded) == 1
    assert wh.read("name_facts").count() == 6


def test_command_line_lists_every_job():
    from tallystar.__main__ import available_jobs
    known = available_jobs()
    assert {"load_warehouse", "trending_names", "refresh_landing_zone"} <= set(known)
    assert "stage" not in known


def test_drop_touches_only_tables_made_in_this_run(spark):
    wh = fresh(spark)
    loads.stage(wh, "data", feeds(spark).origins)
    later = Warehouse(spark, wh.root)  # another run over the same folder
    later.schemas.update(loads.STAGING_SCHEMAS)
    later.drop("raw_data")
    assert later.has("raw_data")
    wh.drop("raw_data")
    assert not later.has("raw_data")
    assert later.has("name_dim") and later.has("state_dim")
