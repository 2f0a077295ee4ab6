"""Revised counts and name histories against rows worked out by hand."""

from __future__ import annotations

from datetime import date

from tallystar.plans import loads, revisions
from tallystar.plans.warehouse import Warehouse
from tallystar.session import scratch_path
from tallystar.sources.tables import NAME_DIM, NAME_FACTS, ORIGIN_LIST, STATE_FEED

YEAR, NEXT = date(2000, 1, 1), date(2001, 1, 1)


def _star(spark) -> Warehouse:
    wh = loads.create_star(Warehouse(spark, scratch_path(spark, "revisions")))
    wh.replace("name_dim", spark.createDataFrame(
        [(5, "Ann", "unknown"), (6, "Bea", "Jewish"), (7, None, "unknown")], NAME_DIM))
    return wh


def _feed(spark, *rows):
    return spark.createDataFrame(list(rows), STATE_FEED)


def test_newest_counts_replace_repeated_and_outdated_facts(spark):
    wh = _star(spark)
    wh.replace("name_facts", spark.createDataFrame(
        [(10, 5, YEAR, 1, 1, 8), (11, 5, YEAR, 1, 1, 9), (12, 6, YEAR, 1, 1, 7),
         (13, None, YEAR, 1, 1, 3), (14, 5, None, 1, 1, 4)], NAME_FACTS))
    feed = _feed(spark, (1, "Ann", 2000, "F", "AK", 20), (3, "Ann", 2000, "F", "AK", 21),
                 (3, "Ann", 2000, "F", "AK", 21), (4, "Ann", 2000, "F", "AK", None),
                 (5, "Bea", 2001, "F", "AK", 6), (6, "Bea", 2001, "U", "AK", 6))
    expected = {(10, 5, YEAR, 1, 1, 21), (12, 6, YEAR, 1, 1, 7), (13, None, YEAR, 1, 1, 3),
                (14, 5, None, 1, 1, 4), (15, 6, NEXT, 1, 1, 6)}
    for corrected in ([(10, 8, 21)], []):
        rows = [tuple(r) for r in revisions.merge_feed_revisions(wh, feed).collect()]
        assert len(rows) == len(expected) and set(rows) == expected
        assert [(r.Id, r.OldCount, r.Count) for r in wh.read("corrected_facts").collect()] == corrected


def test_facts_and_newest_counts_are_matched_once_and_stored(spark):
    wh = _star(spark)
    others = [(20, 6, NEXT, 1, 1, 3), (21, 6, NEXT, 1, 1, 3), (22, None, YEAR, 1, 1, 2)]
    wh.replace("name_facts", spark.createDataFrame(
        [(10, 5, YEAR, 1, 1, 8), (9, 5, YEAR, 1, 1, 9), *others], NAME_FACTS))
    feed = _feed(spark, (1, "Ann", 2000, "F", "AK", 20), (2, "Bea", 2000, "F", "AK", 6))
    merged = revisions.merge_feed_revisions(wh, feed).collect()
    assert {tuple(r) for r in merged} == {(9, 5, YEAR, 1, 1, 20), (23, 6, YEAR, 1, 1, 6), *others}
    stored = [(r.Id, r.Count, r.OldCount, r.IsNew) for r in wh.read("merged_facts").collect()]
    assert len(stored) == 5 and set(stored) == {
        (9, 20, 9, False), (None, 6, None, True), (20, 3, 3, False), (21, 3, 3, False),
        (22, 2, 2, False)}


def test_changed_origins_add_versions_once(spark):
    wh = _star(spark)
    feed = _feed(spark, (1, "Cleo", 2000, "F", "AK", 5), (2, "Ann", 2000, "F", "AK", 5))
    listed = spark.createDataFrame([("Ann",), ("Bea",), ("Cleo",), (None,)], ORIGIN_LIST)
    expected = {(5, "Ann", "unknown", None, YEAR), (5, "Ann", "Jewish", YEAR, None),
                (6, "Bea", "Jewish", None, None), (7, None, "unknown", None, None),
                (8, "Cleo", "Jewish", YEAR, None)}
    for load_date in (YEAR, NEXT):
        rows = [tuple(r) for r in
                revisions.load_names_with_history(wh, feed, listed, load_date).collect()]
        assert len(rows) == len(expected) and set(rows) == expected
