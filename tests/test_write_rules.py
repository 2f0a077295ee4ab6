"""Loads that break a table's rules are refused while they are written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallystar.operators import constraints
from tallystar.operators.keys import reserve_ids
from tallystar.plans import loads
from tallystar.plans.warehouse import BrokenRules, Warehouse
from tallystar.session import scratch_path

FEED = "Id long, Name string, Year int, Gender string, State string, Count long"


@pytest.fixture
def star(spark):
    return loads.create_star(Warehouse(spark, scratch_path(spark, "write-rules")))


def _facts(spark, *rows):
    return spark.createDataFrame([(i, 1, None, g, s, 5) for i, g, s in rows],
                                 "Id long, NameId long, Date date, GenderId short, StateId short, "
                                 "Count long")


def test_a_broken_rule_leaves_the_table_as_it_was(spark, star):
    rules = constraints.write_rules("name_facts", loads.star_of(star), above=1)
    star.append("name_facts", _facts(spark, (2, 0, 5), (3, 1, None)), rules=rules)
    with pytest.raises(BrokenRules) as refused:
        star.append("name_facts", _facts(spark, (4, 0, 5), (None, 7, 5), (1, 0, 99)), rules=rules)
    assert {rule: count for rule, count in refused.value.counts.items()} == {
        "id_not_null": 1, "id_unique": 1, "fk_gender": 1, "fk_state": 1}
    assert sorted(row.Id for row in star.read("name_facts").collect()) == [2, 3]
    assert star.highest_id("name_facts") == 3


def test_names_beyond_the_limit_are_reported_and_take_no_id(spark, star):
    long, fits = "é" * 256, "é" * 255
    feed = spark.createDataFrame([(1, long, 1990, "F", "CA", 5), (2, fits, 1990, "F", "CA", 6),
                                  (3, "Ada", 1990, "F", "CA", 7)], FEED)
    assert [(r.Id, r.Name) for r in sorted(loads.register_names(star, feed).collect())] == [
        (1, "Ada"), (2, fits)]
    assert [r.Name for r in star.read("rejects_names").collect()] == [long]
    assert sorted(r.Count for r in loads.load_state_facts(star, feed).collect()) == [6, 7]
    with pytest.raises(BrokenRules, match="name_length=1"):
        star.append("name_dim", spark.createDataFrame([(9, long, "unknown")], "Id long, Name string, "
                    "Origin string"), rules=constraints.write_rules("name_dim", above=2))


def test_reserved_ids_are_new_and_distinct(spark):
    rows = spark.range(10_000).select((F.col("id") % 7).alias("key"), "id")
    found = reserve_ids(rows, 500, ["key", "id"], tasks=6, id_col="new")
    first, again = (sorted(map(tuple, found.collect())) for _ in range(2))
    assert first == again
    ids = {row[2] for row in first}
    assert len(ids) == 10_000 and min(ids) == 501
    assert reserve_ids(rows.limit(0), 500, ["key", "id"]).count() == 0
