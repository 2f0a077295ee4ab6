"""The star as named tables: other sessions see a whole star, and only one that keeps the rules."""

from __future__ import annotations

import datetime
import tempfile

import pytest

from compare import assert_same_rows, data_dir, duck
from tallystar.plans.publication import PUBLISH_STAR_SQL, PUBLISHED, publish, publish_star
from tallystar.sources.tables import Star


def _star(spark, name: str, name_id: int = 7, used: int = 7) -> Star:
    day = datetime.date(1990, 1, 1)
    return Star(
        gender_dim=spark.createDataFrame([(0, "M"), (1, "F")], "Id smallint, Gender string"),
        state_dim=spark.createDataFrame([(0, "anonymized", "anonymized")],
                                        "Id smallint, State string, StateLong string"),
        name_dim=spark.createDataFrame([(name_id, name, "unknown")],
                                       "Id bigint, Name string, Origin string"),
        name_facts=spark.createDataFrame(
            [(1, used, day, 0, 0, 12)],
            "Id bigint, NameId bigint, Date date, GenderId smallint, StateId smallint, "
            "Count bigint"))


@pytest.fixture
def no_tables(spark):
    drop = lambda: [spark.sql(f"DROP TABLE IF EXISTS {name}") for name, _ in PUBLISHED.values()]
    drop()
    yield
    drop()


def _names(spark) -> list[str]:
    rows = spark.newSession().sql(
        "SELECT Name FROM d_Names JOIN f_NameCounts f ON d_Names.Id = f.NameId").collect()
    return [row.Name for row in rows]


def test_a_new_star_replaces_the_published_one(spark, no_tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert publish(_star(spark, "Ada"), root) == {}
    assert _names(spark) == ["Ada"]
    assert publish(_star(spark, "Grace", 9, 9), root) == {}
    assert _names(spark) == ["Grace"]


def test_a_star_that_breaks_rules_is_not_published(spark, no_tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish(_star(spark, "Ada"), root)
    assert publish(_star(spark, "x" * 256, used=8), root) == {
        "name_dim.name_length": 1, "name_facts.fk_name": 1}
    assert _names(spark) == ["Ada"]


def test_a_table_of_the_same_name_is_kept_aside(spark, no_tables):
    spark.sql("CREATE TABLE d_Names USING parquet AS SELECT 'kept' AS Name")
    publish(_star(spark, "Ada"), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert _names(spark) == ["Ada"]
    aside = [t.name for t in spark.catalog.listTables() if t.name.startswith("d_names_before_")]
    assert [spark.table(name).first().Name for name in aside] == ["kept"]
    for name in aside:
        spark.sql(f"DROP TABLE {name}")


def test_described_as_another_session_finds_it(spark, no_tables):
    tables = data_dir("sf0.001")
    assert_same_rows(publish_star(spark, tables), duck(tables), PUBLISH_STAR_SQL)
