"""The warehouse store: compaction, ids without full reads, and sketches of odd names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tallystar.operators.approx import approx_distinct_names
from tallystar.plans import loads
from tallystar.plans.warehouse import Warehouse
from tallystar.session import scratch_path
from tallystar.sources.tables import NAME_FACTS


def _facts(spark, first, last):
    return (spark.range(first, last + 1).select(
        F.col("id").alias("Id"), (F.col("id") % 97).alias("NameId"), F.lit(date(1990, 1, 1)).alias("Date"),
        F.lit(1).cast("smallint").alias("GenderId"), F.lit(5).cast("smallint").alias("StateId"),
        F.lit(6).cast("bigint").alias("Count")).select([f.name for f in NAME_FACTS.fields]))


def test_compacting_one_date_uses_many_tasks(spark):
    wh = loads.create_star(Warehouse(spark, scratch_path(spark, "compact")))
    wh.append("name_facts", _facts(spark, 1, 3000))
    wh.append("name_facts", _facts(spark, 3001, 5000))
    before = sorted(wh.read("name_facts").collect())
    # Adaptive execution would merge such small partitions again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        after = wh.compact("name_facts")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(after.inputFiles()) > 1
    assert sorted(wh.read("name_facts").collect()) == before


def test_highest_id_is_read_once_per_part(spark):
    wh = loads.create_star(Warehouse(spark, scratch_path(spark, "highest")))
    assert wh.highest_id("name_facts") == 0
    wh.append("name_facts", _facts(spark, 10, 20))
    assert wh.highest_id("name_facts") == 20
    read = []
    wh.read_part = lambda table, path, real=wh.read_part: read.append(path) or real(table, path)
    assert wh.highest_id("name_facts") == 20 and not read
    wh.append("name_facts", _facts(spark, 21, 30))
    read.clear()
    assert wh.highest_id("name_facts") == 30 and len(read) == 1


def test_empty_names_count(spark):
    feed = spark.createDataFrame(
        [("", "CA", 1990), ("Ada", "CA", 1990), ("", "NY", 1990), (None, "NY", 1990)],
        "Name string, State string, Year int")
    found = {r.State: round(r.names_est) for r in approx_distinct_names(feed).collect()}
    assert found == {"CA": 2, "NY": 1}
