"""Results stay whole and right when one name holds a third of the rows.

The hot rows are made up for the test: copies of one real feed row with new row ids,
plus exact repeats, on top of the small feed.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import TABLES, assert_same_rows, data_dir
from tallystar.operators import reconcile
from tallystar.sources.tables import STATE_FEED, NATIONAL_FEED, read_named


def _skewed(spark, df, schema, copies):
    hot = df.where(F.col("Name").isNotNull() & F.col("Year").isNotNull()).limit(1)
    many = (hot.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
            .withColumn("Id", F.col("Id") * 1_000_000 + F.col("_k"))
            .withColumn("Year", F.col("Year") + (F.col("_k") % 3).cast("int"))
            .drop("_k"))
    repeats = (hot.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(copies // 10))))
               .drop("_k"))
    return df.unionByName(many.select(df.columns)).unionByName(repeats.select(df.columns))


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    tables = data_dir("sf0.001")
    out = str(tmp_path_factory.mktemp("skewed"))
    for name in TABLES:
        df = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
        if name == "state_name_counts":
            df = _skewed(spark, df, STATE_FEED, 6000)
        elif name == "national_name_counts":
            df = _skewed(spark, df, NATIONAL_FEED, 3000)
        df.coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_hot_name_holds_a_third(spark, skewed):
    state = read_named(spark, skewed, "state_name_counts")
    top = state.groupBy("Name").count().orderBy(F.desc("count")).first()
    assert top["count"] * 3 >= state.count()


def test_reconcile_under_skew(spark, skewed):
    from compare import duck
    rec = reconcile.reconcile(read_named(spark, skewed, "state_name_counts"),
                              read_named(spark, skewed, "national_name_counts"))
    assert_same_rows(rec, duck(skewed), reconcile.RECONCILE_FEEDS_SQL)
