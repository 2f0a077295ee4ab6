"""Constraint checks, the bulk-loader text round trip, approximate tiles, whole loads."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duck
from tallystar.operators import approx, constraints
from tallystar.plans import jobs, loads
from tallystar.sources import exports
from tallystar.sources.tables import STATE_FEED


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_sql_statements(spark, dataset):
    tables = data_dir(dataset)
    con = duck(tables)
    assert_same_rows(jobs.constraint_violations(spark, tables), con,
                     constraints.CONSTRAINT_VIOLATIONS_SQL)
    assert_same_rows(jobs.upsert_dimension(spark, tables), con, loads.UPSERT_DIMENSION_SQL)
    assert_same_rows(jobs.load_warehouse(spark, tables), con, loads.LOAD_WAREHOUSE_SQL)
    assert_same_rows(jobs.approx_heavy_hitters(spark, tables), con,
                     approx.APPROX_HEAVY_HITTERS_SQL)
    assert_same_rows(jobs.delimited_export(spark, tables), con,
                     "SELECT Id, Name, Year, Gender, State, Count FROM state_name_counts")


def test_constraints_report_every_rule(spark):
    rows = jobs.constraint_violations(spark, data_dir("odd")).collect()
    assert [(r.table_name, r.rule) for r in rows] == constraints.RULES or \
        sorted((r.table_name, r.rule) for r in rows) == sorted(constraints.RULES)
    by_rule = {(r.table_name, r.rule): r.violations for r in rows}
    assert by_rule[("gender_dim", "id_unique")] == 0


def test_delimited_round_trip_of_awkward_values(spark, tmp_path):
    # Made-up rows with separators, escapes, quotes, empty strings and nulls.
    rows = [
        (1, "tab\there", 2000, "F", "CA", 5),
        (2, "new\nline\r", 2000, "M", "", None),
        (3, "back\\slash \\N \\t", None, None, None, 7),
        (4, '"quoted"', 2001, "f", "ny", 0),
        (5, "", 2002, "U", "\\", -1),
        (6, None, None, None, None, None),
        (7, "\\N", 1, "\\\\t", "\\\t", 9),
    ]
    df = spark.createDataFrame(rows, STATE_FEED)
    path = str(tmp_path / "out")
    exports.write_delimited(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path))
                   if f.startswith("part-"))
    assert "6\t\\N\t\\N\t\\N\t\\N\t\\N\n" in text
    back = exports.read_delimited(spark, path, STATE_FEED)
    assert sorted(back.collect(), key=lambda r: r.Id) == sorted(df.collect(), key=lambda r: r.Id)


def _exact_rank_ok(values, value, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= tol for r in ranks)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, dataset):
    tables = data_dir(dataset)
    national = spark.read.parquet(os.path.join(tables, "national_name_counts.parquet"))
    per_year = {}
    for r in national.where(F.col("Year").isNotNull() & F.col("Count").isNotNull()).collect():
        per_year.setdefault(r.Year, []).append(r.Count)
    got = jobs.approx_count_quantiles(spark, tables).collect()
    assert {r.Year for r in got} == set(per_year)
    for r in got:
        assert r.rows == len(per_year[r.Year])
        assert _exact_rank_ok(per_year[r.Year], r.p50, 0.5), r
        assert _exact_rank_ok(per_year[r.Year], r.p90, 0.9), r


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, dataset):
    tables = data_dir(dataset)
    exact = duck(tables).execute(
        "SELECT State, Year, count(DISTINCT Name) FROM state_name_counts "
        "WHERE Name IS NOT NULL AND State IS NOT NULL AND Year IS NOT NULL GROUP BY ALL"
    ).fetchall()
    want = {(s, y): n for s, y, n in exact}
    got = {(r.State, r.Year): r.names_est
           for r in jobs.approx_distinct_names_by_state_year(spark, tables).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)
