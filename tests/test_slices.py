"""Stored slicer totals against SQL and against sums over the facts themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duck
from tallystar.operators import reports
from tallystar.plans import loads, slices
from tallystar.plans.warehouse import warehouse_over
from tallystar.session import scratch_path


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_stored_totals_match_sql(spark, dataset):
    tables = data_dir(dataset)
    assert_same_rows(slices.stored_slice_totals(spark, tables), duck(tables),
                     slices.SLICE_TOTALS_SQL)


@pytest.mark.parametrize("column,values", [
    ("Year", {}), ("State", {"Gender": ["F"]}), ("State", {"State": ["CA", "NY"], "Year": [1980]}),
    ("Year", {"State": ["TX"], "Gender": ["M", "F"], "Origin": ["Jewish"]})])
def test_slices_equal_sums_over_facts(spark, column, values):
    wh = loads.prepare(warehouse_over(spark, scratch_path(spark, "slices"), data_dir("sf0.001")))
    slices.store_slice_totals(wh)
    view = reports.star_view(loads.star_of(wh)).withColumn("Year", F.year("Date"))
    for name, allowed in values.items():
        view = view.where(F.col(name).isin(allowed))
    expected = view.groupBy(column).agg(F.sum("Count").alias("births"))
    found = slices.births_by(wh.read(slices.TABLE), column, **values)
    assert "name_facts" not in "".join(found.inputFiles())
    assert set(found.collect()) == set(expected.collect())


def test_unknown_slicers_are_refused(spark):
    with pytest.raises(ValueError, match="Name"):
        slices.births_by(spark.createDataFrame([], slices.SLICE_TOTALS), "Year", Name=["Ada"])
