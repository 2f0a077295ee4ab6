"""Stored totals for a dashboard's slicers, so that moving one reads no facts.

The facts are summed once by year, gender, state and origin. That leaves at most a few tens of
thousands of rows, from which the totals of all 16 choices of these columns follow.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.operators import reports
from tallystar.plans import loads
from tallystar.plans.warehouse import Warehouse, warehouse_over
from tallystar.session import scratch_path

SLICERS = ("Year", "Gender", "State", "Origin")
TABLE = "slice_totals"
SLICE_TOTALS = T.StructType([
    T.StructField("slice", T.StringType()), T.StructField("Year", T.IntegerType()),
    *(T.StructField(name, T.StringType()) for name in SLICERS[1:]),
    T.StructField("births", T.LongType()), T.StructField("facts", T.LongType())])


def slice_totals(view: DataFrame) -> DataFrame:
    """Births and number of facts of a star view for every choice of ``SLICERS``.

    ``slice`` names the chosen columns, joined by commas; the others are null. A null in a
    chosen column is a value of its own. Births are null where no count is known.
    """
    finest = (view.withColumn("Year", F.year("Date")).groupBy(*SLICERS)
              .agg(F.sum("Count").alias("births"), F.count(F.lit(1)).alias("facts")))
    chosen = F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in SLICERS))
    return (finest.cube(*SLICERS)
            .agg(chosen.alias("slice"), F.sum("births").alias("births"),
                 F.sum("facts").alias("facts"))
            .select([field.name for field in SLICE_TOTALS.fields]))


def store_slice_totals(warehouse: Warehouse) -> DataFrame:
    """Replace the stored totals of ``warehouse`` by those of its facts."""
    warehouse.schemas[TABLE] = SLICE_TOTALS
    return warehouse.replace(TABLE, slice_totals(reports.star_view(loads.star_of(warehouse))))


def births_by(totals: DataFrame, column: str, **values: Iterable) -> DataFrame:
    """Births per value of ``column``, from stored ``totals`` alone.

    ``values`` holds what each slicer is set to, such as ``State=["CA", "NY"]``; one that is
    not named lets everything through.
    """
    if unknown := {column, *values} - set(SLICERS):
        raise ValueError(f"totals are kept by {', '.join(SLICERS)}, not {', '.join(unknown)}")
    needed = ",".join(name for name in SLICERS if name == column or name in values)
    rows = totals.where(F.col("slice") == needed)
    for name, allowed in values.items():
        rows = rows.where(F.col(name).isin(list(allowed)))
    return rows.groupBy(column).agg(F.sum("births").alias("births"))


def stored_slice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals of every slice of the star, as stored."""
    root = scratch_path(spark, TABLE)
    return store_slice_totals(loads.prepare(warehouse_over(spark, root, tables_dir)))


SLICE_TOTALS_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(Year) = 0 THEN 'Year' END,
                 CASE WHEN grouping(Gender) = 0 THEN 'Gender' END,
                 CASE WHEN grouping(State) = 0 THEN 'State' END,
                 CASE WHEN grouping(Origin) = 0 THEN 'Origin' END) AS slice,
       Year, Gender, State, Origin, CAST(sum(Count) AS BIGINT) AS births, count(*) AS facts
FROM (SELECT CAST(year(f.Date) AS INTEGER) AS Year, g.Gender, s.State, n.Origin, f.Count
      FROM name_facts f LEFT JOIN name_dim n ON f.NameId = n.Id
      LEFT JOIN gender_dim g ON f.GenderId = g.Id LEFT JOIN state_dim s ON f.StateId = s.Id)
GROUP BY CUBE (Year, Gender, State, Origin)
"""
