"""Fast approximate answers for dashboard tiles.

Distinct counts use HyperLogLog sketches (Apache DataSketches, which keep small groups
as exact coupon lists) and quantiles use Greenwald-Khanna summaries,
both merged across partitions, so no group's values are ever gathered in one place.
Heavy hitters need no sketch: per-(year, name) totals are a partial aggregation, and the
exact totals are well within the allowed error.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the distinct-count sketch's register count: 2^16 registers give a relative
# standard error near 0.4%, far inside a 5% tolerance.
DISTINCT_LG_K = 16
# Quantile summaries keep rank error within rows / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 100_000
# Share of a year's births that makes a name a heavy hitter.
HEAVY_SHARE = Decimal("0.005")


def approx_distinct_names(state: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct names per (State, Year), an empty name included."""
    name = F.concat(F.lit("="), F.col("Name"))  # sketches pass over empty strings
    return (state.where(F.col("Name").isNotNull() & F.col("State").isNotNull()
                        & F.col("Year").isNotNull())
            .groupBy("State", "Year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(name, lg_k))
                 .cast("double").alias("names_est")))


def approx_count_quantiles(national: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Rows, approximate median and 90th percentile of Count per year."""
    quantiles = F.percentile_approx("Count", [0.5, 0.9], accuracy)
    return (national.where(F.col("Year").isNotNull() & F.col("Count").isNotNull())
            .groupBy("Year")
            .agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("_q"))
            .select("Year", "rows", F.get("_q", 0).cast("bigint").alias("p50"),
                    F.get("_q", 1).cast("bigint").alias("p90")))


def heavy_hitters(national: DataFrame, share: Decimal = HEAVY_SHARE) -> DataFrame:
    """(Year, Name) pairs holding at least ``share`` of the year's births.

    The share is applied as an exact fraction n/d (births * d >= total * n in integers),
    so a name at exactly the share is kept and rounding never moves the boundary.
    """
    exact = Fraction(share)
    per_name = (national.where(F.col("Name").isNotNull() & F.col("Year").isNotNull())
                .groupBy("Year", "Name").agg(F.sum("Count").alias("births")))
    per_year = per_name.groupBy("Year").agg(F.sum("births").alias("_year_total"))
    # One row per year: bounded by the calendar, safe to broadcast.
    return (per_name.join(F.broadcast(per_year), "Year")
            .where(F.col("births") * F.lit(exact.denominator)
                   >= F.col("_year_total") * F.lit(exact.numerator))
            .where(F.col("births").isNotNull() & (F.col("_year_total") > 0))
            .select("Year", "Name", F.col("births").cast("double").alias("births_est")))


APPROX_HEAVY_HITTERS_SQL = """
WITH n AS (SELECT Year, Name, sum(Count) AS births FROM national_name_counts
           WHERE Name IS NOT NULL AND Year IS NOT NULL GROUP BY ALL),
y AS (SELECT Year, sum(births) AS total FROM n GROUP BY Year)
SELECT n.Year, n.Name, CAST(n.births AS DOUBLE) AS births_est
FROM n JOIN y ON n.Year = y.Year
WHERE n.births >= y.total * 0.005 AND y.total > 0
"""
