"""Reconciliation of the detailed (state) feed with the coarse (national) feed.

The state feed is summed to national grain, each side is divided by its own total, and
the two are matched on (Name, Year, Gender) with full-outer-join semantics. The totals
are scalar subqueries: Spark computes each once as its own small job instead of moving
rows to one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import ratio, sum_or_zero

GRAIN = ["Name", "Year", "Gender"]
RECONCILED_COLUMNS = [
    "Name", "Year", "Gender", "Count_state", "Count_national", "ProportionCount_state",
    "ProportionCount_national", "ProportionCountRelDiff", "ProportionCountRelDiffAbs",
    "ProportionCountRelDiffPercentage",
]
POPULAR_ABOVE = 5 * 51
RARE_BELOW = 250


def coarsen_grain(state: DataFrame, keys: list[str] = GRAIN, measure: str = "Count") -> DataFrame:
    """Sum the detailed feed up to ``keys``; rows with a null key are left out."""
    return state.dropna(subset=keys).groupBy(*keys).agg(sum_or_zero(measure).alias(measure))


COARSEN_GRAIN_SQL = """
SELECT Name, Year, Gender, CAST(coalesce(sum(Count), 0) AS BIGINT) AS Count
FROM state_name_counts
WHERE Name IS NOT NULL AND Year IS NOT NULL AND Gender IS NOT NULL
GROUP BY Name, Year, Gender
"""


def with_share(df: DataFrame, measure: str = "Count", name: str = "ProportionCount",
               whole: DataFrame | None = None) -> DataFrame:
    """Adds ``measure`` / (sum of all non-null ``measure``); null for a null or a 0 total.

    The sum is taken over ``whole`` if given, such as the rows that ``df`` was grouped from.
    """
    total = (df if whole is None else whole).agg(F.sum(measure)).scalar()
    return df.withColumn(name, ratio(measure, total))


def share_of_total(national: DataFrame) -> DataFrame:
    return with_share(national)


SHARE_OF_TOTAL_SQL = """
SELECT Id, Name, Year, Gender, Count,
       CAST(Count AS DOUBLE) / NULLIF((SELECT sum(Count) FROM national_name_counts), 0)
         AS ProportionCount
FROM national_name_counts
"""


def reconcile(state: DataFrame, national: DataFrame) -> DataFrame:
    """Compare the feeds by share of their own totals at national grain."""
    fine = with_share(coarsen_grain(state), name="ProportionCount_state",
                      whole=state.dropna(subset=GRAIN)) \
        .withColumnRenamed("Count", "Count_state")
    coarse = with_share(national.select(*GRAIN, "Count"), name="ProportionCount_national") \
        .withColumnRenamed("Count", "Count_national")
    # The full outer join is written as its two halves. Every national row, repeats
    # included, left-joins its state group (one row per key), so adaptive execution can
    # split a key whose copies pile up; state groups without a national row come from an
    # anti join against the distinct national keys. Null keys never match, as in SQL.
    national_keys = coarse.select(*GRAIN)
    for k in GRAIN:
        national_keys = national_keys.where(F.col(k).isNotNull())
    state_only = fine.join(national_keys.distinct(), GRAIN, "left_anti")
    joined = coarse.join(fine, GRAIN, "left").unionByName(state_only, allowMissingColumns=True)
    rel = F.try_divide(F.col("ProportionCount_national") - F.col("ProportionCount_state"),
                       F.when(F.col("ProportionCount_state") != 0,
                              F.col("ProportionCount_state")))
    return (joined.withColumn("ProportionCountRelDiff", rel)
            .withColumn("ProportionCountRelDiffAbs", F.abs("ProportionCountRelDiff"))
            .withColumn("ProportionCountRelDiffPercentage",
                        F.col("ProportionCountRelDiff") * 100)
            .select(*RECONCILED_COLUMNS))


RECONCILE_FEEDS_SQL = """
WITH s AS (
  SELECT Name, Year, Gender, CAST(coalesce(sum(Count), 0) AS BIGINT) AS Count_state
  FROM state_name_counts
  WHERE Name IS NOT NULL AND Year IS NOT NULL AND Gender IS NOT NULL GROUP BY ALL),
s2 AS (SELECT *, CAST(Count_state AS DOUBLE) / NULLIF((SELECT sum(Count_state) FROM s), 0)
                   AS ProportionCount_state FROM s),
n AS (SELECT Name, Year, Gender, Count AS Count_national,
             CAST(Count AS DOUBLE) / NULLIF((SELECT sum(Count) FROM national_name_counts), 0)
               AS ProportionCount_national
      FROM national_name_counts),
j AS (
  SELECT coalesce(s2.Name, n.Name) AS Name, coalesce(s2.Year, n.Year) AS Year,
         coalesce(s2.Gender, n.Gender) AS Gender, Count_state, Count_national,
         ProportionCount_state, ProportionCount_national,
         (ProportionCount_national - ProportionCount_state)
           / NULLIF(ProportionCount_state, 0) AS ProportionCountRelDiff
  FROM s2 FULL OUTER JOIN n
    ON s2.Name = n.Name AND s2.Year = n.Year AND s2.Gender = n.Gender)
SELECT Name, Year, Gender, Count_state, Count_national, ProportionCount_state,
       ProportionCount_national, ProportionCountRelDiff,
       abs(ProportionCountRelDiff) AS ProportionCountRelDiffAbs,
       ProportionCountRelDiff * 100 AS ProportionCountRelDiffPercentage
FROM j
"""


def filter_popular(reconciled: DataFrame, above: int = POPULAR_ABOVE) -> DataFrame:
    return reconciled.where(F.col("Count_national") > above)


FILTER_POPULAR_SQL = f"SELECT * FROM ({RECONCILE_FEEDS_SQL}) r WHERE Count_national > 255"


def filter_rare(reconciled: DataFrame, below: int = RARE_BELOW) -> DataFrame:
    return reconciled.where(F.col("Count_national") < below)


FILTER_RARE_SQL = f"SELECT * FROM ({RECONCILE_FEEDS_SQL}) r WHERE Count_national < 250"


def reconciliation_series(reconciled: DataFrame) -> DataFrame:
    """Points of the three plots (all, popular and rare rows), from one pass over the rows."""
    def point(label: str, x: str, y: str, among: Column) -> Column:
        return F.when(among & F.col(x).isNotNull() & F.col(y).isNotNull(), F.struct(
            F.lit(label).alias("series"), F.col(x).cast("double").alias("x"),
            F.col(y).cast("double").alias("y")))

    national = F.col("Count_national")
    shares = ("ProportionCount_national", "ProportionCount_state")
    points = F.array_compact(F.array(
        point("all", *shares, F.lit(True)),
        point("popular", "ProportionCountRelDiffPercentage", "Count_national",
              national > POPULAR_ABOVE),
        point("rare", *shares, national < RARE_BELOW)))
    return (reconciled.select(*GRAIN, F.explode(points).alias("point"))
            .select("point.series", *GRAIN, "point.x", "point.y"))


RECONCILIATION_SERIES_SQL = f"""
WITH r AS ({RECONCILE_FEEDS_SQL})
SELECT 'all' AS series, Name, Year, Gender, ProportionCount_national AS x,
       ProportionCount_state AS y
FROM r WHERE ProportionCount_national IS NOT NULL AND ProportionCount_state IS NOT NULL
UNION ALL
SELECT 'popular', Name, Year, Gender, ProportionCountRelDiffPercentage,
       CAST(Count_national AS DOUBLE)
FROM r WHERE Count_national > 255 AND ProportionCountRelDiffPercentage IS NOT NULL
UNION ALL
SELECT 'rare', Name, Year, Gender, ProportionCount_national, ProportionCount_state
FROM r WHERE Count_national < 250 AND ProportionCount_national IS NOT NULL
  AND ProportionCount_state IS NOT NULL
"""


def _discrepancy_order():
    # Largest rounded difference first; ties go to the natural key, then the counts, so
    # the result does not depend on partitioning.
    return [F.round("ProportionCountRelDiffAbs", 9).desc_nulls_last(),
            F.col("Name").asc_nulls_last(), F.col("Year").asc_nulls_last(),
            F.col("Gender").asc_nulls_last(), F.col("Count_state").asc_nulls_last(),
            F.col("Count_national").asc_nulls_last()]


def top_discrepancies(reconciled: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest absolute relative difference, ranked 1..k."""
    top = reconciled.orderBy(*_discrepancy_order()).limit(k)
    # The window sees at most k rows.
    w = Window.orderBy(*_discrepancy_order())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *RECONCILED_COLUMNS)


TOP_DISCREPANCIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY round(ProportionCountRelDiffAbs, 9) DESC NULLS LAST,
         Name ASC NULLS LAST, Year ASC NULLS LAST, Gender ASC NULLS LAST,
         Count_state ASC NULLS LAST, Count_national ASC NULLS LAST) AS INTEGER) AS rank, *
FROM ({RECONCILE_FEEDS_SQL}) r
ORDER BY rank LIMIT 10
"""

TOP_DISCREPANCIES_POPULAR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY round(ProportionCountRelDiffAbs, 9) DESC NULLS LAST,
         Name ASC NULLS LAST, Year ASC NULLS LAST, Gender ASC NULLS LAST,
         Count_state ASC NULLS LAST, Count_national ASC NULLS LAST) AS INTEGER) AS rank, *
FROM ({RECONCILE_FEEDS_SQL}) r
WHERE Count_national > 255
ORDER BY rank LIMIT 10
"""


def drill_back(state: DataFrame, national: DataFrame, keys: DataFrame) -> DataFrame:
    """Source rows of both feeds whose (Name, Year, Gender) equal a key; nulls match nulls."""
    # keys is a top-k result, a handful of rows: broadcasting it is bounded by k.
    keys = F.broadcast(keys.select(*[F.col(c).alias(f"_k_{c}") for c in GRAIN]).distinct())

    def matched(df: DataFrame) -> DataFrame:
        cond = None
        for c in GRAIN:
            part = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
            cond = part if cond is None else cond & part
        return df.join(keys, cond, "inner").drop(*[f"_k_{c}" for c in GRAIN])

    nat = matched(national).select(F.lit("national").alias("feed"), "Id", "Name", "Year",
                                   "Gender", F.lit(None).cast("string").alias("State"),
                                   "Count")
    sta = matched(state).select(F.lit("state").alias("feed"), "Id", "Name", "Year", "Gender",
                                "State", "Count")
    return nat.unionByName(sta)


DRILL_BACK_SQL = f"""
WITH k AS (SELECT DISTINCT Name, Year, Gender FROM ({TOP_DISCREPANCIES_SQL}) t)
SELECT 'national' AS feed, n.Id, n.Name, n.Year, n.Gender, CAST(NULL AS VARCHAR) AS State, n.Count
FROM national_name_counts n JOIN k ON n.Name IS NOT DISTINCT FROM k.Name
  AND n.Year IS NOT DISTINCT FROM k.Year AND n.Gender IS NOT DISTINCT FROM k.Gender
UNION ALL
SELECT 'state', s.Id, s.Name, s.Year, s.Gender, s.State, s.Count
FROM state_name_counts s JOIN k ON s.Name IS NOT DISTINCT FROM k.Name
  AND s.Year IS NOT DISTINCT FROM k.Year AND s.Gender IS NOT DISTINCT FROM k.Gender
"""
