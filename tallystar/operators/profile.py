"""Profiles and validations of the two feeds, and name statistics of the national feed.

All of these are single-pass aggregations with map-side partial aggregation, so a hot
name or state is combined before the shuffle rather than sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import ratio, sum_or_zero

STATE_COLUMNS = ["Id", "Name", "Year", "Gender", "State", "Count"]
NATIONAL_COLUMNS = ["Id", "Name", "Year", "Gender", "Count"]


def _with_state(national: DataFrame) -> DataFrame:
    """National rows shaped like state rows, with a null State."""
    return national.select("Id", "Name", "Year", "Gender",
                           F.lit(None).cast("string").alias("State"), "Count")


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _tagged(state: DataFrame, national: DataFrame, build) -> DataFrame:
    return (build(state).withColumn("feed", F.lit("state"))
            .unionByName(build(national).withColumn("feed", F.lit("national"))))


def feed_profile(state: DataFrame, national: DataFrame) -> DataFrame:
    """Rows, first and last year, distinct genders and total births of each feed."""
    def profile(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"), F.min("Year").alias("min_year"),
                      F.max("Year").alias("max_year"),
                      F.count_distinct("Gender").alias("distinct_genders"),
                      sum_or_zero("Count").alias("total_births"))
    return _tagged(state, national, profile).select(
        "feed", "rows", "min_year", "max_year", "distinct_genders", "total_births")


FEED_PROFILE_SQL = """
SELECT 'state' AS feed, count(*) AS rows, min(Year) AS min_year, max(Year) AS max_year,
       count(DISTINCT Gender) AS distinct_genders,
       CAST(coalesce(sum(Count), 0) AS BIGINT) AS total_births
FROM state_name_counts
UNION ALL
SELECT 'national', count(*), min(Year), max(Year), count(DISTINCT Gender),
       CAST(coalesce(sum(Count), 0) AS BIGINT)
FROM national_name_counts
"""


def distinct_values(state: DataFrame, national: DataFrame, column: str = "Gender") -> DataFrame:
    """Each distinct value of ``column`` per feed, null included, with its row count."""
    return _tagged(state, national,
                   lambda df: df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
                   ).select("feed", column, "rows")


DISTINCT_VALUES_SQL = """
SELECT 'state' AS feed, Gender, count(*) AS rows FROM state_name_counts GROUP BY Gender
UNION ALL
SELECT 'national', Gender, count(*) FROM national_name_counts GROUP BY Gender
"""


def null_counts(df: DataFrame, feed: str) -> DataFrame:
    """Number of nulls in every column of ``df``, one row per column, zeros included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return (counts.unpivot([], df.columns, "column_name", "nulls")
            .select(F.lit(feed).alias("feed"), "column_name",
                    F.col("nulls").cast("bigint").alias("nulls")))


def feed_null_counts(state: DataFrame, national: DataFrame) -> DataFrame:
    return null_counts(state, "state").unionByName(null_counts(national, "national"))


NULL_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'state' AS feed, unnest(['Id','Name','Year','Gender','State','Count']) AS column_name,
         unnest([count(*) - count(Id), count(*) - count(Name), count(*) - count(Year),
                 count(*) - count(Gender), count(*) - count(State),
                 count(*) - count(Count)]) AS nulls
  FROM state_name_counts)
UNION ALL
SELECT * FROM (
  SELECT 'national', unnest(['Id','Name','Year','Gender','Count']),
         unnest([count(*) - count(Id), count(*) - count(Name), count(*) - count(Year),
                 count(*) - count(Gender), count(*) - count(Count)])
  FROM national_name_counts)
"""


def yearly_totals(state: DataFrame, national: DataFrame) -> DataFrame:
    """Births per year of each feed; rows without a year are left out."""
    return _tagged(state, national,
                   lambda df: df.where(F.col("Year").isNotNull()).groupBy("Year")
                   .agg(sum_or_zero("Count").alias("births"))).select("feed", "Year", "births")


YEARLY_TOTALS_SQL = """
SELECT 'state' AS feed, Year, CAST(coalesce(sum(Count), 0) AS BIGINT) AS births
FROM state_name_counts WHERE Year IS NOT NULL GROUP BY Year
UNION ALL
SELECT 'national', Year, CAST(coalesce(sum(Count), 0) AS BIGINT)
FROM national_name_counts WHERE Year IS NOT NULL GROUP BY Year
"""


def duplicate_rows(state: DataFrame, national: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in every column (nulls equal)."""
    def dupes(df: DataFrame) -> DataFrame:
        return (df.groupBy(*STATE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    return (dupes(state).withColumn("feed", F.lit("state"))
            .unionByName(dupes(_with_state(national)).withColumn("feed", F.lit("national")))
            .select("feed", *STATE_COLUMNS, "copies"))


DUPLICATE_FEED_ROWS_SQL = """
SELECT 'state' AS feed, Id, Name, Year, Gender, State, Count, count(*) AS copies
FROM state_name_counts GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'national', Id, Name, Year, Gender, CAST(NULL AS VARCHAR), Count, count(*)
FROM national_name_counts GROUP BY Id, Name, Year, Gender, Count HAVING count(*) > 1
"""


def repeated_keys(state: DataFrame, national: DataFrame) -> DataFrame:
    """Grain keys carried by two or more rows, with the spread of their counts."""
    def repeats(df: DataFrame, grain: list[str]) -> DataFrame:
        complete = df
        for c in grain:
            complete = complete.where(F.col(c).isNotNull())
        # Two plain aggregations instead of a distinct aggregate: per (key, Id) first,
        # then per key, where counting non-null Ids counts distinct Ids.
        per_id = (complete.groupBy(*grain, "Id")
                  .agg(F.count(F.lit(1)).alias("_rows"), F.min("Count").alias("_min"),
                       F.max("Count").alias("_max")))
        return (per_id.groupBy(*grain)
                .agg(F.sum("_rows").alias("rows"), F.count("Id").alias("distinct_ids"),
                     F.min("_min").alias("min_count"), F.max("_max").alias("max_count"))
                .where(F.col("rows") >= 2))
    grain = ["Name", "Year", "Gender"]
    state_keys = repeats(state, grain + ["State"]).withColumn("feed", F.lit("state"))
    national_keys = (repeats(national, grain)
                     .withColumn("State", F.lit(None).cast("string"))
                     .withColumn("feed", F.lit("national")))
    return state_keys.unionByName(national_keys).select(
        "feed", "Name", "Year", "Gender", "State", "rows", "distinct_ids", "min_count",
        "max_count")


REPEATED_FEED_KEYS_SQL = """
SELECT 'state' AS feed, Name, Year, Gender, State, count(*) AS rows,
       count(DISTINCT Id) AS distinct_ids, min(Count) AS min_count, max(Count) AS max_count
FROM state_name_counts
WHERE Name IS NOT NULL AND Year IS NOT NULL AND Gender IS NOT NULL AND State IS NOT NULL
GROUP BY Name, Year, Gender, State HAVING count(*) >= 2
UNION ALL
SELECT 'national', Name, Year, Gender, CAST(NULL AS VARCHAR), count(*), count(DISTINCT Id),
       min(Count), max(Count)
FROM national_name_counts
WHERE Name IS NOT NULL AND Year IS NOT NULL AND Gender IS NOT NULL
GROUP BY Name, Year, Gender HAVING count(*) >= 2
"""


def state_name_diversity(state: DataFrame) -> DataFrame:
    """Per state and year: distinct names, births and the top name's share of births."""
    per_name = (state.where(F.col("Name").isNotNull() & F.col("Year").isNotNull()
                            & F.col("State").isNotNull())
                .groupBy("State", "Year", "Name").agg(F.sum("Count").alias("births")))
    per_state = (per_name.groupBy("State", "Year")
                 .agg(F.count(F.lit(1)).alias("distinct_names"),
                      sum_or_zero("births").alias("births"),
                      F.max("births").alias("top")))
    return per_state.select("State", "Year", "distinct_names", "births",
                            ratio("top", "births").alias("top_share"))


STATE_NAME_DIVERSITY_SQL = """
WITH n AS (
  SELECT State, Year, Name, sum(Count) AS births FROM state_name_counts
  WHERE Name IS NOT NULL AND Year IS NOT NULL AND State IS NOT NULL
  GROUP BY ALL),
s AS (
  SELECT State, Year, count(*) AS distinct_names,
         CAST(coalesce(sum(births), 0) AS BIGINT) AS births, max(births) AS top
  FROM n GROUP BY ALL)
SELECT State, Year, distinct_names, births, CAST(top AS DOUBLE) / NULLIF(births, 0) AS top_share
FROM s
"""


def regional_concentration(state: DataFrame) -> DataFrame:
    """Per name: its total, the state with the largest part of it, that part's share."""
    per_state = (state.where(F.col("Name").isNotNull() & F.col("State").isNotNull())
                 .groupBy("Name", "State").agg(F.sum("Count").alias("births")))
    # After the first aggregation a name has at most one row per state, so this window
    # partition is small however popular the name is.
    w = Window.partitionBy("Name").orderBy(F.col("births").desc_nulls_last(),
                                           F.col("State").asc())
    top = (per_state.withColumn("_pos", F.row_number().over(w))
           .withColumn("_total", F.sum("births").over(Window.partitionBy("Name")))
           .withColumn("_states", F.count(F.lit(1)).over(Window.partitionBy("Name")))
           .where(F.col("_pos") == 1))
    return top.select("Name", _zero_if_null("_total").alias("births"),
                      F.col("State").alias("top_state"),
                      ratio("births", _zero_if_null("_total")).alias("top_share"),
                      F.col("_states").cast("bigint").alias("states"))


REGIONAL_CONCENTRATION_SQL = """
WITH s AS (
  SELECT Name, State, sum(Count) AS births FROM state_name_counts
  WHERE Name IS NOT NULL AND State IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY Name ORDER BY births DESC NULLS LAST, State) AS pos,
         sum(births) OVER (PARTITION BY Name) AS total,
         count(*) OVER (PARTITION BY Name) AS states
  FROM s)
SELECT Name, CAST(coalesce(total, 0) AS BIGINT) AS births, State AS top_state,
       CAST(births AS DOUBLE) / NULLIF(coalesce(total, 0), 0) AS top_share, states
FROM r WHERE pos = 1
"""


def suppression_gap_by_year(state: DataFrame, national: DataFrame) -> DataFrame:
    """Per year: national and state births, the gap between them and its share."""
    def per_year(df: DataFrame, label: str) -> DataFrame:
        return (df.where(F.col("Year").isNotNull()).groupBy("Year")
                .agg(sum_or_zero("Count").alias(label)))
    joined = per_year(national, "national_births").join(
        per_year(state, "state_births"), "Year", "full")
    nat = F.coalesce(F.col("national_births"), F.lit(0)).cast("bigint")
    sta = F.coalesce(F.col("state_births"), F.lit(0)).cast("bigint")
    return joined.select("Year", nat.alias("national_births"), sta.alias("state_births"),
                         (nat - sta).alias("gap"), ratio(nat - sta, nat).alias("gap_share"))


SUPPRESSION_GAP_BY_YEAR_SQL = """
WITH n AS (SELECT Year, coalesce(sum(Count), 0) AS b FROM national_name_counts
           WHERE Year IS NOT NULL GROUP BY Year),
s AS (SELECT Year, coalesce(sum(Count), 0) AS b FROM state_name_counts
      WHERE Year IS NOT NULL GROUP BY Year),
j AS (SELECT coalesce(n.Year, s.Year) AS Year, CAST(coalesce(n.b, 0) AS BIGINT) AS nb,
             CAST(coalesce(s.b, 0) AS BIGINT) AS sb
      FROM n FULL OUTER JOIN s ON n.Year = s.Year)
SELECT Year, nb AS national_births, sb AS state_births, nb - sb AS gap,
       CAST(nb - sb AS DOUBLE) / NULLIF(nb, 0) AS gap_share
FROM j
"""


def _complete(national: DataFrame, *columns: str) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return national.where(cond)


def name_year_births(national: DataFrame) -> DataFrame:
    """National births per (Name, Gender, Year); all-null groups give 0."""
    return (_complete(national, "Name", "Year", "Gender")
            .groupBy("Name", "Gender", "Year").agg(sum_or_zero("Count").alias("births")))


def name_lifecycle(national: DataFrame) -> DataFrame:
    """Per name and gender: first and last year, years present and total births."""
    return (_complete(national, "Name", "Year", "Gender").groupBy("Name", "Gender")
            .agg(F.min("Year").alias("first_year"), F.max("Year").alias("last_year"),
                 F.count_distinct("Year").alias("years_present"),
                 sum_or_zero("Count").alias("births")))


NAME_LIFECYCLE_SQL = """
SELECT Name, Gender, min(Year) AS first_year, max(Year) AS last_year,
       count(DISTINCT Year) AS years_present, CAST(coalesce(sum(Count), 0) AS BIGINT) AS births
FROM national_name_counts
WHERE Name IS NOT NULL AND Year IS NOT NULL AND Gender IS NOT NULL
GROUP BY Name, Gender
"""


def name_peak_year(national: DataFrame) -> DataFrame:
    """Per name and gender: the year of most births (earliest on ties) and its share."""
    births = name_year_births(national)
    peak = (births.groupBy("Name", "Gender")
            .agg(F.min_by(F.struct(F.col("Year"), F.col("births")),
                          F.struct((-F.col("births")).alias("b"), F.col("Year").alias("y")))
                 .alias("peak")))
    year_totals = (births.groupBy("Gender", "Year").agg(F.sum("births").alias("_total"))
                   .withColumnRenamed("Year", "peak_year"))
    return (peak.select("Name", "Gender", F.col("peak.Year").alias("peak_year"),
                        F.col("peak.births").alias("peak_births"))
            .join(year_totals, ["Gender", "peak_year"])
            .select("Name", "Gender", "peak_year", "peak_births",
                    ratio("peak_births", "_total").alias("peak_share")))


NAME_PEAK_YEAR_SQL = """
WITH b AS (
  SELECT Name, Gender, Year, coalesce(sum(Count), 0) AS births FROM national_name_counts
  WHERE Name IS NOT NULL AND Year IS NOT NULL AND Gender IS NOT NULL GROUP BY ALL),
t AS (SELECT Gender, Year, sum(births) AS total FROM b GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY Name, Gender ORDER BY births DESC, Year) AS pos
      FROM b)
SELECT p.Name, p.Gender, p.Year AS peak_year, CAST(p.births AS BIGINT) AS peak_births,
       CAST(p.births AS DOUBLE) / NULLIF(t.total, 0) AS peak_share
FROM p JOIN t ON p.Gender = t.Gender AND p.Year = t.Year
WHERE pos = 1
"""


def unisex_names(national: DataFrame) -> DataFrame:
    """Names given to both girls and boys, with the female share of their births."""
    totals = (national.where(F.col("Name").isNotNull() & F.col("Gender").isin("F", "M"))
              .groupBy("Name")
              .agg(F.sum(F.when(F.col("Gender") == "F", F.col("Count"))).alias("f_births"),
                   F.sum(F.when(F.col("Gender") == "M", F.col("Count"))).alias("m_births")))
    return (totals.where((F.col("f_births") > 0) & (F.col("m_births") > 0))
            .select("Name", "f_births", "m_births",
                    ratio("f_births", F.col("f_births") + F.col("m_births"))
                    .alias("female_share")))


UNISEX_NAMES_SQL = """
WITH t AS (
  SELECT Name, CAST(sum(Count) FILTER (WHERE Gender = 'F') AS BIGINT) AS f_births,
         CAST(sum(Count) FILTER (WHERE Gender = 'M') AS BIGINT) AS m_births
  FROM national_name_counts WHERE Name IS NOT NULL AND Gender IN ('F', 'M') GROUP BY Name)
SELECT Name, f_births, m_births, CAST(f_births AS DOUBLE) / (f_births + m_births) AS female_share
FROM t WHERE f_births > 0 AND m_births > 0
"""


def new_names_per_year(national: DataFrame) -> DataFrame:
    """Names debuting each year, and their births in that year (all genders)."""
    per_year = (_complete(national, "Name", "Year").groupBy("Name", "Year")
                .agg(F.sum("Count").alias("births")))
    debut = per_year.groupBy("Name").agg(F.min("Year").alias("Year"),
                                         F.min_by("births", "Year").alias("births"))
    return debut.groupBy("Year").agg(F.count(F.lit(1)).alias("new_names"),
                                     sum_or_zero("births").alias("births"))


NEW_NAMES_PER_YEAR_SQL = """
WITH d AS (SELECT Name, min(Year) AS Year FROM national_name_counts
           WHERE Name IS NOT NULL AND Year IS NOT NULL GROUP BY Name)
SELECT d.Year, count(DISTINCT d.Name) AS new_names,
       CAST(coalesce(sum(n.Count), 0) AS BIGINT) AS births
FROM d JOIN national_name_counts n ON n.Name = d.Name AND n.Year = d.Year
GROUP BY d.Year
"""


def name_moving_average(national: DataFrame, years: int = 5) -> DataFrame:
    """Moving average of births over the last ``years`` calendar years (gaps count 0)."""
    births = name_year_births(national)
    # A (Name, Gender) series has at most one row per year, so each partition is small.
    w = Window.partitionBy("Name", "Gender").orderBy("Year").rangeBetween(-(years - 1), 0)
    return births.select("Name", "Gender", "Year", "births",
                         (F.sum("births").over(w) / F.lit(float(years))).alias("avg5"))


NAME_MOVING_AVERAGE_SQL = """
WITH b AS (
  SELECT Name, Gender, Year, CAST(coalesce(sum(Count), 0) AS BIGINT) AS births
  FROM national_name_counts
  WHERE Name IS NOT NULL AND Year IS NOT NULL AND Gender IS NOT NULL GROUP BY ALL)
SELECT Name, Gender, Year, births,
       sum(births) OVER (PARTITION BY Name, Gender ORDER BY Year
                         RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) / 5.0 AS avg5
FROM b
"""


def gender_share_by_year(state: DataFrame, national: DataFrame) -> DataFrame:
    """Per feed and year: births coded 'F' and 'M' and the female share of the two, to see
    whether suppressing small counts biases one gender."""
    def shares(df: DataFrame) -> DataFrame:
        return (df.where(F.col("Year").isNotNull()).groupBy("Year")
                .agg(sum_or_zero(F.when(F.col("Gender") == "F", F.col("Count")))
                     .alias("f_births"),
                     sum_or_zero(F.when(F.col("Gender") == "M", F.col("Count")))
                     .alias("m_births"))
                .withColumn("female_share",
                            ratio("f_births", F.col("f_births") + F.col("m_births"))))
    return _tagged(state, national, shares).select(
        "feed", "Year", "f_births", "m_births", "female_share")


GENDER_SHARE_BY_YEAR_SQL = """
WITH t AS (
  SELECT 'state' AS feed, Year,
         CAST(coalesce(sum(Count) FILTER (WHERE Gender = 'F'), 0) AS BIGINT) AS f_births,
         CAST(coalesce(sum(Count) FILTER (WHERE Gender = 'M'), 0) AS BIGINT) AS m_births
  FROM state_name_counts WHERE Year IS NOT NULL GROUP BY Year
  UNION ALL
  SELECT 'national', Year,
         CAST(coalesce(sum(Count) FILTER (WHERE Gender = 'F'), 0) AS BIGINT),
         CAST(coalesce(sum(Count) FILTER (WHERE Gender = 'M'), 0) AS BIGINT)
  FROM national_name_counts WHERE Year IS NOT NULL GROUP BY Year)
SELECT feed, Year, f_births, m_births,
       CAST(f_births AS DOUBLE) / NULLIF(f_births + m_births, 0) AS female_share
FROM t
"""


def name_spread_by_state(state: DataFrame, national: DataFrame) -> DataFrame:
    """Per name and state: the first year the name appears in that state, its first year
    nationally, and the lag between them, to follow how names spread across states.

    Both sides are single aggregations (first year per key); the national side has one
    row per name, so the join is one-to-many on the name.
    """
    first_in_state = (state.where(F.col("Name").isNotNull() & F.col("State").isNotNull()
                                  & F.col("Year").isNotNull())
                      .groupBy("Name", "State").agg(F.min("Year").alias("state_first_year")))
    first_national = (national.where(F.col("Name").isNotNull() & F.col("Year").isNotNull())
                      .groupBy("Name").agg(F.min("Year").alias("national_first_year")))
    return (first_in_state.join(first_national, "Name", "left")
            .select("Name", "State", "state_first_year", "national_first_year",
                    (F.col("state_first_year") - F.col("national_first_year"))
                    .alias("lag_years")))


NAME_SPREAD_BY_STATE_SQL = """
WITH s AS (SELECT Name, State, min(Year) AS state_first_year FROM state_name_counts
           WHERE Name IS NOT NULL AND State IS NOT NULL AND Year IS NOT NULL GROUP BY ALL),
n AS (SELECT Name, min(Year) AS national_first_year FROM national_name_counts
      WHERE Name IS NOT NULL AND Year IS NOT NULL GROUP BY Name)
SELECT s.Name, s.State, s.state_first_year, n.national_first_year,
       s.state_first_year - n.national_first_year AS lag_years
FROM s LEFT JOIN n ON s.Name = n.Name
"""
