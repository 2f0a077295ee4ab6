"""Dashboard questions over the star: the wide view, slicers, trends, maps and rankings.

Facts are aggregated on their integer keys before they meet the name dimension, so the
join sees one row per group instead of one per fact. The gender and state dimensions are
seeded with a fixed membership (3 and 52 rows) and are broadcast; the name dimension
grows with the data and is joined by shuffle, with adaptive execution splitting a hot
name's partition.
"""

from __future__ import annotations

from datetime import date
from typing import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import date_year, ratio, sum_or_zero
from tallystar.sources.tables import Star

STAR_VIEW_COLUMNS = ["Id", "Name", "Origin", "Gender", "State", "StateLong", "Date", "Count"]


def _genders(star: Star) -> DataFrame:
    # Fixed three-member seed dimension: safe to broadcast at any data size.
    return F.broadcast(star.gender_dim.select(F.col("Id").alias("GenderId"), "Gender"))


def _states(star: Star) -> DataFrame:
    # Fixed 52-member seed dimension: safe to broadcast at any data size.
    return F.broadcast(star.state_dim.select(F.col("Id").alias("StateId"), "State", "StateLong"))


def _names(star: Star) -> DataFrame:
    return star.name_dim.select(F.col("Id").alias("NameId"), "Name", "Origin")


def star_view(star: Star) -> DataFrame:
    """Facts with name, origin, gender, state and date attached; unmatched keys give nulls."""
    return (star.name_facts
            .join(_names(star), "NameId", "left")
            .join(_genders(star), "GenderId", "left")
            .join(_states(star), "StateId", "left")
            .select(*STAR_VIEW_COLUMNS))


STAR_VIEW_SQL = """
SELECT f.Id, n.Name, n.Origin, g.Gender, s.State, s.StateLong, f.Date, f.Count
FROM name_facts f
LEFT JOIN name_dim n ON f.NameId = n.Id
LEFT JOIN gender_dim g ON f.GenderId = g.Id
LEFT JOIN state_dim s ON f.StateId = s.Id
"""


def slice_star(view: DataFrame, states: Iterable[str] | None = None,
               genders: Iterable[str] | None = None, date_from: date | None = None,
               date_to: date | None = None, origins: Iterable[str] | None = None,
               names: Iterable[str] | None = None) -> DataFrame:
    """Filter a star view as a dashboard slicer does; ``None`` means any value.

    A null in a filtered column fails the filter; the date bounds are inclusive.
    """
    cond = F.lit(True)
    for column, values in (("State", states), ("Gender", genders), ("Origin", origins),
                           ("Name", names)):
        if values is not None:
            cond = cond & F.col(column).isin(list(values))
    if date_from is not None:
        cond = cond & (F.col("Date") >= F.lit(date_from))
    if date_to is not None:
        cond = cond & (F.col("Date") <= F.lit(date_to))
    return view.where(cond)


def slice_star_of(star: Star, states: Iterable[str] | None = None,
                  genders: Iterable[str] | None = None, date_from: date | None = None,
                  date_to: date | None = None, origins: Iterable[str] | None = None,
                  names: Iterable[str] | None = None) -> DataFrame:
    """The same slice, built so that the facts shrink before the name join.

    Date bounds reach the fact scan as Parquet filters; the state and gender choices
    filter the broadcast seed dimensions, which inner-join the facts first; only the
    surviving facts meet the name dimension.
    """
    facts = star.name_facts
    if date_from is not None:
        facts = facts.where(F.col("Date") >= F.lit(date_from))
    if date_to is not None:
        facts = facts.where(F.col("Date") <= F.lit(date_to))
    genders_dim, states_dim = _genders(star), _states(star)
    gender_how = state_how = "left"
    if genders is not None:
        genders_dim, gender_how = genders_dim.where(F.col("Gender").isin(list(genders))), "inner"
    if states is not None:
        states_dim, state_how = states_dim.where(F.col("State").isin(list(states))), "inner"
    name_dim = _names(star)
    name_how = "left"
    if origins is not None or names is not None:
        name_how = "inner"
        if origins is not None:
            name_dim = name_dim.where(F.col("Origin").isin(list(origins)))
        if names is not None:
            name_dim = name_dim.where(F.col("Name").isin(list(names)))
    return (facts.join(genders_dim, "GenderId", gender_how)
            .join(states_dim, "StateId", state_how)
            .join(name_dim, "NameId", name_how)
            .select(*STAR_VIEW_COLUMNS))


SLICE_STAR_SQL = f"""
SELECT * FROM ({STAR_VIEW_SQL}) v
WHERE State IN ('CA', 'NY', 'anonymized') AND Gender = 'F'
  AND Date BETWEEN DATE '1950-01-01' AND DATE '1959-12-31'
"""


def births_over_time(facts: DataFrame) -> DataFrame:
    """Births per fact date; null when every count of the date is null."""
    return (facts.where(F.col("Date").isNotNull())
            .groupBy("Date").agg(F.sum("Count").alias("births")))


BIRTHS_OVER_TIME_SQL = """
SELECT Date, CAST(sum(Count) AS BIGINT) AS births
FROM name_facts WHERE Date IS NOT NULL GROUP BY Date
"""


def births_by_state(star: Star) -> DataFrame:
    """Births per state with the full state name; the anonymized state keeps its own row."""
    per_state = star.name_facts.groupBy("StateId").agg(F.sum("Count").alias("births"))
    return per_state.join(_states(star), "StateId").select("State", "StateLong", "births")


BIRTHS_BY_STATE_SQL = """
SELECT s.State, s.StateLong, CAST(sum(f.Count) AS BIGINT) AS births
FROM name_facts f JOIN state_dim s ON f.StateId = s.Id
GROUP BY s.State, s.StateLong
"""


def births_by_state_year(star: Star) -> DataFrame:
    """Births per state and year."""
    per_key = (star.name_facts.where(F.col("Date").isNotNull())
               .groupBy("StateId", date_year("Date").alias("Year"))
               .agg(F.sum("Count").alias("births")))
    return (per_key.join(_states(star), "StateId")
            .groupBy("State", "Year").agg(F.sum("births").alias("births")))


BIRTHS_BY_STATE_YEAR_SQL = """
SELECT s.State, CAST(year(f.Date) AS INTEGER) AS Year, CAST(sum(f.Count) AS BIGINT) AS births
FROM name_facts f JOIN state_dim s ON f.StateId = s.Id
WHERE f.Date IS NOT NULL
GROUP BY 1, 2
"""


def origin_births_by_year(star: Star) -> DataFrame:
    """Births and distinct names per year and origin tag (a null origin is its own group)."""
    per_name = (star.name_facts.where(F.col("Date").isNotNull())
                .groupBy("NameId", date_year("Date").alias("Year"))
                .agg(F.sum("Count").alias("births")))
    names = star.name_dim.select(F.col("Id").alias("NameId"), "Origin")
    # per_name has one row per (NameId, Year) and dimension ids are unique, so counting
    # rows counts distinct names without a distinct aggregation.
    return (per_name.join(names, "NameId")
            .groupBy("Year", "Origin")
            .agg(F.sum("births").alias("births"), F.count(F.lit(1)).alias("names")))


ORIGIN_BIRTHS_BY_YEAR_SQL = """
SELECT CAST(year(f.Date) AS INTEGER) AS Year, n.Origin,
       CAST(sum(f.Count) AS BIGINT) AS births, count(DISTINCT f.NameId) AS names
FROM name_facts f JOIN name_dim n ON f.NameId = n.Id
WHERE f.Date IS NOT NULL
GROUP BY 1, 2
"""


def name_births(star: Star, by_state: bool = False) -> DataFrame:
    """Births per (Year, Gender, Name[, State]) over facts that resolve to non-null labels.

    Facts are summed on integer keys first; a second, small aggregation merges ids that
    share a label. Groups whose counts are all null give 0.
    """
    keys = ["NameId", "GenderId"] + (["StateId"] if by_state else [])
    facts = star.name_facts.where(F.col("Date").isNotNull())
    if by_state:
        # Hardly any of these keys repeat. Summed where they are read, a task would hold all
        # rows of its compressed input, so they are spread first.
        facts = facts.select(*keys, "Date", "Count").repartition(*keys)
    per_id = (facts.groupBy(*keys, date_year("Date").alias("Year"))
              .agg(F.sum("Count").alias("births")))
    named = (per_id
             .join(_names(star).where(F.col("Name").isNotNull()), "NameId")
             .join(_genders(star).where(F.col("Gender").isNotNull()), "GenderId"))
    labels = ["Year", "Gender", "Name"]
    if by_state:
        named = named.join(_states(star).where(F.col("State").isNotNull()), "StateId")
        labels = ["State"] + labels
    return named.groupBy(*labels).agg(sum_or_zero("births").alias("births"))


def _top_k(births: DataFrame, group: list[str], k: int) -> DataFrame:
    # row_number with a rank filter lets Spark keep only the top k per group on the map
    # side (WindowGroupLimit) before the shuffle, so a huge group never moves whole.
    w = Window.partitionBy(*group).orderBy(F.col("births").desc(), F.col("Name").asc())
    return (births.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def trending_names(star: Star, k: int = 10) -> DataFrame:
    """Top ``k`` names per year and gender with the change from the previous year.

    The previous year's births come from ``lag`` over each name's yearly series (a
    partition holds one row per year of one name), so the totals are computed once.
    """
    series = Window.partitionBy("Name", "Gender").orderBy("Year")
    with_change = name_births(star).withColumns({
        "_prev_year": F.lag("Year").over(series),
        "_prev_births": F.lag("births").over(series),
    }).withColumn("change", F.when(F.col("_prev_year") == F.col("Year") - 1,
                                   F.col("births") - F.col("_prev_births")))
    top = _top_k(with_change, ["Year", "Gender"], k)
    return top.select("Year", "Gender", F.col("rank").cast("int").alias("rank"), "Name",
                      "births", "change")


_NAME_BIRTHS_SQL = """
SELECT CAST(year(f.Date) AS INTEGER) AS Year, g.Gender, n.Name,
       CAST(coalesce(sum(f.Count), 0) AS BIGINT) AS births
FROM name_facts f JOIN name_dim n ON f.NameId = n.Id JOIN gender_dim g ON f.GenderId = g.Id
WHERE f.Date IS NOT NULL AND n.Name IS NOT NULL AND g.Gender IS NOT NULL
GROUP BY 1, 2, 3
"""

TRENDING_NAMES_SQL = f"""
WITH b AS ({_NAME_BIRTHS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY Year, Gender ORDER BY births DESC, Name) AS rank
      FROM b)
SELECT r.Year, r.Gender, CAST(r.rank AS INTEGER) AS rank, r.Name, r.births,
       r.births - p.births AS change
FROM r LEFT JOIN b p ON p.Year = r.Year - 1 AND p.Gender = r.Gender AND p.Name = r.Name
WHERE r.rank <= 10
"""


def top_names_by_state_year(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` most given names per state, year and gender."""
    top = _top_k(name_births(star, by_state=True), ["State", "Year", "Gender"], k)
    return top.select("State", "Year", "Gender", F.col("rank").cast("int").alias("rank"),
                      "Name", "births")


TOP_NAMES_BY_STATE_YEAR_SQL = """
WITH b AS (
  SELECT s.State, CAST(year(f.Date) AS INTEGER) AS Year, g.Gender, n.Name,
         CAST(coalesce(sum(f.Count), 0) AS BIGINT) AS births
  FROM name_facts f JOIN name_dim n ON f.NameId = n.Id JOIN gender_dim g ON f.GenderId = g.Id
  JOIN state_dim s ON f.StateId = s.Id
  WHERE f.Date IS NOT NULL AND n.Name IS NOT NULL AND g.Gender IS NOT NULL
    AND s.State IS NOT NULL
  GROUP BY 1, 2, 3, 4
), r AS (
  SELECT *, row_number() OVER (PARTITION BY State, Year, Gender ORDER BY births DESC, Name) AS rank
  FROM b)
SELECT State, Year, Gender, CAST(rank AS INTEGER) AS rank, Name, births FROM r WHERE rank <= 5
"""


def competition_rank(births: DataFrame, group: list[str], value: str = "births") -> DataFrame:
    """Adds ``rank`` = 1 + the number of rows in the group with a strictly larger value.

    Rather than sorting every member of a group in one task, the group's distinct values
    are counted first; a running sum over those (far fewer) values gives each value's
    rank, which is joined back. Equal values share a rank.
    """
    histogram = births.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_members"))
    w = (Window.partitionBy(*group).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranks = histogram.select(*group, value,
                             (F.sum("_members").over(w) - F.col("_members") + 1)
                             .cast("int").alias("rank"))
    return births.join(ranks, [*group, value])


def name_rank_history(star: Star) -> DataFrame:
    """Every name's popularity rank per year and gender; ties share a rank."""
    ranked = competition_rank(name_births(star), ["Year", "Gender"])
    return ranked.select("Name", "Year", "Gender", "births", "rank")


NAME_RANK_HISTORY_SQL = f"""
WITH b AS ({_NAME_BIRTHS_SQL})
SELECT Name, Year, Gender, births,
       CAST(rank() OVER (PARTITION BY Year, Gender ORDER BY births DESC) AS INTEGER) AS rank
FROM b
"""


def year_over_year_growth(facts: DataFrame) -> DataFrame:
    """Births per year and growth from the previous calendar year."""
    per_year = (facts.where(F.col("Date").isNotNull())
                .groupBy(date_year("Date").alias("Year"))
                .agg(sum_or_zero("Count").alias("births")))
    # One row per calendar year, so one task orders them all.
    earlier = Window.orderBy("Year").rangeBetween(-1, -1)
    return (per_year.withColumn("prev_births", F.first("births").over(earlier))
            .select("Year", "births", "prev_births",
                    (ratio("births", "prev_births") - 1).alias("growth")))


YEAR_OVER_YEAR_GROWTH_SQL = """
WITH y AS (
  SELECT CAST(year(Date) AS INTEGER) AS Year, CAST(coalesce(sum(Count), 0) AS BIGINT) AS births
  FROM name_facts WHERE Date IS NOT NULL GROUP BY 1)
SELECT y.Year, y.births, p.births AS prev_births,
       CAST(y.births AS DOUBLE) / NULLIF(p.births, 0) - 1 AS growth
FROM y LEFT JOIN y p ON p.Year = y.Year - 1
"""


def anonymized_share_by_year(star: Star) -> DataFrame:
    """Per year: births held by state facts, by anonymized (backfilled) facts, and the
    anonymized share, to show how much of each year the state detail leaves unexplained."""
    anonymized = F.col("StateId") == F.lit(0)
    return (star.name_facts.where(F.col("Date").isNotNull())
            .groupBy(date_year("Date").alias("Year"))
            .agg(sum_or_zero(F.when(~anonymized, F.col("Count"))).alias("state_births"),
                 sum_or_zero(F.when(anonymized, F.col("Count"))).alias("anonymized_births"))
            .withColumn("anonymized_share",
                        ratio("anonymized_births",
                              F.col("state_births") + F.col("anonymized_births"))))


ANONYMIZED_SHARE_BY_YEAR_SQL = """
WITH y AS (
  SELECT CAST(year(Date) AS INTEGER) AS Year,
         CAST(coalesce(sum(Count) FILTER (WHERE StateId <> 0), 0) AS BIGINT) AS state_births,
         CAST(coalesce(sum(Count) FILTER (WHERE StateId = 0), 0) AS BIGINT) AS anonymized_births
  FROM name_facts WHERE Date IS NOT NULL GROUP BY 1)
SELECT Year, state_births, anonymized_births,
       CAST(anonymized_births AS DOUBLE) / NULLIF(state_births + anonymized_births, 0)
         AS anonymized_share
FROM y
"""
