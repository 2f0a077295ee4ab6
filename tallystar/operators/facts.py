"""Fact loads: resolving feed rows to dimension ids, guards against reloading, backfill.

Feed rows meet the name dimension in a shuffle join on the name (both grow with the
data; adaptive execution splits a hot name's partition). The gender and state
dimensions are fixed seeds and are broadcast. Guards are anti joins: the period guard
against the distinct fact dates (bounded by the calendar, so broadcast), the grain guard
against the fact keys (shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.columns import date_year, gender_code, year_to_date
from tallystar.sources.tables import ANONYMIZED_STATE_ID, Star

FACT_COLUMNS = ["Id", "NameId", "Date", "GenderId", "StateId", "Count"]
FACT_GRAIN = ["NameId", "StateId", "Date", "GenderId"]
TOTAL_KEYS = ["NameId", "Date", "GenderId"]
# Order in which new facts receive ids: the grain, then the publisher's row id.
FACT_ID_ORDER = ["Date", "StateId", "NameId", "GenderId", "SourceId"]

GUARDS = ("period", "grain")
BACKFILL_MODES = ("uncovered", "residual")


def loadable(feed: DataFrame) -> DataFrame:
    """Feed rows that can be loaded at all: non-null Name and Year."""
    return feed.where(F.col("Name").isNotNull() & F.col("Year").isNotNull())


def feed_dates(feed: DataFrame) -> DataFrame:
    """The distinct fact dates a feed can produce (1 January of each of its years).

    Bounded by the calendar, so it is broadcast.
    """
    return F.broadcast(loadable(feed).select(year_to_date("Year").alias("Date")).distinct())


def facts_on(facts: DataFrame, dates: DataFrame | None) -> DataFrame:
    """Facts restricted to ``dates``.

    Facts are partitioned by Date, so this broadcast semi join becomes dynamic partition
    pruning: only the partitions of the feed's years are read, not the whole table.
    """
    if dates is None:
        return facts
    return facts.join(dates, "Date", "left_semi")


def _name_ids(star: Star) -> DataFrame:
    return (star.name_dim.where(F.col("Name").isNotNull())
            .select(F.col("Id").alias("NameId"), "Name"))


def resolve_state_rows(feed: DataFrame, star: Star) -> DataFrame:
    """State rows whose Name, State and Gender equal dimension members exactly.

    Returns NameId, Date, GenderId, StateId, Count and SourceId (the feed's row id); every
    feed row gives its own row, repeats included.
    """
    # Seed dimensions with a fixed membership (52 states, 3 genders): broadcast.
    states = F.broadcast(star.state_dim.select(F.col("Id").alias("StateId"),
                                               F.col("State").alias("_state")))
    genders = F.broadcast(star.gender_dim.select(F.col("Id").alias("GenderId"),
                                                 F.col("Gender").alias("_gender")))
    rows = loadable(feed).select(F.col("Id").alias("SourceId"), "Name", "Year", "Gender",
                                 "State", "Count")
    return (rows
            .join(states, F.col("State") == F.col("_state"))
            .join(genders, F.col("Gender") == F.col("_gender"))
            .join(_name_ids(star), "Name")
            .select("NameId", year_to_date("Year").alias("Date"), "GenderId", "StateId",
                    "Count", "SourceId"))


def state_rejects(feed: DataFrame, star: Star) -> DataFrame:
    """Feed rows the state load drops, with the first reason that applies."""
    genders = F.broadcast(star.gender_dim.select(F.col("Gender").alias("_gender"))
                          .where(F.col("_gender").isNotNull()).distinct())
    states = F.broadcast(star.state_dim.select(F.col("State").alias("_state"))
                         .where(F.col("_state").isNotNull()).distinct())
    checked = (feed.join(genders, F.col("Gender") == F.col("_gender"), "left")
               .join(states, F.col("State") == F.col("_state"), "left"))
    reason = (F.when(F.col("Name").isNull(), "null_name")
              .when(F.col("Year").isNull(), "null_year")
              .when(F.col("_gender").isNull(), "unknown_gender")
              .when(F.col("_state").isNull(), "unknown_state"))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("Id", "Name", "Year", "Gender", "State", "Count", "reason"))


def guard_new(candidates: DataFrame, facts: DataFrame, guard: str = "period",
              dates: DataFrame | None = None) -> DataFrame:
    """Drop candidate facts that are already loaded.

    ``period``: skip every row whose Date already has any fact (whole years load once).
    ``grain``: skip rows whose (NameId, StateId, Date, GenderId) already has a fact, so
    a partly written year is completed. ``dates`` (see :func:`feed_dates`) limits the
    facts read to the candidates' years.
    """
    facts = facts_on(facts, dates)
    if guard == "period":
        # One row per loaded year: bounded by the calendar, safe to broadcast.
        loaded = F.broadcast(facts.where(F.col("Date").isNotNull()).select("Date").distinct())
        return candidates.join(loaded, "Date", "left_anti")
    if guard == "grain":
        return candidates.join(facts.select(*FACT_GRAIN), FACT_GRAIN, "left_anti")
    raise ValueError(f"guard must be one of {GUARDS}, not {guard!r}")


def national_totals(national: DataFrame, name_dim: DataFrame) -> DataFrame:
    """National counts summed by (NameId, Date, GenderId); all non-M/F codes share id 2.

    The feed is summed by (Name, Date, GenderId) before it meets the name dimension, so
    the join sees one row per group. Dimension ids are unique, so each id has one name
    and the joined groups stay one row per (NameId, Date, GenderId).
    """
    names = (name_dim.where(F.col("Name").isNotNull())
             .select(F.col("Id").alias("NameId"), "Name"))
    per_name = (loadable(national)
                .groupBy("Name", year_to_date("Year").alias("Date"),
                         gender_code("Gender").alias("GenderId"))
                .agg(F.sum("Count").alias("Count")))
    return per_name.join(names, "Name").select("NameId", "Date", "GenderId", "Count")


NATIONAL_TOTALS_SQL = """
SELECT d.Id AS NameId, make_date(n.Year, 1, 1) AS Date,
       CAST(CASE WHEN n.Gender = 'M' THEN 0 WHEN n.Gender = 'F' THEN 1 ELSE 2 END AS SMALLINT)
         AS GenderId,
       CAST(sum(n.Count) AS BIGINT) AS Count
FROM national_name_counts n JOIN name_dim d ON n.Name = d.Name
WHERE n.Name IS NOT NULL AND n.Year IS NOT NULL
GROUP BY 1, 2, 3
"""


def loaded_totals(facts: DataFrame) -> DataFrame:
    """Fact counts summed over every state by (NameId, Date, GenderId); nulls group."""
    return facts.groupBy(*TOTAL_KEYS).agg(F.sum("Count").alias("Count"))


LOADED_TOTALS_SQL = """
SELECT NameId, Date, GenderId, CAST(sum(Count) AS BIGINT) AS Count
FROM name_facts GROUP BY NameId, Date, GenderId
"""


def backfill_balance(national: DataFrame, name_dim: DataFrame, facts: DataFrame) -> DataFrame:
    """National total and loaded total of each national group open to backfill.

    Groups that already hold an anonymized fact are left out, as they are never backfilled
    again. ``loaded`` is null for a group without facts or with null counts only. The facts
    of the feed's years are grouped once for both questions.
    """
    anonymized = F.coalesce(F.bool_or(F.col("StateId") == ANONYMIZED_STATE_ID), F.lit(False))
    loaded = (facts_on(facts, feed_dates(national)).groupBy(*TOTAL_KEYS)
              .agg(F.sum("Count").alias("loaded"), anonymized.alias("anonymized")))
    return (national_totals(national, name_dim).join(loaded, TOTAL_KEYS, "left")
            .where(~F.coalesce("anonymized", F.lit(False)))
            .select(*TOTAL_KEYS, F.col("Count").alias("national"), "loaded"))


def backfill_candidates(balance: DataFrame, mode: str = "uncovered") -> DataFrame:
    """National groups to append under the anonymized state, with their Count.

    ``balance`` is what :func:`backfill_balance` gives. ``uncovered``: groups with no facts
    (or only null counts) get the national total. ``residual``: partly covered groups also
    get the positive national remainder.
    """
    if mode not in BACKFILL_MODES:
        raise ValueError(f"mode must be one of {BACKFILL_MODES}, not {mode!r}")
    kept, count = F.col("loaded").isNull(), F.col("national")
    if mode == "residual":
        count = count - F.coalesce("loaded", F.lit(0))
        kept = kept | (count > 0)
    return balance.where(kept).select(
        "NameId", "Date", "GenderId", F.lit(ANONYMIZED_STATE_ID).cast("smallint").alias("StateId"),
        count.alias("Count"))


def overcovered_groups(balance: DataFrame) -> DataFrame:
    """Groups of a balance whose loaded total exceeds the national one."""
    return balance.where("national < loaded")


def feed_version_diff(state: DataFrame, star: Star) -> DataFrame:
    """Feed sums that differ from the loaded state facts of the same years."""
    keys = ["Name", "Year", "Gender", "State"]
    per_id = (star.name_facts.where(F.col("StateId") != ANONYMIZED_STATE_ID)
              .groupBy("NameId", "GenderId", "StateId", date_year("Date").alias("Year"))
              .agg(F.sum("Count").alias("loaded_count")))
    loaded = (per_id
              .join(star.name_dim.select(F.col("Id").alias("NameId"), "Name"), "NameId")
              .join(F.broadcast(star.gender_dim.select(F.col("Id").alias("GenderId"),
                                                       "Gender")), "GenderId")
              .join(F.broadcast(star.state_dim.select(F.col("Id").alias("StateId"),
                                                      "State")), "StateId")
              .groupBy(*keys).agg(F.sum("loaded_count").alias("loaded_count")))
    # Loaded years: bounded by the calendar, safe to broadcast.
    years = F.broadcast(loaded.select("Year").distinct())
    complete = state
    for k in keys:
        complete = complete.where(F.col(k).isNotNull())
    fed = (complete.join(years, "Year", "left_semi").groupBy(*keys)
           .agg(F.sum("Count").alias("feed_count")).withColumn("_fed", F.lit(True)))
    both = (loaded.withColumn("_loaded", F.lit(True)).join(fed, keys, "full"))
    change = (F.when(F.col("_loaded").isNull(), "new")
              .when(F.col("_fed").isNull(), "missing")
              .when(~F.col("loaded_count").eqNullSafe(F.col("feed_count")), "changed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*keys, "loaded_count", "feed_count", "change"))


FEED_VERSION_DIFF_SQL = """
WITH l AS (
  SELECT n.Name, CAST(year(f.Date) AS INTEGER) AS Year, g.Gender, s.State,
         CAST(sum(f.Count) AS BIGINT) AS loaded_count, true AS in_loaded
  FROM name_facts f JOIN name_dim n ON f.NameId = n.Id JOIN gender_dim g ON f.GenderId = g.Id
  JOIN state_dim s ON f.StateId = s.Id
  WHERE f.StateId <> 0 GROUP BY 1, 2, 3, 4),
r AS (
  SELECT Name, Year, Gender, State, CAST(sum(Count) AS BIGINT) AS feed_count, true AS in_feed
  FROM state_name_counts
  WHERE Name IS NOT NULL AND Year IS NOT NULL AND Gender IS NOT NULL AND State IS NOT NULL
    AND Year IN (SELECT Year FROM l)
  GROUP BY ALL)
SELECT coalesce(l.Name, r.Name) AS Name, coalesce(l.Year, r.Year) AS Year,
       coalesce(l.Gender, r.Gender) AS Gender, coalesce(l.State, r.State) AS State,
       l.loaded_count, r.feed_count,
       CASE WHEN l.in_loaded IS NULL THEN 'new' WHEN r.in_feed IS NULL THEN 'missing'
            ELSE 'changed' END AS change
FROM l FULL OUTER JOIN r
  ON l.Name = r.Name AND l.Year = r.Year AND l.Gender = r.Gender AND l.State = r.State
WHERE l.in_loaded IS NULL OR r.in_feed IS NULL OR l.loaded_count IS DISTINCT FROM r.feed_count
"""
