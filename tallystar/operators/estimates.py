"""Estimate the births that the detailed feed leaves out because their counts are small."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Counts under 5 are suppressed, so no state can lack more than this.
MOST_SUPPRESSED = 4
ANONYMIZED_ID = 0


def complete_state_births(state_feed: DataFrame, national_feed: DataFrame,
                          states: DataFrame) -> DataFrame:
    """Each state's reported births per year, and an estimate of those left out.

    What a name, year and gender has nationally beyond its states is shared among the states
    that report none of it, by their births of that year and at most ``MOST_SUPPRESSED``
    each. What no state gets stays with the anonymized member.
    """
    key = ["Name", "Year", "Gender"]
    members = states.where(F.col("Id") > ANONYMIZED_ID).select(
        F.col("Id").alias("StateId"), "State")
    kept = state_feed.dropna(subset=key).join(members, "State")
    national = national_feed.dropna(subset=key)
    births = F.coalesce(F.sum("Count"), F.lit(0))
    reported = kept.groupBy("Year", "StateId").agg(births.alias("reported"))
    # One row per year, with the births of each state that can take a share, largest first.
    sizes = F.broadcast(reported.where("reported > 0").groupBy("Year").agg(
        F.sum("reported").alias("total"),
        F.sort_array(F.collect_list(F.struct("reported", "StateId")), False).alias("sizes")))
    own = F.broadcast(reported.where("reported > 0"))

    # A name's national row and its states' rows meet in one task, once repeats are summed.
    nobody = F.lit(None).cast("smallint")
    rows = (national.select(*key, nobody.alias("StateId"), F.col("Count").alias("national"),
                            F.lit(None).cast("bigint").alias("births"), F.lit(True).alias("listed"))
            .union(kept.select(*key, "StateId", F.lit(None).cast("bigint"), "Count", F.lit(False)))
            .groupBy(*key, "StateId", "listed")
            .agg(F.sum("national").alias("national"), F.sum("births").alias("births"))
            .join(own, ["Year", "StateId"], "left"))
    name = Window.partitionBy(*key)
    known = lambda column: F.coalesce(F.sum(column).over(name), F.lit(0))
    missing = (rows.withColumns({"remainder": known("national") - known("births"),
                                 "taken": known("reported")})
               .where("remainder > 0").join(sizes, "Year", "left")
               .withColumn("weight", F.coalesce(F.col("total") - F.col("taken"), F.lit(0)))
               .withColumn("ratio", F.when(F.col("weight") > 0, F.col("remainder") / F.col("weight"))))

    # Every state's share of every remainder, less the shares of states that report the name.
    # The largest states reach the limit first, so their number tells which ones do.
    most = F.lit(float(MOST_SUPPRESSED))
    full = F.when(F.col("listed") & (F.col("ratio") * F.col("sizes")[0]["reported"] >= most), F.size(
        F.filter("sizes", lambda s: F.col("ratio") * s["reported"] >= most))).otherwise(0)
    own_part = F.col("ratio") * F.col("reported")
    sums = missing.groupBy("Year", "StateId", "listed", full.alias("full")).agg(
        F.sum("remainder").alias("remainder"), F.sum("ratio").alias("ratio"),
        F.count("ratio").alias("n"),
        F.sum(F.when(own_part >= most, most).otherwise(own_part)).alias("kept_back"))
    entry = lambda state, share: F.struct(state.cast("smallint").alias("StateId"),
                                          share.cast("double").alias("share"))
    rest = lambda share: F.array(entry(F.lit(ANONYMIZED_ID), share))
    shares = F.transform("sizes", lambda s, place: entry(s["StateId"], F.when(
        place < F.col("full"), most * F.col("n")).otherwise(F.col("ratio") * s["reported"])))
    given = F.when(F.col("n") > 0, shares).otherwise(F.array())
    every_share = F.concat(given, F.transform(given, lambda s: entry(
        F.lit(ANONYMIZED_ID), -s["share"])), rest(F.col("remainder")))
    own_share = F.concat(F.array(entry(F.col("StateId"), -F.col("kept_back"))),
                         rest(F.col("kept_back")))
    estimated = (sums.join(sizes, "Year", "left")
                 .select("Year", F.explode(F.when(F.col("listed"), every_share)
                                           .otherwise(own_share)).alias("s"))
                 .groupBy("Year", "s.StateId").agg(F.sum("s.share").alias("estimated")))

    # The calendar and the seeded dimension bound this to some thousand rows.
    years = kept.select("Year").union(national.select("Year")).distinct()
    every = years.crossJoin(states.select(F.col("Id").alias("StateId"), "State", "StateLong"))
    # Sums of shares are slightly off, which must not turn a half downwards.
    exact = F.round(F.coalesce("estimated", F.lit(0.0)), 9)
    return (every.join(reported, ["Year", "StateId"], "left")
            .join(estimated, ["Year", "StateId"], "left")
            .select("Year", "State", "StateLong", F.coalesce("reported", F.lit(0)).alias("reported"),
                    F.round(exact, 6).alias("estimated")))


COMPLETE_STATE_BIRTHS_SQL = """
WITH kept AS (
  SELECT f.* FROM state_name_counts f JOIN state_dim d ON f.State = d.State AND d.Id > 0
  WHERE Name IS NOT NULL AND Year IS NOT NULL AND Gender IS NOT NULL),
nat AS (
  SELECT * FROM national_name_counts
  WHERE Name IS NOT NULL AND Year IS NOT NULL AND Gender IS NOT NULL),
sizes AS (
  SELECT Year, State, coalesce(sum(Count), 0) AS reported FROM kept GROUP BY ALL),
listed AS (
  SELECT Name, Year, Gender, coalesce(sum(Count), 0) AS births FROM kept GROUP BY ALL),
missing AS (
  SELECT Name, Year, Gender, sum(n.Count) - coalesce(any_value(l.births), 0) AS remainder
  FROM nat n LEFT JOIN listed l USING (Name, Year, Gender) GROUP BY ALL),
takers AS (
  SELECT m.*, s.State, s.reported,
         sum(s.reported) OVER (PARTITION BY m.Name, m.Year, m.Gender) AS weight
  FROM missing m JOIN sizes s ON s.Year = m.Year AND s.reported > 0
  WHERE m.remainder > 0 AND NOT EXISTS (
    SELECT 1 FROM kept k WHERE k.Name = m.Name AND k.Year = m.Year AND k.Gender = m.Gender
                           AND k.State = s.State)),
shares AS (SELECT Year, State, least(4.0::DOUBLE, remainder::DOUBLE * reported / weight) AS share
           FROM takers),
estimated AS (
  SELECT Year, State, sum(share) AS estimated FROM shares GROUP BY ALL
  UNION ALL
  SELECT Year, 'anonymized', sum(remainder) - coalesce(
    (SELECT sum(share) FROM shares s WHERE s.Year = m.Year), 0)
  FROM missing m WHERE remainder > 0 GROUP BY Year)
SELECT y.Year, d.State, d.StateLong, CAST(coalesce(s.reported, 0) AS BIGINT) AS reported,
       round(coalesce(e.estimated, 0), 6) AS estimated
FROM (SELECT Year FROM kept UNION SELECT Year FROM nat) y CROSS JOIN state_dim d
LEFT JOIN sizes s ON s.Year = y.Year AND s.State = d.State
LEFT JOIN estimated e ON e.Year = y.Year AND e.State = d.State
"""
