"""Rules that feed rows are tested against before they are loaded.

Each feed is read once for its rows and once for the keys that repeat in it. Rows meet the
repeated keys in a join rather than in a window over each key, so a key that holds many rows
is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.sources.tables import MAX_LENGTHS, STATE_FEED, Feeds

LONGEST_NAME = MAX_LENGTHS[("name_dim", "Name")]
# First year of each feed's record.
FIRST_YEAR = {"state": 1910, "national": 1880}
# The publisher suppresses smaller counts.
LEAST_COUNT = 5


def _with_member(rows: DataFrame, dim: DataFrame, column: str) -> DataFrame:
    """Adds ``_<column>``, null where the seeded dimension lacks the row's value."""
    members = dim.select(F.col(column).alias(f"_{column}")).where(F.col(f"_{column}").isNotNull())
    return rows.join(F.broadcast(members.distinct()), F.col(column) == F.col(f"_{column}"), "left")


def _with_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``_copies``, the rows that share a row's keys; null for a single row."""
    repeated = rows.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    return rows.join(repeated.where("_copies > 1"), keys, "left")


def _broken(rows: DataFrame, feed: str, rules: dict[str, Column]) -> DataFrame:
    """Rows that break a rule, in the columns all feeds share."""
    found = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in rules.items())))
    columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType)
               .alias(f.name) for f in STATE_FEED.fields]
    return rows.select(F.lit(feed).alias("feed"), *columns, found.alias("broken")) \
        .where(F.size("broken") > 0)


def broken_rows(feeds: Feeds, gender_dim: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Every row of the three feeds that breaks a rule, with all the rules it breaks.

    Columns: feed, those of the state feed (null where a feed lacks them) and ``broken``.
    """
    name_rules = {"name_missing": F.col("Name").isNull(),
                  "name_length": F.length("Name") > LONGEST_NAME}

    def counted(rows: DataFrame, feed: str, keys: list[str]) -> DataFrame:
        checked = _with_member(_with_copies(rows, keys), gender_dim, "Gender")
        rules = {**name_rules, "year_missing": F.col("Year").isNull(),
                 "year_early": F.col("Year") < FIRST_YEAR[feed],
                 "gender_unknown": F.col("_Gender").isNull()}
        if "State" in keys:
            checked = _with_member(checked, state_dim, "State")
            rules["state_unknown"] = F.col("_State").isNull()
        rules |= {"count_missing": F.col("Count").isNull(),
                  "count_low": F.col("Count") < LEAST_COUNT,
                  "key_repeated": F.col("_copies").isNotNull()}
        return _broken(checked, feed, rules)

    return (counted(feeds.state, "state", ["Name", "Year", "Gender", "State"])
            .unionByName(counted(feeds.national, "national", ["Name", "Year", "Gender"]))
            .unionByName(_broken(feeds.origins, "origin", name_rules)))


def rows_per_rule(broken: DataFrame) -> DataFrame:
    """How many rows of each feed break each rule."""
    return (broken.select("feed", F.explode("broken").alias("rule")).groupBy("feed", "rule")
            .agg(F.count(F.lit(1)).alias("rows")))


VALIDATE_FEEDS_SQL = """
WITH s AS (
  SELECT 'state' AS feed, *, count(*) OVER (PARTITION BY Name, Year, Gender, State) > 1
           AND Name IS NOT NULL AND Year IS NOT NULL AND Gender IS NOT NULL
           AND State IS NOT NULL AS repeated
  FROM (SELECT Id, Name, Year, Gender, State, Count FROM state_name_counts)),
n AS (
  SELECT 'national' AS feed, Id, Name, Year, Gender, NULL AS State, Count,
         count(*) OVER (PARTITION BY Name, Year, Gender) > 1
           AND Name IS NOT NULL AND Year IS NOT NULL AND Gender IS NOT NULL AS repeated
  FROM national_name_counts),
o AS (SELECT 'origin' AS feed, NULL AS Id, Name, NULL AS Year, NULL AS Gender, NULL AS State,
             NULL AS Count, false AS repeated FROM origin_names),
r AS (SELECT * FROM s UNION ALL SELECT * FROM n UNION ALL SELECT * FROM o),
b AS (
  SELECT feed, Id, Name, Year, Gender, State, Count, list_filter([
    CASE WHEN Name IS NULL THEN 'name_missing' END,
    CASE WHEN length(Name) > 255 THEN 'name_length' END,
    CASE WHEN feed <> 'origin' AND Year IS NULL THEN 'year_missing' END,
    CASE WHEN Year < CASE feed WHEN 'state' THEN 1910 ELSE 1880 END THEN 'year_early' END,
    CASE WHEN feed <> 'origin' AND NOT EXISTS (
      SELECT 1 FROM gender_dim g WHERE g.Gender = r.Gender) THEN 'gender_unknown' END,
    CASE WHEN feed = 'state' AND NOT EXISTS (
      SELECT 1 FROM state_dim d WHERE d.State = r.State) THEN 'state_unknown' END,
    CASE WHEN feed <> 'origin' AND Count IS NULL THEN 'count_missing' END,
    CASE WHEN Count < 5 THEN 'count_low' END,
    CASE WHEN repeated THEN 'key_repeated' END], lambda x: x IS NOT NULL) AS broken
  FROM r)
SELECT * FROM b WHERE len(broken) > 0
"""
