"""Warehouse loads in data order: stage, register names, state facts, backfill, tags.

Every step reads the committed warehouse, writes its result as one Spark job, and
returns what it wrote, read back. Names are written before the facts that refer to them.
A step that dies leaves an uncommitted part that readers ignore, and every step is
guarded so that repeating it adds nothing: a rerun of a whole load on the same feeds
changes no table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.operators import constraints, dimensions, facts
from tallystar.operators.keys import reserve_ids
from tallystar.plans.warehouse import Warehouse
from tallystar.sources.tables import (
    MAX_LENGTHS, NAME_FACTS, NATIONAL_FEED, ORIGIN_LABEL, ORIGIN_LIST, STATE_FEED, STATE_SEED, Feeds, Star,
    gender_seed, state_seed,
)

STAGED = {
    "StateNames": STATE_FEED,
    "NationalNames": NATIONAL_FEED,
    "data": ORIGIN_LIST,
}


def _with_reason(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("reason", T.StringType())])


BALANCE = T.StructType([
    T.StructField("NameId", T.LongType()), T.StructField("Date", T.DateType()),
    T.StructField("GenderId", T.ShortType()), T.StructField("national", T.LongType()),
    T.StructField("loaded", T.LongType())])

STAGING_SCHEMAS = {
    **{f"raw_{entity}": schema for entity, schema in STAGED.items()},
    "rejects_StateNames": _with_reason(STATE_FEED),
    "rejects_NationalNames": _with_reason(NATIONAL_FEED),
    "rejects_state_load": _with_reason(STATE_FEED),
    "rejects_names": T.StructType([T.StructField("Name", T.StringType())]),
    "backfill_balance": BALANCE,
    "backfill_overcovered": BALANCE,
}


@dataclass(frozen=True)
class LoadOptions:
    """``guard``: 'period' (whole years load once) or 'grain' (missing keys only).
    ``mode``: 'uncovered' (backfill groups without facts) or 'residual' (also remainders).
    ``register_names``: also add national-only names before the backfill."""

    guard: str = "period"
    mode: str = "uncovered"
    register_names: bool = False


def prepare(warehouse: Warehouse) -> Warehouse:
    warehouse.schemas.update(STAGING_SCHEMAS)
    return warehouse


def star_of(warehouse: Warehouse) -> Star:
    return Star(gender_dim=warehouse.read("gender_dim"), state_dim=warehouse.read("state_dim"),
                name_dim=warehouse.read("name_dim"), name_facts=warehouse.read("name_facts"))


# Seeding ---------------------------------------------------------------------------------

def create_star(warehouse: Warehouse, genders: DataFrame | None = None,
                states: DataFrame | None = None) -> Warehouse:
    """Start an empty star: gender and state dimensions, no names, no facts.

    The dimensions are seeded from the built-in members unless tables are given.
    """
    spark = warehouse.spark
    prepare(warehouse)
    warehouse.replace("gender_dim", gender_seed(spark) if genders is None else genders)
    warehouse.replace("state_dim", state_seed(spark) if states is None else states)
    for table in ("name_dim", "name_facts"):
        warehouse.replace(table, spark.createDataFrame([], warehouse.schemas[table]))
    return warehouse


def upsert_dimension(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Insert ``rows`` into a dimension, replacing attributes of existing ids."""
    return warehouse.replace(table, dimensions.upsert(warehouse.read(table), rows, "Id"))


# Staging ---------------------------------------------------------------------------------

def stage(warehouse: Warehouse, entity: str, feed: DataFrame) -> DataFrame:
    """Replace ``raw_<entity>`` with the loadable rows of ``feed``; write the rejects."""
    schema = STAGED[entity]
    rows = feed.select([f.name for f in schema.fields])
    if "Year" in rows.columns:
        kept = facts.loadable(rows)
        reason = (F.when(F.col("Name").isNull(), "null_name")
                  .when(F.col("Year").isNull(), "null_year"))
        rejected = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
        warehouse.replace(f"rejects_{entity}", rejected)
    else:
        kept = rows.where(F.col("Name").isNotNull())
    return warehouse.replace(f"raw_{entity}", kept)


def drop_staging(warehouse: Warehouse) -> None:
    """Drop the staged tables this run created."""
    for entity in STAGED:
        warehouse.drop(f"raw_{entity}")


# Names -----------------------------------------------------------------------------------

LONGEST_NAME = MAX_LENGTHS["name_dim", "Name"]


def register_names(warehouse: Warehouse, rows: DataFrame, longest: int | None = LONGEST_NAME,
                   tag: str | None = None) -> DataFrame:
    """Append the loadable rows' unseen names to the name dimension; return the new rows.

    Names of more than ``longest`` characters are written to the table ``rejects_names``
    instead; they get no id, so their counts become no facts.
    """
    named = facts.loadable(rows)
    highest = warehouse.highest_id("name_dim")
    rules = constraints.write_rules("name_dim", above=highest)
    if longest is None:
        del rules["name_length"]
    else:
        prepare(warehouse).replace("rejects_names", named.where(F.char_length("Name") > longest)
                                   .select("Name").distinct())
    new = dimensions.new_members(named, warehouse.read("name_dim"), longest=longest)
    return dimensions.write_new_members(
        new, highest, lambda keyed: warehouse.append("name_dim", keyed, tag, rules))


# Facts -----------------------------------------------------------------------------------

def append_facts(warehouse: Warehouse, candidates: DataFrame, tag: str | None = None) -> DataFrame:
    """Give ``candidates`` ids, write them once, and count them only if they keep the rules."""
    start = warehouse.highest_id("name_facts")
    keyed = reserve_ids(candidates, start, facts.FACT_ID_ORDER)
    rules = constraints.write_rules("name_facts", star_of(warehouse), start)
    return warehouse.append("name_facts", keyed.select([f.name for f in NAME_FACTS.fields]), tag,
                            rules)


def load_state_facts(warehouse: Warehouse, state_rows: DataFrame,
                     guard: str = "period") -> DataFrame:
    """Append one fact per resolvable state row not yet loaded; write the rejects."""
    star = star_of(warehouse)
    warehouse.replace("rejects_state_load", facts.state_rejects(state_rows, star))
    resolved = facts.resolve_state_rows(state_rows, star)
    fresh = facts.guard_new(resolved, star.name_facts, guard, facts.feed_dates(state_rows))
    return append_facts(warehouse, fresh)


def backfill_national_facts(warehouse: Warehouse, national_rows: DataFrame,
                            mode: str = "uncovered") -> DataFrame:
    """Append national totals under the anonymized state for groups the facts miss."""
    star = star_of(warehouse)
    balance = facts.backfill_balance(national_rows, star.name_dim, star.name_facts)
    if mode == "residual":
        # Stored, as both the new facts and the report of over-covered groups come from it.
        balance = warehouse.replace("backfill_balance", balance)
        warehouse.replace("backfill_overcovered", facts.overcovered_groups(balance))
    candidates = facts.backfill_candidates(balance, mode)
    return append_facts(warehouse, candidates.withColumn("SourceId", F.lit(0).cast("bigint")))


def tag_origin(warehouse: Warehouse, listed: DataFrame) -> DataFrame:
    """Tag listed names in a new snapshot of the name dimension."""
    return warehouse.replace("name_dim", dimensions.tag(warehouse.read("name_dim"), listed))


# The whole load --------------------------------------------------------------------------

def load_warehouse(warehouse: Warehouse, feeds: Feeds,
                   options: LoadOptions = LoadOptions()) -> DataFrame:
    """Stage the feeds, register names, load state facts, backfill, tag, drop staging.

    Returns one row per star table: its row count, the fact count total, and the number
    of tagged names.
    """
    prepare(warehouse)
    staged_state = stage(warehouse, "StateNames", feeds.state)
    register_names(warehouse, staged_state)
    load_state_facts(warehouse, staged_state, options.guard)
    staged_national = stage(warehouse, "NationalNames", feeds.national)
    if options.register_names:
        register_names(warehouse, staged_national)
    backfill_national_facts(warehouse, staged_national, options.mode)
    staged_origins = stage(warehouse, "data", feeds.origins)
    tag_origin(warehouse, staged_origins)
    drop_staging(warehouse)
    return star_summary(warehouse)


def star_summary(warehouse: Warehouse) -> DataFrame:
    """Row counts of the star tables, the fact total and the tagged names."""
    def summary(table: str, extra: list) -> DataFrame:
        return warehouse.read(table).agg(F.count(F.lit(1)).alias("rows"), *extra) \
            .select(F.lit(table).alias("table_name"), "rows",
                    *[F.col(c) for c in ("count_sum", "tagged")])

    none = F.lit(None).cast("bigint")
    return (summary("gender_dim", [none.alias("count_sum"), none.alias("tagged")])
            .unionByName(summary("state_dim", [none.alias("count_sum"), none.alias("tagged")]))
            .unionByName(summary("name_dim", [none.alias("count_sum"),
                                              F.count_if(F.col("Origin") == ORIGIN_LABEL)
                                              .cast("bigint").alias("tagged")]))
            .unionByName(summary("name_facts", [F.sum("Count").alias("count_sum"),
                                                none.alias("tagged")])))


# DuckDB statements of what the loads produce, over the input tables ---------------------

STAGE_STATE_FEED_SQL = """
SELECT Id, Name, Year, Gender, State, Count FROM state_name_counts
WHERE Name IS NOT NULL AND Year IS NOT NULL
"""

STAGE_NATIONAL_FEED_SQL = """
SELECT Id, Name, Year, Gender, Count FROM national_name_counts
WHERE Name IS NOT NULL AND Year IS NOT NULL
"""

STAGE_ORIGIN_LIST_SQL = "SELECT Name FROM origin_names WHERE Name IS NOT NULL"

_NEW_STATE_NAMES = """
SELECT (SELECT coalesce(max(Id), 0) FROM name_dim) + row_number() OVER (ORDER BY Name) AS Id,
       Name, 'unknown' AS Origin
FROM (SELECT DISTINCT Name FROM state_name_counts s
      WHERE Name IS NOT NULL AND Year IS NOT NULL AND length(Name) <= 255
        AND NOT EXISTS (SELECT 1 FROM name_dim d WHERE d.Name = s.Name))
"""

LOAD_NAME_DIMENSION_SQL = f"""
SELECT Id, Name, Origin FROM name_dim
UNION ALL
{_NEW_STATE_NAMES}
"""

_DIM_AFTER_STATE = f"(SELECT Id, Name, Origin FROM name_dim UNION ALL {_NEW_STATE_NAMES})"

_STATE_FACTS = f"""
SELECT (SELECT coalesce(max(Id), 0) FROM name_facts)
         + row_number() OVER (ORDER BY Date, StateId, NameId, GenderId, SourceId) AS Id,
       NameId, Date, GenderId, StateId, Count
FROM (
  SELECT n.Id AS NameId, make_date(r.Year, 1, 1) AS Date, g.Id AS GenderId, s.Id AS StateId,
         r.Count, r.Id AS SourceId
  FROM state_name_counts r
  JOIN {_DIM_AFTER_STATE} n ON r.Name = n.Name
  JOIN state_dim s ON r.State = s.State
  JOIN gender_dim g ON r.Gender = g.Gender
  WHERE r.Name IS NOT NULL AND r.Year IS NOT NULL AND {{guard}})
"""

_PERIOD_GUARD = ("make_date(r.Year, 1, 1) NOT IN "
                 "(SELECT Date FROM name_facts WHERE Date IS NOT NULL)")
_GRAIN_GUARD = """NOT EXISTS (SELECT 1 FROM name_facts f WHERE f.NameId = n.Id
  AND f.StateId = s.Id AND f.Date = make_date(r.Year, 1, 1) AND f.GenderId = g.Id)"""

LOAD_STATE_FACTS_SQL = _STATE_FACTS.format(guard=_PERIOD_GUARD)

RESUME_INTERRUPTED_LOAD_SQL = _STATE_FACTS.format(guard=_GRAIN_GUARD)

_FACTS_AFTER_STATE = f"""
(SELECT Id, NameId, Date, GenderId, StateId, Count FROM name_facts
 UNION ALL ({LOAD_STATE_FACTS_SQL}))
"""


def _backfill_sql(mode: str) -> str:
    if mode == "uncovered":
        keep, count = "l.loaded IS NULL", "t.Count"
    else:
        keep = "l.loaded IS NULL OR t.Count - l.loaded > 0"
        count = "CASE WHEN l.loaded IS NULL THEN t.Count ELSE t.Count - l.loaded END"
    return f"""
WITH f AS {_FACTS_AFTER_STATE},
t AS (
  SELECT d.Id AS NameId, make_date(n.Year, 1, 1) AS Date,
         CASE WHEN n.Gender = 'M' THEN 0 WHEN n.Gender = 'F' THEN 1 ELSE 2 END AS GenderId,
         sum(n.Count) AS Count
  FROM national_name_counts n JOIN {_DIM_AFTER_STATE} d ON n.Name = d.Name
  WHERE n.Name IS NOT NULL AND n.Year IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT NameId, Date, GenderId, sum(Count) AS loaded FROM f GROUP BY ALL),
k AS (
  SELECT t.NameId, t.Date, t.GenderId, {count} AS Count
  FROM t LEFT JOIN l ON t.NameId = l.NameId AND t.Date = l.Date AND t.GenderId = l.GenderId
  WHERE ({keep}) AND NOT EXISTS (
    SELECT 1 FROM f WHERE f.StateId = 0 AND f.NameId = t.NameId AND f.Date = t.Date
      AND f.GenderId = t.GenderId))
SELECT (SELECT max(Id) FROM f) + row_number() OVER (ORDER BY Date, NameId, GenderId) AS Id,
       NameId, Date, CAST(GenderId AS SMALLINT) AS GenderId, CAST(0 AS SMALLINT) AS StateId,
       CAST(Count AS BIGINT) AS Count
FROM k
"""


BACKFILL_NATIONAL_FACTS_SQL = _backfill_sql("uncovered")
BACKFILL_NATIONAL_RESIDUAL_SQL = _backfill_sql("residual")

REGISTER_NATIONAL_NAMES_SQL = f"""
WITH d AS {_DIM_AFTER_STATE}
SELECT (SELECT max(Id) FROM d) + row_number() OVER (ORDER BY Name) AS Id, Name,
       'unknown' AS Origin
FROM (SELECT DISTINCT Name FROM national_name_counts n
      WHERE Name IS NOT NULL AND Year IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM d WHERE d.Name = n.Name))
"""

SURROGATE_KEYS_SQL = """
SELECT Name, (SELECT coalesce(max(Id), 0) FROM name_dim) + row_number() OVER (ORDER BY Name) AS Id
FROM (SELECT DISTINCT Name FROM national_name_counts n
      WHERE Name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM name_dim d WHERE d.Name = n.Name))
"""

TAG_ORIGIN_SQL = """
SELECT Id, Name,
       CASE WHEN Name IN (SELECT Name FROM origin_names WHERE Name IS NOT NULL)
            THEN 'Jewish' ELSE Origin END AS Origin
FROM name_dim
"""

STATE_FEED_REJECTS_SQL = """
SELECT * FROM (
  SELECT Id, Name, Year, Gender, State, Count,
         CASE WHEN Name IS NULL THEN 'null_name' WHEN Year IS NULL THEN 'null_year'
              WHEN Gender IS NULL OR Gender NOT IN (SELECT Gender FROM gender_dim
                                                   WHERE Gender IS NOT NULL)
                THEN 'unknown_gender'
              WHEN State IS NULL OR State NOT IN (SELECT State FROM state_dim
                                                  WHERE State IS NOT NULL)
                THEN 'unknown_state' END AS reason
  FROM state_name_counts)
WHERE reason IS NOT NULL
"""


def _seed_values() -> str:
    def quoted(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"
    return ", ".join(f"({i}, {quoted(s)}, {quoted(long)})" for i, s, long in STATE_SEED)


UPSERT_DIMENSION_SQL = f"""
WITH seed(Id, State, StateLong) AS (VALUES {_seed_values()})
SELECT Id, State, StateLong FROM state_dim WHERE Id NOT IN (SELECT Id FROM seed)
UNION ALL
SELECT CAST(Id AS SMALLINT), State, StateLong FROM seed
"""

LOAD_WAREHOUSE_SQL = f"""
WITH d AS {_DIM_AFTER_STATE},
tagged AS (
  SELECT Id, CASE WHEN Name IN (SELECT Name FROM origin_names WHERE Name IS NOT NULL)
                  THEN 'Jewish' ELSE Origin END AS Origin
  FROM d),
f AS (
  SELECT Count FROM name_facts
  UNION ALL SELECT Count FROM ({LOAD_STATE_FACTS_SQL})
  UNION ALL SELECT Count FROM ({BACKFILL_NATIONAL_FACTS_SQL}))
SELECT 'gender_dim' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS count_sum,
       CAST(NULL AS BIGINT) AS tagged FROM gender_dim
UNION ALL
SELECT 'state_dim', count(*), NULL, NULL FROM state_dim
UNION ALL
SELECT 'name_dim', count(*), NULL, count(*) FILTER (WHERE Origin = 'Jewish') FROM tagged
UNION ALL
SELECT 'name_facts', count(*), CAST(sum(Count) AS BIGINT), NULL FROM f
"""
