"""Key, null, reference, domain and length rules of the star, checked before writing.

Parquet enforces none of these, so they are counted as data: one aggregation per table
for its single-table rules, and for each foreign key the fact ids are first reduced to
their distinct values (map-side partial aggregation), then anti-joined to the dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.sources.tables import GENDER_DOMAIN, MAX_LENGTHS, Star

# Rules in report order: (table, rule).
RULES = [
    ("gender_dim", "id_not_null"), ("gender_dim", "id_unique"), ("gender_dim", "gender_domain"),
    ("state_dim", "id_not_null"), ("state_dim", "id_unique"), ("state_dim", "state_length"),
    ("state_dim", "statelong_length"),
    ("name_dim", "id_not_null"), ("name_dim", "id_unique"), ("name_dim", "name_length"),
    ("name_dim", "origin_length"),
    ("name_facts", "id_not_null"), ("name_facts", "id_unique"), ("name_facts", "fk_name"),
    ("name_facts", "fk_gender"), ("name_facts", "fk_state"),
]


def _row_rules(df: DataFrame, table: str, rules: dict[str, F.Column]) -> DataFrame:
    """Counts of rows meeting each condition, as (table_name, rule, violations) rows."""
    counts = df.agg(*[F.count_if(cond).alias(rule) for rule, cond in rules.items()])
    return (counts.unpivot([], list(rules), "rule", "violations")
            .select(F.lit(table).alias("table_name"), "rule",
                    F.col("violations").cast("bigint").alias("violations")))


def _id_unique(df: DataFrame, table: str) -> DataFrame:
    repeated = (df.where(F.col("Id").isNotNull()).groupBy("Id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1))
    return repeated.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")) \
        .select(F.lit(table).alias("table_name"), F.lit("id_unique").alias("rule"), "violations")


def _foreign_key(facts: DataFrame, column: str, dim: DataFrame, rule: str) -> DataFrame:
    used = (facts.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")))
    missing = used.join(dim.select(F.col("Id").alias(column)), column, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")) \
        .select(F.lit("name_facts").alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _too_long(column: str, table: str) -> F.Column:
    return F.coalesce(F.char_length(column) > MAX_LENGTHS[(table, column)], F.lit(False))


def violations(star: Star) -> DataFrame:
    """One row per (table_name, rule) of ``RULES`` with the number of offending rows."""
    not_null = F.col("Id").isNull()
    parts = [
        _row_rules(star.gender_dim, "gender_dim", {
            "id_not_null": not_null,
            "gender_domain": F.col("Gender").isNotNull()
            & ~F.col("Gender").isin(list(GENDER_DOMAIN)),
        }),
        _id_unique(star.gender_dim, "gender_dim"),
        _row_rules(star.state_dim, "state_dim", {
            "id_not_null": not_null,
            "state_length": _too_long("State", "state_dim"),
            "statelong_length": _too_long("StateLong", "state_dim"),
        }),
        _id_unique(star.state_dim, "state_dim"),
        _row_rules(star.name_dim, "name_dim", {
            "id_not_null": not_null,
            "name_length": _too_long("Name", "name_dim"),
            "origin_length": _too_long("Origin", "name_dim"),
        }),
        _id_unique(star.name_dim, "name_dim"),
        _row_rules(star.name_facts, "name_facts", {"id_not_null": not_null}),
        _id_unique(star.name_facts, "name_facts"),
        _foreign_key(star.name_facts, "NameId", star.name_dim, "fk_name"),
        _foreign_key(star.name_facts, "GenderId", star.gender_dim, "fk_gender"),
        _foreign_key(star.name_facts, "StateId", star.state_dim, "fk_state"),
    ]
    return reduce(DataFrame.unionByName, parts)


def write_rules(table: str, star: Star | None = None, above: int | None = None
                ) -> dict[str, F.Column]:
    """Conditions that no row written to ``table`` may meet, by rule.

    They look at one row at a time, so a write can count them as its rows pass. ``above`` is
    the table's highest id so far. Facts are held against the ids of the gender and state
    dimensions of ``star``, which are seeded with a few dozen members.
    """
    rules = {"id_not_null": F.col("Id").isNull()}
    if above is not None:
        rules["id_unique"] = F.col("Id") <= above
    for (limited, column), _ in MAX_LENGTHS.items():
        if limited == table:
            rules[f"{column.lower()}_length"] = _too_long(column, table)
    if table == "name_facts" and star is not None:
        for column, dim, rule in (("GenderId", star.gender_dim, "fk_gender"),
                                  ("StateId", star.state_dim, "fk_state")):
            known = [row.Id for row in dim.select("Id").distinct().collect() if row.Id is not None]
            rules[rule] = F.col(column).isNotNull() & ~F.col(column).isin(known)
    return rules


def check(spark: SparkSession, star: Star) -> None:
    """Raise when any rule is violated; the message lists the counts."""
    bad = [r for r in violations(star).collect() if r.violations]
    if bad:
        listed = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in bad)
        raise ValueError(f"star violates its constraints: {listed}")


def _unique_sql(table: str) -> str:
    return (f"SELECT '{table}', 'id_unique', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
            f"(SELECT count(*) AS n FROM {table} WHERE Id IS NOT NULL GROUP BY Id "
            f"HAVING count(*) > 1)")


def _fk_sql(column: str, dim: str, rule: str) -> str:
    return (f"SELECT 'name_facts', '{rule}', count(*) FROM name_facts f "
            f"WHERE f.{column} IS NOT NULL AND f.{column} NOT IN (SELECT Id FROM {dim} "
            f"WHERE Id IS NOT NULL)")


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    "SELECT 'gender_dim' AS table_name, 'id_not_null' AS rule, count(*) FILTER (WHERE Id IS NULL) "
    "AS violations FROM gender_dim",
    _unique_sql("gender_dim"),
    "SELECT 'gender_dim', 'gender_domain', count(*) FILTER (WHERE Gender IS NOT NULL AND "
    "Gender NOT IN ('M', 'F', 'other')) FROM gender_dim",
    "SELECT 'state_dim', 'id_not_null', count(*) FILTER (WHERE Id IS NULL) FROM state_dim",
    _unique_sql("state_dim"),
    "SELECT 'state_dim', 'state_length', count(*) FILTER (WHERE length(State) > 15) FROM state_dim",
    "SELECT 'state_dim', 'statelong_length', count(*) FILTER (WHERE length(StateLong) > 31) "
    "FROM state_dim",
    "SELECT 'name_dim', 'id_not_null', count(*) FILTER (WHERE Id IS NULL) FROM name_dim",
    _unique_sql("name_dim"),
    "SELECT 'name_dim', 'name_length', count(*) FILTER (WHERE length(Name) > 255) FROM name_dim",
    "SELECT 'name_dim', 'origin_length', count(*) FILTER (WHERE length(Origin) > 255) "
    "FROM name_dim",
    "SELECT 'name_facts', 'id_not_null', count(*) FILTER (WHERE Id IS NULL) FROM name_facts",
    _unique_sql("name_facts"),
    _fk_sql("NameId", "name_dim", "fk_name"),
    _fk_sql("GenderId", "gender_dim", "fk_gender"),
    _fk_sql("StateId", "state_dim", "fk_state"),
])
