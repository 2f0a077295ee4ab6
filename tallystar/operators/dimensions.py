"""Dimension maintenance: new members, lasting ids, upserts and tags.

Names compare exactly (case, spaces and Unicode all matter) and null names never become
members. Semi and anti joins are written directly; the name dimension and the candidate
lists both grow with the data, so they meet in a shuffle join on the name.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.keys import assign_ids, write_with_ids
from tallystar.sources.tables import NAME_DIM, ORIGIN_DEFAULT, ORIGIN_LABEL


def new_members(candidates: DataFrame, dim: DataFrame, key: str = "Name",
                longest: int | None = None) -> DataFrame:
    """Distinct non-null ``key`` values of ``candidates`` that equal no ``dim`` value and have
    at most ``longest`` characters."""
    names = candidates.where(F.col(key).isNotNull()).select(key).distinct()
    if longest is not None:
        names = names.where(F.char_length(key) <= longest)
    return names.join(dim.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def with_new_ids(members: DataFrame, start: int, key: str = "Name",
                 defaults: dict[str, str] | None = None) -> DataFrame:
    """Number new members start + 1, ... in code-point order of ``key``; add defaults."""
    return _with_defaults(assign_ids(members, start, [F.col(key).asc()]), defaults)


R = TypeVar("R")


def _with_defaults(keyed: DataFrame, defaults: dict[str, str] | None) -> DataFrame:
    for column, value in (defaults or {"Origin": ORIGIN_DEFAULT}).items():
        keyed = keyed.withColumn(column, F.lit(value))
    return keyed.select([f.name for f in NAME_DIM.fields])


def write_new_members(members: DataFrame, start: int, write: Callable[[DataFrame], R],
                      key: str = "Name", defaults: dict[str, str] | None = None) -> R:
    """Number new members as :func:`with_new_ids` does and hand them to ``write``."""
    return write_with_ids(members, start, [F.col(key).asc()],
                          lambda keyed: write(_with_defaults(keyed, defaults)))


def upsert(dim: DataFrame, rows: DataFrame, key: str = "Id") -> DataFrame:
    """Insert ``rows``; where ``key`` already exists their attributes replace the old ones."""
    kept = dim.join(rows.select(key), key, "left_anti")
    return kept.unionByName(rows.select(*dim.columns))


def tag(dim: DataFrame, listed: DataFrame, key: str = "Name", column: str = "Origin",
        label: str = ORIGIN_LABEL) -> DataFrame:
    """Set ``column`` to ``label`` for members whose ``key`` is listed; never clear a tag.

    Repeats in the list change nothing and listed names outside the dimension add no
    rows: the list is reduced to distinct non-null names and left-joined.
    """
    marks = (listed.where(F.col(key).isNotNull()).select(key).distinct()
             .withColumn("_listed", F.lit(True)))
    return (dim.join(marks, key, "left")
            .withColumn(column, F.when(F.col("_listed"), F.lit(label))
                        .otherwise(F.col(column)))
            .select(*dim.columns))


def list_coverage(dim: DataFrame, listed: DataFrame, key: str = "Name") -> DataFrame:
    """Each distinct non-null listed name, how often it is listed, and whether the
    dimension holds it exactly; shows which list entries can never tag anything."""
    counts = (listed.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("listed")))
    members = (dim.where(F.col(key).isNotNull()).select(key).distinct()
               .withColumn("in_dimension", F.lit(True)))
    return (counts.join(members, key, "left")
            .select(key, "listed", F.coalesce(F.col("in_dimension"), F.lit(False))
                    .alias("in_dimension")))


ORIGIN_LIST_COVERAGE_SQL = """
SELECT o.Name, count(*) AS listed,
       o.Name IN (SELECT Name FROM name_dim WHERE Name IS NOT NULL) AS in_dimension
FROM origin_names o WHERE o.Name IS NOT NULL GROUP BY o.Name
"""
