"""SQL over the warehouse: expose its tables as views, run queries and statements.

This is the extension point for transformations written as SQL: a query returns a lazy
DataFrame (executed once, when an action runs, keeping its columns even with no rows);
statements run in order and any error propagates to the caller.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.warehouse import Warehouse


def register_views(warehouse: Warehouse, tables: Iterable[str]) -> None:
    """Make each table's committed content a temporary view of the same name."""
    for table in tables:
        warehouse.read(table).createOrReplaceTempView(table)


def query_to_frame(spark: SparkSession, query: str) -> DataFrame:
    """The result of one SQL query as a DataFrame."""
    return spark.sql(query)


def run_statements(spark: SparkSession, statements: Iterable[str]) -> None:
    """Run SQL statements one after another for their effect; errors propagate.

    Each string must hold exactly one statement.
    """
    for statement in statements:
        spark.sql(statement).collect()
