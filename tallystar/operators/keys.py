"""Lasting surrogate keys: number new rows after the highest existing id, in key order.

A global ``row_number`` would pull every row into one partition, and
``monotonically_increasing_id`` alone leaves gaps that depend on partitioning. Instead
the rows are range-sorted across partitions and, in the same job, each row records its
sorted position (``monotonically_increasing_id`` right after the sort: partition index
in the high bits, place within the partition in the low bits). That job writes the rows
once to a table in the shared checkpoint folder, which fixes the positions for good.
Each partition's row count (one small row per partition) then gives its offset, and
every row's id is ``start + partition offset + place in partition``. The result depends
only on the rows and the order, never on how the input was partitioned or on a retry.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.session import scratch_path

R = TypeVar("R")

_ROW_BITS = 33  # monotonically_increasing_id keeps the place in partition in 33 bits


def assign_ids(rows: DataFrame, start: int | Column, order: list[str | Column],
               id_col: str = "Id") -> DataFrame:
    """Adds ``id_col`` = start + 1, start + 2, ... following ``order``.

    ``order`` must be a total order on distinct rows (ties only between identical rows).
    The result reads a sorted copy kept under the checkpoint folder; use
    :func:`write_with_ids` to write the keyed rows and drop that copy afterwards.
    """
    return _assign(rows, start, order, id_col, scratch_path(rows.sparkSession, "sorted-keys"))


def write_with_ids(rows: DataFrame, start: int | Column, order: list[str | Column],
                   write: Callable[[DataFrame], R], id_col: str = "Id") -> R:
    """Assign ids as :func:`assign_ids` does, hand the keyed rows to ``write`` (which must
    run its action), then delete the sorted copy this call made."""
    spark = rows.sparkSession
    path = scratch_path(spark, "sorted-keys")
    try:
        return write(_assign(rows, start, order, id_col, path))
    finally:
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(jpath):
            fs.delete(jpath, True)


def _assign(rows: DataFrame, start: int | Column, order: list[str | Column], id_col: str,
            path: str) -> DataFrame:
    spark = rows.sparkSession
    (rows.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
     .write.mode("errorifexists").parquet(path))
    positioned = spark.read.parquet(path)
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    counts = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per sorted partition: the running sum is over a handful of rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                            .alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    place = F.col("_pos") - F.shiftleft(part, _ROW_BITS)
    return (positioned
            .join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(id_col, (start_col + F.col("_offset") + place + 1).cast("bigint"))
            .drop("_pos", "_part", "_offset"))


def reserve_ids(rows: DataFrame, start: int, order: list[str], tasks: int | None = None,
                id_col: str = "Id") -> DataFrame:
    """Adds distinct ids above ``start`` without storing or counting the rows first.

    The rows are spread over ``tasks`` by ``order`` (the session's number of shuffle
    partitions by default), and each task draws from a range of its own: every
    ``tasks``-th number from its own place on. A repeated task draws the same numbers. Ids
    have gaps where tasks have different numbers of rows.
    """
    tasks = tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    position = F.monotonically_increasing_id()
    task = F.shiftright(position, _ROW_BITS)
    place = position.bitwiseAND((1 << _ROW_BITS) - 1)
    return spread.withColumn(id_col, F.lit(start + 1).cast("bigint") + place * tasks + task)


def max_id(df: DataFrame, column: str = "Id") -> int:
    """Highest id of ``df`` (0 when empty); a single number comes back to the driver."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
