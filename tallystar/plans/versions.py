"""Keep every version of each delivered file, so that an earlier state can be restored."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.functions.columns import folder_of, md5_hex
from tallystar.plans.warehouse import Warehouse
from tallystar.session import scratch_path
from tallystar.sources import landing

VERSIONS = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("md5", T.StringType()), T.StructField("length", T.LongType()),
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField("deliveries", T.LongType()), T.StructField("confirmed", T.BooleanType())])
CONTENTS = T.StructType([T.StructField("md5", T.StringType()),
                         T.StructField("content", T.BinaryType())])


def file_versions(deliveries: DataFrame) -> DataFrame:
    """Runs of consecutive deliveries of a file with equal bytes, numbered from 1.

    ``deliveries`` has folder, file, md5, length, time and current. A file's deliveries are
    ordered in one task, without their bytes.
    """
    in_order = Window.partitionBy("file").orderBy("time", "folder")
    changed = ~F.col("md5").eqNullSafe(F.lag("md5").over(in_order))
    numbered = deliveries.withColumn("changed", changed.cast("int")).withColumn(
        "version", F.sum("changed").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("file", F.col("version").cast("int").alias("version"), "md5").agg(
        F.first("length").alias("length"), F.min("time").alias("valid_from"),
        F.count("folder").alias("deliveries"), F.bool_or("current").alias("confirmed"))
    until = F.lead("valid_from").over(Window.partitionBy("file").orderBy("version"))
    return versions.withColumn("valid_to", until).select(VERSIONS.names)


def keep_versions(store: Warehouse, landed: DataFrame, lines: DataFrame) -> DataFrame:
    """Bring ``store`` up to date with all landed files and return its table of versions.

    Each distinct content is kept once, whatever the number of deliveries; a repeated run
    adds nothing.
    """
    store.schemas.update({"file_versions": VERSIONS, "file_contents": CONTENTS})
    path = scratch_path(store.spark, "keep_versions")
    landing.unpack(landed).withColumn("md5", md5_hex("content")).write.parquet(path)
    unpacked = store.spark.read.parquet(path)

    status = landing.judge(landed.select(folder_of("path").alias("folder")), unpacked, lines)
    times = landed.select(F.col("path").alias("source"), F.col("modificationTime").alias("time"))
    usable = status.where(F.col("status").isin("current", "stale"))
    deliveries = (usable.join(times, "source")
                  .join(unpacked.select("folder", "file", "length"), ["folder", "file"])
                  .withColumn("current", F.col("status") == "current"))

    # One copy of each content is chosen before any bytes move.
    new = (usable.join(store.read("file_contents").select("md5"), "md5", "left_anti")
           .groupBy("md5").agg(F.min(F.struct("folder", "file")).alias("copy"))
           .select("copy.*"))
    store.append("file_contents", unpacked.join(new, ["folder", "file"], "left_semi")
                 .select("md5", "content"))
    return store.replace("file_versions", file_versions(deliveries))


def files_at(store: Warehouse, time: datetime) -> DataFrame:
    """The files valid at ``time``: file, version, md5 and content."""
    valid = store.read("file_versions").where(
        (F.col("valid_from") <= F.lit(time))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))
    return valid.select("file", "version", "md5").join(store.read("file_contents"), "md5").select(
        "file", "version", "md5", "content")
