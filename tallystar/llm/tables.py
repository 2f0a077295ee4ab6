"""Reading input tables and cutting lineage in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.session import checkpoint_root, scratch_path

# Whether Spark removes a write's shuffle files as soon as it has ended.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# What separates words everywhere in this package, as a regular expression.
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep the rows in the session's checkpoint folder.

    Later steps then read the same rows, generated ids included, even if executors are
    lost; Spark removes the files when the frame is no longer used and
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def unused_name(df: DataFrame) -> str:
    """A name longer than any column of ``df``, so that it clashes with none."""
    return "_" * (1 + max(map(len, df.columns)))


class Workspace:
    """A new folder in the checkpoint folder for tables that a job needs for a while.

    Stored tables are compressed by column, so they take far less room than checkpoints, and
    what was shuffled for them is removed at once.
    Leaving a ``with`` block deletes the folder; what is read from it must be used by then.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = scratch_path(spark, label)
        self.tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once, write it and return it read back."""
        self.tables += 1
        path = f"{self.path}/{self.tables}"
        before = self.spark.conf.get(REMOVE_SHUFFLES, None)
        self.spark.conf.set(REMOVE_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(REMOVE_SHUFFLES)
            else:
                self.spark.conf.set(REMOVE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(
            folder, True)
