"""Sinks for handing staged feeds to other systems: bulk-loader text and JDBC tables.

The text format is the one bulk loaders of relational databases read: one line per row,
fields separated by a tab, no header, ``\\N`` for null, and a backslash escaping
backslash, tab, newline and carriage return inside values. An empty string stays an
empty field, distinct from null. Encoding and decoding are column expressions, so both
run in whole-stage codegen and the files are written and read in parallel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"
SEPARATOR = "\t"


def encode_field(c: Column, data_type: T.DataType) -> Column:
    """A value as bulk-loader text: escaped text, plain decimal numbers, \\N for null."""
    text = c.cast("string")
    if isinstance(data_type, T.StringType):
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for raw, escaped in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            text = F.replace(text, F.lit(raw), F.lit(escaped))
    return F.coalesce(text, F.lit(NULL_TOKEN))


def decode_field(c: Column, data_type: T.DataType) -> Column:
    """Inverse of :func:`encode_field`.

    Splitting on escaped backslashes first leaves only \\t, \\n and \\r escapes in each
    piece; the pieces are unescaped and joined with a single backslash.
    """
    if isinstance(data_type, T.StringType):
        pieces = F.split(c, r"\\\\", -1)
        unescaped = F.transform(pieces, lambda p: F.replace(F.replace(F.replace(
            p, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
        value = F.array_join(unescaped, "\\")
    else:
        value = c.cast(data_type)
    return F.when(c != F.lit(NULL_TOKEN), value)


def to_lines(df: DataFrame) -> DataFrame:
    """One ``value`` text column holding each row as a bulk-loader line."""
    fields = [encode_field(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(SEPARATOR, *fields).alias("value"))


# What a round trip through the text must give back: the state feed, unchanged.
ROUND_TRIP_SQL = "SELECT Id, Name, Year, Gender, State, Count FROM state_name_counts"


def write_delimited(df: DataFrame, path: str) -> None:
    """Write headerless tab-separated text with \\N for null."""
    to_lines(df).write.mode("errorifexists").text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read text written by :func:`write_delimited` back into ``schema``."""
    fields = F.split(F.col("value"), SEPARATOR, -1)
    return spark.read.text(path).select([
        decode_field(F.get(fields, i), f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)])


def jdbc_bulk_load(df: DataFrame, url: str, table: str,
                   properties: dict[str, str] | None = None, batch_size: int = 10_000,
                   partitions: int | None = None) -> DataFrame:
    """Replace database table ``table`` with ``df``, all or nothing; return it read back.

    Spark's JDBC writer commits per partition, so rows first go to a fresh load table.
    Only when every partition has been written is the target swapped for it, inside one
    database transaction; on any failure the load table is dropped, the target keeps its
    earlier content, and the error propagates. Types map to the database's 64-bit
    integer, integer and variable-length text types, and nulls stay SQL NULL.
    """
    spark = df.sparkSession
    props = {"batchsize": str(batch_size), **(properties or {})}
    load_table = f"{table}_load_{uuid.uuid4().hex[:8]}"
    writer = df if partitions is None else df.repartition(partitions)
    jvm = spark.sparkContext._jvm
    java_props = jvm.java.util.Properties()
    for key, value in props.items():
        java_props.setProperty(key, value)
    try:
        writer.write.jdbc(url, load_table, mode="errorifexists", properties=props)
        conn = jvm.java.sql.DriverManager.getConnection(url, java_props)
        try:
            conn.setAutoCommit(False)
            statement = conn.createStatement()
            statement.executeUpdate(f"DROP TABLE IF EXISTS {table}")
            statement.executeUpdate(f"ALTER TABLE {load_table} RENAME TO {table}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()
    except Exception:
        conn = jvm.java.sql.DriverManager.getConnection(url, java_props)
        try:
            conn.createStatement().executeUpdate(f"DROP TABLE IF EXISTS {load_table}")
        finally:
            conn.close()
        raise
    return spark.read.jdbc(url, table, properties=props)
