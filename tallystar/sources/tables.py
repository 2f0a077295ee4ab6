"""Schemas, seed members and readers for the feeds and the star.

Feeds and star tables are Parquet folders or files; columns are selected by name (Spark
matches names case-insensitively), so extra columns in a delivery are ignored and only
the needed columns reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_FEED = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("Count", T.LongType()),
])

NATIONAL_FEED = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Count", T.LongType()),
])

ORIGIN_LIST = T.StructType([T.StructField("Name", T.StringType())])

GENDER_DIM = T.StructType([
    T.StructField("Id", T.ShortType()),
    T.StructField("Gender", T.StringType()),
])

STATE_DIM = T.StructType([
    T.StructField("Id", T.ShortType()),
    T.StructField("State", T.StringType()),
    T.StructField("StateLong", T.StringType()),
])

NAME_DIM = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Origin", T.StringType()),
])

NAME_FACTS = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("NameId", T.LongType()),
    T.StructField("Date", T.DateType()),
    T.StructField("GenderId", T.ShortType()),
    T.StructField("StateId", T.ShortType()),
    T.StructField("Count", T.LongType()),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

MANIFEST_LINES = T.StructType([
    T.StructField("manifest", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "state_name_counts": STATE_FEED,
    "national_name_counts": NATIONAL_FEED,
    "origin_names": ORIGIN_LIST,
    "gender_dim": GENDER_DIM,
    "state_dim": STATE_DIM,
    "name_dim": NAME_DIM,
    "name_facts": NAME_FACTS,
    "landed_files": LANDED_FILES,
    "manifest_lines": MANIFEST_LINES,
}

# Maximum text lengths of the warehouse columns (characters).
MAX_LENGTHS = {
    ("state_dim", "State"): 15,
    ("state_dim", "StateLong"): 31,
    ("name_dim", "Name"): 255,
    ("name_dim", "Origin"): 255,
}

# Allowed gender members of the gender dimension.
GENDER_DOMAIN = ("M", "F", "other")

# Seed members of the gender dimension: (Id, Gender).
GENDER_SEED = [(0, "M"), (1, "F"), (2, "other")]

# Seed members of the state dimension: (Id, State, StateLong). Id 0 holds counts that
# carry no state; ids 1 to 51 follow the order of the two-letter code.
STATE_SEED = [
    (0, "anonymized", "anonymized"),
    (1, "AK", "Alaska"),
    (2, "AL", "Alabama"),
    (3, "AR", "Arkansas"),
    (4, "AZ", "Arizona"),
    (5, "CA", "California"),
    (6, "CO", "Colorado"),
    (7, "CT", "Connecticut"),
    (8, "DC", "District of Columbia"),
    (9, "DE", "Delaware"),
    (10, "FL", "Florida"),
    (11, "GA", "Georgia"),
    (12, "HI", "Hawaii"),
    (13, "IA", "Iowa"),
    (14, "ID", "Idaho"),
    (15, "IL", "Illinois"),
    (16, "IN", "Indiana"),
    (17, "KS", "Kansas"),
    (18, "KY", "Kentucky"),
    (19, "LA", "Louisiana"),
    (20, "MA", "Massachusetts"),
    (21, "MD", "Maryland"),
    (22, "ME", "Maine"),
    (23, "MI", "Michigan"),
    (24, "MN", "Minnesota"),
    (25, "MO", "Missouri"),
    (26, "MS", "Mississippi"),
    (27, "MT", "Montana"),
    (28, "NC", "North Carolina"),
    (29, "ND", "North Dakota"),
    (30, "NE", "Nebraska"),
    (31, "NH", "New Hampshire"),
    (32, "NJ", "New Jersey"),
    (33, "NM", "New Mexico"),
    (34, "NV", "Nevada"),
    (35, "NY", "New York"),
    (36, "OH", "Ohio"),
    (37, "OK", "Oklahoma"),
    (38, "OR", "Oregon"),
    (39, "PA", "Pennsylvania"),
    (40, "RI", "Rhode Island"),
    (41, "SC", "South Carolina"),
    (42, "SD", "South Dakota"),
    (43, "TN", "Tennessee"),
    (44, "TX", "Texas"),
    (45, "UT", "Utah"),
    (46, "VA", "Virginia"),
    (47, "VT", "Vermont"),
    (48, "WA", "Washington"),
    (49, "WI", "Wisconsin"),
    (50, "WV", "West Virginia"),
    (51, "WY", "Wyoming"),
]

# Label that the origin list gives to a tagged name, and the default for untagged names.
ORIGIN_LABEL = "Jewish"
ORIGIN_DEFAULT = "unknown"

# Id of the state that carries counts without a state (the national backfill).
ANONYMIZED_STATE_ID = 0


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name and cast them to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table and conform it to its known schema."""
    return conform(spark.read.parquet(path), SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return read_table(spark, table_path(tables_dir, name), name)


def gender_seed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(GENDER_SEED, GENDER_DIM)


def state_seed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(STATE_SEED, STATE_DIM)


@dataclass(frozen=True)
class Star:
    """The four warehouse tables as DataFrames."""

    gender_dim: DataFrame
    state_dim: DataFrame
    name_dim: DataFrame
    name_facts: DataFrame

    def replace(self, **tables: DataFrame) -> "Star":
        return Star(**{**self.__dict__, **tables})


@dataclass(frozen=True)
class Feeds:
    """The three delivered feeds as DataFrames."""

    state: DataFrame
    national: DataFrame
    origins: DataFrame


def read_star(spark: SparkSession, tables_dir: str) -> Star:
    return Star(
        gender_dim=read_named(spark, tables_dir, "gender_dim"),
        state_dim=read_named(spark, tables_dir, "state_dim"),
        name_dim=read_named(spark, tables_dir, "name_dim"),
        name_facts=read_named(spark, tables_dir, "name_facts"),
    )


def read_feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    return Feeds(
        state=read_named(spark, tables_dir, "state_name_counts"),
        national=read_named(spark, tables_dir, "national_name_counts"),
        origins=read_named(spark, tables_dir, "origin_names"),
    )
