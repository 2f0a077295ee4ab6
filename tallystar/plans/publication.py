"""Publish the star as named tables, so that other sessions can query it by table name.

All four tables lie below one folder, ``<root>/current``. A new star is written and checked
beside it and then takes its place by renaming the folder, so readers find the old star or the
new one. A query caught by the change fails, as its files are gone; it never mixes the two.
This needs storage that renames folders in one step, as HDFS does. Sessions that read a table
before have to run ``REFRESH TABLE`` on it to find the new files.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.constraints import CONSTRAINT_VIOLATIONS_SQL, violations
from tallystar.session import checkpoint_root
from tallystar.sources.tables import Star, read_star

# Named table and columns of each table of the star.
PUBLISHED = {
    "gender_dim": ("d_Genders", "Id SMALLINT, Gender STRING"),
    "state_dim": ("d_States", "Id SMALLINT, State VARCHAR(15), StateLong VARCHAR(31)"),
    "name_dim": ("d_Names", "Id BIGINT, Name VARCHAR(255), "
                            "Origin VARCHAR(255) DEFAULT 'unknown'"),
    "name_facts": ("f_NameCounts", "Id BIGINT, NameId BIGINT, Date DATE, GenderId SMALLINT, "
                                   "StateId SMALLINT, Count BIGINT"),
}


def _location(spark: SparkSession, name: str) -> str | None:
    """Where the data of a named table lies, or None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return found and found.data_type


def publish(star: Star, root: str) -> dict[str, int]:
    """Put ``star`` in place of the published one, unless it breaks a rule.

    Returns the number of violations of each broken rule; if there is any, the tables published
    before stay as they were. The star replaced last and earlier ones stay in ``root`` until
    somebody removes them. Tables that have these names but lie elsewhere are kept under another
    name. One publisher at a time is assumed.
    """
    spark = star.name_facts.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(path(root)).toString()
    tag = uuid.uuid4().hex[:12]
    new, current = f"{root}/new-{tag}", f"{root}/current"
    for source in PUBLISHED:
        rows = getattr(star, source)
        if source == "name_facts":
            # Files hold few dates each, so queries on a period skip the others.
            rows = rows.repartitionByRange("Date", "NameId", "Id").sortWithinPartitions("Date")
        rows.write.parquet(f"{new}/{source}")
    written = Star(**{source: spark.read.parquet(f"{new}/{source}") for source in PUBLISHED})
    broken = {f"{row.table_name}.{row.rule}": row.violations
              for row in violations(written).where("violations > 0").collect()}
    if broken:
        fs.delete(path(new), True)
        return broken

    missing = []
    for source, (name, columns) in PUBLISHED.items():
        location = _location(spark, name)
        if location != f"{current}/{source}":
            missing.append((source, name, columns))
            if location:
                spark.sql(f"ALTER TABLE {name} RENAME TO {name}_before_{tag}")
    if fs.exists(path(current)) and not fs.rename(path(current), path(f"{root}/before-{tag}")):
        raise OSError(f"could not move the published star in {root}")
    if not fs.rename(path(new), path(current)):
        fs.rename(path(f"{root}/before-{tag}"), path(current))
        raise OSError(f"could not publish the star written to {new}")
    for source, name, columns in missing:
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{current}/{source}'")
    for name, _ in PUBLISHED.values():
        spark.catalog.refreshTable(name)
    return {}


def described(spark: SparkSession) -> DataFrame:
    """Type, default and number of filled rows of each column, as ``spark`` finds the tables."""
    found = None
    for name, _ in PUBLISHED.values():
        table = spark.table(name)
        columns = []
        for position, field in enumerate(table.schema.fields, 1):
            default = field.metadata.get("CURRENT_DEFAULT")
            kind = field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", field.dataType.simpleString())
            columns.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"), F.lit(kind).alias("data_type"),
                F.lit(default and default.strip("'")).cast("string").alias("default_value"),
                F.count(field.name).alias("filled")))
        rows = table.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))
        found = rows if found is None else found.unionByName(rows)
    return found


def publish_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star and describe the tables as another session finds them.

    If the star breaks rules, they are logged, nothing is published and no row is returned.
    """
    broken = publish(read_star(spark, tables_dir),
                     f"{checkpoint_root(spark)}/tallystar/published_star")
    if broken:
        logging.getLogger(__name__).warning("star not published, rules broken: %s", broken)
        return spark.createDataFrame([], "table_name string, column_name string, position int, "
                                         "data_type string, default_value string, filled bigint")
    return described(spark.newSession())


PUBLISH_STAR_SQL = f"""
WITH published AS (
  SELECT 'd_Genders' AS table_name, 'Id' AS column_name, 1 AS position,
         'smallint' AS data_type, NULL AS default_value, count(Id) AS filled FROM gender_dim
  UNION ALL SELECT 'd_Genders', 'Gender', 2, 'string', NULL, count(Gender) FROM gender_dim
  UNION ALL SELECT 'd_States', 'Id', 1, 'smallint', NULL, count(Id) FROM state_dim
  UNION ALL SELECT 'd_States', 'State', 2, 'varchar(15)', NULL, count(State) FROM state_dim
  UNION ALL SELECT 'd_States', 'StateLong', 3, 'varchar(31)', NULL, count(StateLong)
            FROM state_dim
  UNION ALL SELECT 'd_Names', 'Id', 1, 'bigint', NULL, count(Id) FROM name_dim
  UNION ALL SELECT 'd_Names', 'Name', 2, 'varchar(255)', NULL, count(Name) FROM name_dim
  UNION ALL SELECT 'd_Names', 'Origin', 3, 'varchar(255)', 'unknown', count(Origin) FROM name_dim
  UNION ALL SELECT 'f_NameCounts', 'Id', 1, 'bigint', NULL, count(Id) FROM name_facts
  UNION ALL SELECT 'f_NameCounts', 'NameId', 2, 'bigint', NULL, count(NameId) FROM name_facts
  UNION ALL SELECT 'f_NameCounts', 'Date', 3, 'date', NULL, count(Date) FROM name_facts
  UNION ALL SELECT 'f_NameCounts', 'GenderId', 4, 'smallint', NULL, count(GenderId)
            FROM name_facts
  UNION ALL SELECT 'f_NameCounts', 'StateId', 5, 'smallint', NULL, count(StateId) FROM name_facts
  UNION ALL SELECT 'f_NameCounts', 'Count', 6, 'bigint', NULL, count(Count) FROM name_facts)
SELECT * FROM published
WHERE (SELECT sum(violations) FROM ({CONSTRAINT_VIOLATIONS_SQL}) AS rules) = 0
"""
