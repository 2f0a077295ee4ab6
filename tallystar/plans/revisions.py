"""Loads that revise what is already in the warehouse: corrected counts, changed tags.

Both write whole new snapshots, so readers see either the old or the new state, and
repeating one on the same feed changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.operators import facts
from tallystar.operators.keys import write_with_ids
from tallystar.plans import loads
from tallystar.plans.warehouse import Warehouse
from tallystar.sources.tables import NAME_DIM, NAME_FACTS

REVISION_SCHEMAS = {
    "merged_facts": T.StructType(NAME_FACTS.fields + [
        T.StructField("OldCount", T.LongType()), T.StructField("IsNew", T.BooleanType())]),
    "corrected_facts": T.StructType(NAME_FACTS.fields + [T.StructField("OldCount", T.LongType())]),
    "name_dim_history": T.StructType(NAME_DIM.fields + [
        T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())]),
}


def merge_feed_revisions(warehouse: Warehouse, state_rows: DataFrame) -> DataFrame:
    """Give every key of the state feed exactly one fact with the feed's newest count.

    The newest count is that of the feed row with the highest id. Of several facts with one
    key, the one with the lowest id stays. Facts whose key the feed lacks, or holds a null,
    are left alone. Corrected facts are listed in ``corrected_facts`` with their old count.
    """
    warehouse.schemas.update(REVISION_SCHEMAS)
    star, grain = loads.star_of(warehouse), facts.FACT_GRAIN
    columns = [f.name for f in NAME_FACTS.fields]
    loaded = star.name_facts.select(*columns, F.lit(False).alias("IsNew"))
    newest = (facts.resolve_state_rows(state_rows, star).where(F.col("Count").isNotNull())
              .groupBy(*grain).agg(F.max_by("Count", "SourceId").alias("Newest"))
              .withColumn("IsNew", F.lit(True)))
    # Facts and newest counts meet once by key; each key has at most one newest count.
    has_key = F.lit(True)
    for column in grain:
        has_key &= F.col(column).isNotNull()
    of_key = Window.partitionBy(*grain)
    in_order = of_key.orderBy("IsNew", F.col("Id").asc_nulls_last())
    met = (loaded.where(has_key).unionByName(newest, allowMissingColumns=True)
           .withColumn("place", F.row_number().over(in_order))
           .withColumns({"in_feed": F.bool_or("IsNew").over(of_key),
                         "Newest": F.max("Newest").over(of_key)})
           .where("place = 1 or not in_feed"))
    count = F.when(F.col("in_feed"), F.col("Newest")).otherwise(F.col("Count"))
    merged = warehouse.replace("merged_facts", (
        met.withColumn("OldCount", F.col("Count")).withColumn("Count", count)
        .select(*columns, "OldCount", "IsNew")
        .unionByName(loaded.where(~has_key).withColumn("OldCount", F.col("Count")))))
    kept = merged.where(~F.col("IsNew"))
    warehouse.replace("corrected_facts", kept.where(~F.col("Count").eqNullSafe(F.col("OldCount"))))
    added = (merged.where("IsNew").select(*grain, "Count")
             .withColumn("SourceId", F.lit(0).cast("bigint")))

    def write(keyed: DataFrame) -> DataFrame:
        rows = kept.select(columns).union(keyed.select(columns))
        return warehouse.replace("name_facts", rows.repartitionByRange("Date", "NameId", "Id"))

    return write_with_ids(added, warehouse.highest_id("name_facts"), facts.FACT_ID_ORDER, write)


def load_names_with_history(warehouse: Warehouse, state_rows: DataFrame, listed: DataFrame,
                            load_date: date) -> DataFrame:
    """Register and tag names, and keep each name's earlier versions.

    A name whose origin changes gets a second version from ``load_date`` on, and its old one
    ends there. Versions from before the first such load have no start date.
    """
    warehouse.schemas.update(REVISION_SCHEMAS)
    unknown = F.lit(None).cast("date")
    history = (warehouse.read("name_dim_history") if warehouse.has("name_dim_history") else
               warehouse.read("name_dim").withColumns({"valid_from": unknown, "valid_to": unknown}))
    current = history.where(F.col("valid_to").isNull()).select("Id", "Origin")
    loads.register_names(warehouse, state_rows)
    # A version is the same if both id and origin are.
    same = ((F.col("now.Id") == F.col("before.Id"))
            & F.col("now.Origin").eqNullSafe(F.col("before.Origin")))
    fresh = (loads.tag_origin(warehouse, listed).alias("now")
             .join(current.alias("before"), same, "left_anti")
             .withColumns({"valid_from": F.lit(load_date), "valid_to": unknown}))
    replaced = fresh.select("Id", F.lit(load_date).alias("ended"))
    ended = F.when(F.col("valid_to").isNull(), F.col("ended")).otherwise(F.col("valid_to"))
    return warehouse.replace("name_dim_history", (
        history.join(replaced, "Id", "left").withColumn("valid_to", ended).drop("ended")
        .unionByName(fresh)))
