"""How names gain and lose ground from one decade to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP = 10
YEARS = 10


def _births(feed: DataFrame, *place: str) -> tuple[DataFrame, DataFrame]:
    """Each name's share of a decade's births, and the decades that have any."""
    decade = F.col("Year") - F.pmod(F.col("Year"), F.lit(YEARS))
    named = (feed.where(" AND ".join(f"{c} IS NOT NULL" for c in (*place, "Name", "Year")))
             .groupBy(*place, decade.alias("decade"), "Name").agg(F.sum("Count").alias("births")))
    totals = (named.groupBy(*place, "decade").agg(F.sum("births").alias("all_births"))
              .where("all_births > 0"))
    shares = named.join(totals, [*place, "decade"]).select(
        *place, "decade", "Name",
        (F.coalesce("births", F.lit(0)) / F.col("all_births")).alias("share"))
    return shares, totals.select(*place, "decade")


def _next_decade(rows: DataFrame) -> DataFrame:
    """Rows as seen from the decade after theirs."""
    rows = rows.withColumn("decade", F.col("decade") + YEARS)
    return rows.withColumnRenamed("share", "share_before")


def share_changes(state: DataFrame, national: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` names of each state and decade whose share of births grew most.

    ``change`` is the growth since the decade before, which must have births too;
    ``national_change`` is the same name's growth in the national feed, null unless that has
    births in both decades.
    """
    shares, decades = _births(state, "State")
    change = F.col("share") - F.coalesce("share_before", F.lit(0.0))
    grown = (shares.join(_next_decade(decades), ["State", "decade"])
             .join(_next_decade(shares), ["State", "decade", "Name"], "left")
             .select("State", "decade", "Name", change.alias("change"))
             .where(F.round("change", 12) > 0))
    order = Window.partitionBy("State", "decade").orderBy(F.round("change", 12).desc(), "Name")
    best = grown.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    shares, decades = _births(national)
    both = decades.join(_next_decade(decades), "decade").withColumn("in_both", F.lit(True))
    national_change = F.when(F.col("in_both"), F.coalesce("share", F.lit(0.0))
                             - F.coalesce("share_before", F.lit(0.0)))
    return (best.join(both, "decade", "left").join(shares, ["decade", "Name"], "left")
            .join(_next_decade(shares), ["decade", "Name"], "left")
            .select("State", "decade", "rank", "Name", "change",
                    national_change.alias("national_change")))
