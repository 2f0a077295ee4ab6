"""Find names that are one typing error away from a more common one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edits(name: F.Column) -> F.Column:
    """What a name becomes by one error: (place, text) with a character left out at a place,
    and (0, text) with two neighbours swapped."""
    size = F.length(name)
    places = lambda most: F.when(most > 0, F.sequence(F.lit(1), most)).otherwise(
        F.array().cast("array<int>"))
    before = lambda i: F.substring(name, F.lit(1), i - 1)
    after = lambda i: F.substring(name, i, size)
    one = lambda i: F.substring(name, i, F.lit(1))
    shorter = F.transform(places(size), lambda i: F.struct(
        i.alias("place"), F.concat(before(i), after(i + 1)).alias("text")))
    swapped = F.transform(places(size - 1), lambda i: F.struct(
        F.lit(0).alias("place"), F.concat(before(i), one(i + 1), one(i), after(i + 2)).alias("text")))
    return F.concat(shorter, swapped)


def likely_misspellings(feed: DataFrame) -> DataFrame:
    """Names of ``feed`` with the most common name that is one typing error away.

    An error inserts, leaves out or replaces a character, or swaps two neighbours. Names are
    never compared in pairs: a name meets the names it becomes by one error, and names that
    differ in one place only meet the most common one among them.
    """
    names = (feed.where(F.col("Name").isNotNull()).groupBy("Name")
             .agg(F.coalesce(F.sum("Count"), F.lit(0)).alias("births")))
    # The least of these is the most common name, and of level ones the first.
    rank = lambda births, name: F.struct((-F.col(births)).alias("less"), F.col(name).alias("name"))
    edits = names.select("Name", "births", F.explode(_edits(F.col("Name"))).alias("edit")).select(
        "Name", "births", "edit.*")

    known = names.select(F.col("Name").alias("text"), F.col("births").alias("text_births"))
    met = edits.join(known, "text")
    longer = met.where("births < text_births").select("Name", "births",
                                                      rank("text_births", "text").alias("likely"))
    shorter = met.where("births > text_births").select(
        F.col("text").alias("Name"), F.col("text_births").alias("births"),
        rank("births", "Name").alias("likely"))

    gaps = edits.where("place > 0")
    best = gaps.groupBy("place", "text").agg(F.min(rank("births", "Name")).alias("likely"))
    replaced = gaps.join(best, ["place", "text"]).where(
        F.col("births") < -F.col("likely.less")).select("Name", "births", "likely")

    return (longer.union(shorter).union(replaced).groupBy("Name", "births")
            .agg(F.min("likely").alias("likely"))
            .select("Name", "births", F.col("likely.name").alias("likely_name"),
                    (-F.col("likely.less")).alias("likely_births")))


LIKELY_MISSPELLINGS_SQL = """
WITH names AS (
  SELECT Name, CAST(coalesce(sum(Count), 0) AS BIGINT) AS births
  FROM state_name_counts WHERE Name IS NOT NULL GROUP BY Name)
SELECT a.Name, a.births, b.Name AS likely_name, b.births AS likely_births
FROM names a JOIN names b
  ON b.births > a.births AND length(b.Name) BETWEEN length(a.Name) - 1 AND length(a.Name) + 1
 AND damerau_levenshtein(a.Name, b.Name) = 1
QUALIFY row_number() OVER (PARTITION BY a.Name ORDER BY b.births DESC, b.Name) = 1
"""
