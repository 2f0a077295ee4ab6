"""Mix sources to target weights by hash thresholds, without sorting documents.

Each document gets a fixed hash. A source takes all documents below a threshold of the
hash, chosen so that their sizes add up to the source's budget. Sizes are summed by source
and leading hash bits, which locates the threshold's bucket; only the documents of that
bucket are then looked at again, by their next bits. A larger budget only moves the
threshold up, so mixes of growing budgets are nested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.tables import SPACES, read_table, settle, unused_name
from tallystar.operators.keys import assign_ids

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
# The 60 leading bits of the hash are resolved 12 at a time.
BUCKET_BITS = 12
LEVELS = 5
SEED = "mix"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")
    return F.size(words).cast("bigint")


def _hash(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(SEED), F.col(id_col), F.xxhash64(text_col))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """How much each source should give: adds ``target`` to (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn. They share
    ``total_share`` of all sizes by weight, but none gives more than ``max_epochs`` times
    its own size; what a capped source cannot give is shared among the others.
    """
    ranked = settle(assign_ids(sizes, 0, [F.col("source").asc_nulls_last()], "rank"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = ranked.select("source", "source_size", weight.alias("weight"),
                            (max_epochs * F.col("source_size")).cast("double").alias("most"))
    total = (weighed.agg(F.sum("source_size")).first()[0] or 0) * total_share
    # The level is what one unit of weight gets. Capping a source can only raise it, so the
    # set of capped sources grows until it is stable.
    level, capped = 0.0, -1
    while True:
        over = F.col("most") <= F.col("weight") * level
        full, given, open_weight = weighed.agg(
            F.count_if(over), F.coalesce(F.sum(F.when(over, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0))).first()
        if full == capped or not open_weight:
            break
        level, capped = (total - given) / open_weight, full
    return weighed.select("source", "source_size",
                          F.least("most", F.col("weight") * level).alias("target"))


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Rows of each source that its ``budget`` takes: those below the hash threshold.

    ``rows`` has source, size and hash; the result has source and ``below``. At each level
    the buckets that fit are taken, and the budget left goes to the next bucket's rows.
    """
    edge = budgets.select("source", "budget", F.lit(0).cast("bigint").alias("prefix"))
    for level in range(1, LEVELS + 1):
        shift = 64 - BUCKET_BITS * level
        bucket = F.shiftrightunsigned("hash", shift)
        inside = rows
        if level > 1:
            # Only documents of the bucket that holds the threshold are grouped again.
            at = edge.select(F.col("source").alias("edge_source"), F.col("prefix").alias("at"))
            inside = rows.withColumn(
                "prefix", F.shiftrightunsigned("hash", shift + BUCKET_BITS)).join(
                at, F.col("source").eqNullSafe(F.col("edge_source"))
                & (F.col("prefix") == F.col("at")), "left_semi")
        keys = ["source"] if level == 1 else ["source", "prefix"]
        sums = (inside.groupBy(*keys, bucket.alias("bucket")).agg(F.sum("size").alias("size")))
        same = F.lit(True)
        for key in keys:
            same = same & sums[key].eqNullSafe(edge[key])
        # One row per bucket of one source: at most 4,096 rows in a window.
        up_to = (Window.partitionBy("source").orderBy("bucket")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        running = (edge.join(sums, same, "left")
                   .select(edge["source"], "budget", edge["prefix"], "bucket", "size")
                   .withColumn("until", F.coalesce(F.sum("size").over(up_to), F.lit(0))))
        # The last bucket holds one document as a rule; it is taken if over half of it fits.
        part = F.coalesce("size", F.lit(0)) / 2 if level == LEVELS else F.lit(0)
        fits = F.col("until") - part <= F.col("budget")
        over = F.min(F.when(~fits, F.col("bucket")))
        taken = F.coalesce(F.max(F.when(fits, F.col("until"))), F.lit(0))
        edge = settle(running.groupBy("source").agg(
            (F.first("budget") - taken).alias("budget"),
            # With every bucket taken, the edge is the end of the range they lie in.
            F.coalesce(over, F.shiftleft(F.first("prefix") + 1, BUCKET_BITS)).alias("prefix")))
    return edge.select("source", F.col("prefix").alias("below"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
        total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """How often each document goes into the mix.

    One row per row of ``docs``: the id, source, size in words, ``source_size``, ``target``
    and ``copies``. A source whose target exceeds its size repeats whole and adds a part
    chosen by threshold. The choice depends on ids and texts alone, so reruns agree;
    repeated rows are taken together. Null sources form a source of their own.
    """
    rows = settle(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        _hash(id_col, text_col).alias("hash")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = settle(source_targets(sizes, weights, total_share, max_epochs))
    whole = F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0,
                                                        F.col("source_size"))), F.lit(0))
    budgets = targets.withColumn("whole", whole).withColumn(
        "budget", F.col("target") - F.col("whole") * F.col("source_size"))
    edges = _thresholds(rows, budgets).withColumnRenamed("source", "edge_source")
    plan = budgets.join(edges, F.col("source").eqNullSafe(F.col("edge_source"))).select(
        F.col("source").alias("plan_source"), "source_size", "target", "whole", "below")
    below = F.shiftrightunsigned("hash", 64 - BUCKET_BITS * LEVELS) < F.col("below")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "hash",
                    (F.col("whole") + below.cast("bigint")).alias("copies")))


def take(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as :func:`mix` says."""
    unused = unused_name(docs)
    chosen = (mix(docs, id_col, text_col, source_col, **options).where("copies > 0")
              .select(F.struct("hash", "source", "copies").alias(unused)).distinct())
    same = ((_hash(id_col, text_col) == F.col(unused)["hash"])
            & F.col(source_col).eqNullSafe(F.col(unused)["source"]))
    return (docs.join(chosen, same)
            .withColumn(unused, F.explode(F.sequence(F.lit(1), F.col(unused)["copies"])))
            .drop(unused))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document, repeats counted."""
    return mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
