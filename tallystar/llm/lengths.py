"""How many tokens a corpus gives at any context limit, from one exact length histogram.

Documents are aggregated by encoded length. Running sums over the histogram then answer
every question about a limit (what fits, what is cut, which quantile it is) without
looking at a document again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.byte_pairs import count_tokens, read_ranks
from tallystar.llm.tables import read_table, settle

# Lengths are summed in blocks of this many, then across blocks, so that no task gets the
# whole histogram.
BLOCK = 1024


def length_table(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """Totals for a context limit equal to each length that occurs.

    Columns: ``context_limit``; ``documents`` of just that length; ``documents_over`` and
    ``tokens_over`` for longer documents; ``total_tokens`` of the corpus; ``truncated_total``,
    what is left of it when longer documents are cut to the limit; and ``quantile``, the share
    of documents that fit. Null lengths are left out; an empty table gives no rows. A limit
    between two lengths cuts the same documents as the length below it.
    """
    histogram = settle(
        lengths.where(F.col(length_col).isNotNull())
        .groupBy(F.col(length_col).cast("bigint").alias("context_limit"))
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("block", F.floor(F.col("context_limit") / BLOCK)))
    tokens = F.col("context_limit") * F.col("documents")
    later_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    # A block is 1,024 lengths, so this holds one small row per thousand tokens of the
    # longest document.
    blocks = (histogram.groupBy("block").agg(F.sum("documents").alias("n"),
                                             F.sum(tokens).alias("t"))
              .select("block", F.sum("n").over(later_blocks).alias("later_documents"),
                      F.sum("t").over(later_blocks).alias("later_tokens"),
                      F.sum("n").over(everything).alias("all_documents"),
                      F.sum("t").over(everything).alias("total_tokens")))
    longer = (Window.partitionBy("block").orderBy(F.desc("context_limit"))
              .rowsBetween(Window.unboundedPreceding, -1))
    over = lambda here, later: (F.coalesce(F.sum(here).over(longer), F.lit(0))
                                + F.coalesce(F.col(later), F.lit(0)))
    return (histogram.join(blocks, "block")
            .withColumn("documents_over", over(F.col("documents"), "later_documents"))
            .withColumn("tokens_over", over(tokens, "later_tokens"))
            .select("context_limit", "documents", "documents_over", "tokens_over", "total_tokens",
                    (F.col("total_tokens") - F.col("tokens_over")
                     + F.col("context_limit") * F.col("documents_over")).alias("truncated_total"),
                    (1 - F.col("documents_over") / F.col("all_documents")).alias("quantile")))


def document_lengths(spark: SparkSession, tables_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of all documents for every context limit."""
    docs = read_table(spark, tables_dir, "documents")
    return length_table(count_tokens(docs, read_ranks(tokenizer_dir)))
