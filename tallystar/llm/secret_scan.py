"""Find credentials in documents and tell live ones from widely copied examples.

Patterns propose candidate spans. Each candidate's value is hashed, and the hashes are
counted over the whole corpus by distinct owners and repositories. A value that many
owners share is a sample from some manual; one that a single owner holds, and that looks
random, is likely live. Everything is a DataFrame or SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.tables import read_table, settle, unused_name


@dataclass(frozen=True)
class Kind:
    """A kind of credential: its pattern, the group holding the value, the value's least
    length, and whether a match counts by itself or only if ownership speaks for it."""

    name: str
    pattern: str
    group: int = 0
    least: int = 0
    certain: bool = True


# Where a shorter run can never hold a longer match, the least length is in the pattern.
# "opaque" covers tokens of any issuer: 20 or more characters mixing letters and digits.
KINDS = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", group=1, least=8),
    Kind("access", r"AKIA[A-Z0-9]{12,}"),
    Kind("hex", r"[0-9a-f]{32,}"),
    Kind("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
                   r"[A-Za-z0-9+/_-]{20,}+", certain=False),
)

MAX_OWNERS = 2
MIN_DISTINCT_CHARACTERS = 10
MASK = "[SECRET]"
# Rows that hold one value meet its counts in this many groups, as some values are copied widely.
SPREAD = 32


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _pieces(kind: Kind) -> Column:
    """Each match of one kind with the length of the gap before it."""
    found = F.col(f"found_{kind.name}")
    value = (F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(kind.group))
             if kind.group else found)
    piece = lambda gap, both: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.length(gap).alias("gap"),
        F.length(both["match"]).alias("size"), F.length(both["value"]).alias("value_size"),
        F.sha2(both["value"], 256).alias("value"),
        F.size(F.array_distinct(F.split(both["value"], ""))).alias("variety"))
    matches = F.arrays_zip(found.alias("match"), value.alias("value"))
    gaps = F.slice(F.split("text", kind.pattern, -1), 1, F.size(found))
    return F.when(F.size(found) > 0, F.zip_with(gaps, matches, piece))


def candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str,
               repo_col: str) -> DataFrame:
    """One row per document with its matches; settled, so that row numbers hold."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(repo_col).cast("string").alias("repo"), text.alias("text"),
        *(F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias(f"found_{k.name}")
          for k in KINDS))
    none = F.array().cast("array<struct<kind:int,gap:int,size:int,value_size:int,"
                          "value:string,variety:int>>")
    pieces = F.concat(*(F.coalesce(_pieces(k), none) for k in KINDS))
    return settle(found.select("row", "id", "owner", "repo", _digest(F.col("text"))
                               .alias("text_digest"), pieces.alias("pieces")))


def spans(found: DataFrame) -> DataFrame:
    """One row per credential span: where it is, and how many owners share its value.

    ``start`` and ``end`` count code points, end exclusive. A span that lies within one
    listed before it has ``covered`` set.
    """
    matches = found.select("row", "owner", "repo", "text_digest", F.posexplode("pieces"))
    so_far = (Window.partitionBy("row", "col.kind").orderBy("pos")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.sum(F.col("col.gap") + F.col("col.size")).over(so_far).cast("bigint")
    placed = matches.select("row", "owner", "repo", "text_digest", "col.*", end.alias("end"))
    placed = placed.withColumn("start", F.col("end") - F.col("size"))
    least = F.element_at(F.array(*(F.lit(k.least) for k in KINDS)), F.col("kind") + 1)
    placed = placed.where(F.col("value_size") >= least)

    # Copies within one repository count once, and so do repositories of one owner.
    shared = (placed.groupBy("value", "owner", "repo").agg(F.lit(1).alias("one"))
              .groupBy("value", "owner").agg(F.count("one").alias("repos"))
              .groupBy("value").agg(F.count("repos").alias("owners"),
                                    F.sum("repos").alias("repos")))
    before = (Window.partitionBy("row").orderBy("start", "kind")
              .rowsBetween(Window.unboundedPreceding, -1))
    certain = F.col("kind").isin(*(i for i, k in enumerate(KINDS) if k.certain))
    live = ((F.col("owners") <= MAX_OWNERS) & (F.col("variety") >= MIN_DISTINCT_CHARACTERS))
    covered = F.coalesce(F.max("end").over(before) >= F.col("end"), F.lit(False))
    shared = shared.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return (placed.withColumn("part", F.pmod("row", F.lit(SPREAD)).cast("int"))
            .join(shared, ["value", "part"]).drop("part")
            .withColumns({"certain": certain, "live": live})
            .where(certain | live)
            .withColumn("covered", covered)
            .where(certain | ~F.col("covered")))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         owner_col: str = "source", repo_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its credential spans and how they are owned.

    Columns: the id, ``spans`` as an array of (start, kind, end, certain, live) in order of
    start then kind. Documents without credentials, null and empty texts get an empty
    array. A null owner or repository counts as one more owner or repository.
    """
    found = candidates(docs, id_col, text_col, owner_col, repo_col)
    listed = spans(found).groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "kind", "end", "certain", "live"))).alias("spans"))
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,certain:boolean,"
                           "live:boolean>>")
    return (found.select("row", F.col("id").alias(id_col)).join(listed, "row", "left")
            .select(id_col, F.coalesce("spans", empty).alias("spans")))


def redact(docs: DataFrame, text_col: str = "text", owner_col: str = "source",
           repo_col: str = "doc_id") -> DataFrame:
    """``docs`` with every credential replaced by a mask; all columns and rows are kept.

    Spans depend on the text alone once values are counted, so they are matched to rows by
    the text's digest and repeated rows need no key of their own.
    """
    found = spans(candidates(docs, repo_col, text_col, owner_col, repo_col))
    unused = unused_name(docs)
    cuts = (found.where(~F.col("covered")).groupBy("text_digest")
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))
            .select(F.struct("text_digest", "cuts").alias(unused)))
    text, cut = F.col(text_col), F.col(unused)["cuts"]
    end_before = lambda i: F.coalesce(F.get(cut, i - 1)["end"], F.lit(0))
    kept = F.transform(cut, lambda c, i: F.substring(
        text, (end_before(i) + 1).cast("int"),
        F.greatest(c["start"] - end_before(i), F.lit(0)).cast("int")))
    last = F.substring(text, (F.element_at(cut, -1)["end"] + 1).cast("int"), F.length(text))
    masked = F.concat(F.array_join(kept, MASK), F.lit(MASK), last)
    return (docs.join(cuts, _digest(text) == F.col(unused)["text_digest"], "left")
            .withColumn(text_col, F.when(cut.isNull(), text).otherwise(masked))
            .drop(unused))


def _listed(chosen: Column) -> Column:
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credential spans of every document, with counts of the certain kinds and of values
    that several owners share. Each source is taken as an owner, each document as one of
    its repositories."""
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == [
        k.name for k in KINDS].index(name))).cast("bigint")
    certain = F.filter("spans", lambda s: s["certain"])
    return scan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(_listed(certain), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: ~s["live"])).cast("bigint").alias("n_not_live"))
