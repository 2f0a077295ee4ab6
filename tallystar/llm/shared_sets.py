"""Near-duplicate documents by the share of word shingles they have in common.

One hash per shingle serves for everything. Its upper bits choose a bin, and the least hash of
each bin makes a document's signature; an empty bin borrows from another one, chosen in the
same order for every document. Signatures are cut into bands. Documents with an equal band are
tied to the first of them, so a band of n documents gives n - 1 links and not all pairs.

These links only tell which documents to compare. Each group they form is compared on whole
shingle sets, in one task if it is small. A large group is dealt over several tasks, each with
the same few documents added to tie the tasks' findings together; what they leave apart from the
group's main part is then compared with the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.components import components
from tallystar.llm.tables import read_table, settle
from tallystar.llm.word_hashes import FACTOR, join_hashes, mix, read_words, slices

SHINGLE_WORDS = 5
MIN_PERCENT = 85
# With 32 bands of 8 bins, a pair at 85 % is missed once in 27,000 times.
BANDS, BAND_BINS = 32, 8
BINS = BANDS * BAND_BINS
# A group with more shingles than this is compared in several tasks.
COMPARED_TOGETHER = 4_000_000
# Small groups are dealt to tasks with about this many shingles each.
PACKED_TOGETHER = 250_000
# Documents of a large group that all its tasks have, about.
SHARED_MEMBERS = 16


# Shingle sets and signatures -------------------------------------------------------------

def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each binary text, ascending, and where each text's begin.

    A text with fewer words has its whole sequence as only shingle.
    """
    words = read_words(texts)
    counts = np.bincount(words.text, minlength=len(texts))
    first = np.cumsum(counts) - counts
    at = np.arange(len(words.text))
    left = (first + counts)[words.text] - at
    hashes = words.hashes
    for more in range(1, shingle_words):
        following = np.minimum(at + more, len(at) - 1)
        hashes = np.where(left > more, join_hashes(hashes, words.hashes[following]), hashes)
    starts = (left >= shingle_words) | (at == first[words.text])
    text, hashes = words.text[starts], hashes[starts]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def borrowing_order() -> np.ndarray:
    """For each bin, all bins in the order in which it looks for a hash to borrow."""
    every = np.arange(BINS, dtype=np.uint64)
    return np.argsort(mix(every[:, None] * FACTOR ^ every + np.uint64(1 << 32)), axis=1)


def band_hashes(hashes: np.ndarray, bounds: np.ndarray, order: np.ndarray) -> np.ndarray:
    """One hash per band for each set that is not empty."""
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    cell = row * BINS + (hashes >> np.uint64(56)).astype(np.int64)
    cell, least = np.unique(cell, return_index=True)  # hashes ascend within a set
    signature = np.zeros(len(sizes) * BINS, np.uint64)
    signature[cell] = hashes[least]
    full = np.zeros(len(signature), bool)
    full[cell] = True
    empty = np.flatnonzero(~full & np.repeat(sizes > 0, BINS))
    for turn in range(BINS):
        if not len(empty):
            break
        lender = empty - empty % BINS + order[empty % BINS, turn]
        found = full[lender]
        signature[empty[found]] = signature[lender[found]]
        empty = empty[~found]
    bands = signature.reshape(len(sizes), BANDS, BAND_BINS)
    joined = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sizes), 1))
    for place in range(BAND_BINS):
        joined = join_hashes(joined, bands[:, :, place])
    return joined


def _set_key(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that are equal for equal sets."""
    return tuple((np.r_[np.uint64(0), np.cumsum(part)][bounds[1:]]
                  - np.r_[np.uint64(0), np.cumsum(part)][bounds[:-1]]).view(np.int64)
                 for part in (hashes, mix(hashes)))


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``text_hash``, ``size`` (distinct shingles), ``k1`` and ``k2`` (equal for equal
    sets) and ``bands``, one row per row."""
    order = borrowing_order()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(2)):
                hashes, bounds = shingle_sets(texts, shingle_words)
                bands = band_hashes(hashes, bounds, order)
                ends = pa.array((np.arange(len(texts) + 1) * BANDS).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), batch.column(1).slice(at, len(texts)),
                     pa.array(np.diff(bounds)), *map(pa.array, _set_key(hashes, bounds)),
                     pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64)))],
                    ["id", "text_hash", "size", "k1", "k2", "bands"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
            .mapInArrow(run, f"id {kind}, text_hash bigint, size bigint, k1 bigint, k2 bigint, "
                             "bands array<bigint>"))


# Comparing whole sets --------------------------------------------------------------------

def linked_sets(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Links that join all sets with ``percent`` or more of their union in common, directly or
    through others, as two rows of set numbers: less than one link per set."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, token, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    # Two sets that are near share one of the rarest members of each, so only sets that share
    # such a member are compared.
    order = np.lexsort((token, seen[token], owner))
    place = np.arange(len(owner)) - np.repeat(bounds[:-1], sizes)
    rare = order[place < np.repeat(sizes - -(-percent * sizes // 100) + 1, sizes)]
    rare = rare[seen[token[rare]] > 1]
    of_set = np.searchsorted(owner[rare], np.arange(len(sizes) + 1))
    holders = rare[np.argsort(token[rare], kind="stable")]
    of_token = np.searchsorted(token[holders], np.arange(len(seen) + 1))
    holders = owner[holders]

    left, waiting = np.arange(len(sizes)), np.ones(len(sizes), bool)
    mark, links = np.zeros(len(seen), bool), [np.zeros((2, 0), np.int64)]
    for first in range(len(sizes)):
        front = [first] if waiting[first] else []
        waiting[first] = False
        while front:
            at = front.pop()
            own = token[rare[of_set[at]:of_set[at + 1]]]
            if (of_token[own + 1] - of_token[own]).sum() < len(left):
                near = np.unique(_ranges(holders, of_token[own], of_token[own + 1]))
            else:
                near = left = left[waiting[left]]
            near = near[waiting[near]]
            if not len(near):
                continue
            own, length = token[bounds[at]:bounds[at + 1]], sizes[near]
            mark[own] = True
            common = np.add.reduceat(mark[_ranges(token, bounds[near], bounds[near + 1])],
                                     np.cumsum(length) - length, dtype=np.int64)
            mark[own] = False
            near = near[100 * common >= percent * (len(own) + length - common)]
            waiting[near] = False
            front.extend(near.tolist())
            links.append(np.stack([np.full(len(near), at), near]))
    return np.concatenate(links, axis=1)


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``values[start:end]`` of each start and end, one after the other."""
    length = ends - starts
    return values[np.arange(length.sum()) + np.repeat(starts - np.cumsum(length) + length, length)]


def _compare(spread: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of each ``cell`` of ``spread``."""

    def run(table: pa.Table) -> pa.Table:
        # Rows that share an id and a text are one node.
        nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
        texts = table.column("text").take(pa.array(first)).combine_chunks()
        parts = [shingle_sets(part, shingle_words) for _, part in slices(texts)]
        hashes = np.concatenate([part[0] for part in parts])
        sizes = np.concatenate([np.diff(part[1]) for part in parts])
        links = linked_sets(hashes, np.r_[0, np.cumsum(sizes)], percent)
        return pa.table({"a": nodes[links[0]], "b": nodes[links[1]]})

    same = F.col("id").eqNullSafe(F.col("rep.id")) & F.col("text_hash").eqNullSafe(
        F.col("rep.text_hash"))
    return (docs.join(spread, same).select("node", "text", F.explode("cells").alias("cell"))
            .groupBy("cell").applyInArrow(run, "a bigint, b bigint"))


def confirmed_links(classes: DataFrame, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    percent: int = MIN_PERCENT) -> DataFrame:
    """Links between ``node`` numbers of ``classes``, confirmed on whole sets.

    ``classes`` has ``node``, ``size``, ``bands`` and ``rep``, the id and text hash of a row
    of ``docs`` that holds the text.
    """
    bands = classes.select("node", F.explode("bands").alias("band"))
    stars = (bands.groupBy("band").agg(F.min("node").alias("hub"), F.count("node").alias("n"))
             .where("n > 1").select("band", "hub"))
    candidates = components(bands.join(stars, "band").select(F.col("hub").alias("a"),
                                                             F.col("node").alias("b")))
    members = classes.join(candidates, "node").select("node", "root", "size", "rep")
    groups = members.groupBy("root").agg(F.sum("size").alias("total"), F.count("node").alias("n"))
    blocks = F.ceil(F.col("total") / COMPARED_TOGETHER).cast("int")
    members = settle(members.join(groups, "root").withColumn("blocks", blocks).drop("total"))
    total = members.agg(F.sum("size")).first()[0] or 0
    # Small groups share a task; documents of different groups do not disturb each other.
    together = F.pmod(F.xxhash64("root"), F.lit(total // PACKED_TOGETHER + 1))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cell = lambda root, i, j: F.struct(root.cast("bigint").alias("root"), i.cast("int").alias("i"),
                                       j.cast("int").alias("j"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    shared = F.pmod(F.xxhash64(F.lit(1), "node"), F.col("n")) < SHARED_MEMBERS
    cells = (F.when(F.col("blocks") == 1, F.array(cell(together, F.lit(-1), F.lit(-1))))
             .when(shared, F.transform(every, lambda k: cell(F.col("root"), k, k)))
             .otherwise(F.array(cell(F.col("root"), own, own))))
    links = settle(_compare(members.select("node", "rep", cells.alias("cells")),
                            docs, shingle_words, percent))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    # A large group's main part is joined already. All others meet the whole group.
    parts = settle(large.join(components(links).withColumnRenamed("root", "part"), "node", "left")
                   .withColumn("part", F.coalesce("part", "node")))
    main = (parts.groupBy("root", "part").count().groupBy("root")
            .agg(F.max_by("part", "count").alias("main")))
    parts = parts.join(main, "root").withColumn("apart", F.col("part") != F.col("main"))
    rest = (parts.where("apart").groupBy("root").agg(
        F.ceil(F.sum("size") / COMPARED_TOGETHER).cast("int").alias("rest_blocks")))
    mine = F.pmod(F.xxhash64(F.lit(2), "node"), F.col("rest_blocks"))
    as_rest = F.transform(every, lambda j: cell(F.col("root"), mine, j))
    as_any = F.transform(F.sequence(F.lit(0), F.col("rest_blocks") - 1),
                         lambda i: cell(F.col("root"), i, own))
    cells = F.when(F.col("apart"), F.array_union(as_rest, as_any)).otherwise(as_any)
    return links.union(_compare(parts.join(rest, "root").select("node", "rep",
                                                                cells.alias("cells")),
                                docs, shingle_words, percent))


def near_duplicate_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
                        ) -> DataFrame:
    """Group documents whose shingle sets have ``percent`` or more of their union in common.

    Returns ``id_col``, ``n_shingles``, ``component_id``, the smallest id in the document's
    group, and ``kept``, whether that is the row's own id; one row per row of ``docs``. Null,
    empty and blank texts have no shingles and no group but their own id. A null id names a
    group only if it has no other.
    """
    rows = settle(signatures(docs, id_col, text_col, shingle_words))
    rep = F.struct("id", "text_hash")
    classes = settle(rows.where("size > 0").groupBy("k1", "k2").agg(
        F.min("id").alias("least"), F.min(rep).alias("rep"), F.first("size").alias("size"),
        F.first("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id()))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).cast("binary").alias("text"))
    groups = components(confirmed_links(classes, texts, shingle_words, percent))
    rooted = (classes.select("k1", "k2", "least", "node").join(groups, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("k1", "k2", "component_id")
    own = F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id"))
    return (rows.drop("bands").join(named, ["k1", "k2"], "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    own.alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def document_near_duplicate_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicate_sets(read_table(spark, tables_dir, "documents"))
