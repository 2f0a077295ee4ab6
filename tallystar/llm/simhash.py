"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

Two 64-bit fingerprints that differ in few bits must be compared without comparing all
pairs. The bits are cut into three segments. If two fingerprints differ in at most four
bits, then they differ in at most one bit of the first segment, or in at most one of the
second, or in none of the third (2 + 2 + 1 > 4). For the first two, the words of the binary
Golay code serve as anchors: every 23-bit word lies within three bits of exactly one of the
4,096 anchors, its home. A neighbour one bit away is then within four bits of that home. So
each fingerprint is copied to all anchors within four bits (5.3 on average), and every
home fingerprint is compared with what was copied to its anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallystar.llm.components import components
from tallystar.llm.tables import read_table, settle

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# Segments as (shift, width, bits that may differ in it).
SEGMENTS = ((0, 23, 1), (23, 23, 1), (46, 12, 0))
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
GOLAY_RADIUS = 3
# An anchor with more fingerprints than this is compared in several tasks.
CELL_ROWS = 8192
ANCHORS_TOGETHER = 32


# Fingerprints ----------------------------------------------------------------------------

def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the hashes of all word shingles; 0 for a text without
    words. ASCII letters are lower-cased and ASCII white space separates words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = min(shingle_words, len(words)) - 1
    ones, count = np.zeros(64, np.int64), len(words) - last
    for at in range(0, count, 65536):
        spans = zip(starts[at:min(at + 65536, count)].tolist(), ends[at + last:].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``id`` and ``fp`` (the 64 bits as a signed bigint), one row per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or b"", shingle_words)
                              for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch({"id": batch.column(0), "fp": pa.array(found.view(np.int64))})

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary"))
            .mapInArrow(run, f"id {kind}, fp bigint"))


# Anchors ---------------------------------------------------------------------------------

def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the Golay generator polynomial."""
    rest = words.astype(np.uint32)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ np.uint32(GOLAY_GENERATOR << (bit - 11)), rest)
    return rest


def golay_offsets(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Differences of at most ``radius`` bits that lead from a word to an anchor.

    Returns them sorted by the remainder of the words they apply to, fewest bits first,
    and where each remainder's differences begin.
    """
    offsets = np.zeros(1, np.uint32)
    for _ in range(radius):
        offsets = np.unique(np.r_[offsets, (offsets[:, None] ^ (1 << np.arange(23))).ravel()])
    offsets = offsets.astype(np.uint32)
    rests = _syndrome(offsets)
    order = np.lexsort((np.bitwise_count(offsets), rests))
    return offsets[order], np.searchsorted(rests[order], np.arange(2049))


def anchored(fps: DataFrame) -> DataFrame:
    """Copy each distinct ``fp`` to its anchors: ``segment``, ``anchor``, ``home``, ``fp``."""
    offsets, first = golay_offsets(GOLAY_RADIUS + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = np.asarray(batch.column(0)).astype(np.int64)
            for segment, (shift, width, may_differ) in enumerate(SEGMENTS):
                word = (fp.view(np.uint64) >> np.uint64(shift)) & np.uint64((1 << width) - 1)
                word = word.astype(np.uint32)
                if may_differ:
                    rest = _syndrome(word)
                    copies = first[rest + 1] - first[rest]
                    row = np.repeat(np.arange(len(fp)), copies)
                    nth = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                    difference = offsets[first[rest[row]] + nth]
                    # The code's words differ in their upper 12 bits, which number them.
                    anchor, home = (word[row] ^ difference) >> 11, nth == 0
                else:
                    row, anchor = np.arange(len(fp)), word
                    home = np.ones(len(fp), bool)
                yield pa.record_batch({
                    "segment": pa.array(np.full(len(row), segment, np.int32)),
                    "anchor": pa.array(anchor.astype(np.int32)),
                    "home": pa.array(home), "fp": pa.array(fp[row])})

    return fps.select("fp").mapInArrow(run, "segment int, anchor int, home boolean, fp bigint")


def _near_links(fp: np.ndarray, homes: int, max_bits: int) -> list[np.ndarray]:
    """Links that join all fingerprints near to each other, directly or through others: at
    most one per fingerprint, however many pairs are near. The first ``homes`` are compared
    with all; comparing the others is left to their own anchors."""
    near = np.zeros(len(fp), bool)
    for at in range(0, homes, 256):
        close = np.bitwise_count(fp[at:min(at + 256, homes), None] ^ fp) <= max_bits
        close[np.arange(len(close)), at + np.arange(len(close))] = False
        near[at:at + len(close)] |= close.any(axis=1)
        near |= close.any(axis=0)
    left, links = np.sort(fp[near]), []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            close = np.bitwise_count(left ^ at) <= max_bits
            if close.any():
                found = left[close]
                links.append(np.stack([found, np.full(len(found), at)]))
                front.extend(found)
                left = left[~close]
    return links


def _links_of_cell(cell: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links found around the anchors of one cell."""
    anchor, fp = cell["anchor"].to_numpy(), cell["fp"].to_numpy(np.int64).view(np.uint64)
    home = cell["home"].to_numpy(bool)
    order = np.lexsort((~home, anchor))
    anchor, fp, home = anchor[order], fp[order], home[order]
    bounds = np.r_[0, np.flatnonzero(np.diff(anchor)) + 1, len(anchor)]
    links = [np.zeros((2, 0), np.uint64)]
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start > 1:
            links += _near_links(fp[start:end], int(home[start:end].sum()), max_bits)
    both = np.concatenate(links, axis=1)
    return pd.DataFrame({"a": both[0].view(np.int64), "b": both[1].view(np.int64)})


def near_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints, enough to connect all near ones."""
    if max_bits >= sum(may_differ + 1 for *_, may_differ in SEGMENTS):
        raise ValueError(f"the segments find pairs of up to 4 differing bits, not {max_bits}")
    copies = anchored(fps)
    # At most 3 x 4096 anchors exist, whatever the number of documents.
    sizes = (copies.groupBy("segment", "anchor").agg(F.count("fp").alias("members"))
             .withColumn("blocks", F.ceil(F.col("members") / CELL_ROWS).cast("int")))
    own = F.pmod(F.hash("fp"), F.col("blocks"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    as_home = F.transform(every, lambda k: F.struct(own.alias("i"), k.alias("j")))
    as_member = F.transform(every, lambda k: F.struct(k.alias("i"), own.alias("j")))
    cells = F.explode(F.when(F.col("home"), F.array_union(as_home, as_member))
                      .otherwise(as_member))
    spread = (copies.join(F.broadcast(sizes), ["segment", "anchor"])
              .select("segment", "anchor", "home", "fp", cells.alias("cell")))
    # Several anchors share a task's call, as most have few fingerprints.
    together = F.floor(F.col("anchor") / ANCHORS_TOGETHER)
    return (spread.groupBy("segment", together, "cell")
            .applyInPandas(lambda cell: _links_of_cell(cell, max_bits), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``id_col``, ``fp`` and ``component_id``, the smallest id in the document's
    group, one row per row of ``docs``. Null, empty and blank texts have fingerprint zero
    and are linked like any others; a null id names a group only if it has no other.
    """
    prints = settle(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("fp").agg(F.min("id").alias("least"))
    groups = components(near_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    rooted = (distinct.join(groups, "fp", "left")
              .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: that of the smallest id.

    If that id has several rows, one of them stays. Rows without an id all stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(id_col)
    named = docs.join(kept, id_col, "left_semi").dropDuplicates([id_col])
    return named.union(docs.where(F.col(id_col).isNull()))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
