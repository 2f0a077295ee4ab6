"""Judge text by how well a language model of trusted text predicts it.

The model is an interpolated modified Kneser-Ney model. It reads a text as pieces: words, or
single characters that are no letters. Pairs of words go on growing with the corpus, and they
tell whether words stand in a likely order. A word never seen is as likely as its spelling is,
by a model of the same kind over pairs of letters; an alphabet bounds that one's size.

The model is a table of counts of words and pairs, sharded by their hashes. Texts are judged in
blocks: a block asks each shard once for the counts of all different words and pairs it holds,
and works out the probabilities itself. So no text is moved word by word. The most frequent
words and pairs are few and are looked up on the spot. A document is rejected if its perplexity
is beyond a quantile of that of trusted text in its language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.tables import Workspace, read_table, settle, unused_name
from tallystar.llm.word_hashes import FACTOR, mix

PIECE = re.compile(r"[^\W\d_]+|\S|\n")
# What stands before and after each text among hashes of pieces, and each word among letters.
EDGE = np.uint64(1)
LETTER_EDGE = 0x110000
# An n-gram is frequent if it makes up this share of trusted text or more, so there are at
# most 2**20 frequent pairs and about as many frequent pieces, however large the corpus.
FREQUENT_SHARE = 2.0 ** -20
# N-grams of the model are marked by this many leading bits of their hashes, so that a block
# does not ask for those it lacks. Those that share a mark only cost time.
MARK_BITS = 26
# Chosen documents are marked by this many bits of their ids' hashes, in bitmaps of Spark's size.
ID_BITS = 26
BITMAP_SIZE = 1 << 15
# Texts are split up to about this many characters at a time and judged up to this many.
SLICE_SIZE = 1 << 20
BLOCK_SIZE = 1 << 24
# A shard has the n-grams of about this many bytes of text.
SHARD_BYTES = 1 << 24
# A large corpus is judged in this many parts, which keeps what is moved at a time small. Each
# part has the texts of this many shards or more.
PARTS = 4
PART_SHARDS = 8
# A task counts the pairs of about this many pieces before it passes them on.
COUNTED_TOGETHER = 4_000_000
QUANTILE = 0.99
# A document is rejected only if it is this many times as perplexing as the quantile, since
# trusted text has documents of its own beyond any quantile.
MARGIN = 1.1
# One in so many trusted documents is kept from the model and sets the quantile.
HELD_OUT = 4
COUNTS = "shard int, words boolean, keys binary, counts binary"


class Model(NamedTuple):
    """``counts`` has sorted hashes of words or pairs and their counts, a row or more a shard."""

    counts: DataFrame
    shards: int
    totals: Totals
    letters: Broadcast


class Totals(NamedTuple):
    """Numbers of the whole model: what to take off a count of 0, 1, 2 or more, for pieces and
    for pairs, the number of different pairs and of pieces, and the probability left over."""

    off_pieces: np.ndarray
    off_pairs: np.ndarray
    pairs: int
    length: int
    unknown: float


# Pieces ----------------------------------------------------------------------------------

class Pieces(NamedTuple):
    """Pieces in each text, and the hash and number of letters of each piece, in order."""

    counts: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray
    letters: np.ndarray


def character_kinds() -> np.ndarray:
    """For each character 2 if it is a letter, 0 if it is blank, and 1 if it stands alone."""
    kinds = np.ones(0x110000, np.uint8)
    for run in re.finditer(r"([^\W\d_]+)|[^\S\n]+", "".join(map(chr, range(len(kinds))))):
        kinds[run.start():run.end()] = 2 if run[1] else 0
    return kinds


def split_pieces(texts: list[str], kinds: np.ndarray) -> Pieces:
    """All that ``PIECE`` finds in texts."""
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    kind = kinds[codes]
    word = kind == 2
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins |= kind == 1
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    counts = np.diff(np.searchsorted(np.flatnonzero(begins), bounds))
    filled = kind > 0
    letters, first = codes[filled], np.flatnonzero(begins[filled])
    if not len(first):
        return Pieces(counts, np.zeros(0, np.uint64), first, letters)
    sizes = np.diff(first, append=len(letters))
    powers = np.multiply.accumulate(np.full(int(sizes.max()), FACTOR))
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    values = mix((letters + np.uint64(1)) * FACTOR) * powers[place]
    return Pieces(counts, mix(np.add.reduceat(values, first)), sizes, letters)


def spellings(pieces: Pieces, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the chosen pieces, with an edge around each, and where each begins."""
    sizes = pieces.sizes[chosen]
    ends = np.cumsum(sizes)
    at = np.arange(int(sizes.sum())) + np.repeat(
        (np.cumsum(pieces.sizes) - pieces.sizes)[chosen] - ends + sizes, sizes)
    letters = np.insert(pieces.letters[at].astype(np.int64), ends, LETTER_EDGE)
    return np.r_[LETTER_EDGE, letters], ends - sizes + np.arange(len(sizes))


def slices(texts: list[str | None]) -> Iterator[list[str]]:
    """Texts in runs of limited size, nulls as empty texts."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= SLICE_SIZE:
            yield held
            held, size = [], 0
    if held:
        yield held


def with_edges(pieces: Pieces) -> np.ndarray:
    """Hashes of pieces with an edge after each text that has any."""
    return np.insert(pieces.hashes, np.cumsum(pieces.counts[pieces.counts > 0]), EDGE)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A pair's hash is that of its first piece, turned by a bit, combined with the second's."""
    return (first << np.uint64(1) | first >> np.uint64(63)) ^ second


# Numbers in a row ------------------------------------------------------------------------

def pack(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compresses small numbers well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind)[:, 0]


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes, as the steps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys in order, the sums of their rows of counts, and where each key was."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    sums = np.add.reduceat(counts[order], first) if len(first) else counts
    return keys[first], sums, order[first]


def different(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and a place of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], order[first]


def places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted hash is among sorted different ones; all of them must be there.

    Hashes are spread evenly, so their leading bits tell where to look.
    """
    shift = np.uint64(64 - len(keys).bit_length())
    begins = np.r_[0, np.cumsum(np.bincount((keys >> shift).astype(np.int64),
                                            minlength=1 << len(keys).bit_length()))]
    at = begins[(wanted >> shift).astype(np.int64)]
    left = np.flatnonzero(keys[at] != wanted)
    while len(left):
        at[left] += 1
        left = left[keys[at[left]] != wanted[left]]
    return at


def by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Each shard of the range of hashes that has some of the sorted keys, and where."""
    limits = np.array([(shard << 64) // shards for shard in range(1, shards)], np.uint64)
    ends = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
    for shard, (start, end) in enumerate(zip(ends, ends[1:])):
        if end > start:
            yield shard, slice(start, end)


# Training --------------------------------------------------------------------------------

def _discounts(n: list[int]) -> np.ndarray:
    """What to take off a count of 0, 1, 2 or more, from how many counts are 1, 2, 3 and 4."""
    found = [0.5, 0.75, 1.0]
    if all(n):
        share = n[0] / (n[0] + 2 * n[1])
        found = [min(float(i), max(0.1, i - (i + 1) * share * n[i] / n[i - 1]))
                 for i in (1, 2, 3)]
    return np.array([0.0, *found])


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of letters in the different words of each text."""
    kinds = character_kinds()
    for batch in batches:
        for texts in slices(batch.column(0).to_pylist()):
            pieces = split_pieces(texts, kinds)
            text = np.repeat(np.arange(len(texts), dtype=np.uint64), pieces.counts)
            _, once = different(mix(pieces.hashes + text * FACTOR))
            _, first, times = np.unique(pieces.hashes[once], return_index=True,
                                        return_counts=True)
            letters, _ = spellings(pieces, once[first])
            times = np.repeat(times, pieces.sizes[once[first]] + 1)
            pairs, sums, _ = add_up(letters[:-1] << 32 | letters[1:], times)
            yield pa.record_batch({"pair": pairs, "times": sums})


class Letters(NamedTuple):
    """Pairs of letters with their shares of what follows the first, and for each letter the
    probability that it leaves to unseen pairs, and its own."""

    pairs: np.ndarray
    shares: np.ndarray
    rest: np.ndarray
    own: np.ndarray

    def log_p(self, letters: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Logarithms of the probabilities of words by their letters."""
        first, second = letters[:-1], letters[1:]
        pair = first << 32 | second
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        share = np.where(self.pairs[at] == pair, self.shares[at], 0.0)
        return np.add.reduceat(np.log(share + self.rest[first] * self.own[second]), begins)


def _letter_model(counted: pa.Table) -> Letters:
    # Without any text, a pair that no word has stands in, so that there is one to look at.
    pairs = np.r_[counted["pair"].to_numpy(), np.iinfo(np.int64).max]
    order = np.argsort(pairs)
    pairs, times = pairs[order], np.r_[counted["times"].to_numpy(), 0][order]
    first, second = pairs[:-1] >> 32, pairs[:-1] & 0xFFFFFFFF
    seen = lambda letters, weights=None: np.bincount(letters, weights, LETTER_EDGE + 1)
    before = seen(second)
    off = _discounts(np.bincount(before, minlength=5)[1:5].tolist())[np.minimum(before, 3)]
    total = len(second) or 1
    own = (before - off + (off.sum() or 1.0) / (np.count_nonzero(before) + 1)) / total
    off = _discounts([int((times == i).sum()) for i in range(1, 5)])[np.minimum(times, 3)]
    after = np.maximum(seen(first, times[:-1]), 1)
    rest = np.where(seen(first) > 0, seen(first, off[:-1]) / after, 1.0)
    return Letters(pairs, np.r_[(times - off)[:-1] / after[first], 0.0], rest, own)


def _count_pairs(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Pairs of pieces in texts with their counts, by shard of their hashes."""
    kinds, held, size = character_kinds(), [np.array([EDGE])], 0

    def counted() -> pa.RecordBatch:
        hashes = np.concatenate(held)
        keys, times, at = add_up(pair_hashes(hashes[:-1], hashes[1:]),
                                 np.ones(len(hashes) - 1, np.int64))
        rows = []
        for shard, part in by_shard(keys, shards):
            # Pairs with equal first pieces side by side compress well.
            order = np.argsort(hashes[at[part]])
            rows.append((shard, pack_keys(hashes[at[part]][order]),
                         pack(hashes[at[part] + 1][order]), pack(times[part][order])))
        columns = list(zip(*rows)) or [[]] * 4
        return pa.record_batch([pa.array(columns[0], pa.int32()),
                                *(pa.array(c, pa.binary()) for c in columns[1:])],
                               ["shard", "first", "second", "times"])

    for batch in batches:
        for texts in slices(batch.column(0).to_pylist()):
            held.append(with_edges(split_pieces(texts, kinds)))
            size += len(held[-1])
            if size > COUNTED_TOGETHER:
                yield counted()
                held, size = [np.array([EDGE])], 0
    yield counted()


def _count_rows(words: bool, keys: np.ndarray, counts: np.ndarray, shards: int) -> list[tuple]:
    return [(shard, words, pack_keys(keys[part]), pack(counts[part]))
            for shard, part in by_shard(keys, shards)]


def _count_table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * 4
    kinds = [pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                    ["shard", "words", "keys", "counts"])


def _merge_pairs(rows: pa.Table, shards: int) -> pa.Table:
    """Counts of a shard's pairs, and what they add to the counts of their two words: different
    words before it, times it comes first, different words after it, and how many of these
    come once, twice, three and four times."""
    join = lambda name, read: np.concatenate([read(x.as_py()) for x in rows[name]])
    first, second = join("first", unpack_keys), join("second", lambda x: unpack(x, np.uint64))
    keys, times, at = add_up(pair_hashes(first, second), join("times", unpack))
    first, second = first[at], second[at]
    after = np.column_stack([np.zeros(len(at), np.int64), times, np.ones(len(at), np.int64),
                             *(times == i for i in range(1, 5))])
    before = np.zeros_like(after)
    before[:, 0] = 1
    words, counts, _ = add_up(np.r_[first, second], np.concatenate([after, before]))
    return _count_table(_count_rows(False, keys, times, shards)
                        + _count_rows(True, words, counts, shards))


def _merge_words(rows: pa.Table) -> pa.Table:
    keys = [unpack_keys(x.as_py()) for x in rows["keys"]]
    words, counts, _ = add_up(np.concatenate(keys), np.concatenate(
        [unpack(x.as_py()).reshape(len(k), -1) for x, k in zip(rows["counts"], keys)]))
    before = counts[:, 0]
    sums = [*((before == i).sum() for i in range(1, 5)), (before > 2).sum(), *counts.sum(axis=0)]
    table = _count_table([(rows["shard"][0].as_py(), True, pack_keys(words), pack(counts))])
    return table.append_column("sums", pa.array([[int(n) for n in sums]], pa.list_(pa.int64())))


def train(trusted: DataFrame, text_col: str = "text", work: Workspace | None = None,
          size: int | None = None) -> Model:
    """A model of all texts of ``trusted``. Without any text it has no counts.

    The counts are stored in ``work``, or in a folder of their own that stays. ``size`` is the
    number of bytes of all texts to be judged, if these are more than the trusted ones.
    """
    spark = trusted.sparkSession
    texts = trusted.where(F.col(text_col).isNotNull()).select(text_col)
    if size is None:
        size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    letters = _letter_model(texts.mapInArrow(_count_letters, "pair bigint, times bigint")
                            .groupBy("pair").agg(F.sum("times").alias("times")).toArrow())
    work = work or Workspace(spark, "word-model")
    counted = work.store(
        texts.mapInArrow(lambda batches: _count_pairs(batches, shards),
                         "shard int, first binary, second binary, times binary")
        .groupBy("shard").applyInArrow(lambda rows: _merge_pairs(rows, shards), COUNTS))
    words = work.store(counted.where("words").groupBy("shard")
                       .applyInArrow(_merge_words, f"{COUNTS}, sums array<bigint>"))
    sums = np.array([r.sums for r in words.select("sums").collect()], np.int64).reshape(-1, 12)
    n1, n2, n3, n4, more, pairs, length, _, *of_pairs = sums.sum(axis=0).tolist()
    off = _discounts([n1, n2, n3, n4])
    unknown = (float(off[1:] @ [n1, n2, more]) or 1.0) / (pairs or 1)
    return Model(counted.where("not words").union(words.drop("sums")), shards,
                 Totals(off, _discounts(of_pairs), pairs or 1, length or 1, unknown),
                 spark.sparkContext.broadcast(tuple(letters)))


# Scoring ---------------------------------------------------------------------------------

class Known(NamedTuple):
    """Marks of all n-grams of the model, keys and counts of frequent pairs and words, and the
    kinds of characters."""

    marks: np.ndarray
    frequent: list[tuple[np.ndarray, np.ndarray]]
    kinds: np.ndarray


def _known(model: Model) -> Known:
    least = FREQUENT_SHARE * model.totals.length

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = unpack_keys(row["keys"])
                counts = unpack(row["counts"]).reshape(len(keys), -1)
                marks = (keys >> np.uint64(64 - MARK_BITS)).astype(np.int64)
                start = int(marks[0]) // 8
                bits = np.zeros(int(marks[-1]) + 1 - 8 * start, bool)
                bits[marks - 8 * start] = True
                often = counts[:, :2].max(axis=1) >= least
                yield pa.record_batch({
                    "words": [row["words"]], "start": [start],
                    "marks": [np.packbits(bits).tobytes()],
                    "keys": [pack_keys(keys[often])], "counts": [pack(counts[often])]})

    rows = model.counts.mapInArrow(
        look, "words boolean, start bigint, marks binary, keys binary, counts binary").collect()
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    frequent = []
    for words in (False, True):
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros((0, 7 if words else 1), np.int64)]
        for row in rows:
            if row.words == words:
                found = np.frombuffer(row.marks, np.uint8)
                marks[row.start:row.start + len(found)] |= found
                keys.append(unpack_keys(row["keys"]))
                counts.append(unpack(row["counts"]).reshape(len(keys[-1]), counts[0].shape[1]))
        keys, counts, _ = add_up(np.concatenate(keys), np.concatenate(counts))
        frequent.append((keys, counts))
    return Known(marks, frequent, character_kinds())


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in compressed blocks of limited size; a longer text is a block by itself."""
    def packed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, held[0].schema, options=options) as out:
            out.write_table(pa.Table.from_batches(held).combine_chunks())
        return pa.record_batch({"rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    held, size = [], 0
    for batch in batches:
        start = 0
        for row, text in enumerate(batch.column("text")):
            length = len(text.as_py() or "")
            if size and size + length > BLOCK_SIZE:
                held.append(batch.slice(start, row - start))
                yield packed()
                held, size, start = [], 0, row
            size += length
        held.append(batch.slice(start))
    if held:
        yield packed()


class Lookup(NamedTuple):
    """Different keys in order, which of them are to be asked for, and the counts of those that
    are frequent."""

    keys: np.ndarray
    asked: np.ndarray
    counts: np.ndarray


def _look_up(keys: np.ndarray, known: Known, words: bool) -> Lookup:
    frequent, counts = known.frequent[words]
    found = np.zeros((len(keys), counts.shape[1]), np.int64)
    mark = (keys >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    asked = (known.marks[mark >> 3] >> (7 - (mark & 7)).astype(np.uint8) & 1).astype(bool)
    if len(frequent) and len(keys):
        place = np.minimum(np.searchsorted(keys, frequent), len(keys) - 1)
        hit = keys[place] == frequent
        found[place[hit]] = counts[hit]
        asked[place[hit]] = False
    return Lookup(keys, asked, found)


def _read_block(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all()


def _ask(batches: Iterator[pa.RecordBatch], known: Known, shards: int
         ) -> Iterator[pa.RecordBatch]:
    """The words and pairs that each block asks each shard for."""
    for batch in batches:
        for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
            hashes = np.concatenate([[EDGE], *(
                with_edges(split_pieces(texts, known.kinds))
                for texts in slices(_read_block(rows.as_py())["text"].to_pylist()))])
            for words in (False, True):
                grams = hashes if words else pair_hashes(hashes[:-1], hashes[1:])
                found = _look_up(np.unique(grams), known, words)
                keys = found.keys[found.asked]
                asked = [(block, shard, words, pack_keys(keys[part]))
                         for shard, part in by_shard(keys, shards)]
                if asked:
                    yield pa.record_batch([pa.array(c, kind) for c, kind in zip(
                        zip(*asked), [pa.int64(), pa.int32(), pa.bool_(), pa.binary()])],
                        ["block", "shard", "words", "keys"])


def _answer(asked: pa.Table, held: pa.Table) -> pa.Table:
    """Counts of the keys in each row of ``asked``, 0 for those that the shard lacks."""
    tables = {}
    for row in held.to_pylist():
        keys = unpack_keys(row["keys"])
        tables[row["words"]] = keys, unpack(row["counts"]).reshape(len(keys), -1)
    answers = []
    for words, wanted in zip(asked["words"].to_pylist(), asked["keys"]):
        wanted = unpack_keys(wanted.as_py())
        if words not in tables:
            answers.append(pack(np.zeros((len(wanted), 7 if words else 1), np.int64)))
            continue
        keys, counts = tables[words]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        answers.append(pack(np.where((keys[at] == wanted)[:, None], counts[at], 0)))
    return asked.drop_columns("keys").append_column("counts", pa.array(answers, pa.binary()))


def _judge(block: pa.Table, answers: pa.Table, known: Known, letters: Letters, totals: Totals
           ) -> pa.Table:
    """Perplexity of each text of a block."""
    rows = _read_block(block["rows"][0].as_py())
    counts, hashes = [], [np.array([EDGE])]
    # The edge after a text is spelled like a word without letters.
    words = [np.array([EDGE])]
    spelled = [letters.log_p(np.array([LETTER_EDGE] * 2), np.array([0]))]
    for texts in slices(rows["text"].to_pylist()):
        pieces = split_pieces(texts, known.kinds)
        counts.append(pieces.counts)
        hashes.append(with_edges(pieces))
        found, at = different(pieces.hashes)
        if len(found):
            words.append(found)
            spelled.append(letters.log_p(*spellings(pieces, at)))
    counts, hashes = np.concatenate(counts), np.concatenate(hashes)
    grams = pair_hashes(hashes[:-1], hashes[1:])
    word, pair = _look_up(np.unique(hashes), known, True), _look_up(np.unique(grams), known, False)
    word_at = places(word.keys, hashes)
    answers = sorted(answers.to_pylist(), key=lambda row: row["shard"])
    for found, kind in ((word, True), (pair, False)):
        if found.asked.any():
            found.counts[found.asked] = np.concatenate([
                unpack(row["counts"]).reshape(-1, found.counts.shape[1])
                for row in answers if row["words"] == kind])

    by_letters = np.zeros(len(word.keys))
    by_letters[np.searchsorted(word.keys, np.concatenate(words))] = np.concatenate(spelled)
    before, times, after, once, twice = word.counts.T[:5]
    own = ((before - totals.off_pieces[np.minimum(before, 3)]) / totals.pairs
           + totals.unknown * np.exp(by_letters))
    left = np.column_stack([once, twice, after - once - twice]) @ totals.off_pairs[1:]
    rest = np.where(times > 0, left / np.maximum(times, 1), 1.0)
    seen = pair.counts[:, 0]
    taken = (seen - totals.off_pairs[np.minimum(seen, 3)])[places(pair.keys, grams)]
    first, second = word_at[:-1], word_at[1:]
    log_p = np.log(taken / np.maximum(times, 1)[first] + rest[first] * own[second])

    filled = counts > 0
    pairs = counts[filled] + 1
    found = np.full(len(counts), np.nan)
    if len(pairs):
        found[filled] = np.exp(-np.add.reduceat(log_p, np.cumsum(pairs) - pairs) / pairs)
    return rows.drop_columns("text").append_column(
        "perplexity", pa.array(found, pa.float64(), mask=~filled))


def perplexity(docs: DataFrame, model: Model, id_col: str = "doc_id",
               text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``lang``, ``text_hash`` and ``perplexity``.

    The perplexity is null for a null, empty or blank text.
    """
    # Plain tuples: executors without this package could not read its own types from a broadcast.
    known = docs.sparkSession.sparkContext.broadcast(tuple(_known(model)))
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
        F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    parts = min(PARTS, 1 + model.shards // PART_SHARDS)
    part = F.pmod(F.xxhash64("id", "text_hash"), F.lit(parts))
    with Workspace(docs.sparkSession, "judged") as judged:
        found = [_judge_part(rows.where(part == i), model, known, judged) for i in range(parts)]
        return settle(reduce(DataFrame.union, found))


def _judge_part(rows: DataFrame, model: Model, known: Broadcast, judged: Workspace) -> DataFrame:
    shards, totals, letters = model.shards, tuple(model.totals), model.letters
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:-1])
    with Workspace(rows.sparkSession, "text-blocks") as steps:
        blocks = steps.store(rows.mapInArrow(_pack_blocks, "rows binary")
                             .withColumn("block", F.monotonically_increasing_id()))
        asked = blocks.mapInArrow(lambda batches: _ask(batches, Known(*known.value), shards),
                                  "block bigint, shard int, words boolean, keys binary")
        answers = steps.store(
            asked.groupBy("shard").cogroup(model.counts.groupBy("shard"))
            .applyInArrow(_answer,
                          "block bigint, shard int, words boolean, counts binary"))
        return judged.store(
            blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
                lambda block, found: _judge(
                    block, found, Known(*known.value), Letters(*letters.value), Totals(*totals)),
                f"{kept}, perplexity double"))


def texts_of(docs: DataFrame, ids: DataFrame, work: Workspace, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Texts of all rows of ``docs`` whose id is in the first column of ``ids``.

    Texts stay where they are: only ids are joined, and a bit for each one found tells which
    texts to read. Other ids with such a bit are few and are left out by their values.
    """
    chosen = ids.select(F.col(ids.columns[0]).alias("chosen")).distinct()
    mark = lambda col: F.pmod(F.xxhash64(col), F.lit(1 << ID_BITS))
    own = work.store(
        docs.select(F.col(id_col).alias("own")).where("own IS NOT NULL").distinct()
        .join(chosen, F.col("own") == F.col("chosen"), "left")
        .select("own", mark("own").alias("mark"), F.col("chosen").isNotNull().alias("found")))
    # Spark counts the places in bitmaps from 1.
    place = F.col("mark") + 1
    bitmaps = (own.where("found").groupBy(F.bitmap_bucket_number(place).alias("number"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    marks = np.zeros(((1 << ID_BITS) // BITMAP_SIZE, BITMAP_SIZE // 8), np.uint8)
    for row in bitmaps:
        marks[row.number - 1] = np.frombuffer(row.bits, np.uint8)
    known = docs.sparkSession.sparkContext.broadcast(marks.ravel())

    def is_marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((known.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    marked = F.pandas_udf(is_marked, "boolean")
    others = work.store(own.where(~F.col("found")).where(marked("mark")).select("own"))
    return (docs.select(id_col, text_col).where(F.col(id_col).isNotNull())
            .where(marked(mark(id_col)))
            .join(others, F.col(id_col) == F.col("own"), "left_anti").select(text_col))


def classify(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id",
             text_col: str = "text", lang_col: str = "lang", quantile: float = QUANTILE,
             margin: float = MARGIN) -> DataFrame:
    """Perplexity of each document and whether it is ``kept``.

    ``trusted_ids`` has the ids of trusted documents in its first column. Most of them train
    the model. The others set each language's limit: ``margin`` times the ``quantile`` of
    their perplexities. A language without any takes the limit of all of them together, and
    without those, everything is kept. So are blank texts, which a model cannot judge.
    """
    trusted = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("trusted")).distinct()
    held_out = F.pmod(F.xxhash64("trusted"), F.lit(HELD_OUT)) == 0
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    with Workspace(docs.sparkSession, "word-model") as work:
        with Workspace(docs.sparkSession, "trusted") as steps:
            texts = steps.store(texts_of(docs, trusted.where(~held_out), steps, id_col, text_col))
            model = train(texts, text_col, work, size)
        scored = perplexity(docs, model, id_col, text_col, lang_col)
    known = scored.join(trusted.where(held_out), F.col("id") == F.col("trusted"), "left_semi")
    limit = (margin * F.percentile_approx("perplexity", quantile, 10000))
    # One row per language; the whole corpus has the row without one.
    limits = settle(known.groupBy(F.col("lang").alias("limit_lang")).agg(limit.alias("own_limit")))
    overall = known.agg(limit).first()[0]
    chosen = F.coalesce("own_limit", F.lit(overall).cast("double"))
    return (scored.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang")), "left")
            .select(F.col("id").alias(id_col), "lang", "text_hash", "perplexity",
                    chosen.alias("limit"))
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))))


def keep_good(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id",
              text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the rows that :func:`classify` rejects; all columns are kept."""
    unused = unused_name(docs)
    rejected = (classify(docs, trusted_ids, id_col, text_col, lang_col).where(~F.col("kept"))
                .select(F.struct(F.col(id_col).alias("id"), "text_hash").alias(unused)).distinct())
    same = (F.col(id_col).eqNullSafe(F.col(unused)["id"])
            & (F.xxhash64(text_col) == F.col(unused)["text_hash"]))
    return docs.join(rejected, same, "left_anti")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of documents labelled as good."""
    return read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity, limit and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return classify(docs, trusted_documents(spark, tables_dir)).drop("text_hash")
