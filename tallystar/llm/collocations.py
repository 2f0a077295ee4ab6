"""Phrases whose words occur together more often than apart.

Counting every phrase of up to four words means sorting the suffixes that begin at each word.
Single words and pairs are counted first; they tell which leading words can begin a frequent
phrase. The suffixes that are left are routed by their leading three words, so that a task has
all occurrences of a longer phrase, equal ones of a text slice already merged. There a
three-way quicksort, one word deeper with each equal part, sorts pointers to the suffixes: the
size of an equal part is the phrase's count, and parts too small to matter are left unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.tables import read_table, settle
from tallystar.llm.word_hashes import join_hashes, mix, read_words, slices

PIECE_ENDS = b".,;:!?\n\v\f\r"
MAX_WORDS = 4
MIN_COUNT = 30
# A phrase is left out if a longer one makes up this percentage of its occurrences.
COVERED_PERCENT = 80
TOP = 2000
# Frequent pairs are marked in this many 64-bit numbers. Pairs that share a mark only cost time.
FILTER_WORDS = 1 << 20
# Suffixes that are sorted together, about.
SORTED_TOGETHER = 2_000_000

NO_WORD = np.uint64(0)


# Counting --------------------------------------------------------------------------------

def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Words of slices of (lang hash, text) rows: hashes that tell languages apart, whether
    the next word is in the same piece, and the words as read."""
    for batch in batches:
        langs = np.asarray(batch.column("lang_hash")).astype(np.int64).view(np.uint64)
        for at, texts in slices(batch.column("text")):
            words = read_words(texts, PIECE_ENDS)
            own = mix(words.hashes ^ langs[at + words.text]) | np.uint64(1)
            yield at, batch, words, own, np.r_[words.piece[1:] == words.piece[:-1], False]


def _short_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of no word (of all words of a language), of single words and of pairs."""
    for at, batch, words, own, goes_on in _read(batches):
        if not len(own):
            continue
        single, first, times = np.unique(own, return_index=True, return_counts=True)
        text = pa.array([words.letters[a:b].tobytes() for a, b in
                         zip(words.starts[first], words.ends[first])], pa.binary())
        lang = batch.column("lang").take(pa.array(at + words.text[first]))
        yield _short_batch(single, np.zeros_like(single), times, lang, text)
        total = lang.to_pandas().to_frame("lang").assign(n=times).groupby("lang")["n"].sum()
        none = np.zeros(len(total), np.uint64)
        yield _short_batch(none, none, total.to_numpy(), pa.array(total.index, pa.string()),
                           pa.nulls(len(total), pa.binary()))
        start = np.flatnonzero(goes_on)
        _, first, times = np.unique(join_hashes(own[start], own[start + 1]),
                                    return_index=True, return_counts=True)
        start = start[first]
        yield _short_batch(own[start], own[start + 1], times, pa.nulls(len(start), pa.string()),
                           pa.nulls(len(start), pa.binary()))


def _short_batch(first: np.ndarray, second: np.ndarray, times: np.ndarray, lang: pa.Array,
                 word: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({
        "w1": first.view(np.int64), "w2": second.view(np.int64),
        "times": times.astype(np.int64), "lang": lang, "word": word})


def _mark(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number and the bit in it that mark a pair of words."""
    pair = join_hashes(first, second)
    return (pair % np.uint64(FILTER_WORDS)).astype(np.int64), pair >> np.uint64(58)


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """Marks of all ``pairs``; of a fixed size, however many there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot, bit = _mark(*(np.asarray(batch.column(i)).astype(np.int64).view(np.uint64)
                                for i in (0, 1)))
            yield pa.record_batch({"slot": slot, "bits": (np.uint64(1) << bit).view(np.int64)})

    marks = (pairs.select("w1", "w2").mapInArrow(run, "slot bigint, bits bigint")
             .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    found = np.zeros(FILTER_WORDS, np.uint64)
    found[marks["slot"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return found


def _suffixes(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Suffixes of three or four words whose pairs may all be frequent, equal ones merged."""
    for *_, own, goes_on in _read(batches):
        after = np.r_[own[1:], NO_WORD]
        slot, bit = _mark(own, after)
        goes_on &= (marks[slot] >> bit & np.uint64(1)).astype(bool)
        start = np.flatnonzero(goes_on & np.r_[goes_on[1:], False])
        columns = [own[start], own[start + 1], own[start + 2]]
        fourth = np.minimum(start + 3, max(0, len(own) - 1))
        columns.append(np.where(goes_on[start + 2], own[fourth], NO_WORD))
        whole = join_hashes(join_hashes(join_hashes(*columns[:2]), columns[2]), columns[3])
        _, first, times = np.unique(whole, return_index=True, return_counts=True)
        yield pa.record_batch({**{f"w{i + 1}": column[first].view(np.int64)
                                  for i, column in enumerate(columns)}, "times": times})


def sort_suffixes(words: list[np.ndarray], times: np.ndarray, min_count: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases that begin ``min_count`` suffixes or more: a pointer to a suffix that begins
    with the phrase, its number of words, and its count.

    ``words`` has one array per depth, with zeros where a suffix has ended, and ``times`` says
    how often each suffix occurs.
    """
    found, parts = [], [(np.arange(len(times)), 0)]
    while parts:
        rows, depth = parts.pop()
        if times[rows].sum() < min_count:
            continue
        column = words[depth][rows]
        pivot = column[len(column) // 2]
        equal = column == pivot
        if not equal.all():
            less = column < pivot
            parts += [(rows[less], depth), (rows[~(less | equal)], depth)]
            rows = rows[equal]
        count = int(times[rows].sum())
        if pivot != NO_WORD and count >= min_count:
            found.append((rows[0], depth + 1, count))
            if depth + 1 < len(words):
                parts.append((rows, depth + 1))
    pointers, depths, counts = np.array(found, np.int64).reshape(-1, 3).T
    return pointers, depths, counts


def _long_counts(table: pa.Table, min_count: int) -> pa.Table:
    """Phrases of three and four words. Their leading three words brought them here, so
    shorter phrases may have occurrences elsewhere and are not reported."""
    words = [table.column(f"w{i + 1}").to_numpy().view(np.uint64) for i in range(MAX_WORDS)]
    pointers, depths, counts = sort_suffixes(words, table.column("times").to_numpy(), min_count)
    whole = depths > 2
    pointers, depths = pointers[whole], depths[whole]
    columns = {f"w{i + 1}": np.where(depths > i, column[pointers], NO_WORD).view(np.int64)
               for i, column in enumerate(words)}
    return pa.table({**columns, "times": counts[whole]})


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of one to four words that occur ``min_count`` times or more in a language.

    Returns their ``words`` (hashes that differ between languages) and ``times``; ``word``,
    ``lang`` and ``text`` of each single word among them; and each ``lang`` with its number
    ``n`` of words.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    short = settle(rows.mapInArrow(
        _short_counts, "w1 bigint, w2 bigint, times bigint, lang string, word binary")
        .groupBy("w1", "w2", "lang", F.col("word").cast("string").alias("text"))
        .agg(F.sum("times").alias("times")).where(F.col("times") >= min_count))
    totals = short.where("w1 = 0").select("lang", F.col("times").alias("n"))
    single = short.where("w1 <> 0 and w2 = 0")
    marks = docs.sparkSession.sparkContext.broadcast(
        _pair_filter(short.where("w2 <> 0")))
    size = totals.agg(F.sum("n")).first()[0] or 0
    groups = size // SORTED_TOGETHER + 1
    long = (rows.mapInArrow(lambda batches: _suffixes(batches, marks.value),
                            "w1 bigint, w2 bigint, w3 bigint, w4 bigint, times bigint")
            .groupBy(F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(groups)))
            .applyInArrow(lambda table: _long_counts(table, min_count),
                          "w1 bigint, w2 bigint, w3 bigint, w4 bigint, times bigint"))
    words = lambda *names: F.filter(F.array(*names), lambda word: word != 0).alias("words")
    counts = settle(short.where("w1 <> 0").select(words("w1", "w2"), "times")
                    .union(long.select(words("w1", "w2", "w3", "w4"), "times")))
    return counts, single.select(F.col("w1").alias("word"), "lang", "text"), totals


# Scoring ---------------------------------------------------------------------------------

def score_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with ``a``, their count, and the cut that joins them
    worst: ``l`` and ``r``, the counts of its parts, and ``score``, 2,000,000 a / (l + r)."""
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("times", "a")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
                          .alias("k"))
    cuts = cuts.select("words", "a", "k", F.slice("words", 1, F.col("k")).alias("left"),
                       F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        of_part = counts.select(F.col("words").alias(side), F.col("times").alias(name))
        cuts = cuts.join(of_part, side)
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("words", "a").agg(worst).select("words", "a", "cut.l", "cut.r",
                                                        "cut.score")


def covering(counts: DataFrame) -> DataFrame:
    """Phrases within longer ones: ``words`` and the highest count of a longer one."""
    longer = counts.where(F.size("words") > 2)
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1), lambda length: F.transform(
            F.sequence(F.lit(1), F.size("words") - length + 1),
            lambda start: F.slice("words", start, length))))
    return (longer.select(F.explode(inner).alias("words"), "times")
            .groupBy("words").agg(F.max("times").alias("longer")))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language by how firmly they hold
    together, without those that nearly always belong to a longer one.

    Punctuation and line ends separate phrases. Null texts have no words; a null language is
    ``und``. Equal scores go by count, then by the phrase's bytes. Columns: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    """
    counts, single, totals = phrase_counts(docs, text_col, lang_col, min_count)
    covered = 100 * F.col("longer") >= COVERED_PERCENT * F.col("a")
    kept = (score_phrases(counts).join(covering(counts), "words", "left")
            .where(~F.coalesce(covered, F.lit(False))))
    named = kept.join(single.select(F.col("word").alias("first"), "lang"),
                      F.col("words")[0] == F.col("first"))
    # Ties at the end of a language's list are kept until their text is known.
    by_lang, best = Window.partitionBy("lang"), (F.desc("score"), F.desc("a"))
    chosen = settle(named.withColumn("place", F.rank().over(by_lang.orderBy(*best))).where(F.col("place") <= top)
                    .select("lang", "words", "a", "l", "r", "score"))
    spelled = (chosen.select("words", F.posexplode("words").alias("at", "word"))
               .join(single.select("word", "text"), "word").groupBy("words")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))),
                                             lambda w: w["text"]), " ").alias("phrase")))
    return (chosen.join(spelled, "words").join(totals, "lang")
            .withColumn("rank", F.row_number().over(by_lang.orderBy(*best, "phrase")))
            .where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language of the documents that hold together best."""
    return collocations(read_table(spark, tables_dir, "documents"))
