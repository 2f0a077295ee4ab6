"""Rule-based quality filter: a table of thresholds compiled into Spark projections.

Every measure is a column expression, so a document is measured and judged in one pass
over the scan, without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.tables import SPACES, read_table

# Frequent short words of each language; ordinary prose holds many of them.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on",
           "with", "as", "be", "by", "this", "are", "at", "from", "have", "not"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des",
           "für", "auf", "ist", "im", "eine", "ein", "dem", "nicht", "als", "auch"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est",
           "qui", "pour", "dans", "au", "par", "sur", "pas", "avec", "il"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "por", "un",
           "no", "con", "una", "su", "es", "para", "al", "lo", "como"),
}


@dataclass(frozen=True)
class Rule:
    """Keep a document only if ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        value, ok = F.col(self.measure), F.lit(True)
        if self.low is not None:
            ok = ok & (value >= self.low)
        if self.high is not None:
            ok = ok & (value <= self.high)
        return F.coalesce(ok, F.lit(True))


# A null measure (no words, no lines, a language without a stop-word list) passes.
RULES = (
    Rule("mean_word_length", low=3.0, high=12.0),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.05),
    Rule("dup_line_ratio", high=0.5),
)

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.when(F.col(whole) > 0, F.col(whole))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs`` with the counts and ratios that rules refer to.

    A null or empty text has no words and zero counts. Other columns of ``docs`` are left
    out, so their names cannot clash. Repeated words are those in windows of five words
    whose 64-bit hash occurs twice or more in the text.
    """
    stop = sorted({w for words in STOP_WORDS.values() for w in words})
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col), F.col(lang_col).alias("lang"), text.alias("text"),
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = F.transform("words", lambda w, i: F.xxhash64(
        w, *(F.get(F.col("words"), i + k) for k in range(1, WINDOW))))
    counted = split.select(
        id_col, "lang",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace("text", SPACES, "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint")
        .alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint")
        .alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(stop))).cast("bigint")
        .alias("n_stop_words"),
        F.slice(windows, 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))
        .alias("windows"))
    counts = [c for c in counted.columns if c != "windows"]
    # Only texts with a repeated window pay for sorting their windows.
    ordered = counted.select(*counts, F.when(
        F.size("windows") > F.size(F.array_distinct("windows")),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ).alias("ordered"))
    starts = ordered.select(*counts, F.sort_array(F.array_compact(F.transform(
        "ordered", lambda x, i: F.when(
            (x.h == F.get(F.col("ordered"), i - 1).h)
            | (x.h == F.get(F.col("ordered"), i + 1).h), x.i)))).alias("starts"))
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(
            F.get(F.col("starts"), i + 1) - at, F.lit(WINDOW))).cast("bigint")),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    result = starts.select(*counts, F.coalesce(covered, F.lit(0).cast("bigint"))
                           .alias("n_repeat_words"))
    return (result
            .withColumn("mean_word_length", _ratio("word_chars", "n_words"))
            .withColumn("symbol_ratio", _ratio("n_symbols", "n_words"))
            .withColumn("stop_word_ratio", F.when(F.col("lang").isin(*STOP_WORDS),
                                                  _ratio("n_stop_words", "n_words")))
            .withColumn("dup_line_ratio", _ratio("n_dup_lines", "n_lines")))


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``base_failed`` (too short, or too much of it repeated) and ``kept``."""
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    kept = ~failed
    for rule in rules:
        kept = kept & rule.passes()
    return measured.withColumns({"base_failed": failed, "kept": kept})


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(measure(read_table(spark, tables_dir, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
