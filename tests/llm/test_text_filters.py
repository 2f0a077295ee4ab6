"""Quality rules, the perplexity filter and the secret scan on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from tallystar.llm import quality_model, quality_rules, secret_scan
from tallystar.llm.tables import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the cat and the dog sat by the door of the old house in the rain. "

TEXTS = [
    None, "", "   \n\t ", "one two three four five six seven eight nine", PROSE * 3,
    "\n".join([PROSE.strip()] * 4 + ["", "  ", "last line of the text is here"]),
    "a | b | c | d # e $ f % g & h < i > j * k", " x y é ü " * 4,
    " ".join(f"w{i}" for i in range(3000)) + " " + " ".join(f"w{i}" for i in range(100)),
    PROSE + "na " * 40,
]


def _expected(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1
               for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    # Extra columns carry the names that the operator uses itself.
    rows = [(i, t, "en", "x", 1) for i, t in enumerate(TEXTS)] * 2 + [(None, None, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, words string, "
                                       "n_words int")
    found = quality_rules.judge(quality_rules.measure(docs)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = None if r.doc_id is None else TEXTS[r.doc_id]
        want = _expected(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_rules_keep_prose_and_drop_symbols(spark):
    prose = "the cat and the dog sat by a door of that old house in rain with no one at home"
    docs = spark.createDataFrame(
        [(1, prose, "en"), (2, " | ".join(prose.upper().split()), "en"), (3, prose, "xx")],
        "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in quality_rules.judge(quality_rules.measure(docs)).collect() if r.kept}
    assert kept == {1, 3}


def test_perplexity_filter(spark):
    words = ["stone", "river", "garden", "under", "winter", "letter", "market", "simple"]
    good = [" ".join(words[(i * k + k) % 8] for k in range(1, 40)) + "." for i in range(40)]
    rows = [(i, t, "en", "x") for i, t in enumerate(good)]
    rows += [(100, "ZXQ!! KJW%% QQX## " * 10, "en", "x"), (101, None, "en", "x"), (102, "", None, "x"),
             (103, good[0], "xx", "x"), (103, good[0], "xx", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, kept string")
    trusted = spark.createDataFrame([(i,) for i in range(30)], "doc_id bigint")
    result = {r.doc_id: r for r in quality_model.classify(docs, trusted).collect()}
    assert {i for i, r in result.items() if not r["kept"]} == {100}
    assert result[101].perplexity is None and result[102].perplexity is None
    docs = docs.withColumns({"_id": F.lit(1), "_hash": F.lit(2)})
    left = quality_model.keep_good(docs, trusted)
    assert left.columns == docs.columns and left.count() == len(rows) - 1


def _plain_perplexity(trusted: list[str], text: str) -> float:
    """The model's formula, worked out with dictionaries for one text."""
    split = quality_model.PIECE.findall
    letters = _plain_model([list(w) for t in trusted for w in set(split(t))], None)
    words = _plain_model([split(t) for t in trusted if t.strip()], lambda w: math.exp(letters(w)))
    return math.exp(-words(split(text)) / (len(split(text)) + 1))


def _plain_model(sequences, spelled):
    """A function for the logarithm of a sequence's probability."""
    marked = lambda pieces: ["<start>", *pieces, ""]
    pairs = Counter(p for s in sequences for p in zip(marked(s), marked(s)[1:]))
    alone = Counter(piece for _, piece in pairs)
    spelled = spelled or (lambda piece: 1 / (len(alone) + 1))

    def discounts(counts):
        n = Counter(counts.values())
        if not all(n[i] for i in range(1, 5)):
            return [0.5, 0.75, 1.0]
        share = n[1] / (n[1] + 2 * n[2])
        return [max(0.1, i - (i + 1) * share * n[i + 1] / n[i]) for i in (1, 2, 3)]

    off = lambda count, table: table[min(count, 3) - 1] if count else 0.0
    low, high = discounts(alone), discounts(pairs)
    left = sum(off(n, low) for n in alone.values()) / alone.total()

    def p(context, piece):
        lower = (alone[piece] - off(alone[piece], low)) / alone.total() + left * spelled(piece)
        after = [n for (c, _), n in pairs.items() if c == context]
        if not after:
            return lower
        times = pairs[context, piece]
        return (times - off(times, high) + sum(off(n, high) for n in after) * lower) / sum(after)

    return lambda s: sum(math.log(p(*pair)) for pair in zip(marked(s), marked(s)[1:]))


@pytest.mark.parametrize("share", [quality_model.FREQUENT_SHARE, 0.02])
def test_perplexity_equals_a_plain_model(spark, monkeypatch, share):
    monkeypatch.setattr(quality_model, "FREQUENT_SHARE", share)
    trusted = [PROSE, "the cat sat. the old cat sat by a house", "Rain, rain: 12 doors!\n", "  "]
    texts = [*trusted[:3], "the dog and a zebra", "\u00e9t\u00e9 \U0001f511 \n", "the " * 500, "x"]
    frame = lambda rows: spark.createDataFrame(
        [(i, t, "en") for i, t in enumerate(rows)], "doc_id bigint, text string, lang string")
    model = quality_model.train(frame([*trusted, None]))
    found = {r.id: r.perplexity for r in
             quality_model.perplexity(frame([*texts, "", " ", None]), model).collect()}
    for i, text in enumerate(texts):
        assert found[i] == pytest.approx(_plain_perplexity(trusted, text))
    assert [found[len(texts) + i] for i in range(3)] == [None] * 3


def test_texts_in_several_blocks_and_shards_get_the_same_perplexity(spark, monkeypatch):
    frame = lambda rows: spark.createDataFrame(
        [(i, t, "en") for i, t in enumerate(rows)], "doc_id bigint, text string, lang string")
    texts = [" ".join(f"w{i * k % 31}" for k in range(i)) for i in range(60)] + [PROSE, None]
    judge = lambda: [r.perplexity for r in quality_model.perplexity(
        frame(texts), quality_model.train(frame(texts[:40]))).orderBy("id").collect()]
    whole = judge()
    monkeypatch.setattr(quality_model, "FREQUENT_SHARE", 2.0)
    for name, size in (("SLICE_SIZE", 100), ("BLOCK_SIZE", 700), ("SHARD_BYTES", 400),
                       ("COUNTED_TOGETHER", 200)):
        monkeypatch.setattr(quality_model, name, size)
    assert judge() == pytest.approx(whole)


def test_a_block_asks_once_for_each_pair():
    texts = [PROSE * i for i in range(1, 50)]
    block = next(quality_model._pack_blocks(iter([pa.record_batch({"text": texts})])))
    known = quality_model.Known(
        np.full(1 << quality_model.MARK_BITS - 3, 255, np.uint8),
        [(np.zeros(0, np.uint64), np.zeros((0, n), np.int64)) for n in (1, 7)],
        quality_model.character_kinds())
    pairs, words = quality_model._ask(iter([block.append_column("block", pa.array([1]))]), known, 1)
    pieces = quality_model.PIECE.findall(PROSE * 2)
    count = lambda rows: len(quality_model.unpack_keys(rows["keys"][0].as_py()))
    # The edge of a text is a piece, too; it stands before the first word and after the stop.
    assert count(pairs) == len(set(zip(pieces, pieces[1:]))) + 2
    assert count(words) == len(set(pieces)) + 1


def test_no_trusted_text_keeps_all(spark):
    docs = spark.createDataFrame([(1, "abc", "en")], "doc_id bigint, text string, lang string")
    none = spark.createDataFrame([], "doc_id bigint")
    assert [r["kept"] for r in quality_model.classify(docs, none).collect()] == [True]
    assert quality_model.classify(docs.limit(0), none).count() == 0


# Credentials below are made up for the test.
OPAQUE = "Zk3vQ9xLm2TbR7wYc5Hd"
LEAKS = {
    1: 'réf "Password" : "abcDEF123/+=" x', 2: "token=short secret=abcdefgh",
    3: "secret=token:abcdefghij", 4: "AKIAABCDEFGHIJKL AKIASHORT", 5: "f" * 31 + " " + "0f" * 20,
    6: f"key {OPAQUE} end", 7: None, 8: "", 9: "\U0001f511 api_key=0123456789abcdef0123456789abcdef",
}
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _base_spans(text: str) -> list[tuple[int, int, int]]:
    return sorted(
        [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
        + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def _leaks(spark, rows):
    return spark.createDataFrame([(i, t, s, "x") for i, t, s in rows],
                                 "doc_id bigint, text string, source string, spans string")


def test_spans_of_certain_kinds(spark):
    docs = _leaks(spark, [(i, t, None) for i, t in LEAKS.items()] * 2)
    found = secret_scan.scan(docs).collect()
    assert len(found) == 2 * len(LEAKS)
    for r in found:
        certain = [(s.start, s.kind, s.end) for s in r.spans if s.certain]
        assert certain == _base_spans(LEAKS[r.doc_id] or "")


def test_opaque_tokens_count_only_if_few_own_them(spark):
    rows = [(1, f"mine {OPAQUE}", "a")]
    shared = "Qw8nT4pVs6KjX1zGy0Ub"
    rows += [(10 + i, f"copy {shared}", f"owner{i}") for i in range(5)]
    found = {r.doc_id: len(r.spans) for r in secret_scan.scan(_leaks(spark, rows)).collect()}
    assert found == {1: 1, **{10 + i: 0 for i in range(5)}}


def test_redaction_keeps_everything_else(spark):
    docs = _leaks(spark, [(i, t, "a") for i, t in LEAKS.items()] * 2)
    rows = secret_scan.redact(docs).collect()
    assert len(rows) == 2 * len(LEAKS) and rows[0].asDict().keys() == set(docs.columns)
    texts = {r.doc_id: r.text for r in rows}
    assert texts[1] == 'réf "[SECRET]=" x'.replace("=", "") and texts[6] == "key [SECRET] end"
    assert texts[7] is None and texts[9] == "\U0001f511 [SECRET]" and texts[3] == LEAKS[3]


def test_known_words_out_of_order_are_perplexing(spark):
    # Made-up sentences; the last texts have the same words, scrambled or one word repeated.
    text = "the small river runs past the old mill and turns its wheel all day long"
    rows = [text, " ".join(sorted(text.split())), "river " * 15]
    frame = lambda texts: spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)],
                                                "doc_id bigint, text string, lang string")
    model = quality_model.train(frame([text] * 5))
    good, *bad = [r.perplexity for r in
                  quality_model.perplexity(frame(rows), model).orderBy("id").collect()]
    assert min(bad) > 3 * good


def test_texts_of_chosen_documents_are_found_without_moving_texts(spark, monkeypatch):
    # With 15 bits for 3000 ids, some ids that are not chosen share a bit with chosen ones.
    monkeypatch.setattr(quality_model, "ID_BITS", 15)
    rows = [(i, f"text {i}") for i in range(3000)] + [(6, "again"), (9, None), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    ids = spark.createDataFrame([(i,) for i in range(0, 6000, 3)] + [(6,), (None,)], "id bigint")
    with Workspace(spark, "chosen-texts") as work:
        found = quality_model.texts_of(docs, ids, work)
        assert sorted(r.text or "" for r in found.collect()) == sorted(
            text or "" for i, text in rows if i is not None and i % 3 == 0)
        plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
