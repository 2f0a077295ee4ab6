"""Phrase counts and scores against a plain count of every phrase; rows are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallystar.llm import collocations

SCHEMA = "lang string, text string, a long, rank int, words string"


def plain_collocations(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    counts[lang][tuple(words[at:at + size])] += 1
    found = []
    for lang, times in counts.items():
        frequent = {p: a for p, a in times.items() if a >= min_count and len(p) > 1}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p))
                   for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * times[p[i:j]]}
        scored = []
        for phrase in frequent.keys() - covered:
            a = times[phrase]
            cuts = [(times[phrase[:k]], times[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (l + r), k, l, r)
                                        for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
                  for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def made_up_rows():
    draw = random.Random(5)
    vocabulary = ["Über", "the", "The", "a", "b2", "новый", " x", "to-day", "end"]
    rows = []
    for _ in range(150):
        words = draw.choices(vocabulary, weights=[3, 9, 3, 5, 2, 2, 1, 2, 2], k=draw.randrange(30))
        rows.append((draw.choice(["en", "de", None]),
                     "".join(w + draw.choice([" ", " ", "  ", "\t", ", ", "\n", ".", "\v"])
                             for w in words)))
    return rows + [("en", None), ("en", ""), (None, " .,; "), ("en", "one word only"),
                   ("de", "the a " * 4000), ("und", "the end of it"), ("en", rows[3][1])]


@pytest.mark.parametrize("top", [5, 2000])
def test_phrases_equal_a_plain_count(spark, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1, 2, "w") for row in rows], SCHEMA)
    found = collocations.collocations(docs.repartition(5), min_count=6, top=top)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 6, top)


def test_no_rows_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sorting_counts_equal_parts():
    words = [np.array(column, np.uint64) for column in ([7, 7, 7, 2], [5, 5, 9, 5], [0, 4, 4, 4])]
    found = collocations.sort_suffixes(words, np.array([2, 3, 1, 1]), 3)
    assert {(pointer in (0, 1, 2), depth, count) for pointer, depth, count in zip(*found)} == {
        (True, 1, 6), (True, 2, 5), (True, 3, 3)}


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3 * 10 ** 15
    counts = spark.createDataFrame([([1], 2 * big + 1), ([2], 2 * big), ([1, 2], big)],
                                   "words array<bigint>, times bigint")
    row = collocations.score_phrases(counts).first()
    assert row["score"] == 2_000_000 * big // (4 * big + 1)
