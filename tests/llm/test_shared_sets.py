"""Near-duplicates by shared shingles against a comparison of all sets; rows are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tallystar.llm import shared_sets


def shingles(text):
    text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows, percent=85):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i], group[i] == i) for i in sets)


def made_up_rows():
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", "one two three", "one two three four"]
    for family in range(8):
        base = draw.choices(vocabulary, k=draw.choice([6, 20, 80, 150]))
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(draw.choice([" ", "  ", "\n"]).join(copy))
    texts += ["same words " * 20000, "Same words " * 20001, texts[-1], "Ä " * 9, "ä " * 9]
    draw.shuffle(texts)
    return [(3 * i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("together", [shared_sets.COMPARED_TOGETHER, 200])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(shared_sets, "COMPARED_TOGETHER", together)
    monkeypatch.setattr(shared_sets, "SHARED_MEMBERS", 1)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1, "r", 0) for row in rows],
                                 "doc_id long, text string, node long, rep string, size int")
    assert sorted(map(tuple, shared_sets.near_duplicate_sets(docs).collect())) == plain_groups(rows)


def test_null_and_repeated_ids(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (None, "x y z"), (None, None), (5, text), (5, text),
                                  (5, "other")], "doc_id long, text string")
    found = shared_sets.near_duplicate_sets(docs).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (None, 4, 5, False), (None, 1, None, True), (None, 0, None, True), (5, 4, 5, True),
        (5, 4, 5, True), (5, 1, 5, True)]))
    assert shared_sets.near_duplicate_sets(docs.limit(0)).count() == 0


def test_sets_are_linked_through_others_only():
    sets = [np.arange(100), np.arange(8, 108), np.arange(16, 116), np.arange(500, 600)]
    hashes = np.concatenate(sets).astype(np.uint64)
    links = shared_sets.linked_sets(hashes, np.arange(0, 500, 100), 85)
    assert {tuple(sorted(link)) for link in links.T} == {(0, 1), (1, 2)}
