"""SimHash groups, components and repeated passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from tallystar.llm import simhash
from tallystar.llm.components import components


def _groups(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    links += [(-5, -9), (-9, -5)]
    found = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(50)},
                     -5: -9, -9: -9}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_links_connect_all_fingerprints_within_four_bits(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for fp in list(prints)[:60]:
        for _ in range(3):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(fp)
    signed = [int(np.uint64(fp).astype(np.int64)) for fp in prints]
    frame = spark.createDataFrame([(fp,) for fp in signed], "fp bigint")
    found = dict(components(simhash.near_links(frame)).collect())
    want = _groups(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    assert {fp: found.get(fp, fp) for fp in signed} == want


def test_near_duplicates_of_odd_rows(spark):
    text = "A small river runs past the mill and turns its wheel all day long " * 3
    rows = [(5, text, 1), (3, text.lower(), 1), (9, None, 1), (8, "  \n", 1), (7, "", 1),
            (2, "something else entirely stands here", 1), (2, "something else entirely stands here", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fp int")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {5: 3, 3: 3, 9: 7, 8: 7, 7: 7, 2: 2}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
