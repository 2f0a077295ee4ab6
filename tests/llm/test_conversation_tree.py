"""The tree of conversation beginnings against plain sets of members; turns are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tallystar.llm.conversation_tree import conversation_tree, pack

SCHEMA = "conv_id long, turn int, role string, text string, depth int, n string, turns int"
FIGURES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
           "saved_tokens", "ends_sha256"]


def plain_tree(conversations):
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * words
    ids = lambda node: ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
    return {(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
             children[node], leaves[node], saved[node], sha256(ids(node).encode()).hexdigest())
            for node, convs in members.items()}


def made_up_conversations():
    draw = random.Random(3)
    turns = [("user", "hello there"), ("user", ""), ("", ""), ("assistant", "hi"), ("user", "hi"),
             ("assistant", "a longer\tanswer é")]
    found = {i: draw.choices(turns, weights=[9, 2, 1, 3, 1, 1], k=draw.randrange(7))
             for i in range(2, 160)}
    return found | {500: [turns[0]] * 120, 501: [turns[0]] * 119 + [turns[3]], 502: []}


@pytest.mark.parametrize("many", [3, 20_000])
def test_tree_equals_plain_sets(spark, many):
    conversations = made_up_conversations()
    rows = [(conv, at or None, role or None, text or None, 9, "x", 1)
            for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no conversation", 9, "x", 1))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "id long")
    short = {conv: turns for conv, turns in conversations.items() if conv < 500 or conv == 502}
    tree = conversation_tree(turns.where("conv_id < 500"), ids.where("id < 500 or id = 502"),
                             many=many)
    assert tree.columns == FIGURES
    found = [tuple(row) for row in tree.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(short)
    long = conversation_tree(turns.where("conv_id >= 500"), many=many)
    assert set(map(tuple, long.collect())) == plain_tree(
        {conv: conversations[conv] for conv in (500, 501)})


def test_no_conversations_have_no_tree(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_packed_arrays_hold_every_beginning_and_no_other():
    draw = np.random.default_rng(1)
    sequences = [draw.integers(0, 40, draw.integers(0, 9)) for _ in range(300)]
    tree = pack(np.concatenate(sequences), np.r_[0, np.cumsum([len(s) for s in sequences])])
    for sequence in sequences:
        node = np.zeros(1, np.int64)
        for turn in sequence:
            node = tree.step(node, np.array([turn]))
    with pytest.raises(KeyError):
        tree.step(node, np.array([39 if len(sequence) else 41]))
