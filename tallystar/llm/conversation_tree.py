"""The tree of all turn sequences that logged conversations begin with.

Conversations often share their first turns: a system prompt, a template, a retried request.
Each distinct beginning is a node, and the tree shows where conversations part and how many
tokens a cache of shared beginnings would save.

Beginnings with many distinct conversations behind them are few; they form the upper tree.
Everything below one of them is a subtree that one task holds whole. The task packs its subtrees
into a double array: turns get dense numbers, a node's child for turn t stands at slot BASE + t,
and CHECK names the node that the slot belongs to. Walking all conversations through it gives
each node's figures, and those of the subtrees are then summed into the upper tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.tables import settle
from tallystar.llm.word_hashes import FACTOR, mix

WORD = r"[^\x20\x09-\x0D]+"
# A beginning belongs to the upper tree if this many distinct conversations go on from it, or
# one in so many of all turns, which bounds the upper tree's size.
MANY_CONVERSATIONS = 20_000
UPPER_SHARE = 1 << 17
# Turns that one task packs together, about.
PACKED_TOGETHER = 1_000_000

TURNS = "array<struct<a:bigint,b:bigint,tokens:bigint>>"
FREE = -1


# Double arrays ---------------------------------------------------------------------------

class DoubleArray(NamedTuple):
    base: np.ndarray
    check: np.ndarray

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node for a turn; every child asked for must exist."""
        slots = self.base[nodes] + turns
        if (self.check[slots] != nodes).any():
            raise KeyError("a turn sequence is not in the tree")
        return slots


def _levels(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, the sequences that are longer and the place of their next turn."""
    live, depth = np.arange(len(bounds) - 1), 0
    while len(live := live[bounds[live + 1] - bounds[live] > depth]):
        yield live, bounds[live] + depth
        depth += 1


def pack(turns: np.ndarray, bounds: np.ndarray) -> DoubleArray:
    """A double array of all beginnings of the sequences ``turns[bounds[i]:bounds[i + 1]]``.
    Turns are numbers from 0 on; slot 0 is the root."""
    kinds = int(turns.max(initial=0)) + 1
    size = 2 * (len(turns) + kinds) + 1
    base, check = np.zeros(size, np.int64), np.full(size, FREE)
    check[0] = 0
    chance = np.random.default_rng(0)
    free, node = np.arange(1, size), np.zeros(len(bounds) - 1, np.int64)
    for live, at in _levels(bounds):
        edge, back = np.unique(node[live] * kinds + turns[at], return_inverse=True)
        parent, turn = np.divmod(edge, kinds)
        first = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]])
        count = np.diff(np.r_[first, len(parent)])
        # Nodes with several children look for a place where all of them are free.
        for start, children in sorted(zip(first[count > 1], count[count > 1]),
                                      key=lambda found: -found[1]):
            wanted = turn[start:start + children]
            for place in chance.integers(1, len(check) - kinds, 64):
                if (check[place + wanted] == FREE).all():
                    break
            else:
                place = len(check)
                base = np.r_[base, np.zeros(kinds, np.int64)]
                check = np.r_[check, np.full(kinds, FREE)]
                free = np.r_[free, np.arange(place, place + kinds)]
            base[parent[start]] = place
            check[place + wanted] = parent[start]
        # An only child fits into any free slot.
        only = first[count == 1]
        while len(only):
            slots, free = free[:len(only)], free[len(only):]
            slots = slots[check[slots] == FREE]
            done, only = only[:len(slots)], only[len(slots):]
            base[parent[done]] = slots - turn[done]
            check[slots] = parent[done]
        node[live] = (base[parent] + turn)[back]
    return DoubleArray(base, check)


def _dense(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers from 0 on that are equal for equal pairs."""
    order = np.lexsort((b, a))
    new = np.r_[False, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)][:len(order)]
    dense = np.empty(len(order), np.int64)
    dense[order] = np.cumsum(new)
    return dense


def _subtrees(table: pa.Table) -> pa.Table:
    """All nodes of the subtrees whose conversations are in ``table``."""
    lists = table.column("turns").combine_chunks()
    bounds = np.r_[0, np.cumsum(np.asarray(lists.value_lengths()))].astype(np.int64)
    a, b, tokens = (np.asarray(part).astype(np.int64) for part in lists.flatten().flatten())
    turns = _dense(a, b)
    ids, least = np.unique(table.column("least").to_numpy(), return_inverse=True)
    n, start = table.column("n").to_numpy(), table.column("start").to_numpy()
    tree = pack(turns, bounds)

    size = len(tree.check)
    members, children, leaves, saved, own, depth, row = np.zeros((7, size), np.int64)
    smallest, ending = np.full(size, len(ids)), np.full(size, -1)
    node, levels = np.zeros(len(n), np.int64), []
    for live, at in _levels(bounds):
        node[live] = slots = tree.step(node[live], turns[at])
        np.add.at(members, slots, n[live])
        np.minimum.at(smallest, slots, least[live])
        own[slots], depth[slots], row[slots] = tokens[at], start[live] + len(levels) + 1, live
        levels.append(np.unique(slots))
    ending[node] = np.arange(len(n))
    for depth_below, slots in reversed(list(enumerate(levels))):
        leaves[slots] += children[slots] == 0
        saved[slots] += (members[slots] - 1) * own[slots]
        if depth_below:
            above = tree.check[slots]
            for total, part in ((children, np.ones_like(slots)), (leaves, leaves[slots]),
                                (saved, saved[slots])):
                np.add.at(total, above, part)
    slots = np.concatenate([np.zeros(0, np.int64), *levels])
    top = tree.check[slots] == 0
    parent = ids[np.minimum(smallest[tree.check[slots]], len(ids) - 1)]
    digests = pa.concat_arrays([table.column("ends").combine_chunks(),
                                pa.array([sha256().hexdigest()])])
    above = [table.column(name).to_numpy()[row[slots]] for name in ("p1", "p2")]
    return pa.table({
        "conv_id": pa.array(ids[smallest[slots]]), "depth": depth[slots],
        "parent_conv_id": pa.array(parent, mask=top), "n_convs": members[slots],
        "n_children": children[slots], "n_leaves": leaves[slots], "saved_tokens": saved[slots],
        "ends_sha256": digests.take(pa.array(np.where(ending[slots] < 0, len(n), ending[slots]))),
        "p1": pa.array(above[0], mask=~top), "p2": pa.array(above[1], mask=~top)})


# Upper tree ------------------------------------------------------------------------------

def _beginnings(turns: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Bounds of each conversation in the flattened turns, the depth of each turn, and two
    hashes of all turns up to each one."""
    bounds = np.r_[0, np.cumsum(np.asarray(turns.value_lengths()))].astype(np.int64)
    sizes = np.diff(bounds)
    depth = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes) + 1
    found = []
    for part in turns.flatten().flatten()[:2]:
        values = mix(np.asarray(part).astype(np.int64).view(np.uint64)
                     + depth.astype(np.uint64) * FACTOR)
        total = np.r_[np.uint64(0), np.cumsum(values)]
        found.append((total[1:] - np.repeat(total[bounds[:-1]], sizes)).view(np.int64))
    return bounds, depth, found


def _before(values: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The value of the turn before each one, and 0 for first turns."""
    return np.where(depth > 1, np.r_[0, values[:-1]][:len(values)], 0)


def _list_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, depth, (k1, k2) = _beginnings(batch.column("turns"))
        tokens = batch.column("turns").flatten().flatten()[2]
        yield pa.record_batch({"k1": k1, "k2": k2, "p1": _before(k1, depth),
                               "p2": _before(k2, depth), "depth": depth, "tokens": tokens})


def _cut(batches: Iterator[pa.RecordBatch], upper: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What each conversation has below the upper tree: ``start``, the depth where it leaves
    it; ``p1`` and ``p2``, the upper node there; and its turns from there on. The first of them
    stands for the whole beginning, so that subtrees packed together stay apart."""
    for batch in batches:
        bounds, depth, (k1, k2) = _beginnings(batch.column("turns"))
        place = np.minimum(np.searchsorted(upper[0], k1), len(upper[0]) - 1)
        inside = (upper[0][place] == k1) & (upper[1][place] == k2)
        start = np.diff(np.r_[0, np.cumsum(inside)][bounds])
        a, b, tokens = (np.asarray(part).astype(np.int64).copy()
                        for part in batch.column("turns").flatten().flatten())
        tops = depth == np.repeat(start, np.diff(bounds)) + 1
        a[tops], b[tops] = k1[tops], k2[tops]
        last = np.maximum(bounds[:-1] + start - 1, 0)
        p1, p2 = (np.where(start > 0, np.r_[k, 0][last], 0) for k in (k1, k2))
        ends = np.r_[0, np.cumsum(np.diff(bounds) - start)].astype(np.int32)
        rest = pa.StructArray.from_arrays([pa.array(part[~inside]) for part in (a, b, tokens)],
                                          ["a", "b", "tokens"])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("n", "least", "ends")), pa.array(start),
             pa.array(p1), pa.array(p2), pa.ListArray.from_arrays(pa.array(ends), rest)],
            ["n", "least", "ends", "start", "p1", "p2", "turns"])


def _sum_upper(table: pa.Table) -> pa.Table:
    """Figures of the upper nodes, given for each what hangs directly below it."""
    nodes = {(node["k1"], node["k2"]): node for node in table.to_pylist()}
    for node in sorted(nodes.values(), key=lambda node: -node["depth"]):
        node["saved_tokens"] += (node["n_convs"] - 1) * node["tokens"]
        node["n_leaves"] += node["n_children"] == 0
        if node["depth"]:
            above = nodes[node["p1"], node["p2"]]
            above["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                above[name] += node[name]
            above["conv_id"] = min(node["conv_id"], above["conv_id"] if above["conv_id"]
                                   is not None else node["conv_id"])
    for node in nodes.values():
        node["parent_conv_id"] = nodes[node["p1"], node["p2"]]["conv_id"] if node["depth"] else None
        node["ends_sha256"] = node["ends_sha256"] or sha256().hexdigest()
    kind = table.schema.field("conv_id").type
    return pa.Table.from_pylist(list(nodes.values()), pa.schema(
        [*table.schema, ("parent_conv_id", kind)]))


# The tree --------------------------------------------------------------------------------

def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of each run of rows with equal keys, read as a stream."""
    key, digest = None, None
    for batch in batches:
        done = []
        k1, k2, ids = (column.to_pylist() for column in batch.columns)
        for *now, member in zip(k1, k2, ids):
            if now != key:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = now, sha256(str(member).encode())
            else:
                digest.update(f",{member}".encode())
        yield _digest_batch(done)
    if key:
        yield _digest_batch([(*key, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.record_batch([pa.array(column, kind) for column, kind in
                            zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                           ["k1", "k2", "ends"])


def _distinct_conversations(turns: DataFrame, ids: DataFrame | None, conv_col: str,
                            turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each distinct sequence of turns with its conversations' number ``n``, ``least`` id and
    digest of all ids."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("at"), F.xxhash64(role, text).alias("a"),
                    F.xxhash64(F.lit(1), role, text).alias("b"),
                    F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("tokens"))
    rows = turns.select(F.col(conv_col).alias("id"), turn.alias("turn"))
    if ids is not None:
        rows = rows.union(ids.select(F.col(ids.columns[0]), F.lit(None).cast(
            rows.schema["turn"].dataType)))
    # Lists leave out nulls, so that an id without turns has an empty one.
    listed = F.transform(F.sort_array(F.collect_list("turn")),
                         lambda turn: F.struct(turn["a"], turn["b"], turn["tokens"]))
    keys = [F.xxhash64(F.transform("turns", lambda turn: turn[half])).alias(name)
            for half, name in (("a", "k1"), ("b", "k2"))]
    whole = settle(rows.where(F.col("id").isNotNull()).groupBy("id")
                   .agg(listed.cast(TURNS).alias("turns")).select("id", "turns", *keys))
    digests = (whole.select("k1", "k2", "id").repartition("k1", "k2")
               .sortWithinPartitions("k1", "k2", "id")
               .mapInArrow(_digest_members, "k1 bigint, k2 bigint, ends string"))
    return settle(whole.groupBy("k1", "k2").agg(
        F.count("id").alias("n"), F.min("id").alias("least"), F.first("turns").alias("turns"))
        .join(digests, ["k1", "k2"]))


def conversation_tree(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                      many: int = MANY_CONVERSATIONS) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one on.

    Turns go by ``turn_col``, null first, and in a fixed order where it is equal; repeated rows
    are turns of their own. Null roles and texts count as empty, and rows without a
    conversation are left out. ``ids`` may name, in its first column, conversations that have no
    turns. Without any conversation there are no rows. The turns of one conversation, 24 bytes
    each however long their texts, must fit into one row.

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``, the number of
    turns; ``parent_conv_id``, that of the beginning one turn shorter; ``n_convs``;
    ``n_children``; ``n_leaves``; ``saved_tokens``, the words of all turns from here on that
    need no second reading; and ``ends_sha256``, a digest of the conversations that end here.
    """
    whole = _distinct_conversations(turns, ids, conv_col, turn_col, role_col, text_col)
    id_type = whole.schema["least"].dataType.simpleString()
    total = whole.agg(F.sum(F.size("turns"))).first()[0] or 0
    upper = settle(whole.select("turns").mapInArrow(
        _list_beginnings, "k1 bigint, k2 bigint, p1 bigint, p2 bigint, depth bigint, tokens bigint")
        .groupBy("k1", "k2").agg(F.count("k1").alias("n"), *(
            F.first(name).alias(name) for name in ("p1", "p2", "depth", "tokens")))
        .where(F.col("n") > max(many, total // UPPER_SHARE)).drop("n"))
    keys = upper.select("k1", "k2").toPandas().sort_values("k1")
    shared: Broadcast = turns.sparkSession.sparkContext.broadcast(
        np.stack([np.r_[keys[name].to_numpy(np.int64), np.iinfo(np.int64).max]
                  for name in ("k1", "k2")]))
    cut = settle(whole.mapInArrow(
        lambda batches: _cut(batches, shared.value),
        f"n bigint, least {id_type}, ends string, start bigint, p1 bigint, p2 bigint, "
        f"turns {TURNS}"))
    figures = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", "ends_sha256")
    subtree = F.pmod(F.xxhash64(F.col("turns")[0]["a"]), F.lit(total // PACKED_TOGETHER + 1))
    lower = settle(cut.where(F.size("turns") > 0).groupBy(subtree).applyInArrow(
        _subtrees, f"conv_id {id_type}, depth bigint, parent_conv_id {id_type}, n_convs bigint, "
                   "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, "
                   "p1 bigint, p2 bigint"))
    zero, none = F.lit(0).cast("bigint"), F.lit(None)
    below = (lower.where(F.col("p1").isNotNull())
             .select(F.col("p1").alias("k1"), F.col("p2").alias("k2"), "conv_id", "n_convs",
                     F.lit(1).cast("bigint").alias("n_children"), "n_leaves", "saved_tokens",
                     none.cast("string").alias("ends_sha256"))
             .union(cut.where(F.size("turns") == 0)
                    .select("p1", "p2", "least", "n", zero, zero, zero, "ends"))
             .groupBy("k1", "k2").agg(F.min("conv_id").alias("conv_id"), *(
                 F.sum(name).alias(name) for name in
                 ("n_convs", "n_children", "n_leaves", "saved_tokens")),
                 F.max("ends_sha256").alias("ends_sha256")))
    root = below.select(*(zero.alias(name) for name in upper.columns)).limit(1)
    # At most about UPPER_SHARE nodes, so one task can sum them.
    summed = (upper.union(root).join(below, ["k1", "k2"], "left").na.fill(
        0, ["n_convs", "n_children", "n_leaves", "saved_tokens"]))
    top = settle(summed.groupBy().applyInArrow(
        _sum_upper, ", ".join(f"{field.name} {field.dataType.simpleString()}"
                              for field in summed.schema) + f", parent_conv_id {id_type}"))
    above = F.broadcast(top.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"),
                                   F.col("conv_id").alias("above")))
    joined = lower.join(above, ["p1", "p2"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return joined.select(*figures).union(top.select(*figures))
