"""Byte-pair coding, length table, mixing, search and chats against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tallystar.llm import byte_pairs, chats, lengths, mixing, nearest

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
PARTS = ["'", "s", "t", "re", "'ll", "d", " ", "  ", "\n", "\t", "a", "B", "é", "1", "²", "中", "!",
         " ", "\0", "\x1c", "\U0001f600", "Ж", "'S", "the", " of"]


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(2000)]
    texts += [None, "", "a" * 5000, " *" * 300, "'" * 50, texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, ids string")
    ranks = byte_pairs.read_ranks()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode() and r.n_tokens * 4 == len(r.ends)
        assert not r.n_tokens or np.frombuffer(r.ends, "<u4")[-1] == len(text.encode())


def test_length_table(spark):
    sizes = [0, 0, 3, 3, 3, 1500, 2047, 2048, 9000]
    frame = spark.createDataFrame([(n, 1) for n in sizes] + [(None, 1)], "n_tokens int, block int")
    rows = lengths.length_table(frame).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(sizes))
    for r in rows:
        over = [n for n in sizes if n > r.context_limit]
        assert (r.documents_over, r.tokens_over, r.total_tokens) == (len(over), sum(over), sum(sizes))
        assert r.truncated_total == sum(min(n, r.context_limit) for n in sizes)
    assert lengths.length_table(frame.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    sources = ["a"] * 300 + ["b"] * 60 + ["B"] * 100 + [None] * 40
    rows = [(i, "w " * rng.randint(0, 50), s, 0) for i, s in enumerate(sources)]
    rows += [(1000, None, "empty", 0), (1001, "", "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(rows)
    taken, size, target = Counter(), {}, {}
    for r in mixed:
        taken[r.source] += r["size"] * r.copies
        size[r.source], target[r.source] = r.source_size, r.target
        assert r.copies <= 2 or r["size"] == 0
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    for source in target:
        assert target[source] <= 2 * size[source] and abs(taken[source] - target[source]) <= 50
    again = {r.doc_id: r.copies for r in mixing.mix(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in mixed}
    assert mixing.take(docs).count() == sum(r.copies for r in mixed)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_search_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 12)).astype(np.float32).tolist()
    vectors[10:60] = [vectors[10]] * 50  # many equal rows
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [1.0, None], "x"), (902, [float("nan")] * 12, "x"), (903, [], "x")]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, id string")
    index = nearest.quantised(frame, "vec_id", "embedding")
    found = nearest.nearest(index, index.where(F.col("id") % 20 == 0)).collect()
    whole = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    for q in range(0, 300, 20):
        scores = [*enumerate((whole @ whole[q]).tolist()), (903, 0)]
        want = sorted(((-s, i) for i, s in scores if i != q))[:5]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert got == [(n + 1, i, -s) for n, (s, i) in enumerate(want)]
    assert nearest.nearest(index.limit(0), index).count() == 0


def test_large_components_count_unless_a_best_score_is_too_large(spark):
    frame = lambda rows: nearest.quantised(spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"), "vec_id", "embedding")
    large = 2.0**40
    index = frame([(1, [large, -1.0]), (2, [-large, 3.5]), (3, [0.001, 100000.0]), (4, [1.0, 2.0])])
    found = nearest.nearest(index, index.where("id = 4"), 3).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [
        (1, 2**56 - 512 * 256), (3, 512 * 25600000), (2, 512 * 896 - 2**56)]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        nearest.nearest(index, index.where("id = 1"), 3).collect()
    with pytest.raises(Exception, match="too large for 64 bits"):
        frame([(1, [1e300])]).collect()


def test_chats_keep_only_the_longest_snapshot(spark):
    # Made-up conversations.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>"), ("assistant", None)]
    rows = [(c, i, role, text) for c, n in ((1, 1), (2, 2), (3, 4), (4, 4), (5, 3))
            for i, (role, text) in enumerate(turns[:n])]
    rows += [(6, 0, "user", "hi"), (6, 1, "assistant", "other"), (6, 1, "assistant", "other"),
             (None, 0, "user", "lost"), (7, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chats.format_chats(frame.withColumn("n", F.lit(1))).collect()}
    assert {i: r.n_turns for i, r in found.items()} == {3: 4, 6: 2, 7: 1}
    assert found[6].chat == ("<|im_start|>user\nhi<|im_end|>\n"
                             "<|im_start|>assistant\nother<|im_end|>")
    assert found[3].chat.count("<|im_end|>") == 4
    assert chats.format_chats(frame.limit(0)).count() == 0
