"""Byte-level BPE encoding and decoding of whole documents.

Texts are cut into pieces by array operations (see ``split_machine``), each distinct piece
is merged once per task and remembered, and ids are kept as little-endian 32-bit binary, the
form training shards use. The end of every token in the text's bytes is kept as well, so
that any range of tokens can be traced back to the text.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.split_machine import class_ranges, class_table, piece_starts
from tallystar.llm.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Texts are passed on after so many rows and encoded in groups of about so many characters,
# and so many pieces are remembered by a task. This bounds its memory; none changes a result.
ROWS_TOGETHER = 512
GROUP_CHARACTERS = 500_000
REMEMBERED_PIECES = 500_000
SHORT_PIECE = 100  # bytes; longer pieces are merged with a heap


def read_ranks(folder: str | None = None, file: str = RANKS_FILE) -> dict[bytes, int]:
    """Token bytes and their ids; ``folder`` defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: always merge the pair of lowest rank, the leftmost of equals."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    return (_merge_short if len(piece) <= SHORT_PIECE else _merge_long)(piece, ranks)


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Look through all pairs for each merge, which is quickest for a word."""
    get, none = ranks.get, len(ranks) + 256
    at = list(range(len(piece) + 1))
    pairs = [get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        del at[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = get(piece[at[i]:at[i + 2]], none)
        if i:
            pairs[i - 1] = get(piece[at[i - 1]:at[i + 1]], none)
    return [ranks[piece[a:b]] for a, b in zip(at, at[1:])]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """A heap of pairs over linked parts keeps a piece of n bytes at n log n steps."""
    size = len(piece)
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(rank, i, i + 2) for i in range(size - 1)
            if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        # A pair that an earlier merge has used up or extended no longer fits its ends.
        if middle == 0 or middle >= size or end[middle] != stop:
            continue
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
            if (rank := ranks.get(piece[start:end[stop]])) is not None:
                heapq.heappush(heap, (rank, start, end[stop]))
        left = before[start]
        if left >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
            heapq.heappush(heap, (rank, left, stop))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class _Pieces(dict):
    """Remembered pieces: text -> ids as binary, which Python's garbage collector need not
    follow. Early ones stay, as frequent ones come early."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode(), self.ranks)
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < REMEMBERED_PIECES and len(piece) <= SHORT_PIECE:
            self[piece] = ids
        return ids


def encode_texts(texts: list[str], pieces: _Pieces, classes: np.ndarray) -> list[np.ndarray]:
    """Token ids of each text."""
    joined = "\0" + "\0".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    starts = piece_starts(points, text_starts, classes)
    ends = np.r_[starts[1:], len(points)]
    real = np.ones(len(starts), bool)
    real[np.searchsorted(starts, text_starts)] = False
    starts, ends = starts[real], ends[real]
    found = [pieces[joined[a:b]] for a, b in zip(starts.tolist(), ends.tolist())]
    ids = np.frombuffer(b"".join(found), "<u4")
    until = np.r_[0, np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)]
    bounds = until[np.searchsorted(starts, np.r_[text_starts, len(points)])]
    return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_CHARACTERS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_TOGETHER):
            yield batch.slice(at, ROWS_TOGETHER)


def _encode_batches(batches: Iterator[pa.RecordBatch], shared: Broadcast
                    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each batch with the ids of its second column's texts."""
    ranks, ranges = shared.value
    classes, pieces = class_table(ranges), _Pieces(ranks)
    for batch in _parts(batches):
        yield batch, [ids for group in _groups(batch.column(1).to_pylist())
                      for ids in encode_texts(group, pieces, classes)]


def _keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Encode every text of ``docs``.

    Returns the id column, ``n_tokens``, ``ids`` and ``ends``: token ids and the byte offset
    at which each token ends, both as little-endian unsigned 32-bit binary. Null and empty
    texts have no tokens; repeated rows give repeated results; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, class_ranges()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, _ = shared.value
        lengths = np.zeros(max(ranks.values()) + 1, np.uint32)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        for batch, encoded in _encode_batches(batches, shared):
            yield pa.record_batch({
                "key": batch.column(0),
                "n_tokens": pa.array(map(len, encoded), pa.int64()),
                "ids": pa.array([ids.tobytes() for ids in encoded], pa.binary()),
                "ends": pa.array([np.cumsum(lengths[ids], dtype="<u4").tobytes()
                                  for ids in encoded], pa.binary())})

    key = docs.schema[id_col].dataType.simpleString()
    return (_keyed_texts(docs, id_col, text_col)
            .mapInArrow(run, f"key {key}, n_tokens bigint, ids binary, ends binary")
            .withColumnRenamed("key", id_col))


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The id column and ``n_tokens`` as :func:`encode` gives them, without the tokens."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, class_ranges()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, encoded in _encode_batches(batches, shared):
            yield pa.record_batch({"key": batch.column(0),
                                   "n_tokens": pa.array(map(len, encoded), pa.int64())})

    key = docs.schema[id_col].dataType.simpleString()
    return (_keyed_texts(docs, id_col, text_col)
            .mapInArrow(run, f"key {key}, n_tokens bigint").withColumnRenamed("key", id_col))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids",
           out_col: str = "decoded") -> DataFrame:
    """Adds ``out_col``, the bytes that the binary ids of ``ids_col`` stand for; null for
    null ids. An unknown id is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in _parts(batches):
            texts = [None if ids is None else
                     b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                     for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, out_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, {out_col} binary")


def document_tokens(spark: SparkSession, tables_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    ranks = read_ranks(tokenizer_dir)
    encoded = encode(read_table(spark, tables_dir, "documents"), ranks)
    return decode(encoded.drop("ends"), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
