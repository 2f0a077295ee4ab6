"""Exact top-k vectors by inner product over a bit-sliced index.

The components of a block of vectors are integers, stored as bit slices: one bitmap over
the block's rows for each bit of each component. A query's scores are sums of slices, each
weighted by a bit of the query's component. Carry-save adders add them for 64 rows at a
time, and the sum is again a number in slices. Going from its most significant slice down,
rows that have the bit set stay ahead of those that do not until k rows are found; rows
still level at the end are decided by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.tables import read_table, settle

TOP = 5
SCALE = 256
# Integers up to this bound, and differences between them, fit 64 bits.
LARGEST = (1 << 62) - 1
BLOCK_ROWS = 16384
QUERY_ROWS = 16384


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of integers; shorter vectors are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def bit_slices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Bitmaps of (values - least value), and of its complement, by component and bit.

    Returns an array (2, components, bits, 64-bit words), the least value of each component
    and the number of bits.
    """
    low = values.min(axis=0)
    above = values - low
    bits = max(1, int(above.max(initial=0)).bit_length())
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    padded[:len(values)] = above
    planes = [np.packbits((padded >> b & 1).astype(np.uint8).T, axis=1, bitorder="little")
              for b in range(bits)]
    slices = np.stack(planes, axis=1).copy().view(np.uint64)
    return np.stack([slices, ~slices]), low, bits


def add_slices(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Sum of bitmaps; ``columns[p]`` holds bitmaps of weight 2**p. Least slice first."""
    total, at = [], 0
    while at < len(columns):
        column = columns[at]
        carries = []
        while len(column) > 1:
            n = max(1, len(column) // 3)
            a, b = column[:n], column[n:2 * n]
            if len(column) == 2:
                carries.append(a & b)
                column = a ^ b
                break
            c = column[2 * n:3 * n]
            differ = a ^ b
            carries.append((a & b) | (differ & c))
            column = np.concatenate([differ ^ c, column[3 * n:]])
        if carries:
            if at + 1 == len(columns):
                columns.append(carries[0][:0])
            columns[at + 1] = np.concatenate([columns[at + 1], *carries])
        total.append(column[0] if len(column) else None)
        at += 1
    return total


def weighted_sum(slices: np.ndarray, bits: int, query: np.ndarray) -> list[np.ndarray]:
    """Slices of the block's scores for one query, up to a constant.

    A negative weight counts the complement instead, which ranks rows the same way.
    """
    weights, columns = np.abs(query), []
    length = int(weights.max(initial=0)).bit_length()
    for place in range(bits + length):
        parts = []
        for bit in range(max(0, place - length), min(bits, place + 1)):
            used = np.flatnonzero(weights >> (place - bit) & 1)
            parts.append(slices[(query[used] < 0).astype(int), used, bit])
        columns.append(np.concatenate(parts) if parts else slices[0, :0, 0])
    return add_slices(columns)


def top_rows(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """The k allowed rows of highest sum; of level rows, the first ones."""
    chosen, level = np.zeros_like(allowed), allowed
    missing = k
    for plane in reversed(total):
        if plane is None:
            continue
        ahead = level & plane
        count = int(np.bitwise_count(ahead).sum())
        if count > missing:
            level = ahead
            continue
        chosen, missing, level = chosen | ahead, missing - count, level & ~plane
        if not missing:
            break
    rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    return np.r_[rows(chosen), rows(level)[:missing]]


def _pack(ids: np.ndarray, numbers: np.ndarray, **more) -> pd.DataFrame:
    """One row that holds a block's ids and an array of its vectors."""
    return pd.DataFrame([{"ids": ids.astype(np.int64).tobytes(), "shape": list(numbers.shape),
                          "numbers": numbers.tobytes(), **more}])


def _pack_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("id", kind="stable")
    slices, low, _ = bit_slices(_matrix(block["v"]))
    return _pack(block["id"].to_numpy(), slices[0], low=low.tobytes(),
                 block=block["block"].iloc[0])


def _pack_queries(queries: pd.DataFrame) -> pd.DataFrame:
    return _pack(queries["id"].to_numpy(), _matrix(queries["v"]),
                 group=queries["group"].iloc[0])


def _scores(values: np.ndarray, query: np.ndarray) -> list[int]:
    """Inner products; sums that may not fit 64 bits are added as Python integers."""
    if (np.abs(values).astype(float) @ np.abs(query).astype(float) < 2.0**62).all():
        return (values @ query).tolist()
    scores = [sum(int(x) * int(y) for x, y in zip(row, query)) for row in values]
    if max(map(abs, scores)) >= 1 << 63:
        raise OverflowError("a score among the best does not fit 64 bits")
    return scores


def _search_cell(ids: np.ndarray, packed: np.ndarray, low: np.ndarray, query_ids: np.ndarray,
                 asked: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of a block for each query of a group."""
    width = min(len(packed), asked.shape[1])
    packed, low, asked = packed[:width], low[:width], asked[:, :width]
    bits = packed.shape[1]
    slices = np.stack([packed, ~packed])
    everyone = np.packbits(np.arange(packed.shape[-1] * 64) < len(ids),
                           bitorder="little").view(np.uint64)
    places = np.arange(bits, dtype=np.uint64)[:, None]
    found = []
    for query_id, query in zip(query_ids, asked):
        allowed = everyone.copy()
        for own in range(*np.searchsorted(ids, [query_id, query_id + 1])):
            allowed[own // 64] &= ~np.uint64(1 << own % 64)
        rows = top_rows(weighted_sum(slices, bits, query), allowed, k)
        # The rows' components, read back from the slices.
        set_bits = packed[..., rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)
        values = (set_bits << places).sum(axis=1, dtype=np.uint64).astype(np.int64).T + low
        found += zip([int(query_id)] * len(rows), ids[rows].tolist(), _scores(values, query))
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")


def quantised(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Whole vectors as integers floor(256 x); others, and rows without an id, are left out.

    A component whose integer is beyond ``LARGEST`` raises an error when the rows are computed.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < float("inf")))
    scaled = lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double"))
    integer = lambda x: F.when(scaled(x).between(-LARGEST, LARGEST), scaled(x)).otherwise(
        F.raise_error(F.concat(F.lit("component too large for 64 bits: "),
                               x.cast("string"))).cast("bigint"))
    return (vectors.where(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & whole)
            .select(F.col(id_col).cast("bigint").alias("id"),
                    F.transform(vector_col, integer).alias("v")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have an integer ``id`` and an array of integers ``v``. A row never finds its own id;
    equal scores are ranked by smaller id; missing components of a shorter vector count as
    zero. Repeated query ids are asked once. A best score beyond 64 bits raises an error.

    Each block of vectors is sliced once and stored; each group of queries is packed into one
    row. Every group meets every block in one task, of bounded size, which returns k rows per
    query; a ranking over blocks picks the best.
    """
    queries = queries.dropDuplicates(["id"])
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one_of = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    packed = "ids binary, shape array<int>, numbers binary"
    index = settle(vectors.select("id", "v", one_of(blocks).alias("block")).groupBy("block")
                   .applyInPandas(_pack_block, f"{packed}, low binary, block int"))
    asked = settle(queries.select("id", "v", one_of(groups).alias("group")).groupBy("group")
                   .applyInPandas(_pack_queries, f"{packed}, group int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                yield pa.RecordBatch.from_pandas(_search_cell(
                    np.frombuffer(row["ids"], np.int64),
                    np.frombuffer(row["numbers"], np.uint64).reshape(row["shape"]),
                    np.frombuffer(row["low"], np.int64),
                    np.frombuffer(row["query_ids"], np.int64),
                    np.frombuffer(row["query_numbers"], np.int64).reshape(row["query_shape"]),
                    k), preserve_index=False)

    cells = (index.select("*", every(groups).alias("group")).repartition(
                blocks * groups, "block", "group")
             .join(asked.select(
                 F.col("ids").alias("query_ids"), F.col("shape").alias("query_shape"),
                 F.col("numbers").alias("query_numbers"), "group", every(blocks).alias("block"))
                 .repartition(blocks * groups, "block", "group"), ["block", "group"]))
    best = cells.drop("block", "group").mapInArrow(
        run, "query_id bigint, vec_id bigint, score bigint")
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The most similar embeddings to every fiftieth one (by id), among all embeddings."""
    vectors = settle(quantised(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding"))
    return (nearest(vectors, vectors.where(F.col("id") % every == 0))
            .select("query_id", "rank", "vec_id", "score"))
