"""Land feed files that are larger than a task's memory.

Files are read by path, never as a row's content. An archive is unpacked in one task, as its
bytes can only be read in order, but a few megabytes at a time, with a running digest. The
unpacked CSV file is then parsed by many tasks, each on a range of its bytes. A line break ends a
row only outside quotes, and whether a range begins inside quotes depends on all bytes before it.
So the quotes of each range are counted first; their running sum tells where rows begin.
"""

from __future__ import annotations

import csv
import hashlib
import io
import sys
import zipfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.functions.columns import file_of, folder_of
from tallystar.session import scratch_path
from tallystar.sources.landing import (
    MANIFEST_NAME, NA_VALUES, UNREADABLE_ARCHIVE, candidate_files, check_strict, judge,
    landed_path, qualified, storage_of, typed_cells, write_chunks, zip_wins,
)

CHUNK = 8 << 20
RANGE_BYTES = 32 << 20
ROWS_TOGETHER = 50_000

# Ships the functions below with each job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Unpacking --------------------------------------------------------------------------------

class DamagedArchive(Exception):
    """An archive whose member cannot be read to its end."""


def _chunks(stream) -> Iterator[bytes]:
    while True:
        try:
            chunk = stream.read(CHUNK)
        except UNREADABLE_ARCHIVE as error:
            raise DamagedArchive from error
        if not chunk:
            return
        yield chunk


def _unpack_file(source: str, member: str, is_zip: bool, target: str
                 ) -> tuple[int | None, str | None, str | None]:
    """Copy a file or an archive's member to ``target``; returns length, MD5 and error."""
    digest, length = hashlib.md5(), 0

    def seen(chunks: Iterator[bytes]) -> Iterator[bytes]:
        nonlocal length
        for chunk in chunks:
            digest.update(chunk)
            length += len(chunk)
            yield chunk

    filesystem, path = storage_of(source)
    with filesystem.open_input_file(path) as stored:
        if not is_zip:
            write_chunks(target, seen(iter(lambda: stored.read(CHUNK), b"")))
            return length, digest.hexdigest(), None
        try:
            archive = zipfile.ZipFile(stored)
            if member not in archive.namelist():
                return None, None, "missing_member"
            unpacked = archive.open(member)
        except UNREADABLE_ARCHIVE:
            return None, None, "bad_zip"
        try:
            write_chunks(target, seen(_chunks(unpacked)))
        except DamagedArchive:
            return None, None, "bad_zip"
    return length, digest.hexdigest(), None


def unpack_by_path(landed: DataFrame, expected: tuple[str, ...], out_dir: str) -> DataFrame:
    """Unpack each folder's expected files below ``out_dir``, whatever their size.

    ``landed`` lists files as Spark's ``binaryFile`` source does; their content is not read
    there. Returns folder, file, source, path (of the unpacked file), length, md5 and error.
    """
    spark = landed.sparkSession
    out_dir = qualified(spark, out_dir)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder, file, source, is_zip in batch.itertuples(index=False):
                path = landed_path(out_dir, folder, file)
                yield pd.DataFrame([(folder, file, source, path,
                                     *_unpack_file(source, file, is_zip, path))])

    chosen = zip_wins(candidate_files(landed, expected)).select(
        "folder", "file", "source", "is_zip")
    # Stored once, as every reading would unpack the files again.
    done = scratch_path(spark, "unpacked")
    chosen.mapInPandas(run, "folder string, file string, source string, path string, "
                            "length bigint, md5 string, error string").write.parquet(done)
    return spark.read.parquet(done)


# Parsing ----------------------------------------------------------------------------------

def row_starts(stream, begin: int, end: int) -> tuple[int, int | None, int | None]:
    """Quotes among the bytes from ``begin`` to ``end``, and where the first row after a line
    break begins if ``begin`` lies outside quotes, and if it lies inside."""
    quotes, starts = 0, [None, None]
    stream.seek(begin)
    while begin < end and (chunk := stream.read(min(CHUNK, end - begin))):
        data = np.frombuffer(chunk, np.uint8)
        # Sums may overflow, which keeps them odd or even.
        odd = np.cumsum(data == ord('"'), dtype=np.uint8) + np.uint8(quotes & 1) & 1
        breaks = data == ord("\n")
        for inside in (0, 1):
            if starts[inside] is None:
                found = breaks & (odd == inside)
                if found.any():
                    starts[inside] = begin + int(found.argmax()) + 1
        quotes += int(np.count_nonzero(data == ord('"')))
        begin += len(chunk)
    return quotes, *starts


def row_ranges(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Ranges (path, start, stop) of whole rows that together make up each of ``files``.

    A row longer than ``range_bytes`` makes its range longer.
    """
    steps = F.floor((F.greatest(F.col("length"), F.lit(1)) - 1) / range_bytes).cast("bigint")
    tasks = files.agg(F.sum(steps + 1)).first()[0] or 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, length, begin in batch.itertuples(index=False):
                filesystem, place = storage_of(path)
                with filesystem.open_input_file(place) as stream:
                    rows.append((path, length, begin, *row_starts(
                        stream, begin, min(length, begin + range_bytes))))
            yield pd.DataFrame(rows, columns=["path", "length", "begin", "quotes", "outside",
                                              "inside"]).astype({"outside": "Int64",
                                                                 "inside": "Int64"})

    counted = (files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), steps))
                            .alias("step"))
               .select("path", "length", (F.col("step") * range_bytes).alias("begin"))
               .repartition(tasks, "path", "begin")
               .mapInPandas(run, "path string, length bigint, begin bigint, quotes bigint, "
                                 "outside bigint, inside bigint"))
    in_order = Window.partitionBy("path").orderBy("begin")
    before = F.sum("quotes").over(in_order) - F.col("quotes")
    unclosed = F.sum("quotes").over(Window.partitionBy("path")) % 2 == 1
    start = (F.when(unclosed, F.raise_error(F.concat(F.lit("a quote is never closed in "),
                                                     F.col("path"))).cast("bigint"))
             .when(F.col("begin") == 0, 0)
             .when(before % 2 == 0, F.col("outside")).otherwise(F.col("inside")))
    return (counted.withColumn("start", start).where(F.col("start") < F.col("length"))
            .withColumn("stop", F.lead("start").over(in_order))
            .select("path", "start", F.coalesce("stop", "length").alias("stop"))
            .repartition(tasks, "path", "start"))


def parse_by_range(files: DataFrame, schema: T.StructType, na_values: list[str] | None = None,
                   range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Typed rows of headed CSV files, given by path and length, each parsed by several tasks.

    Columns bind by header name; missing-value tokens and values that do not parse become null.
    Rows end in a line feed, and quotes only enclose cells or stand doubled inside them. Bytes
    that are not UTF-8 raise an error.
    """
    columns = [field.name for field in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)
        read = lambda stream, coding: csv.reader(io.TextIOWrapper(stream, coding, newline=""))
        for batch in batches:
            for path, start, stop in batch.itertuples(index=False):
                filesystem, place = storage_of(path)
                with filesystem.open_input_file(place) as stream:
                    stream.seek(start)
                    data = io.BytesIO(stream.read(stop - start))
                    stream.seek(0)
                    header = next(read(stream, "utf-8-sig"), [])
                at = {name: i for i, name in enumerate(header)}
                picks = [at.get(column, len(header)) for column in columns]
                # A mark at the start of the file is no text; elsewhere it is.
                records = read(data, "utf-8" if start else "utf-8-sig")
                if start == 0:
                    next(records, None)
                rows = []
                for record in records:
                    if record:
                        rows.append([record[i] if i < len(record) else None for i in picks])
                    if len(rows) >= ROWS_TOGETHER:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    text = T.StructType([T.StructField(column, T.StringType()) for column in columns])
    return typed_cells(row_ranges(files, range_bytes).mapInPandas(run, text), schema, na_values)


# Landing ----------------------------------------------------------------------------------

def manifest_lines(landed: DataFrame) -> DataFrame:
    """Lines of the manifests among ``landed`` files, as manifest, line_no and line."""
    lines = F.split(F.col("content").cast("string"), "\r?\n")
    return (landed.where(file_of("path") == MANIFEST_NAME)
            .select(F.col("path").alias("manifest"), F.posexplode(lines).alias("line_no", "line"))
            .withColumn("line_no", F.col("line_no") + 1))


def land_feed(spark: SparkSession, deliveries: str, file: str, schema: T.StructType,
              out_dir: str) -> DataFrame:
    """Rows of ``file`` in every delivery folder below ``deliveries``.

    Each is unpacked below ``out_dir`` and held against its folder's manifest. If any is
    missing, damaged or not current, a ``LandingError`` is raised before a row is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    landed = files.load(deliveries)
    # A condition on the path comes too late: by then a file's content has been read.
    manifests = files.option("pathGlobFilter", MANIFEST_NAME).load(deliveries)
    unpacked = unpack_by_path(landed, (file,), out_dir)
    check_strict(judge(landed.select(folder_of("path").alias("folder")), unpacked,
                       manifest_lines(manifests), (file,)))
    return parse_by_range(unpacked.select("path", "length"), schema)


# Rows of the state feed after a round trip through a landed file.
LANDED_STATE_FEED_SQL = f"""
SELECT Id, {", ".join(
    f"CASE WHEN {name} NOT IN ({', '.join(repr(token) for token in NA_VALUES)}) THEN {name} END "
    f"AS {name}" if name in ("Name", "Gender", "State") else name
    for name in ("Name", "Year", "Gender", "State", "Count"))}
FROM state_name_counts
"""
