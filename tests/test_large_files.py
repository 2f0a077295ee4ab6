"""Large files: unpacked in pieces, checked before use, parsed by ranges with whole rows."""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

import pytest

from tallystar.sources import large_files
from tallystar.sources.tables import NATIONAL_FEED

# Made-up rows with cells that could mislead a search for row ends.
TEXT = ('﻿Extra,Id,Name,Year,Gender,Count\n'
        'x,1,"Ann, ""the\nfirst""",1990,F,5\n'
        '"\n\n""\n",2,"Zoë\r\n",1991,F,6\r\n'
        ',3,NA, 1992,M,\n'
        '\n'
        'x,4," Nan ",,M,7')
ROWS = [(1, 'Ann, "the\nfirst"', 1990, "F", 5), (2, "Zoë\r\n", 1991, "F", 6),
        (3, None, 1992, "M", None), (4, " Nan ", None, "M", 7)]


def _deliver(digest: str | None = None, cut: int | None = None) -> str:
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "delivery")
    os.makedirs(folder)
    path = os.path.join(folder, "N.csv.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("N.csv", TEXT)
    if cut:
        with open(path, "r+b") as stored:
            stored.truncate(cut)
    with open(os.path.join(folder, "hashes.txt"), "w") as manifest:
        manifest.write(f"{digest or hashlib.md5(TEXT.encode()).hexdigest()}  N.csv\n")
    return folder


def _land(spark, folder: str):
    return large_files.land_feed(spark, folder, "N.csv", NATIONAL_FEED, folder + "-unzip")


def test_landed_rows_and_copy(spark):
    folder = _deliver()
    assert sorted(map(tuple, _land(spark, folder).collect())) == ROWS
    with open(f"{folder}-unzip/{folder.strip('/')}/N.csv", "rb") as copy:
        assert copy.read() == TEXT.encode()


@pytest.mark.parametrize("size", [7, 20, 64])
def test_every_range_size_gives_the_same_rows(spark, size):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "N.csv")
    with open(path, "wb") as out:
        out.write(TEXT.encode())
    files = spark.createDataFrame([(path, len(TEXT.encode()))], "path string, length bigint")
    rows = large_files.parse_by_range(files, NATIONAL_FEED, range_bytes=size).collect()
    assert sorted(map(tuple, rows)) == ROWS


def test_only_manifests_are_read_whole(spark):
    folder = _deliver()
    # Content above this limit cannot be read as one value.
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, os.path.getsize(f"{folder}/hashes.txt"))
    try:
        assert os.path.getsize(f"{folder}/N.csv.zip") > os.path.getsize(f"{folder}/hashes.txt")
        assert sorted(map(tuple, _land(spark, folder).collect())) == ROWS
    finally:
        spark.conf.unset(limit)
