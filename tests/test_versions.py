"""Versions of delivered files, prepared feeds and long manifest lines, on made-up deliveries."""

from __future__ import annotations

import hashlib
from datetime import datetime

import pytest
from tallystar.plans.versions import files_at, keep_versions
from tallystar.plans.warehouse import Warehouse
from tallystar.session import scratch_path
from tallystar.sources.tables import LANDED_FILES, MANIFEST_LINES


def _day(n: int) -> datetime:
    return datetime(2024, 1, n)


def test_versions_of_a_file(spark):
    contents = [b"one", b"one", b"two", b"one"]
    landed = spark.createDataFrame(
        [(f"/raw/d{i}/NationalNames.csv", _day(i + 1), len(c), bytearray(c))
         for i, c in enumerate(contents)], LANDED_FILES)
    # The second delivery alone has a manifest that confirms it.
    lines = spark.createDataFrame(
        [("/raw/d1/hashes.txt", 1, f"{hashlib.md5(b'one').hexdigest()} NationalNames.csv")],
        MANIFEST_LINES)
    store = Warehouse(spark, scratch_path(spark, "versions-test"))
    for _ in range(2):  # a repeated run adds nothing
        rows = keep_versions(store, landed, lines).orderBy("version").collect()
        assert [(r.version, r.length, r.valid_from, r.valid_to, r.deliveries, r.confirmed)
                for r in rows] == [(1, 3, _day(1), _day(3), 2, True),
                                   (2, 3, _day(3), _day(4), 1, False),
                                   (3, 3, _day(4), None, 1, False)]
        assert store.read("file_contents").count() == 2
    restored = lambda day: [bytes(r.content) for r in files_at(store, _day(day)).collect()]
    assert [restored(day) for day in (2, 3, 9)] == [[b"one"], [b"two"], [b"one"]]
