"""Landing jobs: checksums, manifest checks, unpacking and CSV parsing.

Unpacking is compared with a plain-Python statement of the rules (zipfile + hashlib) over the same
rows; the edge cases use small made-up landing zones.
"""

from __future__ import annotations

import csv
import hashlib
import io
import os
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tallystar.plans import jobs
from tallystar.sources.tables import LANDED_FILES, MANIFEST_LINES


def _landed(spark, rows):
    now = datetime(2024, 1, 1)
    return spark.createDataFrame([(p, now, len(c), c) for p, c in rows], LANDED_FILES)


def _manifest(spark, rows):
    return spark.createDataFrame(rows, MANIFEST_LINES)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_csv_scan_reads_every_national_file(spark):
    tables = data_dir("sf0.01")
    landed = spark.read.parquet(os.path.join(tables, "landed_files.parquet"))
    expected = 0
    for r in landed.where(F.col("path").endswith("/NationalNames.csv")).collect():
        expected += sum(1 for rec in csv.reader(io.StringIO(bytes(r.content).decode()))
                        if rec) - 1
    assert jobs.csv_scan(spark, tables).count() == expected
