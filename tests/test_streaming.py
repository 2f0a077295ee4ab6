"""Streams: final results equal the batch answers, and restarts neither lose nor double."""

from __future__ import annotations

import os

import pytest

from compare import data_dir
from tallystar.plans import jobs


def test_landing_stream_equals_batch_refresh(spark):
    tables = data_dir("odd")
    assert sorted(jobs.stream_landing_refresh(spark, tables).collect()) == \
        sorted(jobs.refresh_landing_zone(spark, tables).collect())


def _split(spark, tables, name, root, parts):
    """Write table ``name`` as ``parts`` files in ``root/in``; return the file paths."""
    folder = f"{root}/all_{name}"
    df = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    df.repartition(parts).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _arrive(files, inbox):
    os.makedirs(inbox, exist_ok=True)
    for path in files:
        os.link(path, os.path.join(inbox, os.path.basename(path)))
