"""Columns of the caller's come back unchanged, whatever their names."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallystar.llm import mixing, secret_scan

NAMES = ["_digest", "_cuts", "_hash", "_source", "_copies", "_copy", "_id", "hash", "copies",
         "cuts", "text_digest", "row", "value", "part"]


def test_columns_of_any_name_are_kept(spark):
    # The credential is made up for the test.
    docs = spark.createDataFrame(
        [(1, "a password=abcdefgh12 b", "x"), (2, None, None), (3, "c d e", "x")],
        "doc_id bigint, text string, source string").withColumns(
        {name: F.lit(i) for i, name in enumerate(NAMES)})
    own = lambda row: [row[name] for name in NAMES]
    for result in (secret_scan.redact(docs), mixing.take(docs)):
        assert result.columns == docs.columns
        rows = result.collect()
        assert rows and all(own(row) == list(range(len(NAMES))) for row in rows)
    assert {r.doc_id: r.text for r in secret_scan.redact(docs).collect()} == {
        1: "a [SECRET] b", 2: None, 3: "c d e"}
