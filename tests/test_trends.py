"""Share changes from one decade to the next, worked out by hand."""

from __future__ import annotations

import pytest

from tallystar.operators.trends import share_changes

FEED = "Name string, Year int, Gender string, Count bigint"


def test_share_changes(spark):
    state = spark.createDataFrame([
        ("Ada", 1950, "F", 30, "CA"), ("Ben", 1959, "M", 70, "CA"),
        ("Ada", 1960, "F", 40, "CA"), ("Ada", 1961, "M", 10, "CA"), ("Cy", 1969, "M", 20, "CA"),
        ("Di", 1969, "F", 20, "CA"), ("Ben", 1965, "M", 10, "CA"), ("Ben", 1965, "M", None, "CA"),
        ("Ada", 1980, "F", 9, "CA"),  # no births in the decade before
        ("Ada", None, "F", 9, "CA"), (None, 1960, "F", 9, "CA"), ("Ada", 1960, "F", 9, None),
    ], FEED + ", State string")
    national = spark.createDataFrame([
        ("Ada", 1955, "F", 50), ("Ben", 1955, "M", 50), ("Ada", 1965, "F", 25),
        ("Cy", 1965, "M", 75)], FEED)
    rows = [tuple(r) for r in share_changes(state, national).orderBy("rank").collect()]
    # 1950s: Ada .3, Ben .7; 1960s: Ada .5, Cy .2, Di .2, Ben .1. Nationally Ada .5 to .25.
    assert rows == [("CA", 1960, 1, "Ada", pytest.approx(0.2), pytest.approx(-0.25)),
                    ("CA", 1960, 2, "Cy", pytest.approx(0.2), pytest.approx(0.75)),
                    ("CA", 1960, 3, "Di", pytest.approx(0.2), pytest.approx(0.0))]
    [*_] = share_changes(state, national.limit(0)).collect()
