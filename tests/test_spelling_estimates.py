"""Typing errors and completed births against SQL, and on small rows worked out by hand."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir, duck
from tallystar.operators.estimates import COMPLETE_STATE_BIRTHS_SQL, complete_state_births
from tallystar.operators.spelling import LIKELY_MISSPELLINGS_SQL, likely_misspellings
from tallystar.plans import jobs

STATE = "Name string, Year int, Gender string, State string, Count bigint"


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, dataset):
    folder = data_dir(dataset)
    assert_same_rows(jobs.likely_misspellings(spark, folder), duck(folder), LIKELY_MISSPELLINGS_SQL)
    assert_same_rows(jobs.complete_state_births(spark, folder), duck(folder),
                     COMPLETE_STATE_BIRTHS_SQL, rel=1e-6)


def test_one_typing_error(spark):
    births = {"Anna": 90, "Ana": 50, "Anan": 7, "Bnna": 90, "Zoë": 5, "Zoe": 6, "Zeo": 6, "": 1,
              "J": 3, "K": 3, "Annabel": 2, "nAna": None}
    feed = spark.createDataFrame([(name, n) for name, n in births.items()] + [(None, 99)],
                                 "Name string, Count bigint")
    found = {r.Name: (r.likely_name, r.likely_births) for r in likely_misspellings(feed).collect()}
    assert found == {"Ana": ("Anna", 90), "Anan": ("Anna", 90), "Zoë": ("Zoe", 6),
                     "": ("J", 3), "nAna": ("Anna", 90)}


def test_remainders_are_shared(spark):
    states = spark.createDataFrame([(0, "anonymized", "anonymized"), (1, "AK", "Alaska"),
                                    (2, "AL", "Alabama"), (3, "AR", "Arkansas")],
                                   "Id smallint, State string, StateLong string")
    state = spark.createDataFrame([
        ("Ada", 2000, "F", "AK", 10), ("Ben", 2000, "M", "AL", 30), ("Cy", 2000, "M", "XX", 99),
        ("Cy", 2000, "M", "AL", None)], STATE)
    national = spark.createDataFrame([
        ("Ada", 2000, "F", 12), ("Di", 2000, "F", 8), ("Cy", 2000, "M", 1), ("Ed", 1900, "M", 5)],
        "Name string, Year int, Gender string, Count bigint")
    rows = {(r.Year, r.State): (r.reported, r.estimated)
            for r in complete_state_births(state, national, states).collect()}
    # Ada: 2 to AL. Di: 8 by 10 to 30, but at most 4 to AL. Cy: 1 to AK, as AL has a row.
    assert rows == {(2000, "anonymized"): (0, 2.0), (2000, "AK"): (10, 3.0), (2000, "AL"): (30, 6.0),
                    (2000, "AR"): (0, 0.0), (1900, "anonymized"): (0, 5.0), (1900, "AK"): (0, 0.0),
                    (1900, "AL"): (0, 0.0), (1900, "AR"): (0, 0.0)}


def test_names_are_summed_before_their_shares_are_spread_over_states(spark):
    states = spark.createDataFrame([(0, "anonymized", ""), (1, "AK", ""), (2, "AL", "")],
                                   "Id smallint, State string, StateLong string")
    state = spark.createDataFrame([("Ada", 2000, "F", "AK", 10), ("Bo", 2000, "M", "AL", 30)], STATE)
    national = state.drop("State")
    plan = complete_state_births(state, national, states)._jdf.queryExecution().optimizedPlan()
    below = plan.toString().split("Generate explode", 1)[1]
    grouping = below.split("Aggregate [", 1)[1].split("]", 1)[0]
    assert "Year#" in grouping and "Name#" not in grouping
