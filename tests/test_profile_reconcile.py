"""Feed profiles, validations and the reconciliation against their DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir, duck
from tallystar.operators import profile, reconcile, validation
from tallystar.plans import jobs

CASES = [
    (jobs.feed_profile, profile.FEED_PROFILE_SQL),
    (jobs.distinct_values, profile.DISTINCT_VALUES_SQL),
    (jobs.null_counts, profile.NULL_COUNTS_SQL),
    (jobs.yearly_totals, profile.YEARLY_TOTALS_SQL),
    (jobs.duplicate_feed_rows, profile.DUPLICATE_FEED_ROWS_SQL),
    (jobs.repeated_feed_keys, profile.REPEATED_FEED_KEYS_SQL),
    (jobs.state_name_diversity, profile.STATE_NAME_DIVERSITY_SQL),
    (jobs.regional_concentration, profile.REGIONAL_CONCENTRATION_SQL),
    (jobs.suppression_gap_by_year, profile.SUPPRESSION_GAP_BY_YEAR_SQL),
    (jobs.name_lifecycle, profile.NAME_LIFECYCLE_SQL),
    (jobs.name_peak_year, profile.NAME_PEAK_YEAR_SQL),
    (jobs.unisex_names, profile.UNISEX_NAMES_SQL),
    (jobs.new_names_per_year, profile.NEW_NAMES_PER_YEAR_SQL),
    (jobs.name_moving_average, profile.NAME_MOVING_AVERAGE_SQL),
    (jobs.gender_share_by_year, profile.GENDER_SHARE_BY_YEAR_SQL),
    (jobs.name_spread_by_state, profile.NAME_SPREAD_BY_STATE_SQL),
    (jobs.validate_feeds, validation.VALIDATE_FEEDS_SQL),
    (jobs.coarsen_grain, reconcile.COARSEN_GRAIN_SQL),
    (jobs.share_of_total, reconcile.SHARE_OF_TOTAL_SQL),
    (jobs.reconcile_feeds, reconcile.RECONCILE_FEEDS_SQL),
    (jobs.filter_popular, reconcile.FILTER_POPULAR_SQL),
    (jobs.filter_rare, reconcile.FILTER_RARE_SQL),
    (jobs.reconciliation_series, reconcile.RECONCILIATION_SERIES_SQL),
    (jobs.top_discrepancies, reconcile.TOP_DISCREPANCIES_SQL),
    (jobs.top_discrepancies_popular, reconcile.TOP_DISCREPANCIES_POPULAR_SQL),
    (jobs.drill_back, reconcile.DRILL_BACK_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    tables = data_dir(dataset)
    assert_same_rows(job(spark, tables), duck(tables), sql)
