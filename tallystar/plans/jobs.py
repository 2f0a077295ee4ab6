"""One job per warehouse question: each takes a session and the folder of input tables.

The folder holds one ``<table>.parquet`` per table (feeds, landed files, manifests and
the star). Jobs that write (staging, loads, landing) keep their output in a fresh
warehouse under the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators import (
    approx, constraints, dimensions, estimates, facts, profile, reconcile, reports, spelling,
    trends, validation,
)
from tallystar.operators.keys import assign_ids, max_id
from tallystar.plans import deliveries, loads, revisions, versions
from tallystar.plans.warehouse import Warehouse, warehouse_over
from tallystar.session import scratch_path
from tallystar.sources import exports, landing
from tallystar.sources.tables import (
    NATIONAL_FEED, STATE_FEED, read_feeds, read_named, read_star, state_seed, table_path,
)
from tallystar.streaming import jobs as streams


# Dashboard ---------------------------------------------------------------------------

def star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with name, origin, gender, state and date attached, as dashboards read them."""
    return reports.star_view(read_star(spark, tables_dir))


def slice_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slicer the dashboard opens with: girls in CA, NY and anonymized, 1950s."""
    return reports.slice_star_of(read_star(spark, tables_dir),
                                 states=["CA", "NY", "anonymized"], genders=["F"],
                                 date_from=date(1950, 1, 1), date_to=date(1959, 12, 31))


def births_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Births per fact date across all states, for the trend chart."""
    return reports.births_over_time(read_named(spark, tables_dir, "name_facts"))


def births_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Births per state with its full name for a map; anonymized counts keep their own row."""
    return reports.births_by_state(read_star(spark, tables_dir))


def births_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Births per state and year, for a map over time."""
    return reports.births_by_state_year(read_star(spark, tables_dir))


def origin_births_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Births and distinct names per year and origin tag."""
    return reports.origin_births_by_year(read_star(spark, tables_dir))


def trending_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten names per year and gender with the change from the previous year."""
    return reports.trending_names(read_star(spark, tables_dir), k=10)


def top_names_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most given names per state, year and gender."""
    return reports.top_names_by_state_year(read_star(spark, tables_dir), k=5)


def name_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name's popularity rank per year and gender; ties share a rank."""
    return reports.name_rank_history(read_star(spark, tables_dir))


def year_over_year_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Births per year and the growth from the previous calendar year."""
    return reports.year_over_year_growth(read_named(spark, tables_dir, "name_facts"))


def anonymized_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, state births against anonymized (backfilled) births."""
    return reports.anonymized_share_by_year(read_star(spark, tables_dir))


def gender_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and year, female and male births and the female share."""
    return profile.gender_share_by_year(*_feeds(spark, tables_dir))


def origin_list_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each origin-list name, how often listed, and whether the dimension holds it."""
    return dimensions.list_coverage(read_named(spark, tables_dir, "name_dim"),
                                    read_named(spark, tables_dir, "origin_names"))


# Profiles and validations of the feeds ------------------------------------------------

def _feeds(spark: SparkSession, tables_dir: str):
    return (read_named(spark, tables_dir, "state_name_counts"),
            read_named(spark, tables_dir, "national_name_counts"))


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, year span, distinct genders and total births of each feed."""
    return profile.feed_profile(*_feeds(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's distinct gender codes, null included, with row counts."""
    return profile.distinct_values(*_feeds(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in every column of each feed."""
    return profile.feed_null_counts(*_feeds(spark, tables_dir))


def yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Births per year of each feed."""
    return profile.yearly_totals(*_feeds(spark, tables_dir))


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once, identical in every column."""
    return profile.duplicate_rows(*_feeds(spark, tables_dir))


def repeated_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grain keys carried by several rows, with the spread of their counts."""
    return profile.repeated_keys(*_feeds(spark, tables_dir))


def state_name_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and year: distinct names, births, the top name's share."""
    return profile.state_name_diversity(read_named(spark, tables_dir, "state_name_counts"))


def regional_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: its total, its top state and that state's share."""
    return profile.regional_concentration(read_named(spark, tables_dir, "state_name_counts"))


def suppression_gap_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, how far state births fall short of national births."""
    return profile.suppression_gap_by_year(*_feeds(spark, tables_dir))


def name_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name and gender: first and last year, years present, total births."""
    return profile.name_lifecycle(read_named(spark, tables_dir, "national_name_counts"))


def name_peak_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name and gender: the peak year and its share of that year's births."""
    return profile.name_peak_year(read_named(spark, tables_dir, "national_name_counts"))


def unisex_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names given to girls and boys, with the female share of their births."""
    return profile.unisex_names(read_named(spark, tables_dir, "national_name_counts"))


def new_names_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names debuting each year and their births in that year."""
    return profile.new_names_per_year(read_named(spark, tables_dir, "national_name_counts"))


def name_spread_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name and state: first year there, first year nationally, and the lag."""
    return profile.name_spread_by_state(*_feeds(spark, tables_dir))


def name_share_change_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and decade, the names whose share of births grew most."""
    return trends.share_changes(*_feeds(spark, tables_dir))


def name_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-year moving average of national births per name and gender."""
    return profile.name_moving_average(read_named(spark, tables_dir, "national_name_counts"))


def validate_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the three feeds that break a rule; counts per feed and rule are written too."""
    root = scratch_path(spark, "validate_feeds")
    broken = _materialize(spark, validation.broken_rows(
        read_feeds(spark, tables_dir), read_named(spark, tables_dir, "gender_dim"),
        read_named(spark, tables_dir, "state_dim")), f"{root}/broken")
    validation.rows_per_rule(broken).write.parquet(f"{root}/rows_per_rule")
    return broken


# Reconciliation of the two feeds ------------------------------------------------------

def _reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.reconcile(*_feeds(spark, tables_dir))


def coarsen_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state feed summed to national grain (name, year, gender)."""
    return reconcile.coarsen_grain(read_named(spark, tables_dir, "state_name_counts"))


def share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each national row's share of the national total."""
    return reconcile.share_of_total(read_named(spark, tables_dir, "national_name_counts"))


def reconcile_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds compared by share of their own totals at national grain."""
    return _reconciled(spark, tables_dir)


def filter_popular(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled rows whose national count is above 255."""
    return reconcile.filter_popular(_reconciled(spark, tables_dir))


def filter_rare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled rows whose national count is below 250."""
    return reconcile.filter_rare(_reconciled(spark, tables_dir))


def reconciliation_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points of the three reconciliation plots."""
    return reconcile.reconciliation_series(_reconciled(spark, tables_dir))


def top_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest share discrepancies between the feeds."""
    return reconcile.top_discrepancies(_reconciled(spark, tables_dir))


def top_discrepancies_popular(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest share discrepancies among popular names."""
    return reconcile.top_discrepancies(reconcile.filter_popular(_reconciled(spark, tables_dir)))


def drill_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows of both feeds behind the ten largest discrepancies."""
    state, national = _feeds(spark, tables_dir)
    # Ten keys, stored so that both feeds are filtered by them without reconciling again.
    keys = _materialize(spark, reconcile.top_discrepancies(reconcile.reconcile(state, national))
                        .select(*reconcile.GRAIN), f"{scratch_path(spark, 'drill_back')}/keys")
    return reconcile.drill_back(state, national, keys)


# Staging and loads -------------------------------------------------------------------

def _warehouse(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    """A fresh warehouse in shared storage whose star starts from the given tables."""
    return loads.prepare(warehouse_over(spark, scratch_path(spark, label), tables_dir))


def stage_state_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the state feed as raw_StateNames; write rows without name or year as rejects."""
    wh = _warehouse(spark, tables_dir, "stage_state_feed")
    return loads.stage(wh, "StateNames", read_named(spark, tables_dir, "state_name_counts"))


def stage_national_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the national feed as raw_NationalNames; write rejects."""
    wh = _warehouse(spark, tables_dir, "stage_national_feed")
    return loads.stage(wh, "NationalNames",
                       read_named(spark, tables_dir, "national_name_counts"))


def stage_origin_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the origin list as raw_data."""
    wh = _warehouse(spark, tables_dir, "stage_origin_list")
    return loads.stage(wh, "data", read_named(spark, tables_dir, "origin_names"))


def load_name_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the state feed's unseen names with new ids; return the whole dimension."""
    wh = _warehouse(spark, tables_dir, "load_name_dimension")
    loads.register_names(wh, read_named(spark, tables_dir, "state_name_counts"))
    return wh.read("name_dim")


def load_state_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register names, then append state facts for years with no fact yet."""
    wh = _warehouse(spark, tables_dir, "load_state_facts")
    state = read_named(spark, tables_dir, "state_name_counts")
    loads.register_names(wh, state)
    return loads.load_state_facts(wh, state, guard="period")


def resume_interrupted_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register names, then append state facts for grain keys still missing."""
    wh = _warehouse(spark, tables_dir, "resume_interrupted_load")
    state = read_named(spark, tables_dir, "state_name_counts")
    loads.register_names(wh, state)
    return loads.load_state_facts(wh, state, guard="grain")


def state_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State rows the load drops, with the first reason that applies."""
    return facts.state_rejects(read_named(spark, tables_dir, "state_name_counts"),
                               read_star(spark, tables_dir))


def _backfill(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    wh = _warehouse(spark, tables_dir, f"backfill_{mode}")
    state = read_named(spark, tables_dir, "state_name_counts")
    loads.register_names(wh, state)
    loads.load_state_facts(wh, state, guard="period")
    national = read_named(spark, tables_dir, "national_name_counts")
    return loads.backfill_national_facts(wh, national, mode=mode)


def backfill_national_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the state load, backfill national totals for uncovered groups."""
    return _backfill(spark, tables_dir, "uncovered")


def backfill_national_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the state load, backfill uncovered groups and positive remainders."""
    return _backfill(spark, tables_dir, "residual")


def register_national_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the state names, add national-only names; return the new members."""
    wh = _warehouse(spark, tables_dir, "register_national_names")
    loads.register_names(wh, read_named(spark, tables_dir, "state_name_counts"))
    return loads.register_names(wh, read_named(spark, tables_dir, "national_name_counts"),
                                longest=None)


def tag_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag dimension names found on the origin list, in a new snapshot."""
    wh = _warehouse(spark, tables_dir, "tag_origin")
    return loads.tag_origin(wh, read_named(spark, tables_dir, "origin_names"))


def merge_feed_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register names, then correct, add and merge facts by the state feed's newest counts."""
    wh = _warehouse(spark, tables_dir, "merge_feed_revisions")
    state = read_named(spark, tables_dir, "state_name_counts")
    loads.register_names(wh, state)
    return revisions.merge_feed_revisions(wh, state)


def name_dimension_history(spark: SparkSession, tables_dir: str,
                           load_date: date = date(2025, 1, 1)) -> DataFrame:
    """Register and tag names, keeping the version of each name that a new tag replaces."""
    wh = _warehouse(spark, tables_dir, "name_dimension_history")
    return revisions.load_names_with_history(
        wh, read_named(spark, tables_dir, "state_name_counts"),
        read_named(spark, tables_dir, "origin_names"), load_date)


def upsert_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the seeded state members into the state dimension."""
    wh = _warehouse(spark, tables_dir, "upsert_dimension")
    return loads.upsert_dimension(wh, "state_dim", state_seed(spark))


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids the national feed's unseen names would get, in code-point order."""
    dim = read_named(spark, tables_dir, "name_dim")
    new = dimensions.new_members(read_named(spark, tables_dir, "national_name_counts"), dim)
    return assign_ids(new, max_id(dim), [F.col("Name").asc()]).select("Name", "Id")


def national_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National counts summed by name id, year date and gender id."""
    return facts.national_totals(read_named(spark, tables_dir, "national_name_counts"),
                                 read_named(spark, tables_dir, "name_dim"))


def loaded_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing fact counts summed over all states by name, date and gender."""
    return facts.loaded_totals(read_named(spark, tables_dir, "name_facts"))


def feed_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose current state-feed sums differ from what was loaded."""
    return facts.feed_version_diff(read_named(spark, tables_dir, "state_name_counts"),
                                   read_star(spark, tables_dir))


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole load in data order; returns row counts of the star tables."""
    wh = _warehouse(spark, tables_dir, "load_warehouse")
    return loads.load_warehouse(wh, read_feeds(spark, tables_dir))


def load_landed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first warehouse from landed files: facts with the labels of their dimensions."""
    wh = loads.create_star(Warehouse(spark, scratch_path(spark, "load_landed_deliveries")),
                           read_named(spark, tables_dir, "gender_dim"),
                           read_named(spark, tables_dir, "state_dim"))
    view = deliveries.load_deliveries(wh, *_landing(spark, tables_dir),
                                      read_named(spark, tables_dir, "origin_names"))
    return view.select("Name", "Origin", "Gender", "State", "Date", "Count")


def load_prepared_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`load_landed_deliveries`, with every feed cleaned and checked before staging."""
    wh = loads.create_star(Warehouse(spark, scratch_path(spark, "load_prepared_deliveries")),
                           read_named(spark, tables_dir, "gender_dim"),
                           read_named(spark, tables_dir, "state_dim"))
    untrimmed = {"name_untrimmed": F.col("Name") != F.trim("Name"), "name_empty": F.col("Name") == ""}
    feeds = ("state", "national", "origins")
    view = deliveries.load_deliveries(
        wh, *_landing(spark, tables_dir), read_named(spark, tables_dir, "origin_names"),
        steps=dict.fromkeys(feeds, deliveries.clean_text), rules=dict.fromkeys(feeds, untrimmed))
    return view.select("Name", "Origin", "Gender", "State", "Date", "Count")


def version_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each delivered feed file with the time it was valid."""
    store = Warehouse(spark, scratch_path(spark, "version_landed_files"))
    return versions.keep_versions(store, *_landing(spark, tables_dir))


def likely_misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the state feed that are one typing error away from a more common one."""
    return spelling.likely_misspellings(read_named(spark, tables_dir, "state_name_counts"))


def complete_state_births(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Births per state and year with an estimate of the suppressed ones."""
    return estimates.complete_state_births(*(read_named(spark, tables_dir, name) for name in (
        "state_name_counts", "national_name_counts", "state_dim")))


# Landing zone -------------------------------------------------------------------------

def _landing(spark: SparkSession, tables_dir: str):
    return (read_named(spark, tables_dir, "landed_files"),
            read_named(spark, tables_dir, "manifest_lines"))


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 of every landed file as stored."""
    return landing.file_checksums(read_named(spark, tables_dir, "landed_files"))


def manifest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current or stale for every plain landed file, per its folder's manifest."""
    return landing.manifest_changes(*_landing(spark, tables_dir))


def land_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack every delivery's expected files into the landing unzip folder."""
    root = scratch_path(spark, "land_archives")
    unpacked = landing.unpack(read_named(spark, tables_dir, "landed_files"),
                              out_dir=f"{root}/landing/unzip")
    return _materialize(spark, unpacked, f"{root}/unpacked")


def refresh_landing_zone(spark: SparkSession, tables_dir: str, strict: bool = False
                         ) -> DataFrame:
    """Unpack, check every expected file against its folder's manifest, report failures."""
    root = scratch_path(spark, "refresh_landing_zone")
    landed, lines = _landing(spark, tables_dir)
    refreshed = _materialize(
        spark, landing.refresh(landed, lines, out_dir=f"{root}/landing/unzip"),
        f"{root}/status")
    landing.failures(refreshed, lines).write.parquet(f"{root}/not_current")
    if strict:
        landing.check_strict(refreshed)
    return refreshed


def integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected files that are not current, with the reason."""
    landed, lines = _landing(spark, tables_dir)
    return landing.failures(landing.refresh(landed, lines), lines)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every landed national feed file."""
    landed = read_named(spark, tables_dir, "landed_files")
    files = landed.where(F.col("path").endswith("/NationalNames.csv"))
    return landing.parse_landed_csv(files, NATIONAL_FEED)


# Checks and exports -----------------------------------------------------------------

def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, null, reference, domain and length violations of the star."""
    return constraints.violations(read_star(spark, tables_dir))


def delimited_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the state feed as bulk-loader text and return it read back."""
    path = f"{scratch_path(spark, 'delimited_export')}/raw_StateNames"
    exports.write_delimited(read_named(spark, tables_dir, "state_name_counts"), path)
    return exports.read_delimited(spark, path, STATE_FEED)


# Approximate tiles ------------------------------------------------------------------

def approx_distinct_names_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct names per state and year."""
    return approx.approx_distinct_names(read_named(spark, tables_dir, "state_name_counts"))


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of national counts per year."""
    return approx.approx_count_quantiles(read_named(spark, tables_dir, "national_name_counts"))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names holding at least half a percent of a year's national births."""
    return approx.heavy_hitters(read_named(spark, tables_dir, "national_name_counts"))


# Streams ------------------------------------------------------------------------------

def stream_yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running births per state and year with the state feed read as a stream."""
    root = scratch_path(spark, "stream_yearly_totals")
    query = streams.start_yearly_totals(spark, table_path(tables_dir, "state_name_counts"),
                                        f"{root}/sink", f"{root}/checkpoint")
    query.awaitTermination()
    return streams.latest_totals(spark, f"{root}/sink")


def stream_state_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State facts loaded continuously from the streamed feed (grain guard)."""
    root = scratch_path(spark, "stream_state_feed_load")
    wh = warehouse_over(spark, f"{root}/warehouse", tables_dir)
    query = streams.start_state_feed_load(spark, table_path(tables_dir, "state_name_counts"),
                                          wh, f"{root}/checkpoint")
    query.awaitTermination()
    return streams.streamed_facts(wh)


def stream_landing_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing zone status with landed files and manifest lines read as streams."""
    root = scratch_path(spark, "stream_landing_refresh")
    for query in streams.start_landing_refresh(
            spark, table_path(tables_dir, "landed_files"),
            table_path(tables_dir, "manifest_lines"), f"{root}/sink", f"{root}/checkpoint",
            out_dir=f"{root}/landing/unzip"):
        query.awaitTermination()
    return streams.landing_status(spark, f"{root}/sink")
