"""Ready-to-run jobs over a folder of the workload's Parquet tables.

Every function here takes ``(spark, root)``, where ``root`` is a folder holding
``flight_searches.parquet``, ``profile_cells.parquet`` and the other tables, and
returns a DataFrame. They wire the table readers to the plans with the
workload's default parameters (``as_of`` 2026-03-31 and so on); call the plan
functions directly for other parameters.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions import binary
from wayfarer.functions.packing import NUMBER_PATTERN
from wayfarer.operators import catalog, layout
from wayfarer.operators import cells as cell_ops
from wayfarer.operators import mutations as mut
from wayfarer.plans import blend, cell_jobs, evaluation, fare_prices, fares, monitoring, profiles, publish, recommendations, reports, tickets
from wayfarer.plans.profiles import AS_OF
from wayfarer.session import new_work_dir
from wayfarer.sources import quotes
from wayfarer.sources.tables import read_table, table_path
from wayfarer.streaming import fares as fare_stream
from wayfarer.streaming import mutations as mutation_stream
from wayfarer.streaming import today_routes as today_stream

log = logging.getLogger(__name__)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- search log and route profiles -------------------------------------------------

def table_scan(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "flight_searches")


def recent_searches(spark, root):
    return profiles.recent_searches(_t(spark, root, "flight_searches"))


def normalize_cities(spark, root):
    return profiles.normalize_cities(_t(spark, root, "flight_searches"))


def decayed_scores(spark, root):
    return profiles.decayed_scores(_t(spark, root, "flight_searches"))


def route_departure_median(spark, root):
    return profiles.route_departure_median(_t(spark, root, "flight_searches"))


def route_last_cabin(spark, root):
    return profiles.route_last_cabin(_t(spark, root, "flight_searches"))


def rank_routes(spark, root):
    return profiles.ranked_routes(_t(spark, root, "flight_searches"))


def route_profiles(spark, root):
    return profiles.route_profiles(_t(spark, root, "flight_searches"))


def best_route(spark, root):
    return profiles.best_route(_t(spark, root, "flight_searches"))


def pack_routes(spark, root):
    return profiles.pack_routes(_t(spark, root, "flight_searches"))


def routes_json(spark, root):
    return profiles.routes_json(_t(spark, root, "flight_searches"))


def preview(spark, root):
    return profiles.preview(_t(spark, root, "flight_searches"))


# --- today's routes and the blend --------------------------------------------------

def today_searches(spark, root):
    return blend.today_searches(_t(spark, root, "flight_searches"))


def route_counts(spark, root):
    return blend.route_counts(_t(spark, root, "flight_searches"))


def today_routes(spark, root):
    return blend.today_routes(_t(spark, root, "flight_searches"))


def user_day_key(spark, root):
    return blend.user_day_key(_t(spark, root, "flight_searches"))


def unpack_routes(spark, root):
    return blend.unpack_routes(_t(spark, root, "profile_cells"))


def unpack_offline(spark, root):
    return blend.unpack_offline(_t(spark, root, "profile_cells"))


def union_all(spark, root):
    return blend.union_all(blend.unpack_routes(_t(spark, root, "profile_cells")),
                           blend.route_counts(_t(spark, root, "flight_searches")))


def merge_scores(spark, root):
    return blend.merge_scores(_t(spark, root, "flight_searches"), _t(spark, root, "profile_cells"))


def blended_routes(spark, root):
    return blend.blended_routes(_t(spark, root, "flight_searches"), _t(spark, root, "profile_cells"))


def user_responses(spark, root):
    return blend.user_responses(_t(spark, root, "flight_searches"), _t(spark, root, "profile_cells"))


# --- evaluation --------------------------------------------------------------------

def eligible_tickets(spark, root):
    return evaluation.eligible_tickets(_t(spark, root, "ticket_orders"), _t(spark, root, "ticket_details"))


def _predictions(spark, root):
    return blend.blended_routes(_t(spark, root, "flight_searches"), _t(spark, root, "profile_cells"))


def _buyers_predictions(spark, root):
    return evaluation.buyers_predictions(
        eligible_tickets(spark, root), _t(spark, root, "flight_searches"), _t(spark, root, "profile_cells"))


def attach_predictions(spark, root):
    return evaluation.attach_predictions(eligible_tickets(spark, root), _buyers_predictions(spark, root))


def flag_hits(spark, root):
    return evaluation.flag_hits(eligible_tickets(spark, root), _buyers_predictions(spark, root))


def hit_counts(spark, root):
    return evaluation.hit_counts(flag_hits(spark, root))


def evaluate_predictions(spark, root):
    """Run the daily evaluation: replace an evaluation table (in a fresh database) and read it back."""
    db = _fresh_database(spark)
    return evaluation.run_evaluation(
        spark, _t(spark, root, "ticket_orders"), _t(spark, root, "ticket_details"),
        _t(spark, root, "flight_searches"), _t(spark, root, "profile_cells"), table=f"{db}.evaluation")


def backtest_hit_rates(spark, root):
    return evaluation.backtest_hit_rates(
        _t(spark, root, "flight_searches"), _t(spark, root, "ticket_orders"), _t(spark, root, "ticket_details"))


# --- tickets -----------------------------------------------------------------------

#: The first and the last day (exclusive) of the flights to send delay notices for.
NOTICE_WINDOW = (dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 4, 8, tzinfo=dt.timezone.utc))


def load_ticket_history(spark, root):
    return tickets.load_ticket_history(_t(spark, root, "ticket_orders"), _t(spark, root, "ticket_details"), new_work_dir(spark, "ticket-history"))


def departing_tickets(spark, root):
    path = new_work_dir(spark, "departures")
    tickets.load_departures(_t(spark, root, "ticket_orders"), _t(spark, root, "ticket_details"), path)
    return tickets.departing_tickets(spark, path, *NOTICE_WINDOW)


def searches_before_purchase(spark, root):
    return tickets.searches_before_purchase(_t(spark, root, "ticket_orders"), _t(spark, root, "ticket_details"), _t(spark, root, "flight_searches"))


# --- cell-table reads --------------------------------------------------------------


PROFILE_COLUMNS = {"basic": ["dep", "arr", "rate"], "extra": ["segment"]}
PROFILE_FAMILIES = ["basic", "extra"]
PROFILE_QUALIFIERS = ["dep", "arr", "depdate", "cabin", "rate", "data", "offline"]


def read_columns(spark, root):
    return cell_ops.read_columns(_t(spark, root, "profile_cells"), PROFILE_COLUMNS)


def read_columns_ts(spark, root):
    return cell_ops.read_columns(_t(spark, root, "profile_cells"), PROFILE_COLUMNS, with_ts=True)


def read_families(spark, root):
    return cell_ops.read_families(_t(spark, root, "profile_cells"), PROFILE_FAMILIES)


def read_families_ts(spark, root):
    return cell_ops.read_families(_t(spark, root, "profile_cells"), PROFILE_FAMILIES, with_ts=True)


def read_raw(spark, root):
    return cell_ops.read_raw(_t(spark, root, "profile_cells"))


def scan_filtered(spark, root):
    """Rows whose newest ``basic:rate`` is a number above 1.0."""
    rate = F.when(F.col("value").rlike(NUMBER_PATTERN), F.col("value").try_cast("double"))
    predicate = (F.col("qualifier") == F.lit("rate")) & (rate > F.lit(1.0))
    return cell_ops.scan_filtered(_t(spark, root, "profile_cells"), predicate, "basic")


def scan_range(spark, root):
    """Newest basic cells of the row keys in ``['M', 'a')``."""
    rows = cell_ops.scan_range(_t(spark, root, "profile_cells"), "M", "a")
    newest = cell_ops.latest_cells(rows.where(F.col("family") == F.lit("basic")))
    return newest.select("row_key", "qualifier", "ts", "value")


def scan_versions(spark, root):
    """The table as of 2026-03-28: newest version per cell inside that day's version range."""
    return cell_ops.scan_versions(_t(spark, root, "profile_cells"), 1774656000000, 1774742400000)


def lookup_keys(spark, root):
    buyers = _t(spark, root, "ticket_orders").select(F.col("user_id").alias("userid")).distinct()
    return cell_ops.lookup_keys(buyers, _t(spark, root, "profile_cells"), "basic", ["dep", "arr", "rate"],
                                key_col="userid")


def read_wide(spark, root):
    return cell_ops.read_wide(_t(spark, root, "profile_cells"), "basic", PROFILE_QUALIFIERS)


def latest_cells(spark, root):
    return cell_ops.latest_cells(_t(spark, root, "profile_cells")).select(*cell_ops.CELL_COLUMNS)


def retain_versions(spark, root):
    return cell_ops.retain_versions(_t(spark, root, "profile_cells"), 2)


# --- cell-table writes and deletes -------------------------------------------------


def put_map(spark, root):
    muts = _t(spark, root, "cell_mutations")
    maps = cell_jobs.batch_qualifier_maps(muts, 1, "basic")
    return cell_jobs.put_map(_t(spark, root, "profile_cells"), maps, "basic", cell_jobs.RUN_VERSION)


def put_map_ts(spark, root):
    muts = _t(spark, root, "cell_mutations")
    rows = cell_jobs.batch_entries(muts, 1, "basic")
    return cell_jobs.put_entries(_t(spark, root, "profile_cells"), rows, "basic")


def put_fixed(spark, root):
    rows = cell_jobs.latest_search_values(_t(spark, root, "flight_searches"), AS_OF)
    return cell_jobs.put_fixed(_t(spark, root, "profile_cells"), rows, "basic", ["dep", "arr", "depdate"],
                               cell_jobs.RUN_VERSION)


def put_nested(spark, root):
    rows = cell_jobs.batch_nested_rows(_t(spark, root, "cell_mutations"), 1)
    new_cells, rejected = cell_jobs.put_nested(_t(spark, root, "profile_cells"), rows)
    path = new_work_dir(spark, "put-nested")
    rejected.write.parquet(f"{path}/rejected")
    log.info("put_nested: rejected rows are in %s/rejected", path)
    return new_cells


def upsert_cells(spark, root):
    return mut.upsert(_t(spark, root, "profile_cells"), _t(spark, root, "cell_mutations"))


def delete_rows(spark, root):
    return cell_jobs.delete_rows_job(_t(spark, root, "profile_cells"), _t(spark, root, "cell_mutations"))


def delete_families(spark, root):
    return cell_jobs.delete_families_job(_t(spark, root, "profile_cells"), _t(spark, root, "cell_mutations"))


def delete_columns(spark, root):
    return cell_jobs.delete_columns_job(_t(spark, root, "profile_cells"), _t(spark, root, "cell_mutations"))


def delete_cells(spark, root):
    return cell_jobs.delete_cells_job(_t(spark, root, "profile_cells"), _t(spark, root, "cell_mutations"))


def delete_versions(spark, root):
    return cell_jobs.delete_versions_job(_t(spark, root, "profile_cells"), _t(spark, root, "cell_mutations"))


def apply_cell_mutations(spark, root):
    """Apply the whole queue with progress kept in a fresh state folder under the checkpoint root."""
    state = new_work_dir(spark, "apply-cell-mutations")
    return cell_jobs.apply_mutation_queue(spark, _t(spark, root, "profile_cells"),
                                          _t(spark, root, "cell_mutations"), state).select(*cell_ops.CELL_COLUMNS)


def bulk_load_mutations(spark, root):
    path = new_work_dir(spark, "bulk-load")
    return cell_jobs.bulk_load(spark, _t(spark, root, "profile_cells"), _t(spark, root, "cell_mutations"), path)


def load_live_searches(spark, root):
    return cell_jobs.load_live_searches(spark, _t(spark, root, "flight_searches"), new_work_dir(spark, "live-searches"))


def snapshot_changes(spark, root):
    """What a run of the mutation queue changes, against a snapshot taken before it."""
    splits = layout.split_list(layout.compute_splits(_t(spark, root, "profile_cells"), 8))
    name = _profile_table(spark, root, _fresh_database(spark), splits)
    before = spark.table(catalog.snapshot_table(spark, name))
    after = cell_jobs.apply_mutation_queue(spark, spark.table(name), _t(spark, root, "cell_mutations"),
                                           new_work_dir(spark, "snapshot-changes"))
    return cell_ops.cell_changes(before, after)


# --- layout ------------------------------------------------------------------------

def sort_cells(spark, root):
    return layout.sort_cells(_t(spark, root, "profile_cells"))


def compute_splits(spark, root):
    return layout.compute_splits(_t(spark, root, "profile_cells"), 8)


def approx_split_keys(spark, root):
    return layout.approx_split_keys(_t(spark, root, "profile_cells"), 8)


def assign_ranges(spark, root):
    cells = _t(spark, root, "profile_cells")
    return layout.assign_ranges(cells, layout.compute_splits(cells, 8))


def spread_ranges(spark, root):
    cells = _t(spark, root, "profile_cells")
    return layout.spread_ranges(cells, layout.compute_splits(cells, 8), 4)


# --- fares -------------------------------------------------------------------------


FARE_DAY = AS_OF
AS_OF_HOUR = 12


def read_quotes(spark, root):
    return quotes.read_quotes(_t(spark, root, "fare_quote_lines"))


def fare_key(spark, root):
    return fares.fare_keys(_t(spark, root, "fare_quote_lines"))


def load_fare_hour(spark, root):
    """Load every quote file of the lines table into a fresh fare table and read it back."""
    table = new_work_dir(spark, "fares")
    fares.load_fare_files(spark, _t(spark, root, "fare_quote_lines"), table)
    return fares.read_fares(spark, table)


def _wide_fares(spark, root):
    return fares.fares_to_wide(fares.load_fares(_t(spark, root, "fare_quote_lines")))


def fares_to_wide(spark, root):
    return _wide_fares(spark, root).drop("depart_year")


def fares_to_tall(spark, root):
    return fares.fares_to_tall(_wide_fares(spark, root)).drop("depart_year")


def fares_as_of_hour(spark, root):
    return fares.fares_as_of_hour(fares.load_fares(_t(spark, root, "fare_quote_lines")), AS_OF_HOUR)


def flatten_fare_flights(spark, root):
    return fares.flatten_fare_flights(fares.load_fares(_t(spark, root, "fare_quote_lines")))


def cheapest_fares(spark, root):
    return fares.cheapest_fares(fares.load_fares(_t(spark, root, "fare_quote_lines")))


def flights_json(spark, root):
    return fares.flights_json(_t(spark, root, "fare_quote_lines"), FARE_DAY, "zhifei")


def fare_route_coverage(spark, root):
    return fares.fare_route_coverage(_t(spark, root, "air_routes"), _t(spark, root, "fare_quote_lines"))


def load_fare_layouts(spark, root):
    path = new_work_dir(spark, "fare-layouts")
    layouts = fares.fare_layouts(fares.load_fares(_t(spark, root, "fare_quote_lines")))
    return fares.write_layouts(layouts, path).drop("depart_year")


def fare_price_changes(spark, root):
    return fare_prices.price_changes(_t(spark, root, "fare_watch_lines"))


def searched_fare_alerts(spark, root):
    return fare_prices.searched_fare_alerts(_t(spark, root, "flight_searches"), _t(spark, root, "fare_watch_lines"))


def priced_recommendations(spark, root):
    """The cheapest current fare of every route recommended to a user."""
    return fare_prices.with_cheapest_fare(_predictions(spark, root), cheapest_fares(spark, root))


# --- catalog tables ----------------------------------------------------------------


CELL_FAMILIES = ["basic", "extra"]


def _fresh_database(spark) -> str:
    name = f"wayfarer_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def _profile_table(spark, root, db, splits=None):
    name = f"{db}.profile"
    catalog.create_cell_table(spark, name, CELL_FAMILIES, 3, splits)
    catalog.write_cells(_t(spark, root, "profile_cells"), name)
    return name


def replace_table(spark, root):
    db = _fresh_database(spark)
    name = f"{db}.route_profiles"
    return catalog.replace_table(profiles.route_profiles(_t(spark, root, "flight_searches")), name)


def snapshot_table(spark, root):
    db = _fresh_database(spark)
    source = f"{db}.profile_cells"
    _t(spark, root, "profile_cells").write.format("parquet").saveAsTable(source)
    snap = catalog.snapshot_table(spark, source)
    return spark.table(snap).select(*cell_ops.CELL_COLUMNS)


def check_table(spark, root):
    db = _fresh_database(spark)
    _profile_table(spark, root, db)
    results = [(t, catalog.check_table(spark, f"{db}.{t}", fams))
               for t, fams in [("profile", ["basic"]), ("no_such_table", ["basic"])]]
    return spark.createDataFrame(results, "table_name string, exists boolean")


def truncate_table(spark, root):
    db = _fresh_database(spark)
    cells = _t(spark, root, "profile_cells")
    splits = layout.split_list(layout.compute_splits(cells, 8))
    name = _profile_table(spark, root, db, splits)
    catalog.truncate_table(spark, name, preserve_splits=True)
    return spark.table(name).select(*cell_ops.CELL_COLUMNS)


def drop_table(spark, root):
    db = _fresh_database(spark)
    _profile_table(spark, root, db)
    calls = []
    for i, t in enumerate(["profile", "profile", "no_such_table"], start=1):
        existed = catalog.drop_table(spark, f"{db}.{t}")
        calls.append((i, t, existed, catalog.table_exists(spark, f"{db}.{t}")))
    return spark.createDataFrame(calls, "call_no int, table_name string, existed boolean, exists_after boolean")


# --- publishing and typed cells ----------------------------------------------------

def train_publish_profiles(spark, root):
    db = _fresh_database(spark)
    out = new_work_dir(spark, "publish")
    return publish.train_publish_profiles(spark, _t(spark, root, "flight_searches"), _t(spark, root, "profile_cells"),
                                          AS_OF, cell_jobs.RUN_VERSION, f"{db}.profiles", out)


def merge_best_routes(spark, root):
    """Every user's best route of the day's run, or else the stored one, also written as cells."""
    return publish.run_best_routes(spark, _t(spark, root, "flight_searches"), _t(spark, root, "profile_cells"),
                                   AS_OF, cell_jobs.RUN_VERSION, new_work_dir(spark, "best-routes"))


def _best_with_count(spark, root):
    routes = profiles.route_profiles(_t(spark, root, "flight_searches"))
    per_user = routes.groupBy("userid").agg(
        F.min_by(F.struct("dep", "arr", "depdate", "cabin", "rate"), "rank").alias("b"),
        F.count(F.lit(1)).cast("int").alias("n"))
    return per_user.select("userid", "b.*", "n")


def encode_cells(spark, root):
    return publish.encode_cells(_best_with_count(spark, root))


def decode_cells(spark, root):
    return publish.decode_cells(publish.encode_cells(_best_with_count(spark, root)))


def custom_cell_types(spark, root):
    """Stored profiles written through caller conversions (binary keys and qualifiers, typed values) and read back."""
    from wayfarer.functions.dates import parse_day

    wide = cell_ops.read_wide(_t(spark, root, "profile_cells"), "basic", ["dep", "arr", "depdate", "cabin", "rate"])
    typed = wide.select("row_key", "dep", "arr", parse_day("depdate").alias("depdate"), "cabin",
                        publish.parse_rate(F.col("rate")).alias("rate"))
    writers = {"dep": binary.encode_string, "arr": binary.encode_string, "depdate": binary.ENCODERS["date"],
               "cabin": binary.encode_string, "rate": binary.encode_double}
    readers = {"dep": binary.decode_string, "arr": binary.decode_string, "depdate": binary.DECODERS["date"],
               "cabin": binary.decode_string, "rate": binary.decode_double}
    cells = publish.write_with(typed, binary.encode_string, writers, "basic", qualifier_writer=binary.encode_string)
    return publish.read_with(cells, binary.decode_string, readers, qualifier_writer=binary.encode_string)


def profile_report(spark, root):
    path = new_work_dir(spark, "profile-report")
    log.info("profile_report: %d profiles", publish.report_profiles(_t(spark, root, "profile_cells"), path))
    return spark.read.parquet(path)


def row_counts(spark, root):
    return reports.row_counts(_t(spark, root, "flight_searches"), _t(spark, root, "profile_cells"),
                              _t(spark, root, "fare_quote_lines"))


# --- streaming ---------------------------------------------------------------------


def stream_today_routes(spark, root):
    state = new_work_dir(spark, "stream-today-routes")
    return today_stream.run_to_date(spark, table_path(root, "flight_searches"), state, AS_OF)


def stream_apply_mutations(spark, root):
    state = new_work_dir(spark, "stream-mutations")
    return mutation_stream.run_to_end(spark, table_path(root, "cell_mutations"), _t(spark, root, "profile_cells"),
                                      state).select(*cell_ops.CELL_COLUMNS)


def stream_fare_load(spark, root):
    table = new_work_dir(spark, "stream-fares")
    return fare_stream.run_to_end(spark, table_path(root, "fare_quote_lines"), table)


# --- monitoring --------------------------------------------------------------------


def fare_lead_curve(spark, root):
    return monitoring.fare_lead_curve(fares.load_fares(_t(spark, root, "fare_quote_lines")))


def profile_changes(spark, root):
    return monitoring.profile_changes(profiles.route_profiles(_t(spark, root, "flight_searches")),
                                      _t(spark, root, "profile_cells"))


def profile_drift(spark, root):
    searches = _t(spark, root, "flight_searches")
    return monitoring.profile_drift(profiles.route_profiles(searches, AS_OF - dt.timedelta(days=1)), profiles.route_profiles(searches))


def route_searches_by_hour(spark, root):
    return monitoring.route_searches_by_hour(_t(spark, root, "flight_searches"))


# --- upkeep and recommendations ----------------------------------------------------

#: The first day of the purchases to predict.
PURCHASES_FROM = dt.date(2026, 3, 25)


#: The moment of the ageing run, 2026-03-31 12:00 UTC in epoch ms.
AGEING_VERSION = 1774958400000


def age_profiles(spark, root):
    return publish.age_profiles(spark, _t(spark, root, "profile_cells"), AS_OF, AGEING_VERSION, new_work_dir(spark, "aged-profiles"))


def suggest_new_routes(spark, root):
    return recommendations.suggest_new_routes(_t(spark, root, "flight_searches"), _t(spark, root, "air_routes"))


def predict_purchases(spark, root):
    """Train on the week before, predict the next one, and log how well both rankings do."""
    searches, orders, details = (_t(spark, root, name) for name in ("flight_searches", "ticket_orders", "ticket_details"))
    model = recommendations.train_purchase_model(searches, orders, details, PURCHASES_FROM, new_work_dir(spark, "purchase-model"))
    predicted = recommendations.predict_purchases(model, searches, PURCHASES_FROM)
    known = recommendations.with_purchases(predicted, orders, details, PURCHASES_FROM)
    log.info("predict_purchases: ranking shares %s", recommendations.ranking_shares(known))
    return known.select("userid", "dep", "arr", "p", "bought")
