"""Jobs bound to a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``ontime_lines``, ``coupon_lines``, ``lookups``, ``itinerary_store``) and
returns the job's result as a DataFrame.  Jobs that publish tables or write
text write under a fresh folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    delays,
    demand,
    history,
    ingest,
    itineraries,
    network,
    popularity,
    prediction,
    rankings,
    results,
    traffic,
    trips,
)
from skyledger.sources.sinks import materialize, new_work_dir
from skyledger.sources.tables import read_lines, read_table


def flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder, "ontime_lines")


def coupon_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder, "coupon_lines")


def flights(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_flights(flight_lines(spark, folder))


def coupons(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_coupons(coupon_lines(spark, folder))


# ingest and line quality


def ingest_flights(spark, folder):
    return flights(spark, folder)


def ingest_coupons(spark, folder):
    return coupons(spark, folder)


def flight_line_quarantine(spark, folder, root=None):
    """Write the flights and quarantine tables below ``root``, by default a
    new scratch folder, and return the quarantine table."""
    root = root or new_work_dir(spark, "checked-lines")
    ingest.write_checked_lines(flight_lines(spark, folder), root)
    return ingest.read_checked_lines(spark, root)[1]


def build_flight_history(spark, folder, root=None):
    """Write the flight history and its quarantine table below ``root``, by
    default a new scratch folder, and return the history."""
    return history.write_flight_history(flight_lines(spark, folder), root or new_work_dir(spark, "history"))


def monthly_service_report(spark, folder):
    return history.monthly_service_report(history.flight_history(flight_lines(spark, folder)))


def route_delay_exposure(spark, folder):
    return demand.route_delay_exposure(coupons(spark, folder), flights(spark, folder))


def booked_connections(spark, folder):
    return demand.booked_connections(coupon_lines(spark, folder), best_itineraries(spark, folder))


def file_ingest_summary(spark, folder):
    return ingest.file_ingest_summary(flight_lines(spark, folder))


def duplicate_flight_lines(spark, folder):
    return ingest.duplicate_flight_lines(flight_lines(spark, folder))


def duplicate_coupon_lines(spark, folder):
    return ingest.duplicate_coupon_lines(coupon_lines(spark, folder))


# delay policies and statistics


def delay_policy_totals(spark, folder):
    return delays.delay_policy_totals(flights(spark, folder))


def delay_policy_coverage(spark, folder):
    return delays.delay_policy_coverage(flights(spark, folder))


def policy_mean_gap_by_origin_carrier(spark, folder):
    return delays.policy_mean_gap_by_origin_carrier(flights(spark, folder))


def carrier_delay_cause_breakdown(spark, folder):
    return delays.carrier_delay_cause_breakdown(flights(spark, folder))


def departure_hour_delay_profile(spark, folder):
    return delays.departure_hour_delay_profile(flights(spark, folder))


def approx_delay_quantiles_by_carrier(spark, folder):
    return delays.approx_delay_quantiles_by_carrier(flights(spark, folder))


def approx_delay_quantiles_by_origin(spark, folder):
    return delays.approx_delay_quantiles_by_origin(flights(spark, folder))


# rankings


def best_carriers(spark, folder):
    return rankings.best_carriers(flights(spark, folder))


def best_carriers_by_origin(spark, folder):
    return rankings.best_carriers_by_origin(flights(spark, folder))


def best_destinations_by_origin(spark, folder):
    return rankings.best_destinations_by_origin(flights(spark, folder))


def best_carriers_by_route(spark, folder):
    return rankings.best_carriers_by_route(flights(spark, folder))


def monthly_best_carriers(spark, folder):
    return rankings.monthly_best_carriers(flights(spark, folder))


# traffic


def route_flight_counts(spark, folder):
    return traffic.route_flight_counts(flights(spark, folder))


def carrier_route_coverage(spark, folder):
    return traffic.carrier_route_coverage(flights(spark, folder))


def daily_origin_departures(spark, folder):
    return traffic.daily_origin_departures(flights(spark, folder))


def approx_distinct_routes_by_carrier(spark, folder):
    return traffic.approx_distinct_routes_by_carrier(flights(spark, folder))


def approx_distinct_destinations_by_origin(spark, folder):
    return traffic.approx_distinct_destinations_by_origin(flights(spark, folder))


# coupon popularity


def top_airports(spark, folder):
    return popularity.top_airports(coupons(spark, folder))


def airport_popularity(spark, folder):
    return popularity.airport_popularity(coupons(spark, folder))


def popularity_distribution(spark, folder):
    return popularity.popularity_distribution(coupons(spark, folder))


def zipf_exponent_fit(spark, folder):
    return popularity.zipf_exponent_fit(coupons(spark, folder))


def busiest_coupon_routes(spark, folder):
    return popularity.busiest_coupon_routes(coupons(spark, folder))


def airport_departure_arrival_balance(spark, folder):
    return popularity.airport_departure_arrival_balance(coupons(spark, folder))


def approx_heavy_hitter_airports(spark, folder):
    return popularity.approx_heavy_hitter_airports(coupons(spark, folder))


# itineraries


def best_itineraries(spark, folder):
    return itineraries.best_itineraries(flights(spark, folder))


def best_legs_per_day(spark, folder):
    return itineraries.best_legs_per_day(flights(spark, folder))


def connecting_leg_pairs(spark, folder):
    return itineraries.connecting_leg_pairs(flights(spark, folder))


def best_itineraries_top5(spark, folder):
    return itineraries.best_itineraries_top5(flights(spark, folder))


def round_trip_itineraries(spark, folder):
    return itineraries.round_trip_itineraries(best_itineraries(spark, folder))


def best_connecting_airports(spark, folder):
    return itineraries.best_connecting_airports(best_itineraries(spark, folder))


def hub_connection_counts(spark, folder):
    return itineraries.hub_connection_counts(best_itineraries(spark, folder))


def interline_itinerary_share(spark, folder):
    return itineraries.interline_itinerary_share(best_itineraries(spark, folder))


def upsert_itineraries_rows(spark, folder):
    """The itinerary table an upsert would leave, computed without writing
    (``upsert_itineraries`` writes it)."""
    return itineraries.merge_itineraries(read_table(spark, folder, "itinerary_store"), best_itineraries(spark, folder))


def stale_itinerary_rows(spark, folder):
    return itineraries.stale_itinerary_rows(read_table(spark, folder, "itinerary_store"), best_itineraries(spark, folder))


# network


def reachable_airports(spark, folder):
    return network.reachable_airports(flights(spark, folder))


def min_legs_from_hub(spark, folder):
    return network.min_legs_from_hub(flights(spark, folder))


def airport_pagerank(spark, folder):
    return network.airport_pagerank(flights(spark, folder))


def delay_prediction(spark, folder):
    return prediction.delay_prediction(flights(spark, folder))


# result tables and lookups


def _work(spark, purpose):
    return new_work_dir(spark, purpose)


def upsert_itineraries(spark, folder):
    """Upsert fresh itineraries into an itinerary table seeded from the store."""
    root = _work(spark, "tables")
    stored = read_table(spark, folder, "itinerary_store")
    return results.upsert_connections(spark, root, stored, itineraries.legs(flights(spark, folder)))


def rebuild_result_tables(spark, folder, root=None, database=None):
    """Republish all result tables below ``root``, by default a new scratch
    folder; see ``results.rebuild_result_tables`` for ``database``."""
    root = root or _work(spark, "tables")
    stored = read_table(spark, folder, "itinerary_store")
    return results.rebuild_result_tables(spark, flights(spark, folder), stored, root, database)


def count_results(spark, folder, root=None):
    """Rows of each table published below ``root``; without ``root`` the
    tables are first built in a scratch folder."""
    if root is None:
        root = _work(spark, "tables")
        rebuild_result_tables(spark, folder, root)
    return results.count_results(results.published_tables(spark, root))


def export_rankings_text(spark, folder):
    path = _work(spark, "export") + "/carriers_by_origin"
    return results.export_rankings_text(spark, best_carriers_by_origin(spark, folder), path)


def lookup_log(spark, folder):
    return read_table(spark, folder, "lookups")


def carrier_on_time_share(spark, folder):
    return delays.carrier_on_time_share(flights(spark, folder))


def carrier_delay_like_for_like(spark, folder):
    return delays.carrier_delay_like_for_like(flights(spark, folder))


# booked trips


def build_ticket_trips(spark, folder, root=None):
    """Write the trips and the quarantine table below ``root``, by default a
    new scratch folder, and return the trips."""
    return trips.write_ticket_trips(coupon_lines(spark, folder), root or _work(spark, "trips"))


def airport_transfer_share(spark, folder):
    return trips.airport_transfer_share(coupon_lines(spark, folder))
