"""Jobs over the booking change feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from flightmart.functions import booking_instant
from flightmart.operators import changes as C
from flightmart.operators.accruals import unearned_revenue_monthly
from flightmart.operators.joins import hot_keys
from flightmart.operators.occupancy import double_booked_passengers, flight_load_factor
from flightmart.operators.queues import overbooked_passenger_rebooking
from flightmart.operators.sketches import flight_routes
from flightmart.plans.layers import distinct_bookings
from flightmart.session import new_run_folder, use_utc
from flightmart.sources import current
from flightmart.sources.tables import read_source


def _inputs(spark: SparkSession, source_dir: str):
    use_utc(spark)
    return (distinct_bookings(read_source(spark, source_dir, "booking")),
            read_source(spark, source_dir, "booking_change"))


def _hot_flights(spark: SparkSession, source_dir: str) -> dict:
    return hot_keys(read_source(spark, source_dir, "booking"), "flight_id")


def booking_change_merge_job(spark: SparkSession, source_dir: str, store: str | None = None
                             ) -> DataFrame:
    """Upsert the whole change feed into a stored table of current bookings and read it back."""
    use_utc(spark)
    store = store or new_run_folder(spark, "current_bookings")
    unknown = current.deliver(spark, store, read_source(spark, source_dir, "booking"),
                              read_source(spark, source_dir, "booking_change"))
    logging.getLogger("flightmart").info("%d changes name no booking so far", unknown)
    return current.current_bookings(spark, store)


def booking_status_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bookings, changes = _inputs(spark, source_dir)
    return C.booking_status_history(bookings, changes)


def booking_status_at_departure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bookings, changes = _inputs(spark, source_dir)
    return C.booking_status_at_departure(bookings, changes,
                                         read_source(spark, source_dir, "flight"),
                                         _hot_flights(spark, source_dir))


def price_change_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bookings, changes = _inputs(spark, source_dir)
    return C.price_change_audit(bookings, changes)


def late_change_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return C.late_change_report(read_source(spark, source_dir, "booking_change"))


def status_transition_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bookings, changes = _inputs(spark, source_dir)
    return C.status_transition_matrix(C.booking_status_history(bookings, changes))


def fare_change_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bookings, changes = _inputs(spark, source_dir)
    current = C.booking_change_merge(bookings, changes)
    routes = flight_routes(read_source(spark, source_dir, "flight"),
                           read_source(spark, source_dir, "airport"))
    return C.fare_change_impact(current, bookings, routes)


def flight_load_factor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    flights = read_source(spark, source_dir, "flight")
    return flight_load_factor(booking_status_at_departure_job(spark, source_dir), flights,
                              read_source(spark, source_dir, "flight_capacity"),
                              flight_routes(flights, read_source(spark, source_dir, "airport")))


def overbooked_passenger_rebooking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers left without a seat on an overbooked flight, and the later flight for each."""
    bookings = _inputs(spark, source_dir)[0]
    return overbooked_passenger_rebooking(
        booking_status_at_departure_job(spark, source_dir),
        bookings.select("booking_id", booking_instant("booking_date").alias("t")),
        read_source(spark, source_dir, "flight"),
        read_source(spark, source_dir, "flight_capacity"), _hot_flights(spark, source_dir))


def double_booked_passengers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return double_booked_passengers(C.booking_change_merge(*_inputs(spark, source_dir)),
                                    read_source(spark, source_dir, "flight"),
                                    _hot_flights(spark, source_dir))


def unearned_revenue_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fares held at the end of each month for flights to come, and fares earned in it."""
    return unearned_revenue_monthly(*_inputs(spark, source_dir),
                                    read_source(spark, source_dir, "flight"),
                                    _hot_flights(spark, source_dir))
