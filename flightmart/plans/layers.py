"""Lazy silver and gold frames built straight from the source tables.

Reports need the silver and gold tables of a batch but not their files, so this view
composes the transforms over the raw tables and lets Catalyst plan report and transforms as
one query: filters and column pruning reach the Parquet scans, and nothing is written.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart import DEFAULT_BATCH
from flightmart.functions import validate_batch
from flightmart.operators import medallion as M
from flightmart.operators.joins import hot_keys_by
from flightmart.session import use_utc
from flightmart.sources.tables import read_layer, read_source


class Layers:
    """Silver and gold DataFrames of one batch over the raw tables in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, batch: str = DEFAULT_BATCH):
        validate_batch(batch)
        self.spark = use_utc(spark)
        self.source_dir = source_dir
        self.batch = batch

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def silver_airline(self) -> DataFrame:
        return M.silver_airline(self.raw("airline"), self.batch)

    @cached_property
    def silver_airport(self) -> DataFrame:
        return M.silver_airport(self.raw("airport"), self.batch)

    @cached_property
    def silver_passenger(self) -> DataFrame:
        return M.silver_passenger(self.raw("passenger"), self.batch)

    @cached_property
    def silver_flight(self) -> DataFrame:
        return M.silver_flight(self.raw("flight"), self.batch)

    @cached_property
    def silver_booking(self) -> DataFrame:
        return M.silver_booking(self.raw("booking"), self.batch)

    @cached_property
    def gold_booking(self) -> DataFrame:
        return M.gold_booking(self.silver_booking, self.batch)

    @cached_property
    def gold_flight(self) -> DataFrame:
        return M.gold_flight(self.silver_flight, self.silver_booking, self.silver_airport,
                             self.batch)

    @cached_property
    def gold_flight_unique(self) -> DataFrame:
        return M.gold_flight(self.silver_flight, self.silver_booking, self.silver_airport,
                             self.batch, unique=True)

    @cached_property
    def routed_flights(self) -> DataFrame:
        """Flights with their route, for lookups from gold bookings.

        A flight that a gold booking names is recently booked by definition, so such a lookup
        needs no second pass over the bookings to find gold flights.
        """
        return M.flights_with_route(self.silver_flight, self.silver_airport)

    @cached_property
    def gold_bookings_once(self) -> DataFrame:
        """Gold bookings with each booking_id once (re-landed copies are identical)."""
        return distinct_bookings(self.gold_booking)

    @cached_property
    def silver_bookings_once(self) -> DataFrame:
        return distinct_bookings(self.silver_booking)

    @cached_property
    def _hot(self) -> dict:
        """Hot flights and passengers of the booking rows, counted on the raw key columns
        in one job."""
        return hot_keys_by(self.raw("booking"), ["flight_id", "passenger_id"])

    @property
    def hot_flights(self) -> dict:
        """Flights holding a large share of booking rows."""
        return self._hot["flight_id"]

    @property
    def hot_passengers(self) -> dict:
        """Passengers holding a large share of booking rows."""
        return self._hot["passenger_id"]


class CatalogLayers(Layers):
    """The same frames read from the stored silver and gold tables of one batch.

    Once a batch has run, reports read the written tables instead of re-deriving them from
    the raw files: each read is pruned to the batch's partition (and gold bookings to their
    years). Unique gold flights are rebuilt from stored silver, which aggregates bookings
    per flight, rather than de-duplicating the stored one-row-per-booking form.
    """

    def __init__(self, spark: SparkSession, batch: str = DEFAULT_BATCH):
        validate_batch(batch)
        self.spark = use_utc(spark)
        self.source_dir = None
        self.batch = batch

    def _stored(self, layer: str, table: str) -> DataFrame:
        return read_layer(self.spark, layer, table, self.batch)

    def raw(self, name: str) -> DataFrame:
        raise ValueError("stored layers have no raw tables; use the silver frames")

    @cached_property
    def silver_airline(self) -> DataFrame:
        return self._stored("silver", "d_airline")

    @cached_property
    def silver_airport(self) -> DataFrame:
        return self._stored("silver", "d_airport")

    @cached_property
    def silver_passenger(self) -> DataFrame:
        return self._stored("silver", "d_passenger")

    @cached_property
    def silver_flight(self) -> DataFrame:
        return self._stored("silver", "d_flight")

    @cached_property
    def silver_booking(self) -> DataFrame:
        return self._stored("silver", "f_booking")

    @cached_property
    def gold_booking(self) -> DataFrame:
        return M.gold_booking(self._stored("gold", "f_booking"), self.batch)

    @cached_property
    def gold_flight(self) -> DataFrame:
        return self._stored("gold", "d_flight")

    @cached_property
    def _hot(self) -> dict:
        return hot_keys_by(self.silver_booking, ["flight_id", "passenger_id"])


def distinct_bookings(df: DataFrame) -> DataFrame:
    """One row per booking_id.

    Copies of a booking are equal in every column, so distinct rows are distinct bookings. They
    are combined by hash, where keeping one row per id would sort all text columns.
    """
    return df.distinct()


def confirmed(df: DataFrame, status_col: str = "booking_status") -> DataFrame:
    """Rows whose status is exactly 'Confirmed'."""
    return df.where(F.col(status_col) == F.lit("Confirmed"))
