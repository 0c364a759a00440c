"""Route-network jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators import graph as G
from flightmart.operators.itemsets import frequent_airport_sets, visited_airports
from flightmart.operators.joins import hot_keys
from flightmart.operators.journeys import earliest_arrivals
from flightmart.operators.queues import aircraft_rotations
from flightmart.plans.layers import confirmed, distinct_bookings
from flightmart.session import use_utc
from flightmart.sources.tables import read_source


def route_network_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return G.route_network_components(read_source(spark, source_dir, "airport"),
                                      read_source(spark, source_dir, "flight"))


def airport_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return G.airport_rank(read_source(spark, source_dir, "flight"))


def min_hops_between_airports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return G.min_hops_between_airports(read_source(spark, source_dir, "flight"))


def earliest_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return earliest_arrivals(read_source(spark, source_dir, "flight"))


def aircraft_rotations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fewest aircraft for each airline's schedule, and the flights of each."""
    use_utc(spark)
    return aircraft_rotations(read_source(spark, source_dir, "flight"))


def frequent_airport_sets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    bookings = read_source(spark, source_dir, "booking")
    return frequent_airport_sets(visited_airports(
        confirmed(distinct_bookings(bookings)), read_source(spark, source_dir, "flight"),
        hot_keys(bookings, "flight_id")))
