"""Booking, passenger and flight reports over the gold model.

Revenue is the sum of ``ticket_price`` over bookings whose status is exactly 'Confirmed'.
Reports count each booking_id once. Where bookings meet flights, bookings are first
aggregated per flight_id (map-side combined), so the hot flight reaches the join as a single
row instead of a tenth of all bookings on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart import DEFAULT_BATCH
from flightmart.functions import money_sum, money_sum_or_zero
from flightmart.operators.joins import skew_join
from flightmart.plans.layers import Layers, confirmed

def top_routes(gold_bookings_once: DataFrame, gold_flights_unique: DataFrame, k: int = 10
               ) -> DataFrame:
    """The ``k`` routes with the most confirmed revenue; ties break on route text.

    Bookings are summed per flight before meeting the flight table, then per route; the
    final ordering is a distributed top-k (per-partition top k, then a merge of those).
    """
    per_flight = (confirmed(gold_bookings_once)
                  .groupBy("flight_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("ticket_price").alias("rev")))
    per_route = (per_flight
                 .join(gold_flights_unique.select("flight_id", "route"), "flight_id", "inner")
                 .where(F.col("route").isNotNull())
                 .groupBy("route")
                 .agg(F.sum("n").alias("confirmed_bookings"),
                      money_sum_or_zero("rev").alias("revenue")))
    top = per_route.orderBy(F.col("revenue").desc(), F.col("route").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(),
                                                   F.col("route").asc())).cast("int"))
    return ranked.select("rank", "route", F.col("confirmed_bookings").cast("bigint"),
                         "revenue")


def booking_kpis(gold_bookings_once: DataFrame) -> DataFrame:
    """Counts per status, revenue, mean fare and cancellation rate per year and in total."""
    status = F.col("booking_status")
    price = F.col("ticket_price")
    agg = (gold_bookings_once
           .rollup("booking_year")
           .agg(F.count(F.lit(1)).alias("bookings"),
                F.count_if(status == "Confirmed").alias("confirmed"),
                F.count_if(status == "Cancelled").alias("cancelled"),
                F.count_if(status == "Pending").alias("pending"),
                money_sum_or_zero(F.when(status == "Confirmed", price)).alias("revenue"),
                F.avg(price.cast("double")).alias("mean_fare")))
    return agg.select(
        F.col("booking_year").cast("int").alias("booking_year"), "bookings", "confirmed",
        "cancelled", "pending", "revenue", "mean_fare",
        (F.col("cancelled") / F.col("bookings")).cast("double").alias("cancellation_rate"))


def booking_trend(gold_bookings_once: DataFrame) -> DataFrame:
    """Bookings and fare total per booking month and status as given."""
    return (gold_bookings_once
            .groupBy(F.trunc("booking_date", "month").alias("month"), "booking_status")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 money_sum("ticket_price").alias("fare_total")))


def booking_star(gold_bookings_once: DataFrame, silver_passengers: DataFrame,
                 gold_flights_unique: DataFrame, silver_airlines: DataFrame,
                 hot_flights: dict | None = None, hot_passengers: dict | None = None
                 ) -> DataFrame:
    """Each gold booking with its passenger, flight, route and airline (left lookups).

    Airlines are a fixed-size seed dimension that Catalyst broadcasts by its size check.
    Passengers and flights are joined with ``skew_join``: bookings of the busiest flights
    and most frequent passengers meet a broadcast of those few rows, the rest shuffle.
    """
    pax = silver_passengers.select("passenger_id", "gender", "age")
    flights = gold_flights_unique.select("flight_id", "route", "airline_id",
                                         F.col("departure_date").alias("_dep"))
    airlines = silver_airlines.select("airline_id", "airline_name",
                                      F.col("country").alias("airline_country"))
    b = gold_bookings_once.select("booking_id", "booking_date", "booking_year", "ticket_price",
                                  "booking_status", "passenger_id", "flight_id")
    joined = skew_join(b, pax, "passenger_id", "left", hot_passengers)
    joined = skew_join(joined, flights, "flight_id", "left", hot_flights)
    joined = joined.join(airlines, "airline_id", "left")
    return joined.select(
        "booking_id", "booking_date", "booking_year", "ticket_price", "booking_status",
        "passenger_id", "gender", "age", "flight_id", "route",
        F.col("_dep").alias("departure_date"), "airline_id", "airline_name",
        "airline_country")


def passenger_kpis(gold_bookings_once: DataFrame, silver_passengers: DataFrame) -> DataFrame:
    """Distinct passengers, bookings and confirmed revenue per gender and ten-year age band.

    Bookings are summed per passenger first, so each passenger is looked up once.
    """
    fare = F.when(F.col("booking_status") == "Confirmed", F.col("ticket_price"))
    per_passenger = gold_bookings_once.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(fare).alias("fares"))
    band = (F.floor(F.col("age") / 10) * 10).cast("bigint")
    return (per_passenger
            .join(silver_passengers.select("passenger_id", "gender", "age"), "passenger_id", "left")
            .groupBy(F.col("gender"), band.alias("age_band"))
            .agg(F.count("passenger_id").alias("passengers"), F.sum("n").alias("bookings"),
                 money_sum_or_zero("fares").alias("revenue")))


def flight_kpis(gold_flights_unique: DataFrame, silver_airlines: DataFrame) -> DataFrame:
    """Per airline: recently booked flights, distinct routes and duration statistics."""
    dur = F.col("flight_duration_minutes")
    per_airline = (gold_flights_unique.groupBy("airline_id")
                   .agg(F.count(F.lit(1)).alias("flights"),
                        F.countDistinct("route").alias("routes"),
                        F.min(dur).alias("min_minutes"),
                        F.avg(dur).cast("double").alias("mean_minutes"),
                        F.max(dur).alias("max_minutes")))
    names = silver_airlines.select("airline_id", "airline_name")
    return (per_airline.join(names, "airline_id", "left")
            .select("airline_id", "airline_name", "flights", "routes", "min_minutes",
                    "mean_minutes", "max_minutes"))


# Jobs over a source folder, for the default batch.

def top_routes_job(spark: SparkSession, source_dir: str, batch: str = DEFAULT_BATCH,
                   k: int = 10) -> DataFrame:
    L = Layers(spark, source_dir, batch)
    return top_routes(L.gold_bookings_once, L.routed_flights, k)


def booking_kpis_job(spark: SparkSession, source_dir: str, batch: str = DEFAULT_BATCH
                     ) -> DataFrame:
    return booking_kpis(Layers(spark, source_dir, batch).gold_bookings_once)


def booking_trend_job(spark: SparkSession, source_dir: str, batch: str = DEFAULT_BATCH
                      ) -> DataFrame:
    return booking_trend(Layers(spark, source_dir, batch).gold_bookings_once)


def booking_star_job(spark: SparkSession, source_dir: str, batch: str = DEFAULT_BATCH
                     ) -> DataFrame:
    L = Layers(spark, source_dir, batch)
    return booking_star(L.gold_bookings_once, L.silver_passenger, L.routed_flights,
                        L.silver_airline, L.hot_flights, L.hot_passengers)


def passenger_kpis_job(spark: SparkSession, source_dir: str, batch: str = DEFAULT_BATCH
                       ) -> DataFrame:
    L = Layers(spark, source_dir, batch)
    return passenger_kpis(L.gold_bookings_once, L.silver_passenger)


def flight_kpis_job(spark: SparkSession, source_dir: str, batch: str = DEFAULT_BATCH
                    ) -> DataFrame:
    L = Layers(spark, source_dir, batch)
    return flight_kpis(L.gold_flight_unique, L.silver_airline)
