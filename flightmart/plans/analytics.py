"""Revenue, route, passenger and schedule analytics over the conformed tables.

Bookings are always reduced to one row per booking_id first. Joins from bookings to
flights go through per-flight aggregates wherever the report only needs sums or counts, so
the hot flight never lands on one task with all its bookings. Windows are partitioned by a
grouping key (airline, route, passenger) over already aggregated rows, or use the
range-partitioned operators of ``flightmart.operators.ordered`` when the order is global.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart import DEFAULT_BATCH
from flightmart.functions import (
    MONEY,
    booking_instant,
    money_sum,
    money_sum_or_zero,
    normalize_country_loose,
    normalize_flight_number,
)
from flightmart.operators import fare_levels
from flightmart.operators.joins import hot_keys, skew_join
from flightmart.operators.ordered import global_rank, keyed_segments
from flightmart.operators.sketches import flight_routes
from flightmart.plans.layers import Layers, confirmed, distinct_bookings
from flightmart.session import use_utc
from flightmart.sources.tables import read_source


# ---------------------------------------------------------------- airline revenue

def _confirmed_per_flight(silver_bookings_once: DataFrame, period: F.Column, name: str
                          ) -> DataFrame:
    """Confirmed bookings summed per (flight_id, period) before any join to flights."""
    return (confirmed(silver_bookings_once)
            .where(F.col("booking_year").isNotNull())
            .groupBy("flight_id", period.alias(name))
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("ticket_price").alias("_rev")))


def _airline_period(silver_bookings_once: DataFrame, flights: DataFrame, period: F.Column,
                    name: str) -> DataFrame:
    per_flight = _confirmed_per_flight(silver_bookings_once, period, name)
    return (per_flight.join(flights.select("flight_id", "airline_id"), "flight_id", "inner")
            .groupBy("airline_id", name)
            .agg(F.sum("_n").alias("confirmed_bookings"),
                 money_sum_or_zero("_rev").alias("revenue")))


def airline_revenue_growth(silver_bookings_once: DataFrame, flights: DataFrame) -> DataFrame:
    """Confirmed revenue per airline and booking year, with the previous year's and growth."""
    per_year = _airline_period(silver_bookings_once, flights, F.col("booking_year"),
                               "booking_year")
    w = Window.partitionBy("airline_id").orderBy("booking_year")
    prev_year = F.lag("booking_year").over(w)
    prev_rev = F.when(prev_year == F.col("booking_year") - 1, F.lag("revenue").over(w))
    out = per_year.withColumn("prev_revenue", prev_rev.cast(MONEY))
    growth = F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
                    (F.col("revenue") - F.col("prev_revenue")).cast("double")
                    / F.col("prev_revenue").cast("double"))
    return out.select("airline_id", F.col("booking_year").cast("int"), "revenue",
                      "prev_revenue", growth.alias("growth"))


def airline_cumulative_revenue(silver_bookings_once: DataFrame, flights: DataFrame
                               ) -> DataFrame:
    """Monthly confirmed revenue per airline with its running total."""
    per_month = _airline_period(silver_bookings_once, flights,
                                F.trunc("booking_date", "month"), "month")
    w = (Window.partitionBy("airline_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_month.select("airline_id", "month", "revenue",
                            F.sum("revenue").over(w).cast(MONEY).alias("cumulative_revenue"))


def airline_market_share(silver_bookings_once: DataFrame, flights: DataFrame) -> DataFrame:
    """Each airline's share of a booking year's confirmed bookings and revenue."""
    per_year = _airline_period(silver_bookings_once, flights, F.col("booking_year"),
                               "booking_year")
    w = Window.partitionBy("booking_year")
    year_n = F.sum("confirmed_bookings").over(w)
    year_rev = F.sum("revenue").over(w)
    return per_year.select(
        F.col("booking_year").cast("int"), "airline_id",
        F.col("confirmed_bookings").cast("bigint"), "revenue",
        (F.col("confirmed_bookings") / year_n).cast("double").alias("booking_share"),
        F.when(year_rev != 0, F.col("revenue").cast("double") / year_rev.cast("double"))
        .alias("revenue_share"))


# ---------------------------------------------------------------- routes

def _confirmed_route_rows(gold_bookings_once: DataFrame, gold_flights_unique: DataFrame,
                          by: list[str]) -> DataFrame:
    """Confirmed gold bookings per flight, joined to unique gold flights (NULL routes out)."""
    per_flight = (confirmed(gold_bookings_once).groupBy("flight_id")
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("ticket_price").alias("_rev")))
    return (per_flight.join(gold_flights_unique.select("flight_id", *by), "flight_id")
            .where(F.col("route").isNotNull()))


def route_rank_within_airline(gold_bookings_once: DataFrame, gold_flights_unique: DataFrame
                              ) -> DataFrame:
    """Routes of each airline dense-ranked by confirmed revenue."""
    rows = _confirmed_route_rows(gold_bookings_once, gold_flights_unique,
                                 ["airline_id", "route"])
    per = (rows.groupBy("airline_id", "route")
           .agg(F.sum("_n").cast("bigint").alias("confirmed_bookings"),
                money_sum_or_zero("_rev").alias("revenue")))
    w = Window.partitionBy("airline_id").orderBy(F.col("revenue").desc())
    return per.withColumn("route_rank", F.dense_rank().over(w).cast("int"))


def route_monthly_revenue(gold_bookings_once: DataFrame, gold_flights_unique: DataFrame
                          ) -> DataFrame:
    """Confirmed bookings and revenue per route and departure month, with last month's."""
    rows = _confirmed_route_rows(gold_bookings_once, gold_flights_unique,
                                 ["route", "departure_date"])
    per = (rows.groupBy("route", F.trunc("departure_date", "month").alias("month"))
           .agg(F.sum("_n").cast("bigint").alias("confirmed_bookings"),
                money_sum_or_zero("_rev").alias("revenue")))
    w = Window.partitionBy("route").orderBy("month")
    prev = F.when(F.lag("month").over(w) == F.add_months("month", -1),
                  F.lag("revenue").over(w))
    return per.withColumn("prev_revenue", prev.cast(MONEY))


def route_demand_forecast(bookings_once: DataFrame, flight_routes_df: DataFrame,
                          alpha: float = 0.5) -> DataFrame:
    """Next month's confirmed bookings per route from its monthly booking history.

    Monthly counts (missing months count as zero from the route's first month) are smoothed
    exponentially with weight ``alpha`` on the latest month; the forecast is the smoothed
    level after the last observed month, for the month that follows it.
    """
    per_flight = (confirmed(bookings_once).where(F.col("booking_date").isNotNull())
                  .groupBy("flight_id", F.trunc("booking_date", "month").alias("month"))
                  .agg(F.count(F.lit(1)).alias("_n")))
    monthly = (per_flight.join(flight_routes_df.select("flight_id", "route"), "flight_id")
               .where(F.col("route").isNotNull())
               .groupBy("route", "month").agg(F.sum("_n").alias("bookings")))
    bounds = monthly.groupBy("route").agg(F.min("month").alias("_first"),
                                          F.max("month").alias("_last"))
    grid = bounds.select("route", "_last", F.explode(
        F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month"))
    filled = (grid.join(monthly, ["route", "month"], "left")
              .fillna(0, ["bookings"]))
    # Exponential smoothing as a weighted sum: weight alpha*(1-alpha)^(age in months),
    # with the oldest month carrying the remaining weight.
    age = F.months_between("_last", "month").cast("int")
    w_rows = Window.partitionBy("route")
    first_age = F.max(age).over(w_rows)
    weight = F.when(age == first_age, F.pow(F.lit(1 - alpha), age)).otherwise(
        F.lit(alpha) * F.pow(F.lit(1 - alpha), age))
    scored = filled.withColumn("_w", weight)
    return (scored.groupBy("route")
            .agg(F.add_months(F.max("_last"), 1).alias("month"),
                 F.count(F.lit(1)).alias("history_months"),
                 F.sum(F.col("_w") * F.col("bookings")).alias("forecast_bookings"))
            .select("route", "month", F.col("history_months").cast("int"),
                    F.col("forecast_bookings").cast("double")))


# ---------------------------------------------------------------- passengers

def passenger_lifetime_value(silver_bookings_once: DataFrame) -> DataFrame:
    """Bookings, confirmed spend, first and last booking date and spend rank per passenger."""
    is_conf = F.col("booking_status") == "Confirmed"
    per = (silver_bookings_once.where(F.col("passenger_id").isNotNull())
           .groupBy("passenger_id")
           .agg(F.count(F.lit(1)).alias("bookings"),
                F.count_if(is_conf).alias("confirmed"),
                money_sum_or_zero(F.when(is_conf, F.col("ticket_price"))).alias("spend"),
                F.min("booking_date").alias("first_booking"),
                F.max("booking_date").alias("last_booking")))
    ranked = global_rank(per, "spend", "passenger_id", out_col="spend_rank")
    return ranked.select("passenger_id", "bookings", "confirmed", "spend", "first_booking",
                         "last_booking", "spend_rank")


def passenger_route_affinity(silver_bookings_once: DataFrame, routes: DataFrame,
                             min_bookings: int = 5, top: int = 3, hot: dict | None = None
                             ) -> DataFrame:
    """Each frequent passenger's most booked routes and their share of the passenger's
    confirmed bookings.

    Passengers with at least ``min_bookings`` confirmed bookings on known routes keep their
    ``top`` routes by bookings (ties by route text). Bookings are counted per (passenger,
    route) first, so the ranking window sees at most one row per route even for a
    passenger holding a third of all bookings.
    """
    bookings = (confirmed(silver_bookings_once).where(F.col("passenger_id").isNotNull())
                .select("passenger_id", "flight_id"))
    per = (skew_join(bookings, routes.where(F.col("route").isNotNull()), "flight_id", "inner",
                     hot)
           .groupBy("passenger_id", "route").agg(F.count(F.lit(1)).alias("bookings")))
    w_all = Window.partitionBy("passenger_id")
    ranked = (per.withColumn("_total", F.sum("bookings").over(w_all))
              .where(F.col("_total") >= F.lit(min_bookings))
              .withColumn("route_rank", F.row_number().over(
                  Window.partitionBy("passenger_id")
                  .orderBy(F.col("bookings").desc(), F.col("route").asc())).cast("int")))
    return (ranked.where(F.col("route_rank") <= F.lit(top))
            .select("passenger_id", "route", "bookings",
                    (F.col("bookings") / F.col("_total")).cast("double").alias("share"),
                    "route_rank"))


def passenger_cohort_retention(silver_bookings_once: DataFrame) -> DataFrame:
    """Cohorts by first booking month and the share of each that books in later months."""
    months = (silver_bookings_once
              .where(F.col("passenger_id").isNotNull() & F.col("booking_date").isNotNull())
              .select("passenger_id", F.trunc("booking_date", "month").alias("month"))
              .distinct())
    cohorts = months.groupBy("passenger_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(cohorts, "passenger_id")
              .withColumn("months_since",
                          F.months_between("month", "cohort").cast("int"))
              .groupBy("cohort", "months_since")
              .agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "cohort")
            .select("cohort", "months_since", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).cast("double")
                    .alias("retention")))


def booking_sessions(bookings_once: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each passenger's bookings grouped into sessions split by more than ``gap_minutes``."""
    t = booking_instant("booking_date") if dict(bookings_once.dtypes)["booking_date"] == \
        "string" else F.col("booking_date").cast("timestamp")
    rows = (bookings_once.select("booking_id", "passenger_id", "booking_status", t.alias("t"))
            .where(F.col("passenger_id").isNotNull() & F.col("t").isNotNull()))
    # Per-passenger order without a per-passenger window (see keyed_segments).

    def new_session(prev, cur):
        return (F.unix_micros(cur["t"]) - F.unix_micros(prev["t"])) > F.lit(
            gap_minutes * 60_000_000)

    numbered = keyed_segments(rows, "passenger_id", "t", ["booking_id"], ["t"], new_session)
    return (numbered.groupBy("passenger_id", F.col("_segment").alias("_session"))
            .agg(F.min("t").alias("session_start"), F.max("t").alias("session_end"),
                 F.count(F.lit(1)).alias("bookings"),
                 F.countDistinct("booking_status").alias("statuses"))
            .drop("_session"))


def passenger_trip_chains(silver_bookings_once: DataFrame, flights: DataFrame,
                          min_minutes: int = 30, max_hours: int = 24,
                          hot: dict | None = None) -> DataFrame:
    """Chain each passenger's confirmed flights into trips of connecting legs."""
    pairs = (confirmed(silver_bookings_once).where(F.col("passenger_id").isNotNull())
             .select("passenger_id", "flight_id").distinct())
    legs = (skew_join(pairs, flights.select("flight_id", "origin_airport_id",
                                            "destination_airport_id", "departure_date",
                                            "arrival_date"), "flight_id", "inner", hot)
            .where(F.col("arrival_date").isNotNull()
                   & F.col("origin_airport_id").isNotNull()
                   & F.col("destination_airport_id").isNotNull()))
    def new_trip(prev, cur):
        wait = F.unix_micros(cur["departure_date"]) - F.unix_micros(prev["arrival_date"])
        continues = ((cur["origin_airport_id"] == prev["destination_airport_id"])
                     & (wait >= F.lit(min_minutes * 60_000_000))
                     & (wait <= F.lit(max_hours * 3_600_000_000)))
        return ~F.coalesce(continues, F.lit(False))

    carry = ["origin_airport_id", "destination_airport_id", "departure_date", "arrival_date"]
    numbered = (keyed_segments(legs, "passenger_id", "departure_date", ["flight_id"], carry,
                               new_trip)
                .withColumn("trip_no", F.col("_segment").cast("int")))
    first = F.struct("departure_date", "flight_id")
    return (numbered.groupBy("passenger_id", "trip_no")
            .agg(F.count(F.lit(1)).cast("int").alias("legs"),
                 F.min_by("origin_airport_id", first).alias("first_origin"),
                 F.max_by("destination_airport_id", first).alias("last_destination"),
                 F.min("departure_date").alias("start"),
                 F.max_by("arrival_date", first).alias("end")))


# ---------------------------------------------------------------- lead time

def _booking_leads(bookings_once: DataFrame, flights: DataFrame, hot: dict | None = None
                   ) -> DataFrame:
    """Bookings with a parsable time and a known flight, with whole lead days (floored)."""
    t = booking_instant("booking_date")
    b = (bookings_once.select("booking_id", "flight_id", "booking_status", "ticket_price",
                              t.alias("t"))
         .where(F.col("t").isNotNull()))
    joined = skew_join(b, flights.select("flight_id", "departure_date"), "flight_id", "inner",
                       hot)
    micros = F.unix_micros("departure_date") - F.unix_micros("t")
    return joined.withColumn("lead_days", F.floor(micros / F.lit(86_400_000_000)).cast("bigint"))


def booking_lead_time_profile(bookings_once: DataFrame, flights: DataFrame,
                              hot: dict | None = None) -> DataFrame:
    """Bookings and mean fare per lead-time band and status."""
    d = F.col("lead_days")
    band = (F.when(d < 0, "after_departure").when(d <= 6, "0-6").when(d <= 29, "7-29")
            .when(d <= 89, "30-89").when(d <= 180, "90-180").otherwise(">180"))
    return (_booking_leads(bookings_once, flights, hot)
            .groupBy(band.alias("band"), "booking_status")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.avg("ticket_price").cast("double").alias("mean_fare")))


def cancellation_by_lead_time(bookings_once: DataFrame, flights: DataFrame,
                              hot: dict | None = None) -> DataFrame:
    """Cancellation rate per week booked ahead (0 to 25 weeks)."""
    status = F.lower(F.trim(F.col("booking_status")))
    rows = _booking_leads(bookings_once, flights, hot).where(
        F.col("lead_days").between(0, 180))
    return (rows.groupBy(F.floor(F.col("lead_days") / 7).cast("int").alias("lead_week"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count_if(status == "cancelled").alias("cancelled"))
            .withColumn("cancellation_rate",
                        (F.col("cancelled") / F.col("bookings")).cast("double")))


def booking_pace_by_route(bookings_once: DataFrame, flights: DataFrame, routes: DataFrame,
                          hot: dict | None = None) -> DataFrame:
    """How early flights fill: per route and departure month, confirmed bookings with a
    parsable time and the shares made at least 90, 30 and 7 days before departure.

    Lead days are counted per booking and then per flight (combined map-side) before the
    flights meet their routes.
    """
    leads = _booking_leads(confirmed(bookings_once), flights, hot)
    d = F.col("lead_days")
    per_flight = (leads.groupBy("flight_id", F.trunc("departure_date", "month").alias("month"))
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.count_if(d >= 90).alias("_90"), F.count_if(d >= 30).alias("_30"),
                       F.count_if(d >= 7).alias("_7")))
    per_route = (per_flight.join(routes.where(F.col("route").isNotNull()), "flight_id")
                 .groupBy("route", "month")
                 .agg(*[F.sum(c).alias(c) for c in ("_n", "_90", "_30", "_7")]))
    share = lambda c: (F.col(c) / F.col("_n")).cast("double")
    return per_route.select("route", "month", F.col("_n").cast("bigint").alias("bookings"),
                            share("_90").alias("share_90d"), share("_30").alias("share_30d"),
                            share("_7").alias("share_7d"))


# ---------------------------------------------------------------- flights and airports

def _flights_with_countries(flights: DataFrame, airports: DataFrame) -> DataFrame:
    countries = airports.select("airport_id", normalize_country_loose("country").alias("c"))
    o = countries.select(F.col("airport_id").alias("origin_airport_id"),
                         F.col("c").alias("origin_country"))
    d = countries.select(F.col("airport_id").alias("destination_airport_id"),
                         F.col("c").alias("destination_country"))
    return flights.join(o, "origin_airport_id").join(d, "destination_airport_id")


def country_route_matrix(flights: DataFrame, airports: DataFrame, bookings_once: DataFrame
                         ) -> DataFrame:
    """Flights and confirmed bookings between origin and destination countries."""
    per_flight = (confirmed(bookings_once).groupBy("flight_id")
                  .agg(F.count(F.lit(1)).alias("_conf")))
    rows = (_flights_with_countries(flights, airports)
            .join(per_flight, "flight_id", "left"))
    return (rows.groupBy("origin_country", "destination_country")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.coalesce(F.sum("_conf"), F.lit(0)).cast("bigint")
                 .alias("confirmed_bookings")))


def domestic_international_share(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Domestic and international flights per airline and UTC departure year."""
    rows = (_flights_with_countries(flights, airports)
            .where(F.col("origin_country").isNotNull()
                   & F.col("destination_country").isNotNull()))
    dom = F.col("origin_country") == F.col("destination_country")
    return (rows.groupBy("airline_id", F.year("departure_date").alias("departure_year"))
            .agg(F.count_if(dom).alias("domestic"), F.count_if(~dom).alias("international"))
            .withColumn("domestic_share",
                        (F.col("domestic") / (F.col("domestic") + F.col("international")))
                        .cast("double")))


def booking_cube(silver_bookings_once: DataFrame, flights: DataFrame) -> DataFrame:
    """Bookings and fare totals over every grouping of year, airline and status."""
    per_flight = (silver_bookings_once
                  .groupBy("flight_id", "booking_year", "booking_status")
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("ticket_price").alias("_fare")))
    rows = per_flight.join(flights.select("flight_id", "airline_id"), "flight_id", "left")
    return (rows.cube("booking_year", "airline_id", "booking_status")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.sum("_n").cast("bigint").alias("bookings"),
                 money_sum("_fare").alias("fare_total"))
            .select(F.col("booking_year").cast("int"), "airline_id", "booking_status",
                    "grouping_id", "bookings", "fare_total"))


def route_duration_stats(silver_flights: DataFrame) -> DataFrame:
    """Duration statistics per directed airport pair, with implausible-duration counts.

    The exact median keeps a value → count map per pair, whose size is bounded by the
    distinct durations (whole minutes), and it combines map-side.
    """
    dur = F.col("flight_duration_minutes")
    return (silver_flights.where(F.col("origin_airport_id").isNotNull()
                                 & F.col("destination_airport_id").isNotNull())
            .groupBy("origin_airport_id", "destination_airport_id")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count(dur).alias("timed"),
                 F.min(dur).alias("min_minutes"),
                 F.max(dur).alias("max_minutes"),
                 F.avg(dur).cast("double").alias("mean_minutes"),
                 F.median(dur).cast("double").alias("median_minutes"),
                 F.count_if(dur < 0).alias("negative"),
                 F.count_if(dur > 960).alias("over_16h")))


def departures_by_hour(flights: DataFrame) -> DataFrame:
    """Departures per origin, ISO weekday (1 Monday) and UTC hour, with the airport share."""
    rows = flights.where(F.col("origin_airport_id").isNotNull())
    weekday = ((F.dayofweek("departure_date") + 5) % 7 + 1).cast("int")
    per = (rows.groupBy("origin_airport_id", weekday.alias("weekday"),
                        F.hour("departure_date").cast("int").alias("hour"))
           .agg(F.count(F.lit(1)).alias("flights")))
    total = F.sum("flights").over(Window.partitionBy("origin_airport_id"))
    return per.withColumn("share", (F.col("flights") / total).cast("double"))


def airport_traffic_monthly(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures and arrivals per airport and month of departure."""
    month = F.trunc(F.col("departure_date").cast("date"), "month")
    moves = flights.select(
        month.alias("month"),
        F.explode(F.array(
            F.struct(F.col("origin_airport_id").alias("airport_id"), F.lit(1).alias("dep"),
                     F.lit(0).alias("arr")),
            F.struct(F.col("destination_airport_id").alias("airport_id"),
                     F.lit(0).alias("dep"), F.lit(1).alias("arr")))).alias("m"))
    per = (moves.select("month", "m.*").where(F.col("airport_id").isNotNull())
           .groupBy("airport_id", "month")
           .agg(F.sum("dep").cast("bigint").alias("departures"),
                F.sum("arr").cast("bigint").alias("arrivals")))
    return (per.join(airports.select("airport_id", "airport_code"), "airport_id", "left")
            .select("airport_id", "airport_code", "month", "departures", "arrivals",
                    (F.col("departures") + F.col("arrivals")).alias("movements")))


def unbooked_flights(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Flights no booking names, per airline and UTC departure year."""
    booked = (bookings.where(F.col("flight_id").isNotNull()).select("flight_id").distinct()
              .withColumn("_booked", F.lit(True)))
    rows = flights.join(booked, "flight_id", "left")
    return (rows.groupBy("airline_id", F.year("departure_date").alias("departure_year"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("_booked").isNull()).alias("unbooked"))
            .withColumn("unbooked_share",
                        (F.col("unbooked") / F.col("flights")).cast("double")))


def flight_number_reuse(flights: DataFrame) -> DataFrame:
    """Normalized flight numbers held by two or more flights."""
    norm = normalize_flight_number("flight_number")
    return (flights.where(F.col("flight_number").isNotNull())
            .groupBy(norm.alias("flight_number"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.countDistinct("airline_id").alias("airlines"),
                 F.min("departure_date").alias("first_departure"),
                 F.max("departure_date").alias("last_departure"))
            .where(F.col("flights") >= 2))


def busiest_flights(bookings_once: DataFrame, flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` flights with the most distinct bookings, with confirmed counts."""
    per = (bookings_once.where(F.col("flight_id").isNotNull()).groupBy("flight_id")
           .agg(F.count(F.lit(1)).alias("bookings"),
                F.count_if(F.col("booking_status") == "Confirmed").alias("confirmed")))
    top = per.orderBy(F.col("bookings").desc(), F.col("flight_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("bookings").desc(), F.col("flight_id").asc())).cast("int"))
    return (ranked.join(flights.select("flight_id", "departure_date"), "flight_id", "left")
            .select("rank", "flight_id", "bookings", "confirmed", "departure_date"))


def connections_within_day(flights: DataFrame, min_minutes: int = 45, max_hours: int = 6
                           ) -> DataFrame:
    """Two-leg connections at each hub, counted per origin, hub and day.

    A range join made an equi-join: second legs are gathered to one row per hub and departure
    hour, and each first leg is repeated into the hours its connection window touches (at most
    ``max_hours`` + 1). A first leg so meets a fixed number of rows, however many flights leave
    the hub, and the exact window is checked within them. Both legs are first counted per
    distinct (airports, time) key, so identical flights meet once and their counts multiply.
    """
    lo_us = min_minutes * 60_000_000
    hi_us = max_hours * 3_600_000_000
    hour_us = 3_600_000_000
    f1 = (flights.where(F.col("arrival_date").isNotNull()
                        & F.col("destination_airport_id").isNotNull())
          .groupBy(F.col("origin_airport_id").alias("origin"),
                   F.col("destination_airport_id").alias("hub"),
                   F.col("departure_date").cast("date").alias("day"),
                   F.unix_micros("arrival_date").alias("_arr"))
          .agg(F.count(F.lit(1)).alias("_n1")))
    f1 = f1.withColumn("_bucket", F.explode(F.sequence(
        F.floor((F.col("_arr") + lo_us) / hour_us).cast("bigint"),
        F.floor((F.col("_arr") + hi_us) / hour_us).cast("bigint"))))
    f2 = (flights.where(F.col("origin_airport_id").isNotNull())
          .groupBy(F.col("origin_airport_id").alias("hub"),
                   F.col("destination_airport_id").alias("_dest"),
                   F.unix_micros("departure_date").alias("_dep"))
          .agg(F.count(F.lit(1)).alias("_n2"))
          .groupBy("hub", F.floor(F.col("_dep") / hour_us).cast("bigint").alias("_bucket"))
          .agg(F.collect_list(F.struct("_dep", "_dest", "_n2")).alias("_legs")))
    onward = F.filter("_legs", lambda leg: (
        leg["_dep"].between(F.col("_arr") + lo_us, F.col("_arr") + hi_us)
        & (leg["_dest"] != F.col("origin"))))
    met = (f1.join(f2, ["hub", "_bucket"]).withColumn("_legs", onward)
           .where(F.size("_legs") > 0))
    flown = F.aggregate("_legs", F.lit(0).cast("bigint"), lambda n, leg: n + leg["_n2"])
    return (met.groupBy("origin", "hub", "day")
            .agg(F.sum(F.col("_n1") * flown).alias("connections"),
                 F.size(F.array_distinct(F.flatten(F.collect_set(
                     F.array_sort(F.array_distinct("_legs._dest")))))).cast("bigint")
                 .alias("reachable")))


# ---------------------------------------------------------------- jobs

def _layers(spark, source_dir):
    return Layers(spark, source_dir, DEFAULT_BATCH)


def airline_revenue_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    L = _layers(spark, source_dir)
    return airline_revenue_growth(L.silver_bookings_once, L.raw("flight"))


def airline_cumulative_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    L = _layers(spark, source_dir)
    return airline_cumulative_revenue(L.silver_bookings_once, L.raw("flight"))


def airline_market_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    L = _layers(spark, source_dir)
    return airline_market_share(L.silver_bookings_once, L.raw("flight"))


def route_rank_within_airline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    L = _layers(spark, source_dir)
    return route_rank_within_airline(L.gold_bookings_once, L.routed_flights)


def route_monthly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    L = _layers(spark, source_dir)
    return route_monthly_revenue(L.gold_bookings_once, L.routed_flights)


def fare_level_shifts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The levels between which each route's monthly mean fare moved."""
    L = _layers(spark, source_dir)
    return fare_levels.fare_level_shifts(fare_levels.monthly_fares(
        confirmed(L.gold_bookings_once), L.routed_flights))


def route_demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast from each route's whole history: every silver booking, every flight."""
    L = _layers(spark, source_dir)
    return route_demand_forecast(L.silver_bookings_once,
                                 flight_routes(L.raw("flight"), L.raw("airport")))


def passenger_lifetime_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return passenger_lifetime_value(_layers(spark, source_dir).silver_bookings_once)


def passenger_route_affinity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    L = _layers(spark, source_dir)
    return passenger_route_affinity(L.silver_bookings_once,
                                    flight_routes(L.raw("flight"), L.raw("airport")),
                                    hot=L.hot_flights)


def passenger_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return passenger_cohort_retention(_layers(spark, source_dir).silver_bookings_once)


def booking_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return booking_sessions(distinct_bookings(read_source(spark, source_dir, "booking")))


def passenger_trip_chains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    L = _layers(spark, source_dir)
    return passenger_trip_chains(L.silver_bookings_once, L.raw("flight"), hot=L.hot_flights)


def booking_lead_time_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    raw = read_source(spark, source_dir, "booking")
    return booking_lead_time_profile(distinct_bookings(raw),
                                     read_source(spark, source_dir, "flight"),
                                     hot_keys(raw, "flight_id"))


def cancellation_by_lead_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    raw = read_source(spark, source_dir, "booking")
    return cancellation_by_lead_time(distinct_bookings(raw),
                                     read_source(spark, source_dir, "flight"),
                                     hot_keys(raw, "flight_id"))


def booking_pace_by_route_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    raw = read_source(spark, source_dir, "booking")
    flights = read_source(spark, source_dir, "flight")
    return booking_pace_by_route(distinct_bookings(raw), flights,
                                 flight_routes(flights, read_source(spark, source_dir,
                                                                    "airport")),
                                 hot_keys(raw, "flight_id"))


def country_route_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return country_route_matrix(read_source(spark, source_dir, "flight"),
                                read_source(spark, source_dir, "airport"),
                                distinct_bookings(read_source(spark, source_dir, "booking")))


def domestic_international_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return domestic_international_share(read_source(spark, source_dir, "flight"),
                                        read_source(spark, source_dir, "airport"))


def booking_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    L = _layers(spark, source_dir)
    return booking_cube(L.silver_bookings_once, L.raw("flight"))


def route_duration_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return route_duration_stats(_layers(spark, source_dir).silver_flight)


def departures_by_hour_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return departures_by_hour(read_source(spark, source_dir, "flight"))


def airport_traffic_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return airport_traffic_monthly(read_source(spark, source_dir, "flight"),
                                   read_source(spark, source_dir, "airport"))


def unbooked_flights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return unbooked_flights(read_source(spark, source_dir, "flight"),
                            read_source(spark, source_dir, "booking"))


def flight_number_reuse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return flight_number_reuse(read_source(spark, source_dir, "flight"))


def busiest_flights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return busiest_flights(distinct_bookings(read_source(spark, source_dir, "booking")),
                           read_source(spark, source_dir, "flight"))


def connections_within_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return connections_within_day(read_source(spark, source_dir, "flight"))
