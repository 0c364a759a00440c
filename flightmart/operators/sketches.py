"""Approximate and sampled answers for large data: distinct counts, quantiles, heavy
hitters and stratified samples.

Sketches are built per flight first and merged per route afterwards. A sketch is a bounded
mergeable summary, so the hot flight becomes one small sketch instead of a tenth of all
bookings meeting the flight table on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.medallion import flights_with_route

# HLL sketch size: 2^14 registers, about 0.8% relative standard error. Small groups stay in
# the sketch's exact list and set modes.
HLL_LG_K = 14


def flight_routes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """flight_id → route for flights whose airports both exist (codes may be NULL)."""
    ends = flights.select("flight_id", "origin_airport_id", "destination_airport_id")
    return flights_with_route(ends, airports).select("flight_id", "route")


def approx_distinct_passengers_per_route(bookings: DataFrame, flights: DataFrame,
                                         airports: DataFrame, lg_k: int = HLL_LG_K
                                         ) -> DataFrame:
    """Estimated distinct passengers per route and booking year.

    Per (flight, year) an HLL sketch of passenger ids; sketches are joined to routes and
    unioned per (route, year).
    """
    per_flight = (bookings.where(F.col("passenger_id").isNotNull()
                                 & F.col("booking_year").isNotNull())
                  .groupBy("flight_id", "booking_year")
                  .agg(F.hll_sketch_agg("passenger_id", lg_k).alias("_sk")))
    per_route = (per_flight.join(flight_routes(flights, airports), "flight_id")
                 .groupBy("route", "booking_year")
                 .agg(F.hll_union_agg("_sk").alias("_sk")))
    return per_route.select("route", F.col("booking_year").cast("int"),
                            F.round(F.hll_sketch_estimate("_sk")).cast("bigint")
                            .alias("passengers"))


def approx_fare_quantiles_by_route(bookings_with_route: DataFrame, accuracy: int = 10000
                                   ) -> DataFrame:
    """Exact count and approximate median and 90th percentile of fares per route.

    ``percentile_approx`` keeps a mergeable quantile summary per group with rank error
    about 1/accuracy, and returns fares that occur in the group.
    """
    qs = F.percentile_approx(F.col("ticket_price").cast("double"), [0.5, 0.9], accuracy)
    return (bookings_with_route.where(F.col("route").isNotNull()
                                      & F.col("ticket_price").isNotNull())
            .groupBy("route")
            .agg(F.count(F.lit(1)).alias("bookings"), qs.alias("_q"))
            .select("route", "bookings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def heavy_hitter_routes(bookings: DataFrame, flights: DataFrame, airports: DataFrame,
                        share: float = 0.01) -> DataFrame:
    """Routes holding more than ``share`` of all booking rows, with their row counts.

    One pass: counts per flight combine map-side, then per route. The state is bounded by
    the flights of a task and then by the routes (airport pairs), not by the bookings, and
    the counts are exact, so the estimate has no error.
    """
    per_flight = (bookings.where(F.col("flight_id").isNotNull()).groupBy("flight_id")
                  .agg(F.count(F.lit(1)).alias("_n")))
    per_route = (per_flight.join(flight_routes(flights, airports), "flight_id")
                 .where(F.col("route").isNotNull())
                 .groupBy("route").agg(F.sum("_n").alias("estimate")))
    total = F.sum("estimate").over(Window.partitionBy())
    return (per_route.withColumn("_total", total)
            .where(F.col("estimate") > F.col("_total") * F.lit(share))
            .select("route", F.col("estimate").cast("bigint")))


def _unit_draw(key: F.Column, seed: int) -> F.Column:
    """A reproducible uniform draw in [0, 1) from a key and a seed, independent of how the
    rows are partitioned."""
    bits = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 53))
    return bits.cast("double") / F.lit(float(1 << 53))


def sample_by_status(bookings: DataFrame, fraction: float | dict, seed: int = 7,
                     status_col: str = "booking_status") -> DataFrame:
    """Keep each distinct booking independently with its status's probability.

    ``fraction`` is one probability for every status or a dict status → probability (other
    statuses are not kept). The draw is a hash of booking_id and seed, so copies of one
    booking get the same decision and the same seed gives the same rows.
    """
    if isinstance(fraction, dict):
        p = F.lit(0.0)
        for status, frac in fraction.items():
            cond = (F.col(status_col).isNull() if status is None
                    else F.col(status_col) == F.lit(status))
            p = F.when(cond, F.lit(frac)).otherwise(p)
    else:
        p = F.lit(float(fraction))
    kept = bookings.where(_unit_draw(F.col("booking_id"), seed) < p)
    return kept.dropDuplicates(["booking_id"])
