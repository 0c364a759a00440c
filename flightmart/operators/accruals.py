"""Month-end accounting of fares: held until the flight departs, then earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions import booking_instant, month_start, round_price
from flightmart.functions.columns import MONEY
from flightmart.operators.changes import distinct_changes
from flightmart.operators.joins import skew_join


def fare_versions(bookings_once: DataFrame, changes: DataFrame, flights: DataFrame,
                  hot_flights: dict | None = None) -> DataFrame:
    """Each booking's status and fare over time: booking_id, departure, valid_from, valid_to
    (NULL for the last), confirmed and fare.

    Only bookings with a readable time and a known flight count. A change made before the booking
    time holds from that time on. A booking has few changes, so one window sees them together.
    """
    booked = skew_join(
        bookings_once.select("booking_id", "flight_id", "booking_status", "ticket_price",
                             booking_instant("booking_date").alias("booked"))
        .where(F.col("booked").isNotNull()),
        flights.select("flight_id", F.col("departure_date").alias("departure")),
        "flight_id", "inner", hot_flights).drop("flight_id")
    changed = distinct_changes(changes).select(
        "booking_id", "booking_status", "ticket_price", "changed_at", "change_id")
    # The booking itself has no changed_at and comes first; changes of unknown bookings then have
    # no booking before them.
    rows = booked.unionByName(changed, allowMissingColumns=True)
    order = Window.partitionBy("booking_id").orderBy(
        F.desc_nulls_last("booked"),
        "changed_at", "change_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def last(name: str) -> F.Column:
        return F.last(name, ignorenulls=True).over(upto)

    timed = rows.select(
        "booking_id", last("booked").alias("first"), last("departure").alias("departure"),
        (last("booking_status") == "Confirmed").alias("confirmed"),
        F.coalesce(round_price(last("ticket_price")), F.lit(0)).alias("fare"),
        "booked", "changed_at", "change_id").where(F.col("first").isNotNull())
    timed = timed.withColumn("valid_from", F.greatest("first", "changed_at"))
    return timed.select("booking_id", "departure", "valid_from",
                        F.lead("valid_from").over(order).alias("valid_to"), "confirmed", "fare")


def unearned_revenue_monthly(bookings_once: DataFrame, changes: DataFrame, flights: DataFrame,
                             hot_flights: dict | None = None) -> DataFrame:
    """Per UTC month: bookings and fares held at its end for later flights, and earned in it.

    A version of a confirmed booking is held at the ends of the months from the one it starts in
    to the one before it is replaced or departs. So its fare is added in the first and taken off in
    the last, and a running sum over months gives what is held; no version is repeated by month.
    """
    versions = fare_versions(bookings_once, changes, flights, hot_flights).where("confirmed")
    until = F.least("valid_to", "departure")
    earned = (F.col("valid_from") <= F.col("departure")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("departure")))
    held = F.col("valid_from") < until

    def entry(at: F.Column, sign: int, holds: F.Column, earns: F.Column) -> F.Column:
        return F.struct(month_start(at).alias("month"),
                        F.when(holds, sign).otherwise(0).alias("held"),
                        F.when(earns, 1).otherwise(0).alias("earned"))

    none = F.lit(False)
    per_month = (versions.select("fare", F.inline(F.array(
        entry(F.col("valid_from"), 1, held, none), entry(until, -1, held, none),
        entry(F.col("departure"), 1, none, earned))))
        .where((F.col("held") != 0) | (F.col("earned") != 0))
        .groupBy("month").agg(
            F.sum("held").alias("held"), F.sum(F.col("held") * F.col("fare")).alias("held_fare"),
            F.sum("earned").alias("earned_bookings"),
            F.sum(F.col("earned") * F.col("fare")).cast(MONEY).alias("earned_revenue")))
    # From here on there is one row per month.
    months = per_month.agg(F.min("month").alias("a"), F.max("month").alias("b")).where(
        F.col("a").isNotNull()).select(
            F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (months.join(per_month, "month", "left").select(
        "month", F.coalesce(F.sum("held").over(so_far), F.lit(0)).alias("held_bookings"),
        F.coalesce(F.sum("held_fare").over(so_far), F.lit(0)).cast(MONEY).alias("held_revenue"),
        F.coalesce("earned_bookings", F.lit(0)).cast("bigint").alias("earned_bookings"),
        F.coalesce("earned_revenue", F.lit(0)).cast(MONEY).alias("earned_revenue"))
        .where((F.col("held_bookings") > 0) | (F.col("earned_bookings") > 0)))
