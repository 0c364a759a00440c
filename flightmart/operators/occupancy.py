"""How full flights are, and which passengers are booked on two flights at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import skew_join

DAY_US = 86_400_000_000


def flight_load_factor(at_departure: DataFrame, flights: DataFrame, capacity: DataFrame,
                       routes: DataFrame) -> DataFrame:
    """Confirmed passengers against seats, for each flight and for its whole route.

    ``at_departure`` has each booking's status when its flight left. Bookings are counted per
    flight before any join. Flights without seats or without a route are left out.
    """
    passengers = (at_departure.where(F.col("status_at_departure") == "Confirmed")
                  .groupBy("flight_id").agg(F.count(F.lit(1)).alias("passengers")))
    seated = (flights.select("flight_id", F.col("departure_date").alias("departure"))
              .join(capacity.where(F.col("seats") > 0).select("flight_id", "seats"), "flight_id")
              .join(routes.where(F.col("route").isNotNull()), "flight_id")
              .join(passengers, "flight_id", "left")
              .withColumn("passengers", F.coalesce("passengers", F.lit(0).cast("bigint"))))
    of_route = seated.groupBy("route").agg(
        (F.sum("passengers") / F.sum("seats")).alias("route_load_factor"))
    return seated.join(of_route, "route").select(
        "flight_id", "route", "departure", "seats", "passengers",
        (F.col("passengers") / F.col("seats")).alias("load_factor"), "route_load_factor")


def double_booked_passengers(current: DataFrame, flights: DataFrame,
                             hot_flights: dict | None = None) -> DataFrame:
    """Confirmed bookings whose flight overlaps another confirmed one of the same passenger.

    Of a passenger's flights, those that depart before flight x lands, less those that have
    landed by the time x departs, are the ones that overlap x. Two running counts give both, so
    no pairs are formed. Each count is taken within a day and added to the total of the days
    before, so that the rows of one frequent flyer are spread over many tasks.
    """
    times = flights.where(F.col("arrival_date") > F.col("departure_date")).select(
        "flight_id", F.unix_micros("departure_date").alias("_dep"),
        F.unix_micros("arrival_date").alias("_arr"))
    booked = skew_join(
        current.where((F.col("booking_status") == "Confirmed")
                      & F.col("passenger_id").isNotNull())
        .select("booking_id", "passenger_id", "flight_id"), times, "flight_id", "inner",
        hot_flights)
    events = booked.select("booking_id", "passenger_id", "flight_id", F.explode(F.array(
        F.struct(F.col("_dep").alias("at"), F.lit(1).alias("leaves")),
        F.struct(F.col("_arr").alias("at"), F.lit(0).alias("leaves")))).alias("e")).select(
        "booking_id", "passenger_id", "flight_id", "e.*",
        F.floor(F.col("e.at") / DAY_US).alias("day"))
    left, landed = F.sum("leaves"), F.sum(1 - F.col("leaves"))
    earlier = (Window.partitionBy("passenger_id").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    days = (events.groupBy("passenger_id", "day").agg(left.alias("l"), landed.alias("a"))
            .select("passenger_id", "day", F.coalesce(F.sum("l").over(earlier), F.lit(0))
                    .alias("left_before"),
                    F.coalesce(F.sum("a").over(earlier), F.lit(0)).alias("landed_before")))
    today = Window.partitionBy("passenger_id", "day").orderBy("at")
    before = today.rangeBetween(Window.unboundedPreceding, -1)
    upto = today.rangeBetween(Window.unboundedPreceding, 0)
    counted = (events.withColumn("left", F.coalesce(left.over(before), F.lit(0)))
               .withColumn("landed", landed.over(upto)).join(days, ["passenger_id", "day"]))
    # Landing adds the flights that left before it, departing takes off those that had landed.
    overlap = F.sum(F.when(F.col("leaves") == 0, F.col("left") + F.col("left_before"))
                    .otherwise(-F.col("landed") - F.col("landed_before"))) - 1
    same = booked.groupBy("passenger_id", "flight_id").agg(
        (F.count(F.lit(1)) - 1).alias("same_flight"))
    return (counted.groupBy("booking_id", "passenger_id", "flight_id")
            .agg(overlap.alias("clashes")).where(F.col("clashes") > 0)
            .join(same, ["passenger_id", "flight_id"])
            .select("booking_id", "passenger_id", "flight_id", "clashes", "same_flight"))
