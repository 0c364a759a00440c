"""Queues served in order: aircraft waiting for their next flight, passengers for a free seat.

Whoever joined a queue first is served first. How many have been served by a given moment then
follows from two running counts, of those who joined and of the places offered, and from the
lowest point of their difference so far. So nobody is dealt with one after another: a queue is
cut into days, and each day takes up where the sums of the days before it end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import skew_join
from flightmart.operators.ordered import keyed_sequence
from flightmart.session import checkpoint_root

DAY_US = 86_400_000_000
#: Least time between an aircraft's landing and its next departure.
TURNAROUND_MINUTES = 45
#: Stands for an unknown booking time, which comes last.
_LAST = "9999-12-31 23:59:59"


def serve_queue(events: DataFrame, keys: list[str], at: str, ties: list[str]) -> DataFrame:
    """Who is served when, in one queue for each value of ``keys``.

    Each event, in the order of (``at``, ``ties``), lets ``joins`` members join and then serves up
    to ``places`` waiting ones. Members are numbered as they join. Added are ``joined``, the number
    who joined before the event, and ``served_before`` and ``served``, the last number served
    before the event and after it. Places that nobody waits for are lost.
    """
    days = events.withColumn("_day", F.floor(F.unix_micros(at) / DAY_US))
    today = Window.partitionBy(*keys, "_day").orderBy(at, *ties)
    upto = today.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = today.rowsBetween(Window.unboundedPreceding, -1)
    rows = (days.withColumn("_j", F.sum("joins").over(upto))
            .withColumn("_p", F.sum("places").over(upto))
            .withColumn("_s", F.col("_j") - F.col("_p"))
            .withColumn("_low", F.min("_s").over(before)))
    earlier = (Window.partitionBy(*keys).orderBy("_day")
               .rowsBetween(Window.unboundedPreceding, -1))
    start = (rows.groupBy(*keys, "_day")
             .agg(F.max("_j").alias("j"), F.max("_p").alias("p"), F.min("_s").alias("s"))
             .withColumn("_j0", F.coalesce(F.sum("j").over(earlier), F.lit(0)))
             .withColumn("_p0", F.coalesce(F.sum("p").over(earlier), F.lit(0)))
             .withColumn("_low0", F.min(F.col("_j0") - F.col("_p0") + F.col("s")).over(earlier))
             .select(*keys, "_day", "_j0", "_p0", "_low0"))
    waiting = F.col("_j0") - F.col("_p0")
    low = F.least(F.lit(0), F.col("_low0"), waiting + F.col("_low"))  # nulls do not count
    offered = F.col("_p0") + F.col("_p")
    return rows.join(start, [*keys, "_day"]).select(
        *events.columns, (F.col("_j0") + F.col("_j") - F.col("joins")).alias("joined"),
        (offered - F.col("places") + low).alias("served_before"),
        (offered + F.least(low, waiting + F.col("_s"))).alias("served"))


def chain_places(links: DataFrame) -> DataFrame:
    """Rows (id, first, place) for chains given as rows (id, previous); ``previous`` may be null.

    Every round doubles how far back each row looks, so the rounds grow with the logarithm of the
    longest chain.
    """
    checkpoint_root(links.sparkSession)
    rows = links.select("id", F.coalesce("previous", "id").alias("first"),
                        F.col("previous").isNotNull().cast("int").alias("steps")).checkpoint()
    while True:
        back = rows.select(F.col("id").alias("first"), F.col("first").alias("further"),
                           F.col("steps").alias("more")).where("more > 0")
        rows = rows.join(back, "first", "left").select(
            "id", F.coalesce("further", "first").alias("first"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("more").isNotNull().alias("moved")).checkpoint()
        if rows.where("moved").isEmpty():
            return rows.select("id", "first", (F.col("steps") + 1).alias("place"))


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """The fewest aircraft that can fly each airline's schedule, and the flights of each in order.

    An aircraft next leaves from where it landed, 45 minutes later or more. The one that landed
    first goes first; where none is ready, a new one starts. ``aircraft_id`` is its first flight.
    Flights without an airline or an airport, or that land before they leave, are left out.
    """
    valid = flights.where(
        F.col("airline_id").isNotNull() & F.col("origin_airport_id").isNotNull()
        & F.col("destination_airport_id").isNotNull()
        & (F.col("arrival_date") > F.col("departure_date")))
    ready = F.col("arrival_date") + F.expr(f"INTERVAL {TURNAROUND_MINUTES} MINUTES")

    def event(airport: str, at, leaves: int) -> DataFrame:
        return valid.select("airline_id", F.col(airport).alias("airport"), at.alias("at"),
                            F.lit(leaves).alias("places"), F.lit(1 - leaves).alias("joins"),
                            "flight_id")

    events = event("destination_airport_id", ready, 0).unionByName(
        event("origin_airport_id", F.col("departure_date"), 1))
    served = serve_queue(events, ["airline_id", "airport"], "at", ["places", "flight_id"])
    landed = served.where("joins = 1").select(
        "airline_id", "airport", (F.col("joined") + 1).alias("turn"),
        F.col("flight_id").alias("previous"))
    left = served.where("places = 1").select(
        "airline_id", "airport", F.col("flight_id").alias("id"),
        F.when(F.col("served") > F.col("served_before"), F.col("served")).alias("turn"))
    chains = chain_places(left.join(landed, ["airline_id", "airport", "turn"], "left"))
    return valid.select("flight_id", "airline_id").join(
        chains.withColumnRenamed("id", "flight_id"), "flight_id").select(
        "flight_id", "airline_id", F.col("first").alias("aircraft_id"),
        F.col("place").alias("leg"))


def overbooked_passenger_rebooking(at_departure: DataFrame, booked_at: DataFrame,
                                   flights: DataFrame, capacity: DataFrame,
                                   hot_flights: dict | None = None) -> DataFrame:
    """Bookings for which an overbooked flight has no seat, and the later flight that takes each.

    ``at_departure`` has each booking's status when its flight left, ``booked_at`` (booking_id, t)
    its time of booking. Seats go to those who booked first. The others wait, in the order of
    their flights, for the next flights on the same route with seats to spare. Both new columns
    are null if there is none. Flights without a known number of seats take no part.
    """
    checkpoint_root(flights.sparkSession)
    confirmed = (at_departure.where(F.col("status_at_departure") == "Confirmed")
                 .select("booking_id", "flight_id").join(booked_at, "booking_id", "left")
                 .withColumn("t", F.coalesce("t", F.lit(_LAST).cast("timestamp"))).checkpoint())
    route = ["origin", "destination"]
    seated = (flights.select("flight_id", F.col("origin_airport_id").alias("origin"),
                             F.col("destination_airport_id").alias("destination"),
                             F.col("departure_date").alias("departure"))
              .join(capacity.where(F.col("seats").isNotNull()).select(
                  "flight_id", F.greatest("seats", F.lit(0)).alias("seats")), "flight_id")
              .join(confirmed.groupBy("flight_id").agg(F.count(F.lit(1)).alias("passengers")),
                    "flight_id", "left")
              .withColumn("free", F.col("seats") - F.coalesce("passengers", F.lit(0)))
              .checkpoint())
    full = seated.where("free < 0").select("flight_id", *route, "departure", "seats")
    moved = (keyed_sequence(skew_join(confirmed, full, "flight_id", "inner", hot_flights),
                            "flight_id", "t", ["booking_id"])
             .where(F.col("_pos") > F.col("seats"))
             .select("booking_id", "flight_id", "t", F.struct(*route, "departure").alias("group"))
             .checkpoint())
    # Passengers of one route and departure join together; among them the time of booking counts.
    joining = moved.groupBy("group").agg(F.count(F.lit(1)).alias("joins")).select(
        "group.*", "joins", F.lit(0).alias("places"), F.lit(None).cast("long").alias("flight_id"))
    leaving = seated.where("free > 0").select(
        *route, "departure", F.lit(0).alias("joins"), F.col("free").alias("places"), "flight_id")
    events = joining.unionByName(leaving).where(
        F.col("origin").isNotNull() & F.col("destination").isNotNull())
    # Seats leave before passengers of the same minute join: only a later flight will do.
    served = serve_queue(events, route, "departure", ["joins", "flight_id"]).checkpoint()
    taken = served.where("served > served_before").select(
        *route, F.explode(F.sequence(F.col("served_before") + 1, F.col("served"))).alias("turn"),
        F.col("flight_id").alias("new_flight_id"), F.col("departure").alias("new_departure"))
    groups = served.where("joins > 0").select(
        F.struct(*route, "departure").alias("group"), "joined")
    turns = (keyed_sequence(moved, "group", "t", ["booking_id"]).join(groups, "group")
             .select("booking_id", "group.origin", "group.destination",
                     (F.col("joined") + F.col("_pos")).alias("turn"))
             .join(taken, [*route, "turn"]))
    return moved.select("booking_id", "flight_id").join(
        turns.select("booking_id", "new_flight_id", "new_departure"), "booking_id", "left")
