"""The booking change feed: current state by upsert, status history, as-of lookups, fare
audits and delivery lateness.

A change is ordered by (changed_at, change_id); the later one wins. Redelivered copies share
a change_id and are equal, so they are dropped by change_id first. Per-booking work is
grouped by booking_id, which holds at most a few changes per booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions import booking_instant, round_price
from flightmart.operators.joins import hot_keys, skew_join
from flightmart.operators.ordered import keyed_sequence, prefix_max_before

BOOKING_COLUMNS = ["booking_id", "flight_id", "passenger_id", "booking_date", "ticket_price",
                   "booking_status"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (redelivered copies are identical)."""
    return changes.dropDuplicates(["change_id"])


def _order_key(value: str) -> F.Column:
    """A struct that orders changes by time then id and carries ``value``; its max is the
    last change."""
    return F.struct(F.col("changed_at"), F.col("change_id"), F.col(value).alias("v"))


def change_state(changes_once: DataFrame) -> DataFrame:
    """Per booking: the last status change, the last price change and the last change.

    The state is a max over ordered structs, so it is associative and commutative:
    merging in any order, in any batches, or twice, gives the same state.
    """
    status_key = F.when(F.col("booking_status").isNotNull(), _order_key("booking_status"))
    price_key = F.when(F.col("ticket_price").isNotNull(), _order_key("ticket_price"))
    return (changes_once.groupBy("booking_id")
            .agg(F.max(status_key).alias("status_key"),
                 F.max(price_key).alias("price_key"),
                 F.max("changed_at").alias("last_changed_at"),
                 F.count(F.lit(1)).alias("changes")))


def apply_state(bookings_once: DataFrame, state: DataFrame) -> DataFrame:
    """Current bookings: each booking with its last status and price changes applied."""
    j = bookings_once.select(*BOOKING_COLUMNS).join(state, "booking_id", "left")
    return j.select(
        "booking_id", "flight_id", "passenger_id", "booking_date",
        F.coalesce(F.col("price_key.v"), F.col("ticket_price")).alias("ticket_price"),
        F.coalesce(F.col("status_key.v"), F.col("booking_status")).alias("booking_status"),
        "last_changed_at",
        F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes"))


def known_changes(changes_once: DataFrame, bookings_once: DataFrame,
                  hot: dict | None = None) -> DataFrame:
    """Changes that name a booking present in the booking table (a booking with very many
    changes is salted, see ``skew_join``; ``hot`` may be measured on the raw feed)."""
    return skew_join(changes_once, bookings_once.select("booking_id"), "booking_id",
                     "left_semi", hot)


def booking_change_merge(bookings_once: DataFrame, changes: DataFrame) -> DataFrame:
    """Current-state bookings after the whole feed."""
    ch = known_changes(distinct_changes(changes), bookings_once,
                       hot_keys(changes, "booking_id"))
    return apply_state(bookings_once, change_state(ch))


def booking_status_history(bookings_once: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity intervals of each booking's status.

    Version 1 is the booking's own status from its booking time; each status change then
    opens a version at its changed_at, in (changed_at, change_id) order.
    """
    b = (bookings_once.select("booking_id", "booking_status",
                              booking_instant("booking_date").alias("valid_from"))
         .where(F.col("valid_from").isNotNull()))
    ch = (known_changes(distinct_changes(changes), b, hot_keys(changes, "booking_id"))
          .where(F.col("booking_status").isNotNull())
          .select("booking_id", "booking_status", F.col("changed_at").alias("valid_from"),
                  F.lit(1).alias("_src"), "change_id"))
    first = b.select("booking_id", "booking_status", "valid_from", F.lit(0).alias("_src"),
                     F.lit(None).cast("bigint").alias("change_id"))
    # The booking's own version sorts first whatever its time: it orders at the earliest
    # representable instant, changes at their changed_at, ties by change_id.
    versions = first.unionByName(ch).withColumn(
        "_order_ts", F.when(F.col("_src") == 0, F.lit("0001-01-01 00:00:00").cast("timestamp"))
        .otherwise(F.col("valid_from")))
    seq = keyed_sequence(versions, "booking_id", "_order_ts", ["change_id"],
                         carry_next=["valid_from"])
    return seq.select(
        "booking_id", F.col("_pos").cast("int").alias("version"), "booking_status",
        "valid_from", F.col("_next_valid_from").alias("valid_to"),
        F.col("_next_valid_from").isNull().alias("is_current"))


def booking_status_at_departure(bookings_once: DataFrame, changes: DataFrame,
                                flights: DataFrame, hot_flights: dict | None = None
                                ) -> DataFrame:
    """As-of join: each booking's status at its flight's departure.

    The departure is attached to each booking, then to each of its changes; the changes
    are reduced per booking with an ordered max (combined map-side) and joined back one to
    one, so no range join is needed. Both lookups salt hot keys (``skew_join``).
    """
    b = skew_join(bookings_once.select("booking_id", "flight_id", "booking_status"),
                  flights.select("flight_id", F.col("departure_date").alias("departure")),
                  "flight_id", "inner", hot_flights)
    ch = (distinct_changes(changes).where(F.col("booking_status").isNotNull())
          .select("booking_id", "changed_at", "change_id",
                  F.col("booking_status").alias("_new_status")))
    timed = skew_join(ch, b.select("booking_id", "departure"), "booking_id", "inner",
                      hot_keys(changes, "booking_id"))
    before = F.col("changed_at") <= F.col("departure")
    key = F.when(before, F.struct("changed_at", "change_id", F.col("_new_status").alias("v")))
    per_booking = (timed.groupBy("booking_id")
                   .agg(F.max(key).alias("_last"),
                        F.max(F.col("changed_at") > F.col("departure")).alias("_after")))
    agg = b.join(per_booking, "booking_id", "left")
    return agg.select(
        "booking_id", "flight_id", "departure",
        F.coalesce(F.col("_last.v"), F.col("booking_status")).alias("status_at_departure"),
        F.coalesce(F.col("_after"), F.lit(False)).alias("changed_after"))


def price_change_audit(bookings_once: DataFrame, changes: DataFrame) -> DataFrame:
    """Every effective fare change per booking, with the price before and after it."""
    b = bookings_once.select("booking_id", F.col("ticket_price").alias("_own"))
    hot = hot_keys(changes, "booking_id")
    ch = (known_changes(distinct_changes(changes), b, hot)
          .where(F.col("ticket_price").isNotNull())
          .select("booking_id", "change_id", "changed_at",
                  F.col("ticket_price").alias("new_price")))
    seq = (keyed_sequence(skew_join(ch, b, "booking_id", "inner", hot), "booking_id",
                          "changed_at",
                          ["change_id"], carry=["new_price"])
           .withColumn("old_price", F.when(F.col("_pos") == 1, F.col("_own"))
                       .otherwise(F.col("_prev_new_price"))))
    changed = ~F.col("new_price").eqNullSafe(F.col("old_price"))
    return (seq.where(changed)
            .select("booking_id", "change_id", "changed_at", "old_price", "new_price",
                    (F.col("new_price") - F.col("old_price")).alias("delta")))


def late_change_report(changes: DataFrame) -> DataFrame:
    """Changes delivered out of time order, per UTC day of changed_at.

    A change is late when an earlier-delivered change (smaller change_id) has a later
    changed_at. The running max over delivery order is computed range by range
    (``prefix_max_before``), not in one global window.
    """
    once = distinct_changes(changes).select("change_id", "changed_at")
    with_prev = prefix_max_before(once, "change_id", "changed_at", "_prev_max")
    late = F.col("_prev_max") > F.col("changed_at")
    lateness = F.floor((F.unix_micros("_prev_max") - F.unix_micros("changed_at"))
                       / F.lit(1_000_000)).cast("bigint")
    return (with_prev.groupBy(F.col("changed_at").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count_if(late).alias("late"),
                 F.max(F.when(late, lateness)).alias("max_lateness_seconds")))


def status_transition_matrix(history: DataFrame) -> DataFrame:
    """How often each status turns into each other status: consecutive versions of the
    status history, counted per (from, to) pair with the bookings they occur in.

    Consecutive versions meet on (booking_id, version), which spreads even a booking with
    very many changes over its versions.
    """
    a = history.select("booking_id", "version", F.col("booking_status").alias("from_status"))
    b = history.select("booking_id", (F.col("version") - 1).alias("version"),
                       F.col("booking_status").alias("to_status"))
    return (a.join(b, ["booking_id", "version"])
            .groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.countDistinct("booking_id").alias("bookings")))


def fare_change_impact(current: DataFrame, bookings_once: DataFrame, routes: DataFrame
                       ) -> DataFrame:
    """Per route, bookings whose fare the change feed moved and the fare total before and
    after: the booking's own price against its current price, each rounded half up to two
    decimals. ``routes`` maps flight_id to route (NULL route is a group).

    Repriced bookings are summed per flight first, so a busy flight meets the route table
    as one row.
    """
    own = bookings_once.select("booking_id", F.col("ticket_price").alias("_before"))
    moved = (current.select("booking_id", "flight_id", F.col("ticket_price").alias("_after"))
             .join(own, "booking_id")
             .where(~F.col("_after").eqNullSafe(F.col("_before"))))
    per_flight = (moved.groupBy("flight_id")
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.sum(round_price("_before")).alias("_b"),
                       F.sum(round_price("_after")).alias("_a")))
    per_route = (per_flight.join(routes, "flight_id")
                 .groupBy("route")
                 .agg(F.sum("_n").cast("bigint").alias("repriced_bookings"),
                      F.sum("_b").cast("decimal(22,2)").alias("fare_before"),
                      F.sum("_a").cast("decimal(22,2)").alias("fare_after")))
    return per_route.withColumn(
        "fare_delta", (F.coalesce(F.col("fare_after"), F.lit(0))
                       - F.coalesce(F.col("fare_before"), F.lit(0))).cast("decimal(22,2)"))
