"""Synthetic passenger, flight and booking tables at any volume, as Spark jobs.

Every value is a function of (seed, column, row id): a 64-bit hash draw, not a random
stream, so the same seed gives the same rows whatever the partitioning, and each table
grows by adding ``spark.range`` partitions. Airlines and airports come from the seed
tables; foreign keys always point at generated or seed rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Our own invented first names with a gender for each (M, F, or U when ambiguous).
FIRST_NAMES = [
    ("Arlen", "M"), ("Bryn", "U"), ("Calder", "M"), ("Dalia", "F"), ("Eira", "F"),
    ("Finnan", "M"), ("Gwenna", "F"), ("Harlow", "U"), ("Iskra", "F"), ("Joren", "M"),
    ("Kalina", "F"), ("Lorcan", "M"), ("Maelis", "F"), ("Nevan", "M"), ("Oriel", "U"),
    ("Perrin", "M"), ("Quilla", "F"), ("Rurik", "M"), ("Sunniva", "F"), ("Tamsin", "F"),
]
# Our own invented last names.
LAST_NAMES = [
    "Ashgrove", "Blackwater", "Corrin", "Dunmore", "Everly", "Fairholt", "Greystone",
    "Hallow", "Ingleby", "Jessop", "Kestrel", "Larkspur", "Merrow", "Northam", "Oakhurst",
    "Pembrook", "Quarrel", "Rowntree", "Stowe", "Thistlewood",
]
BOOKING_STATUSES = ["Confirmed", "Cancelled", "Pending"]


def draw(seed: int, column: str, row_id: F.Column) -> F.Column:
    """A non-negative 63-bit draw from (seed, column name, row id)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(column), row_id),
                  F.lit(9223372036854775807))


def pick(seed: int, column: str, row_id: F.Column, n: int | F.Column) -> F.Column:
    """A uniform integer in [0, n)."""
    n_col = n if isinstance(n, F.Column) else F.lit(n)
    return F.pmod(draw(seed, column, row_id), n_col)


def generate_passengers(spark: SparkSession, n: int, seed: int = 42,
                        as_of: _dt.date = _dt.date(2025, 8, 21),
                        num_partitions: int | None = None) -> DataFrame:
    """Passengers 1..n: names, a gender by name (coin flip when ambiguous), ages 18–80."""
    ids = spark.range(1, n + 1, numPartitions=num_partitions).select(
        F.col("id").alias("passenger_id"))
    pid = F.col("passenger_id")
    firsts = F.array(*[F.lit(f) for f, _ in FIRST_NAMES])
    genders = F.array(*[F.lit(g) for _, g in FIRST_NAMES])
    lasts = F.array(*[F.lit(s) for s in LAST_NAMES])
    fi = pick(seed, "first_name", pid, len(FIRST_NAMES)) + 1
    name_gender = F.element_at(genders, fi.cast("int"))
    coin = F.when(pick(seed, "gender", pid, 2) == 0, "M").otherwise("F")
    min_days, max_days = 18 * 365 + 5, 80 * 365 + 19
    age_days = F.lit(min_days) + pick(seed, "dob", pid, max_days - min_days + 1)
    return ids.select(
        "passenger_id",
        F.element_at(firsts, fi.cast("int")).alias("first_name"),
        F.element_at(lasts, (pick(seed, "last_name", pid, len(LAST_NAMES)) + 1).cast("int"))
        .alias("last_name"),
        F.when(name_gender == "U", coin).otherwise(name_gender).alias("gender"),
        F.date_sub(F.lit(as_of), age_days.cast("int")).alias("dob"),
    )


def _indexed(df: DataFrame, id_col: str) -> DataFrame:
    """Seed rows numbered 0..k-1 in id order (the seed tables are fixed and small)."""
    from pyspark.sql import Window
    return df.withColumn("_ix", F.row_number().over(Window.orderBy(id_col)) - 1)


def generate_flights(spark: SparkSession, n: int, airlines: DataFrame, airports: DataFrame,
                     seed: int = 42, as_of: _dt.date = _dt.date(2025, 8, 21),
                     num_partitions: int | None = None) -> DataFrame:
    """Flights 1..n: uniform airline and airports (origin may equal destination), a flight
    number of the airline's code and 100–9998, departures over the last five years on a
    five-minute grid, and arrivals 60–955 minutes later."""
    n_airlines = airlines.count()
    n_airports = airports.count()
    al = _indexed(airlines.select("airline_id", "airline_code"), "airline_id")
    ap = _indexed(airports.select("airport_id"), "airport_id")
    ids = spark.range(1, n + 1, numPartitions=num_partitions).select(
        F.col("id").alias("flight_id"))
    fid = F.col("flight_id")
    start = _dt.datetime.combine(as_of, _dt.time()) - _dt.timedelta(days=5 * 365)
    slots = 5 * 365 * 24 * 12
    dep_seconds = F.lit(int(start.replace(tzinfo=_dt.timezone.utc).timestamp())) \
        + pick(seed, "departure", fid, slots) * 300
    base = ids.select(
        "flight_id",
        pick(seed, "airline", fid, n_airlines).alias("_al"),
        pick(seed, "origin", fid, n_airports).alias("_o"),
        pick(seed, "destination", fid, n_airports).alias("_d"),
        (F.lit(100) + pick(seed, "number", fid, 9899)).alias("_num"),
        F.timestamp_seconds(dep_seconds).alias("departure_date"),
        (F.lit(60) + pick(seed, "duration", fid, 896)).alias("_minutes"),
    )
    o = ap.select(F.col("_ix").alias("_o"), F.col("airport_id").alias("origin_airport_id"))
    d = ap.select(F.col("_ix").alias("_d"), F.col("airport_id").alias("destination_airport_id"))
    j = (base.join(al.withColumnRenamed("_ix", "_al"), "_al")
         .join(o, "_o").join(d, "_d"))
    return j.select(
        "flight_id", "airline_id", "origin_airport_id", "destination_airport_id",
        F.concat("airline_code", F.col("_num").cast("string")).alias("flight_number"),
        "departure_date",
        (F.col("departure_date") + F.make_dt_interval(mins=F.col("_minutes").cast("int")))
        .alias("arrival_date"),
    )


def generate_bookings(spark: SparkSession, n: int, flights: DataFrame, n_flights: int,
                      n_passengers: int, seed: int = 42,
                      num_partitions: int | None = None) -> DataFrame:
    """Bookings 1..n: flight and passenger drawn with replacement, booked 0–180 days before
    departure, fares 50.00–2000.00, statuses equally likely; the time is ISO-8601 text."""
    ids = spark.range(1, n + 1, numPartitions=num_partitions).select(
        F.col("id").alias("booking_id"))
    bid = F.col("booking_id")
    statuses = F.array(*[F.lit(s) for s in BOOKING_STATUSES])
    base = ids.select(
        "booking_id",
        (pick(seed, "flight", bid, n_flights) + 1).alias("flight_id"),
        (pick(seed, "passenger", bid, n_passengers) + 1).alias("passenger_id"),
        pick(seed, "lead", bid, 181 * 86400).alias("_lead_s"),
        ((F.lit(5000) + pick(seed, "price", bid, 195001)) / F.lit(100.0)).alias("ticket_price"),
        F.element_at(statuses, (pick(seed, "status", bid, 3) + 1).cast("int"))
        .alias("booking_status"),
    )
    dep = flights.select("flight_id", "departure_date")
    j = base.join(dep, "flight_id")
    t = F.timestamp_seconds(F.unix_seconds("departure_date") - F.col("_lead_s"))
    return j.select(
        "booking_id", "flight_id", "passenger_id",
        F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("booking_date"),
        "ticket_price", "booking_status",
    )
