"""Silver and gold table transforms.

Each function is ``DataFrame(s) → DataFrame`` with no I/O. Silver conforms one bronze table
row for row (keyed, typed, recoded, stamped with its batch); gold publishes silver, keeping
recent bookings and the flights they name. Output columns and order are fixed here, and the
jobs in ``flightmart.plans.batch`` write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart import DEFAULT_BATCH
from flightmart.functions import (
    age_years,
    booking_instant,
    decode_gender,
    duration_minutes,
    full_name,
    normalize_country,
    round_price,
    route_label,
    surrogate_key,
    time_of,
    validate_batch,
)

# How many calendar years before the batch year gold keeps bookings from.
RECENT_YEARS_BACK = 2

# Output rows per generated chunk when a flight is repeated once per booking (see gold_flight).
FANOUT_CHUNK = 4096


def _batch_lit(batch: str):
    validate_batch(batch)
    return F.lit(batch)


def silver_airline(df: DataFrame, batch: str = DEFAULT_BATCH) -> DataFrame:
    """Conform airlines: surrogate key, expanded country abbreviations, batch stamp."""
    return df.select(
        F.col("airline_id").cast("bigint").alias("airline_id"),
        surrogate_key("airline_id").alias("airline_id_sid_bigint"),
        F.col("airline_code").cast("string").alias("airline_code"),
        F.col("airline_name").cast("string").alias("airline_name"),
        normalize_country("country").alias("country"),
        _batch_lit(batch).alias("batchrun_date"),
    )


def silver_airport(df: DataFrame, batch: str = DEFAULT_BATCH) -> DataFrame:
    """Conform airports: surrogate key, expanded country abbreviations, batch stamp."""
    return df.select(
        F.col("airport_id").cast("bigint").alias("airport_id"),
        surrogate_key("airport_id").alias("airport_id_sid_bigint"),
        F.col("airport_code").cast("string").alias("airport_code"),
        F.col("airport_name").cast("string").alias("airport_name"),
        F.col("city").cast("string").alias("city"),
        normalize_country("country").alias("country"),
        _batch_lit(batch).alias("batchrun_date"),
    )


def silver_passenger(df: DataFrame, batch: str = DEFAULT_BATCH, as_of=None) -> DataFrame:
    """Conform passengers: key, full name, decoded gender and age at ``as_of``.

    ``as_of`` defaults to the batch date, so rerunning a batch gives the same ages.
    """
    batch_date = validate_batch(batch)
    as_of = batch_date if as_of is None else as_of
    return df.select(
        F.col("passenger_id").cast("bigint").alias("passenger_id"),
        surrogate_key("passenger_id").alias("passenger_id_sid_bigint"),
        full_name("first_name", "last_name").alias("full_name"),
        decode_gender("gender").alias("gender"),
        age_years(F.col("dob").cast("date"), as_of).alias("age"),
        F.lit(batch).alias("batchrun_date"),
    )


def silver_flight(df: DataFrame, batch: str = DEFAULT_BATCH) -> DataFrame:
    """Conform flights: key, UTC date and time of both ends, duration in minutes.

    One ``select`` reads every derived column from the raw timestamps.
    """
    dep = F.col("departure_date").cast("timestamp")
    arr = F.col("arrival_date").cast("timestamp")
    return df.select(
        F.col("flight_id").cast("bigint").alias("flight_id"),
        surrogate_key("flight_id").alias("flight_id_sid_bigint"),
        F.col("airline_id").cast("bigint").alias("airline_id"),
        F.col("origin_airport_id").cast("bigint").alias("origin_airport_id"),
        F.col("destination_airport_id").cast("bigint").alias("destination_airport_id"),
        F.col("flight_number").cast("string").alias("flight_number"),
        dep.cast("date").alias("departure_date"),
        time_of(dep).alias("departure_time"),
        arr.cast("date").alias("arrival_date"),
        time_of(arr).alias("arrival_time"),
        duration_minutes(dep, arr).alias("flight_duration_minutes"),
        _batch_lit(batch).alias("batchrun_date"),
    )


def booking_time_column(df: DataFrame):
    """The booking instant: parsed from text, or taken as is when already a timestamp."""
    dtype = dict(df.dtypes).get("booking_date")
    if dtype == "string":
        return booking_instant("booking_date")
    return F.col("booking_date").cast("timestamp")


def silver_booking(df: DataFrame, batch: str = DEFAULT_BATCH, keep: list[str] = ()
                   ) -> DataFrame:
    """Conform bookings: key, UTC booking date and time, rounded price, year, batch stamp.

    Unparseable booking text gives NULL date, time and year; the row is kept. Columns named in
    ``keep`` follow the status unchanged.
    """
    ts = booking_time_column(df)
    return df.select(
        F.col("booking_id").cast("bigint").alias("booking_id"),
        surrogate_key("booking_id").alias("booking_id_sid_bigint"),
        F.col("flight_id").cast("bigint").alias("flight_id"),
        F.col("passenger_id").cast("bigint").alias("passenger_id"),
        ts.cast("date").alias("booking_date"),
        time_of(ts).alias("booking_time"),
        round_price("ticket_price").alias("ticket_price"),
        F.col("booking_status").cast("string").alias("booking_status"),
        *keep,
        _batch_lit(batch).alias("batchrun_date"),
        F.year(ts).alias("booking_year"),
    )


def cutoff_year(batch: str, back: int = RECENT_YEARS_BACK) -> int:
    """First booking year gold keeps: the batch year minus ``back``; no upper bound."""
    return validate_batch(batch).year - back


def gold_booking(silver_bookings: DataFrame, batch: str = DEFAULT_BATCH) -> DataFrame:
    """Bookings from ``cutoff_year(batch)`` onward, of any status, columns as silver.

    The filter is on the ``booking_year`` partition column, so a stored silver table is
    pruned to the recent years' folders.
    """
    return silver_bookings.where(F.col("booking_year") >= F.lit(cutoff_year(batch)))


def flights_with_route(silver_flights: DataFrame, silver_airports: DataFrame) -> DataFrame:
    """Flights whose origin and destination both match an airport, with their route (NULL
    when either airport has no code)."""
    codes = silver_airports.select("airport_id", "airport_code")
    origin = codes.select(F.col("airport_id").alias("origin_airport_id"),
                          F.col("airport_code").alias("_origin_code"))
    dest = codes.select(F.col("airport_id").alias("destination_airport_id"),
                        F.col("airport_code").alias("_dest_code"))
    return (silver_flights
            .join(origin, "origin_airport_id", "inner")
            .join(dest, "destination_airport_id", "inner")
            .withColumn("route", route_label("_origin_code", "_dest_code")))


GOLD_FLIGHT_COLUMNS = [
    "flight_id", "flight_id_sid_bigint", "airline_id", "origin_airport_id",
    "destination_airport_id", "route", "flight_number", "departure_date", "departure_time",
    "arrival_date", "arrival_time", "flight_duration_minutes", "batchrun_date",
]


def recent_bookings_per_flight(silver_bookings: DataFrame, batch: str) -> DataFrame:
    """Count of recent booking rows per flight_id.

    The aggregation combines map-side first, so the hot flight collapses to one row per
    task before the shuffle instead of sending all its bookings to one reducer.
    """
    return (gold_booking(silver_bookings, batch)
            .where(F.col("flight_id").isNotNull())
            .groupBy("flight_id")
            .agg(F.count(F.lit(1)).alias("_recent_bookings")))


def gold_flight(silver_flights: DataFrame, silver_bookings: DataFrame,
                silver_airports: DataFrame, batch: str = DEFAULT_BATCH,
                unique: bool = False) -> DataFrame:
    """Recently booked flights with their route.

    By default a flight appears once per recent booking row; ``unique=True`` gives one row
    per flight, which is what joins back to the fact need. The repeated form is produced
    from per-flight counts: each flight is expanded in chunks of ``FANOUT_CHUNK`` rows, the
    chunks are spread over tasks, and only then expanded into rows, so a flight with
    millions of bookings is generated by many tasks rather than one.
    """
    counts = recent_bookings_per_flight(silver_bookings, batch)
    flights = flights_with_route(silver_flights, silver_airports)
    joined = flights.join(counts, "flight_id", "inner")
    # Columns silver gained beyond the standard ones are carried after them, so gold's
    # stored schema can widen instead of dropping them.
    extras = [c for c in silver_flights.columns
              if c not in GOLD_FLIGHT_COLUMNS and not c.startswith("_")]
    columns = GOLD_FLIGHT_COLUMNS[:-1] + extras + GOLD_FLIGHT_COLUMNS[-1:]
    if unique:
        return joined.select(*columns)
    n = F.col("_recent_bookings")
    chunks = (joined
              .withColumn("_chunk", F.explode(F.sequence(
                  F.lit(0).cast("bigint"),
                  ((n - 1) / F.lit(FANOUT_CHUNK)).cast("bigint"))))
              .withColumn("_chunk_rows", F.least(
                  F.lit(FANOUT_CHUNK).cast("bigint"), n - F.col("_chunk") * FANOUT_CHUNK)))
    spread = chunks.repartition(F.col("flight_id"), F.col("_chunk"))
    return (spread
            .withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                   F.col("_chunk_rows"))))
            .select(*columns))


def gold_dimension(silver_df: DataFrame) -> DataFrame:
    """Publish a silver dimension unchanged."""
    return silver_df.select(*silver_df.columns)
