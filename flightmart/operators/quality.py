"""Data-quality checks over the raw tables: validation rules, quarantine, profiles,
orphan references, surrogate-key collisions, copies and probable duplicate people.

Each check is one aggregation or join plan; nothing is collected row by row.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.functions import booking_instant, round_price, surrogate_key
from flightmart.operators.joins import hot_keys, skew_join
from flightmart.session import checkpoint_root

VALID_STATUSES = ["Confirmed", "Cancelled", "Pending"]

# Up to so many unknown ids are sent to every task instead of joined by a shuffle.
FEW_IDS = 1_000_000

# Rules a booking row is checked against, in order; a row's reason is the first it breaks.
BOOKING_RULES = ["null_key", "bad_date", "bad_price", "bad_status", "unknown_flight",
                 "unknown_passenger", "after_departure"]


def booking_validation(bookings: DataFrame, flights: DataFrame, passengers: DataFrame,
                       hot_flights: dict | None = None, hot_passengers: dict | None = None
                       ) -> DataFrame:
    """Every booking row (copies included) with ``valid`` and the first rule it breaks.

    Bookings meet the flights on flight_id for their departure (``skew_join`` splits off the busiest
    flights). Of the passengers only the unknown ids matter: they are looked up first, each once,
    and are mostly so few that the bookings needn't be shuffled again to meet them.
    """
    fl = flights.select("flight_id", F.col("departure_date").alias("_dep"),
                        F.lit(True).alias("_flight_known"))
    checkpoint_root(bookings.sparkSession)
    unknown = (bookings.select("passenger_id").where(F.col("passenger_id").isNotNull()).distinct()
               .join(passengers.select("passenger_id"), "passenger_id", "left_anti").checkpoint())
    px = unknown.withColumn("_pax_unknown", F.lit(True))
    j = skew_join(bookings, fl, "flight_id", "left", hot_flights)
    j = (j.join(F.broadcast(px), "passenger_id", "left") if unknown.count() <= FEW_IDS
         else skew_join(j, px, "passenger_id", "left",
                        hot_keys(bookings, "passenger_id") if hot_passengers is None
                        else hot_passengers))
    j = j.withColumn("_t", booking_instant("booking_date"))
    status = F.col("booking_status")
    reason = (F.when(F.col("flight_id").isNull() | F.col("passenger_id").isNull(), "null_key")
              .when(F.col("_t").isNull(), "bad_date")
              .when(F.col("ticket_price").isNull() | (F.col("ticket_price") < 0), "bad_price")
              .when(status.isNull() | ~status.isin(VALID_STATUSES), "bad_status")
              .when(F.col("_flight_known").isNull(), "unknown_flight")
              .when(F.col("_pax_unknown"), "unknown_passenger")
              .when(F.col("_t") > F.col("_dep"), "after_departure"))
    return j.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def reason_counts(checked: DataFrame) -> DataFrame:
    """Rows per reason (NULL reason for the valid rows)."""
    return checked.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def flight_validation(flights: DataFrame, airlines: DataFrame, airports: DataFrame
                      ) -> DataFrame:
    """Flights with at least one problem, one boolean column per check."""
    codes = airlines.select("airline_id", F.col("airline_code").alias("_code"),
                            F.lit(True).alias("_airline_known"))
    ap = airports.select("airport_id")
    o = ap.select(F.col("airport_id").alias("origin_airport_id"),
                  F.lit(True).alias("_o_known"))
    d = ap.select(F.col("airport_id").alias("destination_airport_id"),
                  F.lit(True).alias("_d_known"))
    j = (flights.join(codes, "airline_id", "left")
         .join(o, "origin_airport_id", "left")
         .join(d, "destination_airport_id", "left"))
    number_ok = (F.col("_code").isNotNull() & F.col("flight_number").isNotNull()
                 & (F.substring("flight_number", 1, F.length("_code")) == F.col("_code"))
                 & F.expr("substring(flight_number, length(_code) + 1)").rlike(r"^[0-9]{3,4}\z"))
    out = j.select(
        "flight_id",
        F.col("_airline_known").isNull().alias("unknown_airline"),
        (F.col("_o_known").isNull() | F.col("_d_known").isNull()).alias("unknown_airport"),
        F.col("arrival_date").isNull().alias("no_arrival"),
        F.coalesce(F.col("arrival_date") < F.col("departure_date"), F.lit(False))
        .alias("arrives_early"),
        (~F.coalesce(number_ok, F.lit(False))).alias("number_mismatch"),
        F.coalesce(F.col("origin_airport_id") == F.col("destination_airport_id"),
                   F.lit(False)).alias("same_airport"),
    )
    checks = ["unknown_airline", "unknown_airport", "no_arrival", "arrives_early",
              "number_mismatch", "same_airport"]
    any_fail = F.lit(False)
    for c in checks:
        any_fail = any_fail | F.col(c)
    return out.where(any_fail)


def passenger_validation(passengers: DataFrame, as_of: str = "2025-08-21") -> DataFrame:
    """Failing passenger rows per check (checks overlap; every check is listed)."""
    first, last = F.col("first_name"), F.col("last_name")

    def untrimmed(c):
        return c.isNotNull() & c.rlike(r"^\s|\s$")

    as_of_date = F.to_date(F.lit(as_of))
    age = F.floor(F.datediff(as_of_date, F.col("dob")) / F.lit(365.25))
    counts = passengers.agg(
        F.count_if(first.isNull() | last.isNull()).alias("null_name"),
        F.count_if(untrimmed(first) | untrimmed(last)).alias("untrimmed_name"),
        F.count_if(F.col("gender").isNull() | ~F.col("gender").isin("M", "F"))
        .alias("gender_not_mf"),
        F.count_if(F.col("dob").isNull()).alias("null_dob"),
        F.count_if((F.col("dob") > as_of_date) | (age > 120)).alias("dob_out_of_range"),
    )
    names = ["null_name", "untrimmed_name", "gender_not_mf", "null_dob", "dob_out_of_range"]
    stack = ", ".join(f"'{n}', {n}" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) as (check, failing_rows)")


def reference_validation(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Findings on the airline and airport seed tables: codes and country text."""

    def findings(df: DataFrame, table: str, id_col: str, code_col: str) -> DataFrame:
        dup = (df.where(F.col(code_col).isNotNull()).groupBy(code_col)
               .agg(F.count(F.lit(1)).alias("_holders")))
        j = df.join(dup, code_col, "left")
        code, country = F.col(code_col), F.col("country")
        problems = F.array(
            F.when(code.isNull(), F.lit("null_code")),
            F.when(F.col("_holders") > 1, F.lit("duplicate_code")),
            F.when(code.isNotNull() & (code != F.upper(code)), F.lit("lower_case_code")),
            F.when(country.isNull(), F.lit("country_null")),
            F.when(country.isNotNull() & (country != F.trim(country)),
                   F.lit("country_untrimmed")),
            F.when(country.isin("USA", "UK", "UAE"), F.lit("country_abbreviation")),
            F.when((country == F.lower(country)) & country.rlike(r"\p{L}"),
                   F.lit("country_lower_case")),
        )
        return (j.select(F.lit(table).alias("table"), F.col(id_col).alias("id"),
                         F.explode(problems).alias("problem"))
                .where(F.col("problem").isNotNull()))

    return (findings(airlines, "airline", "airline_id", "airline_code")
            .unionByName(findings(airports, "airport", "airport_id", "airport_code")))


def surrogate_key_collisions(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Surrogate keys shared by two or more distinct ids, per table."""
    parts = []
    for name, (df, id_col) in tables.items():
        ids = df.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
        parts.append(ids.groupBy(surrogate_key("id").alias("sid"))
                     .agg(F.count(F.lit(1)).alias("ids"), F.min("id").alias("min_id"),
                          F.max("id").alias("max_id"))
                     .where(F.col("ids") >= 2)
                     .select(F.lit(name).alias("table"), "sid", "ids", "min_id", "max_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_report(bookings_once: DataFrame, flights: DataFrame, passengers: DataFrame,
                  airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """NULL and dangling references per foreign key (bookings counted once per id).

    Each reference is first counted per value (combining map-side), so a hot value such as
    the busiest flight is one row when it meets the target's keys.
    """

    def check(label: str, df: DataFrame, col: str, target: DataFrame, key: str) -> DataFrame:
        per_value = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        keys = target.select(F.col(key).alias("_v")).distinct().withColumn("_hit", F.lit(True))
        j = per_value.join(keys, "_v", "left")
        orphan = F.col("_v").isNotNull() & F.col("_hit").isNull()
        return j.agg(
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint").alias("null_refs"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint")
            .alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_ids"),
        ).select(F.lit(label).alias("reference"), "null_refs", "orphan_rows", "orphan_ids")

    parts = [
        check("booking.flight_id", bookings_once, "flight_id", flights, "flight_id"),
        check("booking.passenger_id", bookings_once, "passenger_id", passengers,
              "passenger_id"),
        check("flight.airline_id", flights, "airline_id", airlines, "airline_id"),
        check("flight.origin_airport_id", flights, "origin_airport_id", airports,
              "airport_id"),
        check("flight.destination_airport_id", flights, "destination_airport_id", airports,
              "airport_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def booking_dedupe(bookings: DataFrame) -> DataFrame:
    """One row per booking_id with its columns and how many copies it had.

    Copies are equal in every column, so any one is kept; the count combines map-side.
    """
    cols = ["flight_id", "passenger_id", "booking_date", "ticket_price", "booking_status"]
    return (bookings.groupBy("booking_id")
            .agg(*[F.any_value(c, ignoreNulls=False).alias(c) for c in cols],
                 F.count(F.lit(1)).alias("copies"))
            .select("booking_id", *cols, "copies"))


def _render(c: F.Column, dtype: str) -> F.Column:
    """Text form of a value for profiles: decimal integers, shortest doubles, ISO dates and
    microsecond timestamps."""
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs, distinct values and min/max text for every column of one table.

    One pass finds all but the distinct values; min and max compare in the column's own type.
    Distinct values are counted column by column, each from a scan of that column alone: counted
    together, every row would be copied once for each column.
    """
    aggs, distinct = [F.count(F.lit(1)).alias("_rows")], []
    for name, dtype in df.dtypes:
        c = F.col(name)
        aggs.append(F.struct(F.lit(name).alias("column"), F.count_if(c.isNull()).alias("nulls"),
                             _render(F.min(c), dtype).alias("min_value"),
                             _render(F.max(c), dtype).alias("max_value")).alias(f"{name}__p"))
        distinct.append(df.select(name).distinct().agg(F.count(c).alias("distinct_values"))
                        .select(F.lit(name).alias("column"), "distinct_values"))
    found = df.agg(*aggs).select(F.col("_rows").alias("rows"), F.explode(F.array(
        *[F.col(f"{name}__p") for name in df.columns])).alias("p")).select("rows", "p.*")
    return found.join(reduce(DataFrame.unionByName, distinct), "column").select(
        F.lit(table).alias("table"), "column", "rows", "nulls", "distinct_values", "min_value",
        "max_value")


def fold_name_udf():
    """A pandas UDF: NFKC, trim, collapse inner white space, case-fold.

    Built inside a function so that it is shipped to the Python workers by value and needs
    no installed package there.
    """
    import unicodedata as ud

    def fold(s: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            text = " ".join(ud.normalize("NFKC", v).split())
            return text.casefold()
        # Many people share a first or last name: fold each once a batch.
        folded = {v: one(v) for v in set(s)}
        return pd.Series([folded[v] for v in s], dtype=object)

    return F.pandas_udf(fold, T.StringType())


def passenger_duplicate_candidates(passengers: DataFrame) -> DataFrame:
    """Passengers sharing a normalized first name, last name and birth date.

    Unicode NFKC normalization and full case folding have no built-in Spark function, so
    only that text step runs in a vectorized pandas UDF. Names of only spaces are empty, not
    missing. A window groups the rows, so each name is folded once.
    """
    fold_name = fold_name_udf()
    keyed = (passengers.select("passenger_id", "dob",
                               fold_name("first_name").alias("_f"),
                               fold_name("last_name").alias("_l"))
             .where(F.col("_f").isNotNull() & F.col("_l").isNotNull()
                    & F.col("dob").isNotNull()))
    same = Window.partitionBy("_f", "_l", "dob")
    return (keyed.withColumn("group_id", F.min("passenger_id").over(same))
            .withColumn("_n", F.count(F.lit(1)).over(same)).where(F.col("_n") >= 2)
            .select("passenger_id", "group_id"))


def layer_reconciliation(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Row counts, distinct bookings, fare totals and unparsed dates per layer."""

    def summary(df: DataFrame, layer: str, price: F.Column, null_date: F.Column) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"),
                      F.countDistinct("booking_id").alias("distinct_bookings"),
                      F.sum(price).cast("decimal(22,2)").alias("fare_total"),
                      F.count_if(null_date).alias("null_dates")
                      ).select(F.lit(layer).alias("layer"), "rows", "distinct_bookings",
                               "fare_total", "null_dates")

    return (summary(bronze, "bronze", round_price("ticket_price"),
                    booking_instant("booking_date").isNull())
            .unionByName(summary(silver, "silver", F.col("ticket_price"),
                                 F.col("booking_date").isNull()))
            .unionByName(summary(gold, "gold", F.col("ticket_price"),
                                 F.col("booking_date").isNull())))
