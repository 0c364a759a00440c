"""Pending bookings that nobody changed in time, from the streams of bookings and changes.

A watermark would drop rows that arrive late, and a late change must take a report back. So the
streams only land what the report needs, each row once, also over restarts; the report is a plain join
of what has landed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions import booking_instant
from flightmart.streaming.booking_streams import _run, booking_stream, change_stream

PENDING = "booking_id bigint, passenger_id bigint, flight_id bigint, booked_at timestamp"
ANSWERS = "booking_id bigint, changed_at timestamp"


def follow(spark: SparkSession, booking_path: str, change_path: str, home: str,
           max_files_per_trigger: int | None = None) -> None:
    """Land the pending bookings and the times of all changes that have arrived since the last run.

    Tables and progress stay under ``home``; a stopped run goes on where it was.
    """
    pending = (booking_stream(spark, booking_path, max_files_per_trigger)
               .where(F.col("booking_status") == "Pending")
               .select("booking_id", "passenger_id", "flight_id",
                       booking_instant("booking_date").alias("booked_at"))
               .where(F.col("booked_at").isNotNull()))
    changes = change_stream(spark, change_path, max_files_per_trigger).select(
        "booking_id", "changed_at")
    for name, rows in (("pending", pending), ("changes", changes)):
        _run(rows.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{home}/_progress/{name}")
             .option("path", f"{home}/{name}"))


def unanswered(spark: SparkSession, home: str, hours: int = 72) -> DataFrame:
    """Landed pending bookings without a change within ``hours`` of the booking, both ends included.

    Bookings are left out whose time is not up at the latest change of all. Repeated bookings and
    changes count once.
    """
    pending = spark.read.schema(PENDING).parquet(f"{home}/pending").distinct()
    changes = spark.read.schema(ANSWERS).parquet(f"{home}/changes")
    due = F.col("booked_at") + F.make_dt_interval(hours=F.lit(hours))
    latest = changes.agg(F.max(F.unix_micros("changed_at"))).first()[0]
    over = pending.withColumn("due_at", due).where(F.unix_micros("due_at") <= F.lit(latest))
    answered = (changes.join(over.select("booking_id", "booked_at", "due_at"), "booking_id")
                .where(F.col("changed_at").between(F.col("booked_at"), F.col("due_at")))
                .select("booking_id").distinct())
    return over.join(answered, "booking_id", "left_anti")
