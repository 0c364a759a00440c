"""Ingestion and export jobs over a source folder: incremental booking loads, streams and
the gold CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart import DEFAULT_BATCH
from flightmart.plans.layers import Layers
from flightmart.session import new_run_folder, use_utc
from flightmart.sources import current, files, incremental
from flightmart.sources.tables import read_source
from flightmart.streaming import booking_streams as S
from flightmart.streaming import unanswered


def table_glob(source_dir: str, name: str) -> str:
    """A glob naming exactly the table's Parquet file: the file stream source reads
    folders or globs, not single files."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def bronze_incremental_booking_job(spark: SparkSession, source_dir: str,
                                   state_dir: str | None = None) -> DataFrame:
    """One incremental load of bookings from an empty state; returns the landed slice."""
    use_utc(spark)
    state_dir = state_dir or new_run_folder(spark, "booking_loads")
    run = incremental.incremental_load(spark, read_source(spark, source_dir, "booking"),
                                       state_dir)
    if run["path"] is None:
        return spark.createDataFrame([], S.BOOKING_SCHEMA)
    return spark.read.schema(S.BOOKING_SCHEMA).parquet(run["path"])


def gold_csv_export_job(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        batch: str = DEFAULT_BATCH) -> DataFrame:
    """Export the gold booking fact as CSV with a header, and read the files back as text."""
    out_dir = out_dir or new_run_folder(spark, "gold_csv_export")
    gold = Layers(spark, source_dir, batch).gold_booking
    return files.export_csv_round_trip(spark, gold, out_dir)


def booking_stream_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    dirs = S.new_stream_dirs(new_run_folder(spark, "streams"), "booking_ingest")
    S.ingest_bookings(spark, table_glob(source_dir, "booking"), dirs["sink"],
                      dirs["checkpoint"])
    return spark.read.schema(S.BOOKING_SCHEMA).parquet(dirs["sink"])


def booking_stream_hourly_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    dirs = S.new_stream_dirs(new_run_folder(spark, "streams"), "hourly_counts")
    S.hourly_booking_counts(spark, table_glob(source_dir, "booking"), dirs["sink"],
                            dirs["checkpoint"])
    return S.hourly_result(spark, dirs["sink"])


def booking_change_stream_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    dirs = S.new_stream_dirs(new_run_folder(spark, "streams"), "change_upsert")
    S.upsert_changes(spark, read_source(spark, source_dir, "booking"),
                     table_glob(source_dir, "booking_change"), dirs["sink"], dirs["checkpoint"])
    return current.current_bookings(spark, dirs["sink"]).select(
        "booking_id", "booking_status", "ticket_price", "last_changed_at")


def unanswered_pending_bookings_job(spark: SparkSession, source_dir: str,
                                    home: str | None = None) -> DataFrame:
    """Pending bookings that nobody changed within three days, from both streams read to the end."""
    use_utc(spark)
    home = home or new_run_folder(spark, "unanswered")
    unanswered.follow(spark, table_glob(source_dir, "booking"),
                      table_glob(source_dir, "booking_change"), home)
    return unanswered.unanswered(spark, home)
