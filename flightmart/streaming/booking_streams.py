"""Structured Streaming jobs over the booking and change feeds.

Each query keeps its progress and state in a checkpoint folder, so a stopped query
restarts where it left off without losing or repeating rows:

* ``ingest_bookings``: a deduplicating stream into a bronze Parquet table. The streaming
  de-duplication state remembers every booking_id across all micro-batches, and the file
  sink commits each batch once.
* ``hourly_booking_counts``: de-duplicated bookings counted per UTC hour of booking time.
  Late rows update their own hour however late they arrive, so there is no watermark; the
  aggregate state holds one row per hour, and each micro-batch writes the complete result
  as a new folder (``hourly_result`` reads the newest).
* ``upsert_changes``: each micro-batch of the change feed is a delivery to the table of current
  bookings (``flightmart.sources.current``), which rewrites the parts it touches. A replayed batch
  changes nothing, and a late change older than the applied one loses.

At scale, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
the booking_id state lives on executor disk rather than on the heap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions import booking_instant, round_price
from flightmart.sources import current

BOOKING_SCHEMA = ("booking_id bigint, flight_id bigint, passenger_id bigint, "
                  "booking_date string, ticket_price double, booking_status string")
CHANGE_SCHEMA = ("change_id bigint, booking_id bigint, booking_status string, "
                 "ticket_price double, changed_at timestamp")


def booking_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Bookings arriving as Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(BOOKING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, available_now: bool = True):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_bookings(spark: SparkSession, source_path: str, sink_path: str,
                    checkpoint: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Stream bookings into a bronze Parquet table holding each booking_id once."""
    stream = booking_stream(spark, source_path, max_files_per_trigger)
    writer = (stream.dropDuplicates(["booking_id"]).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", sink_path)
              .outputMode("append"))
    return _run(writer, available_now)


def hourly_counts(bookings: DataFrame) -> DataFrame:
    """Distinct bookings, confirmed bookings and confirmed fare per UTC hour (streaming or
    batch input)."""
    t = booking_instant("booking_date")
    rows = (bookings.dropDuplicates(["booking_id"])
            .withColumn("_t", t).where(F.col("_t").isNotNull()))
    is_conf = F.col("booking_status") == "Confirmed"
    return (rows.groupBy(F.window("_t", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count_if(is_conf).alias("confirmed"),
                 F.sum(F.when(is_conf, round_price("ticket_price"))).cast("decimal(22,2)")
                 .alias("confirmed_fare"))
            .select(F.col("w.start").alias("window_start"), "bookings", "confirmed",
                    "confirmed_fare"))


def hourly_booking_counts(spark: SparkSession, source_path: str, result_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Maintain the hourly counts; each micro-batch writes the complete aggregate (one row
    per hour) as a new folder under ``result_path``; ``hourly_result`` reads the newest."""
    stream = booking_stream(spark, source_path, max_files_per_trigger)

    def write_result(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(
            f"{result_path}/epoch={epoch_id:012d}-{uuid.uuid4().hex[:8]}")

    writer = (hourly_counts(stream).writeStream.outputMode("complete")
              .foreachBatch(write_result).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def hourly_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest complete hourly aggregate written by ``hourly_booking_counts``."""
    folders = sorted({part for f in spark.read.parquet(result_path).inputFiles()
                      for part in f.split("/") if part.startswith("epoch=")})
    return spark.read.parquet(f"{result_path}/{folders[-1]}")


def upsert_changes(spark: SparkSession, bookings: DataFrame, change_path: str, store: str,
                   checkpoint: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Apply the change feed to the table of current bookings, a delivery per micro-batch.

    A new table first takes in the bookings.
    """
    if not current.is_stored(spark, store):
        current.deliver(spark, store, bookings)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        current.deliver(batch.sparkSession, store, changes=batch)

    writer = (change_stream(spark, change_path, max_files_per_trigger).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def new_stream_dirs(root: str, name: str) -> dict[str, str]:
    base = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    return {"sink": f"{base}/table", "checkpoint": f"{base}/_checkpoint", "base": base}
