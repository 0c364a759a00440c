"""Erase the personal data of passengers whom no recent booking names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart import DEFAULT_BATCH
from flightmart.functions import validate_batch
from flightmart.plans.batch import LAYERS, refresh
from flightmart.session import new_run_folder, use_utc
from flightmart.sources.files import land_bronze
from flightmart.sources.tables import is_under, read_layer, read_source, table_location

#: What bronze knows about a person beside the id.
PERSONAL = ("first_name", "last_name", "gender", "dob")
PASSENGER_TABLES = ("bronze.passenger", "silver.d_passenger", "gold.d_passenger")


def _booked(spark: SparkSession, batch: str) -> DataFrame:
    """The passengers whom a gold booking of any status names."""
    return (read_layer(spark, "gold", "f_booking", batch).select("passenger_id")
            .where(F.col("passenger_id").isNotNull()).distinct()
            .withColumn("booked", F.lit(True)))


def erase_passengers(spark: SparkSession, batch: str, root: str) -> list[str]:
    """Replace the stored passenger tables by ones without the data of unbooked passengers.

    Values are erased in bronze; silver and gold are rebuilt from it, so a later rebuild cannot
    bring them back. All rows stay, and bookings are only read. Returned are the folders of the
    replaced versions. They still hold the erased values until whoever made them deletes them.
    """
    replaced = [table_location(spark, name) for name in PASSENGER_TABLES]
    bronze = spark.table("bronze.passenger")
    known = bronze.join(_booked(spark, batch), "passenger_id", "left").select(
        *[F.when(F.col("booked"), F.col(c)).alias(c) if c in PERSONAL else c
          for c in bronze.columns])
    erased = land_bronze(spark, known, "passenger", root)
    for layer in LAYERS:
        refresh(spark, layer, "passenger", batch, root, erased if layer == "silver" else None)
    return replaced


def passenger_data_erasure_job(spark: SparkSession, source_dir: str, batch: str = DEFAULT_BATCH
                               ) -> DataFrame:
    """Store passengers and bookings in all layers, erase unbooked passengers, show who is left.

    One row for each stored gold passenger, with ``erased``. The first versions of the passenger
    tables, which this run wrote itself, are deleted once the new ones are in place.
    """
    validate_batch(batch)
    use_utc(spark)
    root = new_run_folder(spark, "passenger_erasure")
    for table in ("passenger", "booking"):
        bronze = land_bronze(spark, read_source(spark, source_dir, table), table, root)
        for layer in LAYERS:
            refresh(spark, layer, table, batch, root, bronze if layer == "silver" else None)
    for folder in erase_passengers(spark, batch, root):
        if not is_under(folder, root):
            raise ValueError(f"{folder} is not from this run")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return (read_layer(spark, "gold", "d_passenger", batch)
            .join(_booked(spark, batch), "passenger_id", "left")
            .select("passenger_id", "full_name", "gender", "age",
                    F.col("booked").isNull().alias("erased")))
