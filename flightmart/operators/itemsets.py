"""Sets of airports that the same passengers visit, by FP-growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.joins import skew_join
from flightmart.session import new_run_folder

SETS = "airports string, size int, passengers bigint, share double"


def visited_airports(bookings: DataFrame, flights: DataFrame, hot: dict | None = None) -> DataFrame:
    """The airports at either end of each passenger's flights, each once.

    Airports are made distinct before they are gathered, so a list is no longer than there are
    airports, however often its passenger flies.
    """
    flown = skew_join(bookings.where(F.col("passenger_id").isNotNull())
                      .select("passenger_id", "flight_id"),
                      flights.select("flight_id", "origin_airport_id", "destination_airport_id"),
                      "flight_id", "inner", hot)
    return (flown.select("passenger_id", F.explode(
                F.array("origin_airport_id", "destination_airport_id")).alias("airport"))
            .where(F.col("airport").isNotNull()).distinct()
            .groupBy("passenger_id").agg(F.collect_list("airport").alias("items")))


def frequent_airport_sets(visits: DataFrame, percent: int = 1) -> DataFrame:
    """Sets of two or more airports that at least ``percent`` % of the passengers visit in full."""
    spark = visits.sparkSession
    folder = new_run_folder(spark, "airport_visits")
    visits.select("items").write.parquet(folder)
    visits = spark.read.schema("items array<bigint>").parquet(folder)
    passengers = visits.count()
    if not passengers:
        return spark.createDataFrame([], SETS)
    least = -(-passengers * percent // 100)
    # The share is turned back into a count and rounded up: half a passenger less is safe from errors.
    growth = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / passengers)
    return (growth.fit(visits).freqItemsets.where(F.size("items") >= 2)
            .select(F.concat_ws(",", F.array_sort("items").cast("array<string>")).alias("airports"),
                    F.size("items").alias("size"), F.col("freq").alias("passengers"),
                    (F.col("freq") / F.lit(passengers)).alias("share")))
