"""Jobs for large data: sketches, samples, the cancellation model and table generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart import DEFAULT_BATCH
from flightmart.operators import generate as G
from flightmart.operators import sketches as S
from flightmart.operators.joins import skew_join
from flightmart.operators.model import cancellation_risk
from flightmart.plans.layers import Layers, confirmed, distinct_bookings
from flightmart.session import new_run_folder, use_utc
from flightmart.sources.tables import read_source


def approx_distinct_passengers_per_route_job(spark: SparkSession, source_dir: str
                                             ) -> DataFrame:
    L = Layers(spark, source_dir, DEFAULT_BATCH)
    return S.approx_distinct_passengers_per_route(L.silver_booking, L.raw("flight"),
                                                  L.raw("airport"))


def approx_fare_quantiles_by_route_job(spark: SparkSession, source_dir: str) -> DataFrame:
    L = Layers(spark, source_dir, DEFAULT_BATCH)
    rows = skew_join(confirmed(L.gold_bookings_once),
                     L.routed_flights.select("flight_id", "route"), "flight_id", "inner",
                     L.hot_flights)
    return S.approx_fare_quantiles_by_route(rows)


def heavy_hitter_routes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return S.heavy_hitter_routes(read_source(spark, source_dir, "booking"),
                                 read_source(spark, source_dir, "flight"),
                                 read_source(spark, source_dir, "airport"))


def booking_sample_by_status_job(spark: SparkSession, source_dir: str,
                                 fraction: float = 0.01, seed: int = 7) -> DataFrame:
    use_utc(spark)
    return S.sample_by_status(read_source(spark, source_dir, "booking"), fraction, seed)


def cancellation_risk_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    raw = read_source(spark, source_dir, "booking")
    return cancellation_risk(distinct_bookings(raw), read_source(spark, source_dir, "flight"),
                             read_source(spark, source_dir, "passenger"), raw)


def generate_synthetic_dataset(spark: SparkSession, airlines: DataFrame, airports: DataFrame,
                               passengers: int, flights: int, bookings: int, out_dir: str,
                               seed: int = 42) -> dict[str, str]:
    """Generate and write the three tables under ``out_dir``; returns their paths."""
    use_utc(spark)
    paths = {t: f"{out_dir}/{t}.parquet" for t in ("passenger", "flight", "booking")}
    G.generate_passengers(spark, passengers, seed).write.mode("errorifexists").parquet(
        paths["passenger"])
    G.generate_flights(spark, flights, airlines, airports, seed).write.mode("errorifexists") \
        .parquet(paths["flight"])
    fl = spark.read.parquet(paths["flight"])
    G.generate_bookings(spark, bookings, fl, flights, passengers, seed) \
        .write.mode("errorifexists").parquet(paths["booking"])
    return paths


def generate_synthetic_dataset_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate tables as large as the source's passenger, flight and booking tables, from
    its airline and airport seeds, and summarise what was written."""
    airlines = read_source(spark, source_dir, "airline")
    airports = read_source(spark, source_dir, "airport")
    counts = {t: read_source(spark, source_dir, t).count()
              for t in ("passenger", "flight", "booking")}
    out_dir = new_run_folder(spark, "generated")
    paths = generate_synthetic_dataset(spark, airlines, airports, counts["passenger"],
                                       counts["flight"], counts["booking"], out_dir)
    keys = {"passenger": "passenger_id", "flight": "flight_id", "booking": "booking_id"}
    parts = [spark.read.parquet(paths[t])
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(k).alias("distinct_ids"))
             .select(F.lit(t).alias("table"), "rows", "distinct_ids")
             for t, k in keys.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
