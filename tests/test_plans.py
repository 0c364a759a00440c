"""Physical plans: partition pruning, broadcasts of the seeds, map-side combining before the
hot-flight join, and no Python evaluation in the reports."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from flightmart.plans import analytics, batch, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_gold_booking_prunes_year_partitions(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    root = str(tmp_path / "tables")
    batch.refresh(spark, "silver", "booking", "20250821", root,
                  spark.read.parquet(f"{folder}/booking.parquet"))
    plan = plan_text(batch.gold_frame(spark, "booking", "20250821"))
    assert "PartitionFilters" in plan and "booking_year" in plan.split("PartitionFilters")[1]


def test_top_routes_combines_per_flight_and_broadcasts_airports(spark, data_dir):
    plan = plan_text(reports.top_routes_job(spark, str(data_dir / "sf0.01")))
    assert "partial_count" in plan or "partial_sum" in plan
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [reports.top_routes_job, reports.booking_kpis_job,
                                 analytics.route_duration_stats_job,
                                 analytics.connections_within_day_job])
def test_no_python_in_reports(spark, data_dir, job):
    plan = plan_text(job(spark, str(data_dir / "sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_text(analytics.departures_by_hour_job(spark, str(data_dir / "sf0.01")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("flight_number" not in s and "arrival_date" not in s
                           for s in schemas)


def test_connections_at_a_busy_hub(spark):
    # Made-up flights: 300 land at the hub at one hour, and 300 leave it two hours later.
    leaves = F.col("id") >= 300
    flights = spark.range(600).select(
        F.when(leaves, 2).otherwise(1).cast("long").alias("origin_airport_id"),
        F.when(leaves, 1 + F.col("id") % 10).otherwise(2).cast("long")
        .alias("destination_airport_id"),
        F.timestamp_micros(F.when(leaves, 7_200_000_000).otherwise(0) + F.col("id"))
        .alias("departure_date"),
        F.timestamp_micros(F.col("id") + 1).alias("arrival_date"))
    found = analytics.connections_within_day(flights).where("origin = 1").collect()
    # A tenth of the second legs returns to the first leg's origin.
    assert [(r.hub, r.connections, r.reachable) for r in found] == [(2, 300 * 270, 9)]
