"""The command line runs named jobs and refreshes."""

from flightmart.__main__ import job_table, main


def test_every_job_is_reachable():
    names = set(job_table())
    assert {"top_routes", "booking_star", "medallion_batch_run", "refresh_table",
            "booking_stream_ingest", "airport_rank"} <= names


def test_job_writes_its_result(spark, data_dir, tmp_path):
    out = tmp_path / "top"
    assert main(["job", "top_routes", "--source", str(data_dir / "sf0.001"),
                 "--out", str(out)]) == 0
    rows = spark.read.parquet(str(out)).collect()
    assert 0 < len(rows) <= 10
