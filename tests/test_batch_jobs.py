"""Batch jobs validate first, replace whole tables, and refuse mixed batches."""

import pytest

from flightmart.plans import batch


# Made-up bad arguments: an unknown layer, an unknown table, and two malformed batches.
@pytest.mark.parametrize("layer,table,run", [("bronze", "booking", "20250821"),
                                              ("gold", "ticket", "20250821"),
                                              ("silver", "booking", "2025-08-21"),
                                              ("silver", "booking", "20250231")])
def test_refresh_rejects_bad_arguments_before_writing(spark, tmp_path, layer, table, run):
    root = tmp_path / "tables"
    with pytest.raises(ValueError):
        batch.refresh_table(spark, "/nonexistent", layer, table, run, root=str(root))
    assert not root.exists()


def test_gold_refuses_silver_of_another_batch(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    root = str(tmp_path / "tables")
    batch.refresh_table(spark, folder, "silver", "airline", "20240101", root=root)
    with pytest.raises(ValueError, match="holds batch"):
        batch.refresh_table(spark, None, "gold", "airline", "20250821", root=root)


def test_rerun_replaces_and_keeps_counts(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    root = str(tmp_path / "tables")
    first = {(r.layer, r.table): r.rows_written
             for r in batch.medallion_batch_run(spark, folder, root=root).collect()}
    second = {(r.layer, r.table): r.rows_written
              for r in batch.medallion_batch_run(spark, folder, root=root).collect()}
    assert first == second
    assert spark.table("silver.f_booking").count() == first[("silver", "f_booking")]
    parts = {r.batchrun_date for r in spark.table("gold.f_booking").select("batchrun_date")
             .distinct().collect()}
    assert parts == {"20250821"}


def test_jobs_never_overwrite_a_given_folder(spark, data_dir, tmp_path):
    from flightmart.plans import checks

    folder = str(data_dir / "sf0.001")
    out = tmp_path / "dedupe"
    checks.booking_dedupe_job(spark, folder, str(out))
    before = sorted(p.name for p in out.iterdir())
    with pytest.raises(Exception):
        checks.booking_dedupe_job(spark, folder, str(out))
    assert sorted(p.name for p in out.iterdir()) == before


def test_validation_writes_a_valid_and_a_quarantine_table(spark, data_dir, tmp_path):
    from flightmart.plans import checks

    rows = checks.booking_validation_job(spark, str(data_dir / "sf0.001"), str(tmp_path / "a"))
    bad = sorted((r.booking_id, r.reason) for r in rows.where("not valid").collect())
    stored = spark.table("quality.quarantined_booking")
    assert sorted((r.booking_id, r.reason) for r in stored.collect()) == bad
    good = spark.table("quality.valid_booking")
    assert good.count() == rows.where("valid").count() and "reason" not in good.columns


def test_a_managed_table_keeps_its_rows(spark, tmp_path):
    from flightmart.sources.files import land_bronze

    spark.sql("CREATE DATABASE IF NOT EXISTS bronze")
    spark.range(3).write.saveAsTable("bronze.kept_here")
    with pytest.raises(ValueError, match="managed"):
        land_bronze(spark, spark.range(1), "kept_here", str(tmp_path))
    assert spark.table("bronze.kept_here").count() == 3
    spark.sql("DROP TABLE bronze.kept_here")
