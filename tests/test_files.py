"""CSV landing keeps values, types and order; the gold CSV export round-trips."""

import datetime as dt

from flightmart.plans.ingest import gold_csv_export_job
from flightmart.plans.layers import Layers
from flightmart.sources.files import BRONZE_SCHEMAS, bronze_ingest, csv_scan, csv_sink


def test_csv_round_trip_with_odd_text(spark, tmp_path):
    # Made-up airport rows: a quoted comma, a slash, non-ASCII text, padding and NULLs.
    rows = [(1, "AAA", "Ålesund, Vigra", "Ålesund/Vigra", " Norway "),
            (2, None, "Zürich \"Kloten\"", "Zürich", None),
            (3, "ccc", "", "Kraków", "Poland")]
    df = spark.createDataFrame(rows, BRONZE_SCHEMAS["airport"])
    path = str(tmp_path / "airport")
    csv_sink(df.coalesce(1), path, line_sep="\r\n")
    raw = next(p for p in (tmp_path / "airport").iterdir() if p.suffix == ".csv").read_bytes()
    assert b"\r\n" in raw
    back = csv_scan(spark, path, BRONZE_SCHEMAS["airport"])
    assert back.columns == df.columns
    # An empty text field, quoted or not, reads back as NULL.
    expected = df.na.replace("", None)
    assert sorted(back.collect()) == sorted(expected.collect())
    out = bronze_ingest(spark, {"airport": path}, str(tmp_path / "lake"))
    out = bronze_ingest(spark, {"airport": path}, str(tmp_path / "lake"))
    assert [tuple(r) for r in out.collect()] == [("airport", 3)]
    assert sorted(spark.table("bronze.airport").collect()) == sorted(expected.collect())


def test_timestamps_survive_csv(spark, tmp_path):
    rows = [(1, 2, 3, 4, "AB123", dt.datetime(2024, 3, 1, 23, 30), None)]
    df = spark.createDataFrame(rows, BRONZE_SCHEMAS["flight"])
    csv_sink(df, str(tmp_path / "f"))
    assert csv_scan(spark, str(tmp_path / "f"), BRONZE_SCHEMAS["flight"]).collect() == df.collect()


def test_gold_csv_export_round_trips(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    out = gold_csv_export_job(spark, folder, str(tmp_path / "export"))
    gold = Layers(spark, folder).gold_booking
    assert out.columns == gold.columns
    as_text = gold.selectExpr(*[f"cast({c} as string) as {c}" for c in gold.columns])
    assert out.exceptAll(as_text).count() == 0 and as_text.exceptAll(out).count() == 0
