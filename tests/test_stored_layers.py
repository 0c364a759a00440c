"""Reports over the stored tables of a batch equal reports over the raw tables."""

from flightmart.plans import batch, reports
from flightmart.plans.layers import CatalogLayers, Layers
from tests.compare import assert_same_rows


def test_reports_from_stored_tables(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.01")
    batch.medallion_batch_run(spark, folder, root=str(tmp_path / "tables"))
    stored, raw = CatalogLayers(spark), Layers(spark, folder)
    for L in (stored, raw):
        L.top = reports.top_routes(L.gold_bookings_once, L.gold_flight_unique)
        L.kpis = reports.booking_kpis(L.gold_bookings_once)
        L.star = reports.booking_star(L.gold_bookings_once, L.silver_passenger,
                                      L.gold_flight_unique, L.silver_airline,
                                      L.hot_flights, L.hot_passengers)
    assert_same_rows(stored.top, raw.top)
    assert_same_rows(stored.kpis, raw.kpis)
    assert_same_rows(stored.star, raw.star)
