"""Batch jobs that write the silver and gold tables.

A job validates its arguments, reads, applies one DataFrame transform and writes once.
Silver reads bronze (the raw tables); gold reads only silver tables, and fails before
writing when silver holds a batch other than the one requested. Tables live in the catalog
as ``silver.<table>`` and ``gold.<table>``, each refresh in a new version folder under
``<root>/<layer>/<table>`` (see ``flightmart.sources.tables.write_table``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart import DEFAULT_BATCH
from flightmart.functions import validate_batch
from flightmart.operators import medallion as M
from flightmart.session import new_run_folder, use_utc
from flightmart.sources.tables import (
    read_layer,
    read_source,
    require_batch,
    write_table,
)

LOG = logging.getLogger("flightmart")

TABLE_NAMES = ("airline", "airport", "passenger", "flight", "booking")
LAYERS = ("silver", "gold")


def stored_name(table: str) -> str:
    """Catalog name of an entity's table: d_<name> for dimensions, f_booking for the fact."""
    return "f_booking" if table == "booking" else f"d_{table}"


def partition_columns(table: str) -> list[str]:
    return ["batchrun_date", "booking_year"] if table == "booking" else ["batchrun_date"]


@dataclass
class RefreshResult:
    layer: str
    table_name: str
    batchrun_date: str
    rows_written: int


_SILVER = {
    "airline": M.silver_airline,
    "airport": M.silver_airport,
    "passenger": M.silver_passenger,
    "flight": M.silver_flight,
    "booking": M.silver_booking,
}


def silver_frame(spark: SparkSession, bronze: DataFrame, table: str, batch: str) -> DataFrame:
    return _SILVER[table](bronze, batch)


def gold_frame(spark: SparkSession, table: str, batch: str, unique_flights: bool = False
               ) -> DataFrame:
    """The gold rows of one table, read from the stored silver tables of ``batch``."""
    if table in ("airline", "airport", "passenger"):
        require_batch(spark, "silver", [stored_name(table)], batch)
        return M.gold_dimension(read_layer(spark, "silver", stored_name(table), batch))
    if table == "booking":
        require_batch(spark, "silver", ["f_booking"], batch)
        return M.gold_booking(read_layer(spark, "silver", "f_booking", batch), batch)
    require_batch(spark, "silver", ["d_flight", "f_booking", "d_airport"], batch)
    return M.gold_flight(read_layer(spark, "silver", "d_flight", batch),
                         read_layer(spark, "silver", "f_booking", batch),
                         read_layer(spark, "silver", "d_airport", batch),
                         batch, unique=unique_flights)


def _validate(layer: str, table: str, batch: str) -> None:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    if table not in TABLE_NAMES:
        raise ValueError(f"unknown table {table!r}; expected one of {TABLE_NAMES}")
    validate_batch(batch)


def refresh(spark: SparkSession, layer: str, table: str, batch: str, root: str,
            bronze: DataFrame | None = None, unique_flights: bool = False) -> DataFrame:
    """Rebuild one silver or gold table for a batch, replacing it; returns the stored table.

    Silver needs the bronze rows (``bronze``); gold reads the silver tables under the
    catalog. Flights widen the stored schema when they gain columns, and keep the columns that
    a later refresh lacks.
    """
    _validate(layer, table, batch)
    use_utc(spark)
    if layer == "silver":
        if bronze is None:
            raise ValueError("a silver refresh needs the bronze rows")
        df = silver_frame(spark, bronze, table, batch)
    else:
        df = gold_frame(spark, table, batch, unique_flights)
    written = write_table(spark, df, layer, stored_name(table), root,
                          partition_columns(table), widen=table == "flight")
    if layer == "silver" and table == "booking":
        LOG.info("silver f_booking %s: %d rows with an unparseable booking date", batch,
                 unparsed_booking_dates(written))
    return written


def unparsed_booking_dates(silver_bookings: DataFrame) -> int:
    """Rows whose booking date could not be parsed; they sit in the NULL booking_year
    partition, so only that folder is read."""
    return silver_bookings.where(F.col("booking_year").isNull()).count()


def refresh_table(spark: SparkSession, source_dir: str | None, layer: str, table_name: str,
                  batch: str = DEFAULT_BATCH, root: str | None = None) -> DataFrame:
    """Entry point: rebuild one named table and report what was written.

    Layer, table and batch are validated before anything is read. For a gold table, when
    ``source_dir`` is given its silver inputs are first rebuilt from the bronze tables
    there; with ``source_dir=None`` gold uses the silver tables already stored.
    """
    _validate(layer, table_name, batch)
    root = root or new_run_folder(spark, "tables")
    if layer == "gold":
        if source_dir is not None:
            needs = ["flight", "booking", "airport"] if table_name == "flight" else [table_name]
            for t in needs:
                refresh(spark, "silver", t, batch, root, read_source(spark, source_dir, t))
        written = refresh(spark, "gold", table_name, batch, root)
    else:
        if source_dir is None:
            raise ValueError("a silver refresh needs the bronze source folder")
        written = refresh(spark, "silver", table_name, batch, root,
                          read_source(spark, source_dir, table_name))
    rows = written.count()
    return _report(spark, [RefreshResult(layer, table_name, batch, rows)])


def _report(spark: SparkSession, results: list[RefreshResult]) -> DataFrame:
    schema = T.StructType([
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("batchrun_date", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ])
    return spark.createDataFrame(
        [(r.layer, r.table_name, r.batchrun_date, r.rows_written) for r in results], schema)


def medallion_batch_run(spark: SparkSession, source_dir: str, batch: str = DEFAULT_BATCH,
                        root: str | None = None) -> DataFrame:
    """Run a whole batch: five silver tables from bronze, then five gold tables from silver.

    Returns one row per written table with the rows readable back.
    """
    validate_batch(batch)
    root = root or new_run_folder(spark, "tables")
    out = []
    for t in TABLE_NAMES:
        written = refresh(spark, "silver", t, batch, root, read_source(spark, source_dir, t))
        out.append(("silver", stored_name(t), written.count()))
    for t in TABLE_NAMES:
        written = refresh(spark, "gold", t, batch, root)
        out.append(("gold", stored_name(t), written.count()))
    schema = "layer string, table string, rows_written bigint"
    return spark.createDataFrame(out, schema)


def run_silver(spark: SparkSession, source_dir: str, table: str, batch: str = DEFAULT_BATCH,
               root: str | None = None) -> DataFrame:
    """Write one silver table from the raw source and return the stored table."""
    root = root or new_run_folder(spark, "tables")
    return refresh(spark, "silver", table, batch, root, read_source(spark, source_dir, table))


def run_gold(spark: SparkSession, source_dir: str, table: str, batch: str = DEFAULT_BATCH,
             root: str | None = None, unique_flights: bool = False) -> DataFrame:
    """Write the silver inputs of one gold table, then the gold table; return it."""
    root = root or new_run_folder(spark, "tables")
    needs = ["flight", "booking", "airport"] if table == "flight" else [table]
    for t in needs:
        refresh(spark, "silver", t, batch, root, read_source(spark, source_dir, t))
    return refresh(spark, "gold", table, batch, root, unique_flights=unique_flights)


def gold_dimensions_publish(spark: SparkSession, source_dir: str, batch: str = DEFAULT_BATCH,
                            root: str | None = None) -> DataFrame:
    """Publish silver airline, airport and passenger as gold; one summary row per table."""
    validate_batch(batch)
    root = root or new_run_folder(spark, "tables")
    id_cols = {"airline": "airline_id", "airport": "airport_id", "passenger": "passenger_id"}
    for t in id_cols:
        refresh(spark, "silver", t, batch, root, read_source(spark, source_dir, t))
    parts = []
    for t, id_col in id_cols.items():
        written = refresh(spark, "gold", t, batch, root)
        parts.append(written.agg(F.count(F.lit(1)).alias("rows"),
                                 F.countDistinct(id_col).alias("distinct_ids"))
                     .select(F.lit(stored_name(t)).alias("table"), "rows", "distinct_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Named silver and gold jobs over a source folder.

def silver_airline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver(spark, source_dir, "airline")


def silver_airport_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver(spark, source_dir, "airport")


def silver_passenger_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver(spark, source_dir, "passenger")


def silver_flight_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver(spark, source_dir, "flight")


def silver_booking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_silver(spark, source_dir, "booking")


def gold_booking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_gold(spark, source_dir, "booking")


def gold_flight_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_gold(spark, source_dir, "flight")


def gold_flight_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_gold(spark, source_dir, "flight", unique_flights=True)


def gold_dimensions_publish_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_dimensions_publish(spark, source_dir)


def refresh_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the gold booking fact of the default batch (building its silver input)."""
    return refresh_table(spark, source_dir, "gold", "booking")


def medallion_batch_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return medallion_batch_run(spark, source_dir)
