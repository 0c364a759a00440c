"""The daily load: land what is new, then rebuild silver from bronze and gold from silver.

All runs share one home folder. It holds the tables and the load mark, so a run in a new session,
with an empty catalog, goes on where the last one stopped:

* ``<home>/tables``: a folder for each version of each bronze, silver and gold table;
* ``<home>/bookings``: the landed slices of bookings, and the mark they reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart import DEFAULT_BATCH
from flightmart.functions import validate_batch
from flightmart.plans.batch import LAYERS, TABLE_NAMES, refresh, stored_name
from flightmart.session import use_utc
from flightmart.sources.files import BRONZE_SCHEMAS, bronze_ingest
from flightmart.sources.incremental import attach_slices, incremental_load
from flightmart.sources.tables import read_layer


def daily_run(spark: SparkSession, home: str, files: dict[str, str], bookings: DataFrame,
              batch: str = DEFAULT_BATCH) -> DataFrame:
    """Load one day and report every table.

    ``files`` names the CSV export of each table but bookings, which replaces what bronze had.
    Of ``bookings``, the rows newer than the load mark are added to bronze. The result has one row
    per layer and table: layer, table_name, ``rows`` readable now, and ``landed`` in this run
    (bronze only).
    """
    validate_batch(batch)
    use_utc(spark)
    missing = set(TABLE_NAMES) - {"booking"} - set(files)
    if missing:
        raise ValueError(f"no file for {sorted(missing)}")
    root, state = f"{home.rstrip('/')}/tables", f"{home.rstrip('/')}/bookings"
    landed = {r.table_name: r.rows_landed for r in bronze_ingest(spark, files, root).collect()}
    landed["booking"] = incremental_load(spark, bookings, state, bronze_table=None)["rows"]
    attach_slices(spark, state, BRONZE_SCHEMAS["booking"])
    out = [("bronze", t, spark.table(f"bronze.{t}").count(), landed[t]) for t in TABLE_NAMES]
    for layer in LAYERS:
        for t in TABLE_NAMES:
            refresh(spark, layer, t, batch, root,
                    spark.table(f"bronze.{t}") if layer == "silver" else None)
            out.append((layer, t, read_layer(spark, layer, stored_name(t)).count(), None))
    return spark.createDataFrame(
        out, "layer string, table_name string, rows bigint, landed bigint")
