"""Data-quality jobs over a source folder: validation with quarantine, profiles, orphan and
collision reports, de-duplication and layer reconciliation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flightmart import DEFAULT_BATCH
from flightmart.operators import quality as Q
from flightmart.operators.similar_names import passenger_name_typos
from flightmart.plans.layers import Layers, distinct_bookings
from flightmart.session import new_run_folder, use_utc
from flightmart.sources.files import bronze_register
from flightmart.sources.tables import SOURCE_TABLES, read_source


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, source_dir, name)


def booking_validation_job(spark: SparkSession, source_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Split bookings into a valid table and a quarantine table with reasons.

    The rows are checked and written once, into one folder for each table under ``out_dir``.
    The catalog names them ``quality.valid_booking`` and ``quality.quarantined_booking``; the
    latter has the reasons. The result is every row's booking_id, validity and reason, read back.
    """
    out_dir = out_dir or new_run_folder(spark, "booking_validation")
    checked = Q.booking_validation(_src(spark, source_dir, "booking"),
                                   _src(spark, source_dir, "flight"),
                                   _src(spark, source_dir, "passenger"))
    cols = ["booking_id", "flight_id", "passenger_id", "booking_date", "ticket_price",
            "booking_status", "reason"]
    (checked.select(*cols, "valid").write.mode("errorifexists").partitionBy("valid")
     .parquet(out_dir))
    stored = checked.select(*cols).schema
    bronze_register(spark, f"{out_dir}/valid=true", "quality.valid_booking",
                    T.StructType([f for f in stored if f.name != "reason"]))
    bronze_register(spark, f"{out_dir}/valid=false", "quality.quarantined_booking", stored)
    counts = {r["reason"]: r["rows"] for r in booking_validation_counts(spark, out_dir).collect()}
    logging.getLogger("flightmart").info("booking validation rows per reason: %s", counts)
    return _checked(spark, out_dir).select("booking_id", "valid", "reason")


def _checked(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored rows of both tables; without any rows there is no file to tell the columns."""
    return spark.read.schema("booking_id bigint, reason string, valid boolean").parquet(out_dir)


def booking_validation_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows per reason (NULL for valid rows) from the tables ``booking_validation_job``
    wrote; only the partition folders and the reason column are read."""
    return Q.reason_counts(_checked(spark, out_dir).select("reason"))


def flight_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.flight_validation(_src(spark, source_dir, "flight"),
                               _src(spark, source_dir, "airline"),
                               _src(spark, source_dir, "airport"))


def passenger_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.passenger_validation(_src(spark, source_dir, "passenger"))


def reference_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.reference_validation(_src(spark, source_dir, "airline"),
                                  _src(spark, source_dir, "airport"))


def surrogate_key_collisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ids = {"airline": "airline_id", "airport": "airport_id", "passenger": "passenger_id",
           "flight": "flight_id", "booking": "booking_id"}
    return Q.surrogate_key_collisions(
        {t: (_src(spark, source_dir, t), c) for t, c in ids.items()})


def orphan_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.orphan_report(distinct_bookings(_src(spark, source_dir, "booking")),
                           _src(spark, source_dir, "flight"),
                           _src(spark, source_dir, "passenger"),
                           _src(spark, source_dir, "airline"),
                           _src(spark, source_dir, "airport"))


def booking_dedupe_job(spark: SparkSession, source_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Write the de-duplicated bookings and return them as stored."""
    out_dir = out_dir or new_run_folder(spark, "booking_dedupe")
    Q.booking_dedupe(_src(spark, source_dir, "booking")).write.mode("errorifexists") \
        .parquet(out_dir)
    return spark.read.parquet(out_dir)


def bronze_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [Q.column_profile(_src(spark, source_dir, t), t) for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def passenger_duplicate_candidates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.passenger_duplicate_candidates(_src(spark, source_dir, "passenger"))


def passenger_name_typos_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return passenger_name_typos(_src(spark, source_dir, "passenger"))


def layer_reconciliation_job(spark: SparkSession, source_dir: str,
                             batch: str = DEFAULT_BATCH) -> DataFrame:
    L = Layers(spark, source_dir, batch)
    return Q.layer_reconciliation(L.raw("booking"), L.silver_booking, L.gold_booking)
