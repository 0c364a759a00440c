"""Bookings as they stand now: a stored table that deliveries of bookings and changes keep current.

The table has one row per booking_id, in parts by a hash of it. A delivery reads and rewrites the
parts that its bookings and changes fall into; the files of all others stay. What each part's files
are is written last, as one record (see ``flightmart.sources.records``), so a delivery that fails
midway leaves the table as it was, and can be repeated.

* A change that comes before its booking waits in the row that the booking will fill.
* The ids of all changes are kept, in parts of their own, so a repeated change counts once. Ids
  grow with time: a delivery meets few of these parts.
* A row holds its last status change and its last price change with their times. Merging takes the
  later one, so deliveries may come in any order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart import DEFAULT_BATCH
from flightmart.operators.changes import BOOKING_COLUMNS, change_state, distinct_changes
from flightmart.operators.medallion import gold_booking, silver_booking
from flightmart.session import checkpoint_root
from flightmart.sources.records import commit_record, latest_record

#: Parts of a new table. Choose so many that one part is a few hundred megabytes.
PARTS = 16
#: Tasks that the rows of one part are dealt over.
SHARES = 8
#: Change ids in one part of those that were applied.
IDS_PER_PART = 1 << 22

RECORD = "parts int, files map<string,string>"
CHANGE = "struct<changed_at:timestamp,change_id:bigint,v:{}>"
ROWS = (f"booking_id bigint, booking struct<flight_id:bigint,passenger_id:bigint,"
        f"booking_date:string,ticket_price:double,booking_status:string>, "
        f"status_key {CHANGE.format('string')}, price_key {CHANGE.format('double')}, "
        f"last_changed_at timestamp, changes bigint")


def _stored(spark: SparkSession, store: str) -> dict:
    return latest_record(spark, f"{store}/_current", RECORD) or {}


def is_stored(spark: SparkSession, store: str) -> bool:
    """Whether the store has taken in a delivery yet."""
    return bool(_stored(spark, store))


def _read(spark: SparkSession, files: dict[str, str], table: str, schema: str,
          parts: list[int] | None = None) -> DataFrame:
    """The rows of some parts of a table, or of all; only these files are opened."""
    paths = [path for name, path in files.items() if name.startswith(f"{table}/")
             and (parts is None or int(name.split("/")[1]) in parts)]
    return spark.read.schema(schema).parquet(*paths) if paths else \
        spark.createDataFrame([], schema)


def _rewrite(rows: DataFrame, store: str, table: str, parts: list[int]) -> dict[str, str]:
    """Write whole parts, whose rows are dealt by part, to a new folder; returns where each is."""
    folder = f"{store}/{table}/{uuid.uuid4().hex[:12]}"
    if parts:
        rows.write.mode("errorifexists").partitionBy("part").parquet(folder)
    return {f"{table}/{p}": f"{folder}/part={p}" for p in parts}


def _parts_of(*rows: DataFrame) -> list[int]:
    found = set()
    for r in rows:
        found |= {x.part for x in r.select("part").distinct().collect()}  # at most all parts
    return sorted(found)


def _merged(rows: DataFrame) -> DataFrame:
    """One row per booking_id. The rows are dealt by part before they are merged, so they needn't
    move again to be written."""
    share = F.pmod(F.shiftright(F.xxhash64("booking_id"), 32), F.lit(SHARES)).alias("share")
    return (rows.select("*", share).repartition("part", "share")
            .groupBy("part", "share", "booking_id")
            .agg(*[F.max(c).alias(c) for c in
                   ("booking", "status_key", "price_key", "last_changed_at")],
                 F.sum("changes").alias("changes")).drop("share"))


def deliver(spark: SparkSession, store: str, bookings: DataFrame | None = None,
            changes: DataFrame | None = None, parts: int = PARTS) -> int:
    """Take in new bookings and changes; returns how many changes wait for their booking in the
    parts that were rewritten.

    Bookings and changes may be repeated, in one delivery or in several. ``parts`` counts for a
    new store only.
    """
    checkpoint_root(spark)
    old = _stored(spark, store)
    files, parts = dict(old.get("files") or {}), old.get("parts") or parts
    part = F.pmod(F.xxhash64("booking_id"), F.lit(parts)).cast("int").alias("part")
    new, applied = spark.createDataFrame([], ROWS), {}
    if bookings is not None:
        new = new.unionByName(bookings.select(
            "booking_id", F.struct(*BOOKING_COLUMNS[1:]).alias("booking")).distinct(),
            allowMissingColumns=True)
    if changes is not None:
        of_ids = F.floor(F.col("change_id") / IDS_PER_PART).cast("int").alias("part")
        sent = distinct_changes(changes).select("*", of_ids).checkpoint()
        id_parts = _parts_of(sent)
        known = _read(spark, files, "ids", "change_id bigint", id_parts)
        fresh = sent.join(known, "change_id", "left_anti").checkpoint()
        new = new.unionByName(change_state(fresh), allowMissingColumns=True)
        id_parts = _parts_of(fresh)
        known = _read(spark, files, "ids", "change_id bigint", id_parts)
        applied = _rewrite(known.unionByName(fresh.select("change_id")).select("*", of_ids)
                           .hint("rebalance", "part"), store, "ids", id_parts)
    new = new.checkpoint()
    touched = _parts_of(new.select(part))
    if not touched and old:
        return 0
    merged = _merged(_read(spark, files, "bookings", ROWS, touched).unionByName(new)
                     .select("*", part))
    written = _rewrite(merged, store, "bookings", touched)
    commit_record(spark, f"{store}/_current", (parts, files | applied | written), RECORD)
    return (_read(spark, written, "bookings", ROWS).where(F.col("booking").isNull())
            .agg(F.coalesce(F.sum("changes"), F.lit(0))).first()[0])


def current_bookings(spark: SparkSession, store: str) -> DataFrame:
    """All bookings that have arrived, with their status and price as of the last change."""
    rows = _read(spark, _stored(spark, store).get("files") or {}, "bookings", ROWS)
    return rows.where(F.col("booking").isNotNull()).select(
        "booking_id", "booking.flight_id", "booking.passenger_id", "booking.booking_date",
        F.coalesce("price_key.v", "booking.ticket_price").alias("ticket_price"),
        F.coalesce("status_key.v", "booking.booking_status").alias("booking_status"),
        "last_changed_at", F.coalesce("changes", F.lit(0).cast("bigint")).alias("changes"))


def current_gold_bookings(spark: SparkSession, store: str, batch: str = DEFAULT_BATCH
                          ) -> DataFrame:
    """The gold booking fact with today's status and fare, and the time of the last change."""
    gold = gold_booking(
        silver_booking(current_bookings(spark, store), batch, keep=["last_changed_at"]), batch)
    stamp = ["batchrun_date", "booking_year"]
    return gold.select(*[c for c in gold.columns if c not in stamp], *stamp)
