"""Incremental landing of a source table by a stored load mark (high-water mark).

A run reads the stored mark ``lo`` (a one-field JSON record ``lastload``; none on the first
run), finds the source's latest booking instant ``hi``, lands rows with lo < t ≤ hi as a
Parquet folder named by the lower bound, and only then commits ``hi`` as the new mark.

Slices are kept per ``lo``: a run that failed after landing and before committing is
repaired by the retry, which has the same ``lo`` and stores a new attempt that supersedes
the failed one (a versioned record names the current attempt of each slice, and the
bronze table's partition for that slice moves to it), even if ``hi`` has moved meanwhile. An empty slice lands nothing and keeps the mark. Rows at
or below the mark that arrive late, or have no readable time, are not picked up: that is the limit
of a high-water mark on the booking time. ``repair_bronze`` lands those.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.functions import booking_instant
from flightmart.sources.records import commit_record, latest_record, read_if_there
from flightmart.sources.tables import forget_table, is_under, table_location

MARK_FILE = "_load_mark"
SLICES = "slices"
SLICE_RECORDS = "_slices"
NO_MARK = "none"


_EPOCH = _dt.datetime(1970, 1, 1)


def _instant(mark: _dt.datetime) -> F.Column:
    """A mark as a Spark timestamp.

    Marks are UTC times without a zone. They travel as microseconds, because Python would read
    such a time in the driver's own zone, where an hour may occur twice.
    """
    return F.timestamp_micros(F.lit((mark - _EPOCH) // _dt.timedelta(microseconds=1)))


def watermark_read(spark: SparkSession, state_dir: str) -> _dt.datetime | None:
    """The committed mark, or None before the first commit."""
    rec = latest_record(spark, f"{state_dir}/{MARK_FILE}", "lastload string")
    if rec is None:
        return None
    mark = _dt.datetime.fromisoformat(rec["lastload"].replace("Z", "+00:00"))
    return mark.astimezone(_dt.timezone.utc).replace(tzinfo=None)


def watermark_commit(spark: SparkSession, state_dir: str, hi: _dt.datetime) -> None:
    """Store ``hi`` as the new mark: a one-field JSON record ``lastload``, written as a new
    version so that a crash during the commit leaves the previous mark readable."""
    commit_record(spark, f"{state_dir}/{MARK_FILE}",
                  (f"{hi.isoformat(timespec='microseconds')}Z",), "lastload string")


def watermark_latest(source: DataFrame, time_col: F.Column) -> _dt.datetime | None:
    """The source's latest instant, in UTC (one aggregate row)."""
    micros = source.agg(F.unix_micros(F.max(time_col))).first()[0]
    return None if micros is None else _EPOCH + _dt.timedelta(microseconds=micros)


def incremental_extract(source: DataFrame, time_col: F.Column, lo, hi) -> DataFrame:
    """Rows with lo < t ≤ hi (no lower bound when ``lo`` is None); NULL t never passes."""
    cond = time_col <= _instant(hi)
    if lo is not None:
        cond = cond & (time_col > _instant(lo))
    return source.where(cond)


def slice_name(lo: _dt.datetime | None) -> str:
    return NO_MARK if lo is None else lo.strftime("%Y%m%dT%H%M%S%f")


def incremental_land(slice_df: DataFrame, state_dir: str, lo) -> str:
    """Store one slice in a new attempt folder under the slice's lower bound."""
    path = f"{state_dir}/{SLICES}/slice_{slice_name(lo)}/attempt_{uuid.uuid4().hex[:12]}"
    slice_df.write.mode("errorifexists").parquet(path)
    return path


def record_slice(spark: SparkSession, state_dir: str, lo, path: str) -> None:
    """Make ``path`` the stored attempt of the slice starting at ``lo``. A retry records its
    own attempt, which supersedes the failed one without deleting it."""
    commit_record(spark, f"{state_dir}/{SLICE_RECORDS}", (slice_name(lo), path),
                  "slice string, path string")


def current_slices(spark: SparkSession, state_dir: str) -> dict[str, str]:
    """The stored attempt of every slice: the newest record per lower bound."""
    reader = spark.read.schema("slice string, path string, v bigint").option("mode", "FAILFAST")
    records = read_if_there(reader, f"{state_dir}/{SLICE_RECORDS}", "json")
    rows = [] if records is None else records.collect()
    latest: dict[str, str] = {}  # in the order of their last attempts
    for r in sorted(rows, key=lambda r: r["v"]):
        latest.pop(r["slice"], None)
        latest[r["slice"]] = r["path"]
    return latest


def attach_slices(spark: SparkSession, state_dir: str, schema: str | T.StructType,
                  table: str = "bronze.booking") -> None:
    """Make the catalog table ``table`` show the stored attempt of every slice.

    Each slice is a partition. A new session's empty catalog gets them all; later loads add their
    own slice, and a retry moves its slice's partition to its attempt.
    """
    root = f"{state_dir}/{SLICES}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    if not is_under(table_location(spark, table), root):
        forget_table(spark, table)
        columns = spark.createDataFrame([], schema).schema
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        spark.sql(f"CREATE TABLE {table} ({cols}, `slice` string) USING parquet "
                  f"PARTITIONED BY (`slice`) LOCATION '{root}'")
    shown = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    slices = current_slices(spark, state_dir)
    newest = next(reversed(slices), None)  # only the last one can have a new attempt
    for name, path in slices.items():
        part = f"{table} {{}} PARTITION (`slice`='{name}')"
        if f"slice={name}" not in shown:
            spark.sql(f"ALTER TABLE {part.format('ADD IF NOT EXISTS')} LOCATION '{path}'")
        elif name == newest:
            spark.sql(f"ALTER TABLE {part.format('')} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def incremental_load(spark: SparkSession, source: DataFrame, state_dir: str,
                     time_col: F.Column | None = None, fail_before_commit: bool = False,
                     bronze_table: str | None = "bronze.booking") -> dict:
    """One incremental run; returns the bounds, the slice path and the rows landed.

    The slice joins ``bronze_table`` (all slices of ``state_dir``) once it is stored.
    ``fail_before_commit`` stops after storing the slice and before committing the mark,
    as a crash there would.
    """
    t = time_col if time_col is not None else booking_instant("booking_date")
    lo = watermark_read(spark, state_dir)
    hi = watermark_latest(source, t)
    if hi is None or (lo is not None and hi <= lo):
        return {"lo": lo, "hi": lo, "path": None, "rows": 0}
    slice_df = incremental_extract(source, t, lo, hi)
    path = incremental_land(slice_df, state_dir, lo)
    rows = spark.read.parquet(path).count()
    if rows == 0:
        return {"lo": lo, "hi": lo, "path": path, "rows": 0}
    record_slice(spark, state_dir, lo, path)
    if bronze_table:
        attach_slices(spark, state_dir, slice_df.schema, bronze_table)
    if fail_before_commit:
        raise RuntimeError("load stopped before committing the mark")
    watermark_commit(spark, state_dir, hi)
    return {"lo": lo, "hi": hi, "path": path, "rows": rows}


def repair_bronze(spark: SparkSession, source: DataFrame, state_dir: str,
                  bronze_table: str | None = "bronze.booking") -> DataFrame:
    """Land the source bookings that the loads missed, each once, and return them.

    Missed are bookings whose time was at or below the mark when they arrived (``late`` is true),
    and those without a readable time (false). Newer ones are left to the next load, so none lands
    twice. What bronze has stays as it is, and so does the mark. The repair is a slice of its own;
    one that stops before it is recorded has landed nothing.
    """
    t, mark = booking_instant("booking_date"), watermark_read(spark, state_dir)
    due = t.isNull() if mark is None else t.isNull() | (t <= _instant(mark))
    known = bronze_booking(spark, state_dir, source.schema).select("booking_id")
    missed = source.where(due).join(known, "booking_id", "left_anti").dropDuplicates(["booking_id"])
    name = f"repair_{uuid.uuid4().hex[:12]}"
    path = f"{state_dir}/{SLICES}/{name}"
    missed.select(*source.columns).write.mode("errorifexists").parquet(path)
    landed = spark.read.schema(source.schema).parquet(path)
    if not landed.isEmpty():
        commit_record(spark, f"{state_dir}/{SLICE_RECORDS}", (name, path),
                      "slice string, path string")
        if bronze_table:
            attach_slices(spark, state_dir, source.schema, bronze_table)
    return landed.withColumn("late", t.isNotNull())


def bronze_booking(spark: SparkSession, state_dir: str, schema: str | T.StructType) -> DataFrame:
    """All stored slices (the current attempt of each): the accumulated bronze bookings."""
    paths = list(current_slices(spark, state_dir).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
