"""Global order statistics without a single-partition window.

``Window.orderBy(...)`` with no partition key sends every row to one task. These operators
range-partition the rows instead, compute within each range, and correct each range with a
per-range summary: one row per partition, bounded by the partition count and not the data,
folded in order on the driver and broadcast back. Range partitioning on a tie-breaking
second key keeps even a value held by a third of all rows spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.session import checkpoint_root

_PID = "_range_pid"


def _default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except Exception:
        return 200


def _ranged(partitioned: DataFrame) -> DataFrame:
    """Tag rows with their range and checkpoint them, so every later use sees the same
    ranges (range bounds come from sampling, which a recomputation could redo)."""
    checkpoint_root(partitioned.sparkSession)
    return partitioned.withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)


def _small_frame(spark, rows: list[tuple], schema: str) -> DataFrame:
    """A frame from per-partition summary rows (one per partition: bounded by the
    partition count, not the data)."""
    return spark.createDataFrame(rows, schema)


def global_rank(df: DataFrame, value_col: str, tie_col: str, out_col: str = "rank",
                descending: bool = True, num_partitions: int | None = None) -> DataFrame:
    """``rank()`` over the whole frame by ``value_col``: equal values share the lowest rank
    and the next rank skips (1 + rows with a strictly better value). NULLs rank last.

    ``tie_col`` is a unique key that spreads equal values over partitions. A row's rank is
    its rank within its range, plus the rows of earlier ranges, minus the earlier rows that
    hold the same value. Values only get worse from range to range, so only a range's first
    value can occur earlier, in the ranges just before it; folding the per-range summaries
    in order with a running (value, count) tail gives that count for every range.
    """
    n = num_partitions or _default_partitions(df)
    v = F.col(value_col)
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    ranged = _ranged(df.repartitionByRange(n, order, F.col(tie_col).asc()))
    local = ranged.withColumn(
        "_local_rank", F.rank().over(Window.partitionBy(_PID).orderBy(order)))
    best, worst = (F.max, F.min) if descending else (F.min, F.max)
    stats = (ranged.groupBy(_PID)
             .agg(F.count(F.lit(1)).alias("rows"), F.count(v).alias("filled"),
                  best(v).alias("first"), worst(v).alias("worst")))
    stats = stats.withColumn(
        "last", F.when(F.col("filled") < F.col("rows"), F.lit(None)).otherwise(F.col("worst")))
    at_last = (ranged.join(stats.select(_PID, "last"), _PID)
               .groupBy(_PID).agg(F.count_if(v.eqNullSafe(F.col("last"))).alias("at_last")))
    summary = sorted(stats.join(at_last, _PID).collect(), key=lambda r: r[_PID])
    rows, offset = [], 0
    tail_value, tail_count = object(), 0   # the last value so far and its rows at the end
    for r in summary:
        carry = tail_count if r["first"] == tail_value else 0
        rows.append((r[_PID], offset, carry, r["first"]))
        offset += r["rows"]
        if r["at_last"] == r["rows"] and r["last"] == tail_value:
            tail_count += r["rows"]
        else:
            tail_value, tail_count = r["last"], r["at_last"]
    vtype = dict(df.dtypes)[value_col]
    per_range = _small_frame(df.sparkSession, rows,
                             f"{_PID} int, _offset bigint, _carry bigint, _first {vtype}")
    out = local.join(F.broadcast(per_range), _PID, "left")
    carry = F.when(v.eqNullSafe(F.col("_first")), F.col("_carry")).otherwise(F.lit(0))
    rank = F.col("_local_rank") + F.col("_offset") - carry
    return (out.withColumn(out_col, rank.cast("int"))
            .drop(_PID, "_local_rank", "_offset", "_carry", "_first"))


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      num_partitions: int | None = None) -> DataFrame:
    """For each row, the greatest ``value_col`` among rows with a smaller ``order_col``
    (NULL for the first). ``order_col`` must be unique.

    Rows are range-partitioned on ``order_col``; each range takes a running max, and the
    maximum of all earlier ranges (one value per range, folded in order) completes it.
    """
    n = num_partitions or _default_partitions(df)
    ranged = _ranged(df.repartitionByRange(n, F.col(order_col).asc()))
    w = (Window.partitionBy(_PID).orderBy(F.col(order_col).asc())
         .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local_max", F.max(value_col).over(w))
    vtype = dict(df.dtypes)[value_col]
    # Instants pass the driver as microseconds: Python's times depend on the driver's zone.
    instant = vtype == "timestamp"
    most = F.unix_micros(F.max(value_col)) if instant else F.max(value_col)
    maxima = sorted(ranged.groupBy(_PID).agg(most.alias("m")).collect(), key=lambda r: r[_PID])
    rows, running = [], None
    for r in maxima:
        rows.append((r[_PID], running))
        if r["m"] is not None:
            running = r["m"] if running is None else max(running, r["m"])
    before = _small_frame(df.sparkSession, rows,
                          f"{_PID} int, _before {'bigint' if instant else vtype}")
    if instant:
        before = before.withColumn("_before", F.timestamp_micros("_before"))
    out = local.join(F.broadcast(before), _PID, "left")
    best = F.greatest(F.col("_local_max"), F.col("_before"))
    return out.withColumn(out_col, best).drop(_PID, "_local_max", "_before")


BUCKET = "_bucket"
DAY_MICROS = 86_400_000_000


def keyed_sequence(df: DataFrame, key: str, ts: str, ties: list[str],
                   carry: list[str] = (), running_sum: list[str] = (),
                   bucket_micros: int = DAY_MICROS, descending: bool = False,
                   carry_next: list[str] = ()) -> DataFrame:
    """Position, previous-row values and running sums within each key, in (ts, ties) order.

    Adds ``_pos`` (1, 2, ... within the key), ``_prev_<c>`` for each ``carry`` column (the
    previous row's value; NULL for the first row) and ``_sum_<c>`` for each ``running_sum``
    column (the sum up to and including the row), and ``_next_<c>`` for each ``carry_next``
    column (the next row's value; NULL for the last). ``ts`` must not be NULL. With
    ``descending`` the order is reversed.

    Rather than one window per key, which puts a key holding a third of all rows on one
    task, rows are windowed per (key, time bucket); each bucket then takes its offset,
    running-sum start and previous row from the buckets before it, through a window over
    per-bucket summaries (one row per key and bucket).
    """
    cols = [F.col(ts)] + [F.col(c) for c in ties]
    order = [c.desc() for c in cols] if descending else cols
    b = df.withColumn(BUCKET, F.floor(F.unix_micros(ts) / F.lit(bucket_micros)))
    w_local = Window.partitionBy(key, BUCKET).orderBy(*order)
    upto = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.withColumn("_lpos", F.row_number().over(w_local))
    for c in carry:
        local = local.withColumn(f"_lprev_{c}", F.lag(c).over(w_local))
    for c in carry_next:
        local = local.withColumn(f"_lnext_{c}", F.lead(c).over(w_local))
    local = local.withColumn("_lcount", F.count(F.lit(1)).over(Window.partitionBy(key, BUCKET)))
    for c in running_sum:
        local = local.withColumn(f"_lsum_{c}", F.sum(c).over(upto))
    last = F.struct(*cols)
    pick_last = F.min_by if descending else F.max_by
    pick_first = F.max_by if descending else F.min_by
    summary = b.groupBy(key, BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        *[pick_last(c, last).alias(f"_last_{c}") for c in carry],
        *[pick_first(c, last).alias(f"_bfirst_{c}") for c in carry_next],
        *[F.sum(c).alias(f"_bsum_{c}") for c in running_sum])
    w_b = Window.partitionBy(key).orderBy(F.col(BUCKET).desc() if descending
                                          else F.col(BUCKET))
    before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        key, BUCKET,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.lag(f"_last_{c}").over(w_b).alias(f"_blast_{c}") for c in carry],
        *[F.lead(f"_bfirst_{c}").over(w_b).alias(f"_bnext_{c}") for c in carry_next],
        *[F.coalesce(F.sum(f"_bsum_{c}").over(before), F.lit(0)).alias(f"_bstart_{c}")
          for c in running_sum])
    out = local.join(summary, [key, BUCKET])
    out = out.withColumn("_pos", F.col("_offset") + F.col("_lpos"))
    for c in carry:
        out = out.withColumn(f"_prev_{c}", F.when(F.col("_lpos") == 1, F.col(f"_blast_{c}"))
                             .otherwise(F.col(f"_lprev_{c}")))
    for c in carry_next:
        out = out.withColumn(f"_next_{c}",
                             F.when(F.col("_lpos") == F.col("_lcount"), F.col(f"_bnext_{c}"))
                             .otherwise(F.col(f"_lnext_{c}")))
    for c in running_sum:
        out = out.withColumn(f"_sum_{c}", F.col(f"_bstart_{c}") + F.col(f"_lsum_{c}"))
    drop = ([BUCKET, "_lpos", "_lcount", "_offset"] + [f"_lprev_{c}" for c in carry]
            + [f"_lnext_{c}" for c in carry_next] + [f"_bnext_{c}" for c in carry_next]
            + [f"_blast_{c}" for c in carry] + [f"_lsum_{c}" for c in running_sum]
            + [f"_bstart_{c}" for c in running_sum])
    return out.drop(*drop)


def keyed_segments(df: DataFrame, key: str, ts: str, ties: list[str], carry: list[str],
                   starts_new, bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Split each key's rows, in (ts, ties) order, into segments; adds ``_segment`` (1, 2, ...
    within the key).

    ``starts_new(prev, cur)`` gets two dicts of Columns over ``carry`` (the previous row's
    and this row's values) and returns whether this row opens a new segment; a key's first
    row always does. One pass, like ``keyed_sequence``: breaks are found within each
    (key, day) bucket, and each bucket's first row and segment offset are settled from the
    per-bucket summaries (first and last rows, break counts) of the buckets before it.
    """
    cols = [F.col(ts)] + [F.col(c) for c in ties]
    b = df.withColumn(BUCKET, F.floor(F.unix_micros(ts) / F.lit(bucket_micros)))
    w_local = Window.partitionBy(key, BUCKET).orderBy(*cols)
    upto = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = {c: F.lag(c).over(w_local) for c in carry}
    cur = {c: F.col(c) for c in carry}
    local = (b.withColumn("_lpos", F.row_number().over(w_local))
             .withColumn("_lbrk", F.when(F.col("_lpos") == 1, F.lit(0))
                         .when(starts_new(prev, cur), F.lit(1)).otherwise(F.lit(0))))
    local = local.withColumn("_lseg", F.sum("_lbrk").over(upto))
    order = F.struct(*cols)
    summary = local.groupBy(key, BUCKET).agg(
        F.sum("_lbrk").alias("_breaks"),
        *[F.min_by(c, order).alias(f"_first_{c}") for c in carry],
        *[F.max_by(c, order).alias(f"_last_{c}") for c in carry])
    w_b = Window.partitionBy(key).orderBy(BUCKET)
    before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    has_prev = F.lag(F.lit(1)).over(w_b).isNotNull()
    prev_b = {c: F.lag(f"_last_{c}").over(w_b) for c in carry}
    first_b = {c: F.col(f"_first_{c}") for c in carry}
    summary = summary.withColumn(
        "_first_breaks", F.when(~has_prev, F.lit(1))
        .when(starts_new(prev_b, first_b), F.lit(1)).otherwise(F.lit(0)))
    summary = summary.select(
        key, BUCKET, "_first_breaks",
        F.coalesce(F.sum(F.col("_first_breaks") + F.col("_breaks")).over(before), F.lit(0))
        .alias("_seg_before"))
    out = local.join(summary, [key, BUCKET])
    segment = F.col("_seg_before") + F.col("_first_breaks") + F.col("_lseg")
    return (out.withColumn("_segment", segment.cast("bigint"))
            .drop(BUCKET, "_lpos", "_lbrk", "_lseg", "_first_breaks", "_seg_before"))
