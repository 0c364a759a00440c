"""Reading a slice of a SQL database table in parallel ranges.

The table is split on a numeric key into ``num_partitions`` ranges, one query each, and the
time bounds are Spark filters on the JDBC relation, which Spark compiles into each range's
WHERE clause, so only the slice leaves the database. The result does not depend on the
number of ranges: the outer ranges are open-ended, so no key falls outside them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict | None = None) -> DataFrame:
    """The whole table, read in ``num_partitions`` key ranges."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties or {})


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest key, asked of the database with one aggregate query."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def jdbc_extract(spark: SparkSession, url: str, table: str, time_col: str,
                 lo: _dt.datetime | None, hi: _dt.datetime, key: str = "booking_id",
                 num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Rows with lo < time_col <= hi, read in parallel key ranges; NULL times never pass.

    Both bounds are pushed into the database (they show as PushedFilters in the plan).
    """
    lower, upper = key_bounds(spark, url, table, key, properties)
    df = jdbc_scan(spark, url, table, key, lower, upper + 1, num_partitions, properties)
    cond = F.col(time_col) <= F.lit(hi)
    if lo is not None:
        cond = cond & (F.col(time_col) > F.lit(lo))
    return df.where(cond)
