"""Small committed records (load marks, table pointers) that survive a crash mid-commit.

Each commit writes a new folder ``<path>/v=<nanoseconds>`` and never deletes an older one,
so there is no moment without a committed record; readers take the newest version.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F


def commit_record(spark: SparkSession, path: str, row: tuple, schema: str) -> None:
    """Write one record as the newest version under ``path``."""
    (spark.createDataFrame([row], schema).coalesce(1)
     .write.mode("errorifexists").json(f"{path}/v={time.time_ns()}"))


def read_if_there(reader: DataFrameReader, path: str, kind: str) -> DataFrame | None:
    """A folder of ``kind`` (json or parquet), or None if there is no such path.

    Anything else that keeps it from being read is an error: taking it for "nothing there"
    would start from scratch and store rows again.
    """
    try:
        return reader.format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_record(spark: SparkSession, path: str, schema: str) -> dict | None:
    """The newest committed record under ``path``, or None when there is none."""
    reader = spark.read.schema(f"{schema}, v bigint").option("mode", "FAILFAST")
    records = read_if_there(reader, path, "json")
    row = [] if records is None else records.orderBy(F.col("v").desc()).limit(1).collect()
    if not row:
        return None
    out = row[0].asDict()
    out.pop("v", None)
    return out
