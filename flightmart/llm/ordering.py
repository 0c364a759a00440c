"""Work through a table in one order, range by range, without a task that holds it all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_ranges(rows: DataFrame, order: list[Column], name: str = "range") -> DataFrame:
    """The rows in ``order``, cut into ranges, with the number of their range as ``name``.

    Every range is one partition, sorted. The result is a checkpoint: ranges are cut by a sample,
    and each later use must see the same ones.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .withColumn(name, F.spark_partition_id()).checkpoint())
