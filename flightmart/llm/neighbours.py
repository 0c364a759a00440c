"""Give each document the next one in key order, without sorting the table in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from flightmart.llm.words import pack_texts

#: Keys drawn for each range; more make the ranges more even.
KEYS_PER_RANGE = 16


def _range_ends(docs: DataFrame, key: str) -> np.ndarray:
    """Keys that end ranges of about equal size: a few for each shuffle partition, ascending."""
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    drawn = keys.orderBy(F.xxhash64("k")).limit(ranges * KEYS_PER_RANGE).toArrow()["k"]
    ends = np.sort(drawn.to_numpy())[KEYS_PER_RANGE - 1::KEYS_PER_RANGE]
    most = keys.agg(F.max("k").alias("k")).toArrow()["k"].drop_null().to_numpy()
    return np.unique(np.concatenate([ends, most]))


def with_next(docs: DataFrame, key: str, text: str,
              describe: Callable[[pa.Array], pa.Array], described: str) -> DataFrame:
    """Rows (key, packed, described, next) in descending key order; after the last, the first.

    ``packed`` is the text compressed for the shuffle, to be read with ``unpack_texts``; ``describe``
    makes a string for each text; ``next`` holds the next document's packed and described. The keys are cut into ranges, and the first document of each range is also
    dealt to the range that comes before it, where it closes the sequence. Null keys come last;
    equal keys are ordered by their packed text. Without any key but nulls, the last row has no next one.
    """
    ends = _range_ends(docs, key)
    schema = T.StructType([
        T.StructField("key", docs.schema[key].dataType), T.StructField("packed", T.BinaryType()),
        T.StructField(described, T.StringType()), T.StructField("range", T.IntegerType()),
        T.StructField("closing", T.BooleanType())])
    arrow = to_arrow_schema(schema)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            at, first = np.zeros(len(keys), dtype=np.int32), np.zeros(len(keys), dtype=bool)
            known = keys.is_valid().to_numpy(zero_copy_only=False)
            if known.any():
                values = keys.drop_null().to_numpy(zero_copy_only=False)
                at[known] = np.searchsorted(ends, values)
                first[known] = ends[at[known]] == values
            values = [keys, pack_texts(texts), describe(texts), at, np.zeros(len(keys), dtype=bool)]
            whole = pa.RecordBatch.from_arrays(
                [(v if isinstance(v, pa.Array) else pa.array(v)).cast(f.type)
                 for v, f in zip(values, arrow)], schema=arrow)
            yield whole
            closing = whole.filter(pa.array(first))
            after = ((at[first] + 1) % max(len(ends), 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*closing.columns[:3], pa.array(after), pa.array(np.ones(len(after), bool))],
                schema=arrow)

    order = Window.partitionBy("range").orderBy("closing", F.desc("key"), "packed")
    return (docs.select(key, text).mapInArrow(deal, schema)
            .withColumn("next", F.lead(F.struct("packed", described)).over(order))
            .where(~F.col("closing")).drop("range", "closing"))
