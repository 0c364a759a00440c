"""Draw documents that resemble a target corpus, by importance resampling.

Words are hashed to buckets. A bucket gains when the target uses it more than the documents do,
and a document weighs the sum of its words' gains. Documents are then drawn without replacement
by their weight and a random draw of their own (the Gumbel top-k method).

Weights are summed over bits instead of words. A document's counts are cut into planes, one bit
of each bucket's count a plane, and so are the gains, whose last plane holds the signs. What two
planes share is an AND and a count of bits, worth a power of two; their sum is exact.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from flightmart.llm.ordering import in_ranges
from flightmart.llm.words import ALPHANUMERIC, cut_words, small_batches

#: Documents whose planes are built at a time.
ROWS_AT_ONCE = 128


def _features(texts: pa.Array, longest: int, buckets: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' features: the bucket and the text of each; and how many words each text has.

    Features are all runs of 1 to ``longest`` consecutive words, joined by one space.
    """
    words, owner = cut_words(texts, ALPHANUMERIC)
    n_words = np.bincount(owner, minlength=len(texts))
    found, owners, runs = [], [], words
    for length in range(1, longest + 1):
        if length > 1:
            runs = pc.binary_join_element_wise(runs[:-1], words[length - 1:],
                                               pa.scalar(b" ", pa.large_binary()))
        whole = owner[:len(runs)] == owner[length - 1:]
        coded = runs.dictionary_encode()
        bucket = np.array([zlib.crc32(x) % buckets for x in coded.dictionary.to_pylist()], int)
        found.append(bucket[coded.indices.to_numpy()][whole])
        owners.append(owner[:len(runs)][whole])
    return np.concatenate(found), np.concatenate(owners), n_words


def count_buckets(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all documents fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(buckets, dtype=np.int64)
        for batch in small_batches(batches):
            n += np.bincount(_features(batch.column(0), longest, buckets)[0], minlength=buckets)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], ["at", "n"])

    found = (docs.select(F.col(text).alias("text")).mapInArrow(count, "at long, n long")
             .groupBy("at").agg(F.sum("n").alias("n")).toArrow())  # at most a row for each bucket
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds to a weight, in thousandths, rounded down."""
    buckets, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log(
        (t + 1.0) * (all_source + buckets) / ((s + 1.0) * (all_target + buckets))))
        for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def _plane(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans, packed to 64-bit words."""
    spare = -bits.shape[-1] % 64
    return np.packbits(np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, spare)]), axis=-1).view("u8")


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The gains' bits as planes, each with its worth; the plane of signs has a negative one."""
    bits = int(np.abs(gains).max(initial=1)).bit_length()
    return [((1 << k) if k < bits else -(1 << k), _plane(gains >> k & 1 == 1))
            for k in range(bits + 1)]


def sum_gains(bucket: np.ndarray, owner: np.ndarray, rows: int, buckets: int,
              gains: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Each row's sum of gains over its features (bucket, owner), by planes."""
    cells, counts = np.unique(owner * buckets + bucket, return_counts=True)
    weights = np.zeros(rows, dtype=np.int64)
    for k in range(int(counts.max(initial=0)).bit_length()):
        bits = np.zeros((rows, buckets), dtype=bool)
        bits.reshape(-1)[cells[counts >> k & 1 == 1]] = True
        some = np.flatnonzero(bits.any(axis=1))
        plane = _plane(bits[some])
        for worth, gain in gains:
            shared = np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
            weights[some] += (worth << k) * shared
    return weights


def weigh(docs: DataFrame, gains: np.ndarray, key: str, text: str, longest: int) -> DataFrame:
    """Rows (key, n_words, n_features, weight), one for each document."""
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType)] + [
        T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")])
    arrow, buckets, planes = to_arrow_schema(schema), len(gains), gain_planes(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in small_batches(batches):
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                bucket, owner, n_words = _features(batch.column(1), longest, buckets)
                values = [n_words, np.bincount(owner, minlength=len(batch)),
                          sum_gains(bucket, owner, len(batch), buckets, planes)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(arrow.field(0).type), *map(pa.array, values)],
                    schema=arrow)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
             target_text: str = "text", buckets: int = 10_000, longest: int = 1,
             least_words: int = 20, percent: int = 10, seed: int = 2024) -> DataFrame:
    """One row per document: key, n_features, weight, score and rank.

    ``percent`` of the documents with ``least_words`` words or more are drawn, those with the
    highest scores; equal scores go by the lesser key. Drawn documents are ranked 1, 2, 3 and so
    on, others have no rank. The score is the weight and a draw that the seed and the key decide,
    so a repeated run draws the same.

    Texts that are null, empty or without words weigh 0. Rows with equal keys are documents of
    their own. Those without a key share one draw and come first among equals. Without any
    target, all of it counts as 0 features.
    """
    gains = bucket_gains(count_buckets(docs, text, longest, buckets),
                         count_buckets(target, target_text, longest, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    luck = F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    enough = F.col("n_words") >= least_words
    rows = in_ranges(
        weigh(docs, gains, key, text, longest).checkpoint()  # ranges are cut by a first look
        .withColumn("score", F.col("weight") + luck),
        [enough.desc(), F.desc("score"), F.asc("key"), F.asc("n_features"), F.asc("weight")])
    sizes = rows.groupBy("range").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_if(enough).alias("able")).orderBy("range").collect()
    drawn = percent * sum(r.able for r in sizes) // 100
    before = dict(zip([r.range for r in sizes], np.cumsum([0] + [r.n for r in sizes]).tolist()))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType)] + [
        T.StructField(c, T.LongType()) for c in ("n_features", "weight", "score", "rank")])
    arrow = to_arrow_schema(schema)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            if not len(batch):
                continue
            rank = np.arange(1, len(batch) + 1) + done + before[batch.column(4)[0].as_py()]
            done += len(batch)
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) for c, f in zip(batch.columns, arrow)][:4]
                + [pa.array(rank, mask=rank > drawn)], schema=arrow)

    return rows.select("key", "n_features", "weight", "score", "range").mapInArrow(number, schema)
