"""Tell a document's language by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams of one to three characters in order. A
document is ranked the same way, and each of its n-grams adds how far out of place it is in the
profile, or the profile's length if it is not there. The nearest profile names the language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from flightmart.llm.words import small_batches

PROFILE = 300
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str) -> np.ndarray:
    """All n-grams of one to three characters, each packed into 64 bits.

    Letters are lower-cased; anything else counts as one space, also before and after the text.
    A text without letters has no n-grams.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    is_letter = _letters()[codes]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    keep[0] = True
    c = np.where(is_letter, codes, 32)[keep].astype(np.uint64)
    if not is_letter.any():
        return c[:0]
    two = (c[:-1] << np.uint64(21)) | c[1:]
    return np.concatenate([c[c != 32], two, (two[:-1] << np.uint64(21)) | c[2:]])


def most_frequent(grams: np.ndarray, n: int = PROFILE) -> np.ndarray:
    """The n most frequent n-grams in order; equally frequent ones by their code points."""
    distinct, counts = np.unique(grams, return_counts=True)
    return distinct[np.argsort(-counts, kind="stable")[:n]]


@dataclass
class Profiles:
    """``ranks[i, j]``: the place of ``grams[j]`` in language i, or PROFILE."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, the first by name of equals, and 1 less its distance."""
        top = most_frequent(ngrams(text or ""))
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        known = self.grams[at] == top
        apart = np.abs(self.ranks[:, at[known]] - np.flatnonzero(known)).sum(axis=1)
        distance = (apart + PROFILE * (~known).sum()) / (PROFILE * len(top))
        best = int(np.argmin(distance))
        return self.languages[best], float(1 - distance[best])


def learn_profiles(docs: DataFrame, lang: str = "lang", text: str = "text",
                   docs_per_language: int = 5_000, key: str = "doc_id") -> Profiles:
    """Learn a profile for each non-null value of ``lang``.

    Of languages with more documents, a share of about ``docs_per_language`` is read. Documents
    are drawn by their key, so that copies of a text are not drawn or left out together.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(key).alias(
        "key")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().toLocalIterator()}
    share = F.create_map(*(F.lit(x) for k, n in sizes.items()
                           for x in (k, min(1.0, docs_per_language / n)))) if sizes else None
    if share is None:
        return Profiles([], np.zeros(0, np.uint64), np.zeros((0, 0), np.int64))
    draw = F.pmod(F.xxhash64("key", F.lit("profile")), F.lit(1_000_000)) / 1_000_000
    schema = T.StructType([T.StructField("lang", T.StringType()),
                           T.StructField("gram", T.LongType()), T.StructField("n", T.LongType())])
    arrow = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            of = defaultdict(list)
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                of[name].append(ngrams(body))
            for name, found in of.items():
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), arrow.field(0).type),
                     pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
                    schema=arrow)

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = (rows.where(draw < share[F.col("lang")]).select("lang", "text").mapInArrow(count, schema)
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("place", place - 1).where(F.col("place") < PROFILE).collect())
    languages = sorted({r["lang"] for r in top})
    grams = np.unique(np.array([r["gram"] for r in top], dtype=np.uint64))
    ranks = np.full((len(languages), len(grams)), PROFILE, dtype=np.int64)
    for r in top:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, np.uint64(r["gram"]))] = (
            r["place"])
    return Profiles(languages, grams, ranks)


def predict_languages(docs: DataFrame, profiles: Profiles, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """One row per document: the key, lang_pred and score (0 to 1, higher is nearer).

    Null texts and texts without letters are ``und`` with score 0. The whole text counts.
    """
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow.field(0).type),
                 pa.array([x[0] for x in found], arrow.field(1).type),
                 pa.array([x[1] for x in found], pa.float64())], schema=arrow)

    return docs.select(key, text).mapInArrow(run, schema)
