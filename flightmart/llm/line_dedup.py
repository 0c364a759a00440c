"""Delete runs of lines that an earlier document, or an earlier part of the same one, has too.

A repeated run counts from ``min_words`` words on. Texts are winnowed: of every window, the
shortest stretch of whole lines with that many words, the line with the least hash is chosen as
its fingerprint. Equal runs hold equal windows, so they share a fingerprint for certain.

Fingerprints that occur in one place only are dropped. Around each of the others the match is
extended both ways, line by line, through the windows that hold it: forward from each line and
backward from each line. A line goes if such a stretch begins earlier elsewhere. All steps are
aggregations and joins on hashes; no pairs of documents are made, however common a line is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from flightmart.llm.words import hash_words, mix

_LINE = np.ones(256, dtype=bool)
_LINE[0x0A] = False
_STEP = 0x2545F4914F6CDD1D
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def stretches(hashes: np.ndarray, words: np.ndarray, min_words: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last line, hash and fingerprint line of every window of a text.

    These are, for each line, the shortest stretches of ``min_words`` words that start and that
    end there.
    """
    n = len(hashes)
    ends = np.concatenate(([0], np.cumsum(words)))
    lines = np.arange(n)
    last = np.searchsorted(ends, ends[:-1] + min_words) - 1
    first = np.searchsorted(ends, ends[1:] - min_words, side="right") - 1
    a = np.concatenate([lines[last < n], first[first >= 0]])
    b = np.concatenate([last[last < n], lines[first >= 0]])
    a, b = np.divmod(np.unique(a * (n + 1) + b), n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(_STEP, n), out=total[1:])
    runs = mix((total[b + 1] - total[a]) * _powers(_BACK, n)[a] + (b - a).astype(np.uint64))
    least = np.array([i + int(np.argmin(hashes[i:j + 1])) if j > i else i
                      for i, j in zip(a.tolist(), b.tolist())], dtype=np.int64)
    return a, b, runs, least


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """The windows of all documents (key, body, text): a row for each, without its text."""
    schema = T.StructType([
        docs.schema["key"], docs.schema["body"],
        *(T.StructField(n, T.LongType()) for n in ("run", "mark", "line")),
        *(T.StructField(n, T.IntegerType()) for n in ("first", "last"))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column(2)):
                lines = (text.as_py() or "").split("\n")
                words = np.array([len(x.split()) for x in lines])
                if words.sum() >= min_words:
                    full = np.array([bool(x) for x in lines])
                    hashes = np.zeros(len(lines), dtype=np.uint64)
                    hashes[full] = hash_words(pa.array([text.as_py()]), _LINE, False).hashes
                    a, b, runs, least = stretches(hashes, words, min_words)
                    rows.append(np.full(len(a), i))
                    found.append((runs, hashes[least], least, a, b))
            if rows:
                at = pa.array(np.concatenate(rows))
                values = [batch.column(0).take(at), batch.column(1).take(at),
                          *(pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found))]
                yield pa.RecordBatch.from_arrays(
                    [v.cast(f.type) for v, f in zip(values, arrow)], schema=arrow)

    return docs.select("key", "body", "text").mapInArrow(run, schema)


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  min_words: int = 50) -> DataFrame:
    """The runs of lines to delete: key, body (a hash of the text) and ``runs``.

    ``runs`` lists stretches (first, last) of line numbers from 0; they may overlap. Documents
    are ordered by key, nulls last, then by a hash of their text. Rows equal in both are one
    document. Documents without a repeated run are left out.
    """
    windows = _windows(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("body"),
                                   F.col(text).alias("text")), min_words).checkpoint()
    spot = F.xxhash64("key", "body", "line")
    marks = (windows.groupBy("mark").agg(F.min(spot).alias("a"), F.max(spot).alias("b"))
             .where(F.col("a") != F.col("b")).select("mark"))
    met = windows.join(marks, "mark")
    order = F.struct(F.col("key").isNull().alias("no_key"), "key", "body", "first", "last")
    origin = met.groupBy("run").agg(F.min(order).alias("origin"))
    elsewhere = (~F.col("key").eqNullSafe(F.col("origin.key"))
                 | (F.col("body") != F.col("origin.body"))
                 | (F.col("first") > F.col("origin.last")))
    return (met.join(origin, "run").where(elsewhere).groupBy("key", "body")
            .agg(F.collect_set(F.struct("first", "last")).alias("runs")))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        min_words: int = 50) -> DataFrame:
    """The documents without the lines of repeated runs, with all their columns.

    The first document to have a line keeps it. A document is dropped if it had repeated runs
    and only blank lines are left; null, empty and blank texts stay as they are.
    """
    runs = repeated_runs(docs, key, text, min_words)
    rows = docs.select(F.struct(*map(F.col, docs.columns)).alias("row"), F.col(key).alias("k"),
                       F.xxhash64(text).alias("b"))
    joined = rows.join(runs, F.col("k").eqNullSafe(F.col("key")) & (F.col("b") == F.col("body")),
                       "left").select("row.*", F.col("runs").alias("\0runs"))
    names, at = docs.columns, docs.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = batch.column(at).to_pylist(), np.ones(len(batch), dtype=bool)
            runs = batch.column(len(names))
            for i in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)):
                lines = texts[i].split("\n")
                gone = np.zeros(len(lines), dtype=bool)
                for run in runs[int(i)].as_py():
                    gone[run["first"]:run["last"] + 1] = True
                left = [x for x, g in zip(lines, gone) if not g]
                texts[i], keep[i] = "\n".join(left), any(x.strip() for x in left)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(keep))

    return joined.mapInArrow(cut, docs.schema)
