"""SimHash fingerprints of documents, and all fingerprints within a Hamming radius.

A text's terms are its pairs of neighbouring words, weighted by how often they occur. Each
term's 128-bit hash votes on each bit of the fingerprint, so similar texts differ in few bits.

Pairs within a few bits are found through permuted block tables: cut into ``radius + 1`` blocks,
two fingerprints within the radius agree in one block at least, so a table for each block, joined
on it, meets every such pair. Near copies differ in more bits than that allows; they are counted by
comparing all fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from flightmart.llm.blocks import load_blocks, store_blocks
from flightmart.llm.neighbours import with_next
from flightmart.llm.words import (
    NON_SPACE,
    hash_words,
    mix,
    shingles,
    small_batches,
    unpack_texts,
)

BITS = 128
#: Bytes of text fingerprinted at a time; the votes take 128 bytes a word.
VOTE_BYTES = 1 << 18
#: Bits within which near copies lie. Of 9,047 pairs of different texts that share 80% of their
#: five-word shingles, the farthest differ in 22 bits; unrelated texts seldom differ in fewer than 25.
NEAR_BITS = 24
#: Query fingerprints stored together, and fingerprints compared with them at a time, at least.
QUERY_BLOCK = 1 << 20
PRINT_BLOCK = 1 << 16


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprints of some texts as 32 hexadecimal digits; zeros for one without words."""
    terms = shingles(hash_words(texts, NON_SPACE), 2)
    n = len(terms.starts) - 1
    full = np.flatnonzero(np.diff(terms.starts))
    prints = np.zeros((n, BITS // 8), dtype=np.uint8)
    if len(full):
        halves = np.stack([terms.hashes, mix(terms.hashes ^ np.uint64(0x5851F42D4C957F2D))], 1)
        votes = np.unpackbits(halves.view(np.uint8), axis=1)
        yes = np.add.reduceat(votes, terms.starts[full], axis=0, dtype=np.int32)
        prints[full] = np.packbits(2 * yes > np.diff(terms.starts)[full][:, None], axis=1)
    digits = prints.tobytes().hex()
    return [digits[i:i + BITS // 4] for i in range(0, len(digits), BITS // 4)]


def _fingerprint_column(texts: pa.Array) -> pa.Array:
    """Fingerprints of a batch of any size, a few texts at a time."""
    whole = pa.RecordBatch.from_arrays([texts], ["text"])
    return pa.array([x for part in small_batches(iter([whole]), "text", VOTE_BYTES)
                     for x in fingerprints(part.column(0))], pa.string())


def add_fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key and its ``fingerprint``.

    Equal texts have equal fingerprints; null, empty and blank texts have that of no words.
    """
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           T.StructField("fingerprint", T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(0), _fingerprint_column(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return docs.select(key, text).mapInArrow(run, schema)


def _words(fingerprint: Column) -> list[Column]:
    """A fingerprint as four 32-bit numbers."""
    return [F.conv(F.substring(fingerprint, 8 * i + 1, 8), 16, 10).cast("long")
            for i in range(4)]


def hamming(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_words(a), _words(b))), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - hamming(a, b) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """Every fingerprint within ``radius`` bits of each query fingerprint.

    Both frames have a ``fingerprint`` column; equal ones count once. Returns pairs
    (fingerprint, near, distance), equal fingerprints included at distance 0.
    """
    digits, blocks = BITS // 4, radius + 1
    cuts = [digits * i // blocks for i in range(blocks + 1)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        block = F.array(*(F.substring("fingerprint", a + 1, b - a)
                          for a, b in zip(cuts, cuts[1:])))
        return (df.select("fingerprint").where(F.col("fingerprint").isNotNull()).distinct()
                .select(F.col("fingerprint").alias(name), F.posexplode(block)
                        .alias("table", "block")))

    distance = hamming(F.col("fingerprint"), F.col("near"))
    return (tables(queries, "fingerprint").join(tables(prints, "near"), ["table", "block"])
            .select("fingerprint", "near", distance.cast("int").alias("distance"))
            .where(F.col("distance") <= radius).distinct())


def _numbers(fingerprints: pa.Array) -> np.ndarray:
    """Fingerprints as rows of two 64-bit numbers."""
    digits = "".join(fingerprints.to_pylist())
    return np.frombuffer(bytes.fromhex(digits), dtype=np.uint64).reshape(-1, 2)


def _count_near(query: np.ndarray, prints: np.ndarray, copies: np.ndarray, radius: int) -> int:
    """The copies of all ``prints`` within ``radius`` bits of one query."""
    distance = np.bitwise_count(prints[0] ^ query[0])
    distance += np.bitwise_count(prints[1] ^ query[1])
    return int(copies[distance <= radius].sum())


def near_counts(prints: DataFrame, queries: DataFrame, radius: int = NEAR_BITS) -> DataFrame:
    """For each query fingerprint, the rows of ``prints`` within ``radius`` bits of it.

    Every distinct query is compared with every distinct fingerprint, as at the distance of near
    copies block tables are too coarse to tell pairs apart. Tasks hold a block of each, and pass on
    counts, not pairs. Returns (fingerprint, n_near); a row of ``prints`` that is itself a query
    counts as well.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in _joined(batches, QUERY_BLOCK):
            yield batch.column(0)

    known = F.col("fingerprint").isNotNull()
    blocks = store_blocks(queries.select("fingerprint").where(known).distinct(),
                          "fingerprints", pack)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches, PRINT_BLOCK):
            near = np.ascontiguousarray(_numbers(batch.column(0)).T)
            copies = batch.column(1).to_numpy()
            for block in load_blocks(blocks):
                n = pa.array([_count_near(q, near, copies, radius) for q in _numbers(block)],
                             pa.int64())
                found = pa.RecordBatch.from_arrays([block, n], ["fingerprint", "n_near"])
                yield found.filter(pa.array(n.to_numpy() > 0))

    return (prints.where(known).groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"))
            .mapInArrow(run, "fingerprint string, n_near bigint")
            .groupBy("fingerprint").agg(F.sum("n_near").alias("n_near")))


def _joined(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Join batches until they have ``rows`` rows or more."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= rows:
            yield pa.concat_batches(held)
            held, n = [], 0
    if n:
        yield pa.concat_batches(held)


def compare_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How far fingerprints follow an edit: half of each text is replaced by its neighbour's.

    The last floor(n_chars / 2) characters give way to the first as many (or all) of the next
    document in descending key order; the last document's next is the first. Returns the key,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness to the edited
    text's fingerprint) and near_next (to the next document's). A null text counts as empty.
    """
    pairs = with_next(docs.select(key, F.coalesce(text, F.lit("")).alias(text)), key, text,
                      _fingerprint_column, "fingerprint")
    rows = pairs.select(
        F.col("key"), "fingerprint",
        F.coalesce("next.fingerprint", "fingerprint").alias("next_fingerprint"),
        "packed", F.col("next.packed").alias("next_packed"))
    schema = T.StructType([*rows.schema.fields[:3], T.StructField("n_chars", T.LongType()),
                           T.StructField("edited_sha256", T.StringType()),
                           T.StructField("edited_fingerprint", T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = unpack_texts(batch.column(3))
            edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2]
                      for a, b in zip(texts, unpack_texts(batch.column(4)))]
            columns = [*batch.columns[:3], pa.array([len(a) for a in texts], pa.int64()),
                       pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                       _fingerprint_column(pa.array(edited, pa.large_string()))]
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    a = F.col("fingerprint")
    return rows.mapInArrow(run, schema).select(
        F.col("key").alias(key), "n_chars", "edited_sha256", "fingerprint",
        "edited_fingerprint", likeness(a, F.col("edited_fingerprint")).alias("near_edited"),
        likeness(a, F.col("next_fingerprint")).alias("near_next"))
