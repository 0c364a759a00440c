"""Find near-duplicate documents by b-bit MinHash.

Each set of word shingles is hashed by many functions, and of each only the least value counts.
Two sets agree in a least value as often as their Jaccard similarity says. From these values come

* bands: hashes of a few values each. Sets that share a band are candidates;
* a signature: the lowest bits of every value, packed. Equal bits of two signatures are counted,
  and corrected for those equal by chance, to estimate the similarity of candidates.

Only candidates with a fair estimate are compared as whole sets, which decides. With the default
bands, a pair at 80% similarity has one chance in 20 million to share none; closer ones have less.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from flightmart.llm.meeting import (
    SET,
    ShingleIndex,
    connect,
    deal_to_blocks,
    links_in_blocks,
    of_all,
    one_of_equals,
    packed_texts,
    shingle_sets,
)
from flightmart.llm.words import NON_SPACE, hash_words, mix, shingles, small_batches, unpack_texts

BANDS = 32
VALUES_PER_BAND = 4
VALUES = BANDS * VALUES_PER_BAND
#: Bits kept of each value; 16 values fill a word of 64 bits.
BITS = 4
#: Sets in a block, about.
BLOCK = 4096
#: The chance that the estimate rejects a pair that is just similar enough.
MISSED = 1e-9

_DRAWN = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64)).astype(np.uint32)
_TIMES, _PLUS = _DRAWN[:VALUES] | np.uint32(1), _DRAWN[VALUES:]
_ONE_OF_EACH = np.uint64(sum(1 << BITS * i for i in range(64 // BITS)))


def least_values(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of every hash function over each set; sets are not empty."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    tokens = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(sets), VALUES), dtype=np.uint32)
    for i in range(VALUES):
        least[:, i] = np.minimum.reduceat(tokens * _TIMES[i] + _PLUS[i], starts)
    return least


def band_hashes(least: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each band's values and its number."""
    values = least.reshape(len(least), BANDS, VALUES_PER_BAND).astype(np.uint64)
    hashes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for i in range(VALUES_PER_BAND):
        hashes = mix(hashes * np.uint64(3) + values[:, :, i])
    return hashes


def pack_signatures(least: np.ndarray) -> np.ndarray:
    """The lowest bits of each set's values, in words of 64 bits."""
    kept = (least & np.uint32((1 << BITS) - 1)).astype(np.uint64)
    kept = kept.reshape(len(least), -1, 64 // BITS) << np.arange(0, 64, BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(kept, axis=2)


def equal_values(signatures: np.ndarray, own: np.ndarray) -> np.ndarray:
    """How many values each signature seems to share with one of them."""
    apart = signatures ^ own
    apart |= apart >> np.uint64(1)
    apart |= apart >> np.uint64(2)
    return VALUES - np.bitwise_count(apart & _ONE_OF_EACH).sum(axis=-1, dtype=np.int64)


def similarity(equal: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that a number of equal values suggests."""
    chance = 0.5 ** BITS
    return np.maximum((equal / VALUES - chance) / (1 - chance), 0.0)


def least_estimate(percent: int) -> float:
    """The estimate below which a pair of ``percent`` similarity falls with chance ``MISSED``."""
    p, chance, below = percent / 100, 0.5 ** BITS, 0.0
    p += (1 - p) * chance
    for n in range(VALUES + 1):
        below += math.comb(VALUES, n) * p ** n * (1 - p) ** (VALUES - n)
        if below > MISSED:
            return float(similarity(np.array(n)))
    return 1.0


class Block:
    """The members of a block: their signatures, their sets and who is connected to whom."""

    def __init__(self, members: list[tuple[np.ndarray, np.ndarray]], percent: int):
        self.percent, self.fair = percent, least_estimate(percent)
        self.signatures, self.sets = np.stack([m[0] for m in members]), [m[1] for m in members]
        self.index, self.root = ShingleIndex(self.sets), np.arange(len(members))
        for i, member in enumerate(members):
            near = self.root[self.linked(member, i)]
            self.root[np.isin(self.root, near)] = min([i, *near])
            self.root[i] = min([i, *near])

    def linked(self, guest: tuple[np.ndarray, np.ndarray], among: int | None = None) -> np.ndarray:
        """Members that a set links to, of the first ``among``; some of each component."""
        alike = similarity(equal_values(self.signatures[:among], guest[0]))
        fair = np.flatnonzero(alike >= self.fair)
        if not len(fair):
            return fair
        best, own = fair[alike[fair].argmax()], guest[1]
        if (self.root[fair] == self.root[best]).all():  # one link is enough
            n = len(np.intersect1d(self.sets[best], own, assume_unique=True))
            if 100 * n >= self.percent * (len(self.sets[best]) + len(own) - n):
                return np.array([best])
        return np.intersect1d(self.index.linked(own, self.index.find(own), self.percent), fair)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Each document's set: its size, a hash of it all (``body``), its bands and signature."""
    schema = T.StructType([
        *(T.StructField(c, T.LongType()) for c in ("key", "mark", "n", "body")),
        T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("bits", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = shingles(hash_words(batch.column(2), NON_SPACE), size)
            sets = [np.unique(found.hashes[a:b]) for a, b in zip(found.starts, found.starts[1:])]
            sizes = np.array([len(s) for s in sets])
            bodies = [int(mix(np.array([mix(s).sum() ^ np.uint64(len(s))])).view("i8")[0])
                      for s in sets]
            bands, bits, full = [None] * len(sets), [None] * len(sets), np.flatnonzero(sizes)
            if len(full):
                least = least_values([sets[i] for i in full])
                for i, band, word in zip(full.tolist(), band_hashes(least).view("i8"),
                                         pack_signatures(least)):
                    bands[i], bits[i] = band, word.tobytes()
            yield pa.RecordBatch.from_arrays(batch.columns[:2] + [
                pa.array(v, arrow.field(i).type)
                for i, v in enumerate((sizes, bodies, bands, bits), 2)], schema=arrow)

    return docs.select("key", "mark", "text").mapInArrow(run, schema)


def _shared(distinct: DataFrame, percent: int) -> DataFrame:
    """The bands that sets of fitting sizes share: id, mark, n, token, room and sets."""
    bands = distinct.select(*SET, "n", F.explode("bands").alias("token"))
    common = bands.groupBy("token").agg(
        F.count(F.lit(1)).alias("sets"), F.min("n").alias("least"), F.max("n").alias("most"),
        F.sum("n").alias("sum")).where(F.col("sets") > 1)
    pair = F.col("sets") == 2  # then the other set's size is known
    least = F.when(pair, F.col("sum") - F.col("n")).otherwise(F.col("least"))
    most = F.when(pair, F.col("sum") - F.col("n")).otherwise(F.col("most"))
    return (bands.join(common, "token")
            .where((100 * F.col("n") >= percent * least) & (100 * most >= percent * F.col("n")))
            .select(*SET, "n", "token", (100 * F.col("n")).alias("room"), "sets"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 2,
                    percent: int = 80) -> DataFrame:
    """One row per document: key, n_shingles, component_id and kept.

    Documents link when ``100 * shared >= percent * all`` of their distinct shingles of ``size``
    words; a text of fewer words is one shingle. component_id is the least key reached by links,
    and that document is kept. Keys are 64-bit integers. Null, empty and blank texts have no
    shingles, are linked with nothing and kept. Where rows share a key but not their text, each
    has the component of its own text; one without a key has its equals' component, or null, and
    is kept if no row with a key has its text.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("mark"),
                       F.col(text).alias("text"))
    sets = _sets(docs, size).checkpoint()
    distinct = one_of_equals(sets, "bands", "bits")
    shared = _shared(distinct.where(F.col("id").isNotNull()), percent).checkpoint()
    home = deal_to_blocks(shared, BLOCK).checkpoint()
    texts = packed_texts(docs.withColumnRenamed("key", "id"), home).join(
        sets.select(F.col("key").alias("id"), "mark", "bits").distinct(), SET)

    def read(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
        bits = [np.frombuffer(b, dtype=np.uint64) for b in batch.column("bits").to_pylist()]
        return list(zip(bits, shingle_sets(unpack_texts(batch.column("packed")), size)))

    components = connect(
        home, shared.select(*SET, "n", "token", "room"),
        lambda sent: links_in_blocks(sent.join(texts, SET), read, lambda m: Block(m, percent)),
        percent)
    return of_all(sets, distinct, components, key).withColumn(
        "kept", F.col(key).eqNullSafe(F.col("component_id")))
