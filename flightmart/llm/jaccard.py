"""Find near-duplicate documents with a token-group matrix.

Documents are compared by their sets of word shingles. Two link when their Jaccard similarity
reaches a threshold, and linked documents form a component.

1. Equal sets count as one. What is left of a group of copies is one set.
2. Shingles are ordered from rare to common. Linked sets share one of the first shingles of
   either, so only those are indexed, and only where two sets have them.
3. Similar sets are put into groups of a block or more, by the shingles they share most. The
   token-group matrix says which blocks have which shingle.
4. The sets of a block are compared, then those that share a first shingle across blocks and are
   not connected yet (``meeting``). A block keeps the union of its shingles; only if that holds
   enough of a guest's shingles is it opened, and the guest compared with its members. A guest
   yields one link for each component within the block.

The threshold is exact: nothing is sampled, and no set has a limit on its partners.
"""

from __future__ import annotations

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
from flightmart.llm.words import (
    NON_SPACE,
    hash_words,
    mix,
    shingles,
    small_batches,
    unpack_texts,
)

#: Sets in a block, about.
BLOCK = 1024
#: Counters of how common shingles are; they only decide an order.
COUNTERS = 1 << 23


def _common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Counters of the shingles that are common in some part of the corpus, by hash."""
    schema = T.StructType([T.StructField("at", T.LongType()), T.StructField("n", T.LongType())])
    arrow = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, held, size_held = np.zeros(COUNTERS, dtype=np.int32), [], 0
        for batch in small_batches(batches):
            found = shingles(hash_words(batch.column(0), NON_SPACE), size).hashes
            held.append((found % np.uint64(COUNTERS)).astype(np.int32))
            size_held += len(found)
            if size_held > COUNTERS // 4:
                n += np.bincount(np.concatenate(held), minlength=COUNTERS).astype(np.int32)
                held, size_held = [], 0
        if held:
            n += np.bincount(np.concatenate(held), minlength=COUNTERS).astype(np.int32)
        at = np.flatnonzero(n > 2 + 4 * n.mean())
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(n[at].astype(np.int64))], schema=arrow)

    found = (docs.select("text").mapInArrow(count, schema).groupBy("at")
             .agg(F.sum("n").alias("n")).toArrow())  # at most COUNTERS rows
    counts = np.zeros(COUNTERS, dtype=np.int32)
    counts[found["at"].to_numpy()] = np.minimum(found["n"].to_numpy(), np.iinfo(np.int32).max)
    return counts


def _needed(n: int, percent: int) -> int:
    """The least part of a set of n that a linked set shares."""
    return -(-percent * n // 100)


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's set: its size, a hash of it all (``body``) and its first shingles."""
    counts = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, size))
    schema = T.StructType([docs.schema["key"], docs.schema["mark"],
                           T.StructField("n", T.LongType()), T.StructField("body", T.LongType()),
                           T.StructField("first", T.ArrayType(T.LongType()))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = counts.value
        for batch in small_batches(batches):
            found = shingles(hash_words(batch.column(2), NON_SPACE), size)
            sizes, bodies, firsts = [], [], []
            for a, b in zip(found.starts[:-1].tolist(), found.starts[1:].tolist()):
                own = np.unique(found.hashes[a:b])
                n = len(own)
                order = np.argsort(common[(own % np.uint64(COUNTERS)).astype(np.int64)],
                                   kind="stable")
                sizes.append(n)
                bodies.append(int(mix(np.array([mix(own).sum() ^ np.uint64(n)])).view("i8")[0]))
                firsts.append(own[order[:n - _needed(n, percent) + 1 if n else 0]].view("i8"))
            yield pa.RecordBatch.from_arrays(
                batch.columns[:2] + [pa.array(v, arrow.field(i).type)
                                     for i, v in enumerate((sizes, bodies, firsts), 2)],
                schema=arrow)

    return docs.select("key", "mark", "text").mapInArrow(run, schema)


class Block:
    """The members of a block, and the union of their shingles with who has each."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.index, self.percent, self.root = ShingleIndex(sets), percent, np.arange(len(sets))
        for i, own in enumerate(sets):
            near = self.root[self.linked(own)]
            self.root[np.isin(self.root, near)] = min(near.min(), self.root[i])

    def linked(self, own: np.ndarray) -> np.ndarray:
        """The members that a set links to."""
        at = self.index.find(own)
        if len(at) < _needed(len(own), self.percent):
            return at[:0]  # the block stays closed
        return self.index.linked(own, at, self.percent)


def _links(sent: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) found in the blocks, see ``meeting.links_in_blocks``."""
    def read(batch: pa.RecordBatch) -> list[np.ndarray]:
        return shingle_sets(unpack_texts(batch.column("packed")), size)

    return links_in_blocks(sent, read, lambda sets: Block(sets, percent))


def _shared(bodies: DataFrame, percent: int) -> DataFrame:
    """Which first shingles could link which sets: id, mark, n, token, room and sets.

    Let x and y link, and let their first common shingle stand at place i in x. What x has
    before it is not in y, so they share ``n(x) - i`` shingles at most, and linking needs
    ``room(x) = 100 n(x) - (100 + percent) i`` to be ``percent * n(y)`` or more. Rows without
    any other set to meet that go, and so do shingles left with one set.
    """
    tokens = bodies.select(*SET, "n", F.posexplode("first").alias("at", "token")).select(
        *SET, "n", "token", (100 * F.col("n") - (100 + percent) * F.col("at")).alias("room"))
    of_token = tokens.groupBy("token").agg(
        F.count(F.lit(1)).alias("sets"), F.min("n").alias("least"), F.sum("n").alias("sum_n"),
        F.max("room").alias("most"), F.sum("room").alias("sum_room")).where(F.col("sets") > 1)
    pair = F.col("sets") == 2  # then the other set's own figures are known
    least = F.when(pair, F.col("sum_n") - F.col("n")).otherwise(F.col("least"))
    most = F.when(pair, F.col("sum_room") - F.col("room")).otherwise(F.col("most"))
    able = (tokens.join(of_token, "token")
            .where((F.col("room") >= percent * least) & (most >= percent * F.col("n")))
            .select(*SET, "n", "token", "room").checkpoint())
    left = able.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") > 1)
    return able.join(left, "token")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4,
                    percent: int = 85) -> DataFrame:
    """One row per document: key, n_shingles and component_id, the least key it is linked with.

    Documents link when ``100 * shared >= percent * all`` of their distinct shingles of ``size``
    words; a text of fewer words is one shingle. Keys are 64-bit integers. Null, empty and blank
    texts have no shingles and are linked with nothing. Where rows share a key but not their text,
    each has the component of its own text; one without a key has its equals' component, or null.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("mark"),
                       F.col(text).alias("text"))
    sets = _sets(docs, size, percent).checkpoint()
    bodies = one_of_equals(sets, "first")
    shared = _shared(bodies.where(F.col("id").isNotNull()), percent).checkpoint()
    home = deal_to_blocks(shared, BLOCK).checkpoint()
    texts = packed_texts(docs.withColumnRenamed("key", "id"), home)
    components = connect(home, shared.select(*SET, "n", "token", "room"),
                         lambda sent: _links(sent.join(texts, SET), size, percent), percent)
    return of_all(sets, bodies, components, key)


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """The documents without near copies of one with a lesser key, with all their columns.

    Texts without words stay, and so do documents without a key.
    """
    found = near_duplicates(docs, key, text, size, percent)
    copies = found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("\0copy"))
    return docs.join(copies, F.col(key) == F.col("\0copy"), "left_anti")
