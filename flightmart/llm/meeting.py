"""Connect similar sets block by block, and across blocks only what is still apart.

Sets that may be similar share a token. They live in blocks of bounded size, and are compared
where they meet. In a large group of near copies all sets share their tokens, so sending each to
every block would grow with the square of the group. Only connections matter, though:

1. The sets of each block are compared with each other.
2. Of each token, the sets that are not connected to its fullest block visit that block.
3. Of tokens with more blocks, the sets outside the token's largest component visit all blocks
   that have it, and one another. Those of the largest component stay where they are.

Two sets that share a token are then in one component, or have been compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from flightmart.llm.components import connected_components
from flightmart.llm.words import NON_SPACE, hash_words, pack_texts, shingles, spans

#: What identifies a set: a document's key, and a hash of its text in case keys repeat.
SET = ["id", "mark"]

#: Shingles in a block, about; a set with more has a block of its own.
BLOCK_SHINGLES = 1 << 20

Compare = Callable[[DataFrame], DataFrame]


def packed_texts(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows (id, mark, packed): the compressed text of each of the sets, once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns[:2] + [pack_texts(batch.column(2))],
                                             [*SET, "packed"])

    packed = docs.select(*SET, "text").mapInArrow(run, "id long, mark long, packed binary")
    return packed.join(sets.select(*SET), SET, "left_semi").dropDuplicates(SET).checkpoint()


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    found = shingles(hash_words(pa.array(texts, pa.large_string()), NON_SPACE), size)
    return [np.unique(found.hashes[a:b]) for a, b in zip(found.starts, found.starts[1:])]


def one_of_equals(sets: DataFrame, *values: str) -> DataFrame:
    """One row for each distinct set (body, n), of the least key that has it, as id and mark."""
    return (sets.where(F.col("n") > 0).groupBy("body", "n").agg(
        F.min(F.struct(F.col("key").isNull(), "key", "mark")).alias("one"),
        *[F.first(v).alias(v) for v in values])
        .select("body", "n", *values, F.col("one.key").alias("id"), "one.mark"))


def of_all(sets: DataFrame, distinct: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Rows (key, n_shingles, component_id) for all documents, by the components of their sets."""
    known = (distinct.select("body", "n", "id").join(
        components, "id", "left").select("body", "n", F.coalesce("component", "id").alias("c")))
    return sets.select("key", "n", "body").join(known, ["body", "n"], "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.coalesce("c", "key").alias("component_id"))


def deal_to_blocks(shared: DataFrame, size: int) -> DataFrame:
    """Deal sets to groups and blocks: id, mark, group and block.

    ``shared`` has the sets' shared tokens (id, mark, n, token, sets). A set first goes by its most
    shared token. Twice it then takes over the most shared one that any set next to it goes by,
    which brings whole clusters together. Clusters beyond a block stay as they were first grouped,
    in blocks of about ``size`` sets, or fewer large ones.
    """
    label = F.shiftleft("sets", 40) + F.pmod("token", F.lit(1 << 40))
    own = shared.groupBy(*SET).agg(F.max(label).alias("own"), F.max("n").alias("n"))
    wide = own.select(*SET, F.col("own").alias("wide"))
    edges = shared.select(*SET, "token")
    for _ in range(2):
        met = edges.join(wide, SET).groupBy("token").agg(F.max("wide").alias("wide"))
        wide = edges.join(met, "token").groupBy(*SET).agg(F.max("wide").alias("wide"))
    both = own.join(wide, SET).checkpoint()
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / size, F.sum("n") / BLOCK_SHINGLES))
    needed = [both.groupBy(x).agg(blocks.alias(f"{x}_blocks")).checkpoint()
              for x in ("own", "wide")]
    fits = F.col("wide_blocks") == 1
    return both.join(needed[0], "own").join(needed[1], "wide").select(
        *SET, F.when(fits, F.col("wide")).otherwise(F.col("own")).alias("group"),
        F.when(fits, -1).otherwise(F.pmod(F.xxhash64(*SET), "own_blocks")).alias("block"))


class ShingleIndex:
    """Which of some sets have which shingle."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.union, first = np.unique(tokens[order], return_index=True)
        self.starts, self.owners = np.append(first, len(tokens)), owners[order]

    def find(self, own: np.ndarray) -> np.ndarray:
        """Where the union of all sets has the shingles of one."""
        at = np.searchsorted(self.union, own)
        at[at == len(self.union)] = 0
        return at[self.union[at] == own]

    def linked(self, own: np.ndarray, at: np.ndarray, percent: int) -> np.ndarray:
        """The sets that are similar enough to one, found ``at`` these places."""
        has = self.owners[spans(self.starts[at], self.starts[at + 1] - self.starts[at])]
        shared = np.bincount(has, minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= percent * (self.sizes + len(own) - shared))


def links_in_blocks(sent: DataFrame, read: Callable[[pa.RecordBatch], list[Any]],
                    build: Callable[[list[Any]], Any]) -> DataFrame:
    """Links (a, b) found in the blocks.

    ``sent`` has a row for each set and block: group, block, guest (whether the set is compared
    with the block's members or is one), id, and what ``read`` makes a set of. ``build`` makes a
    block of its members: ``root`` has the first member each is connected to, and ``linked`` those
    a guest links to, one of each component at least.
    """
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, sets, block = None, [], [], None

        def batch_of(links: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], schema=arrow)

        def close() -> Any:
            made = build(sets)
            own.extend((i, ids[r]) for i, r in zip(ids, made.root.tolist()) if i != ids[r])
            return made

        own: list[tuple[int, int]] = []
        for batch in (b.slice(at, 200) for b in batches for at in range(0, len(b), 200)):
            where = zip(*(batch.column(i).to_pylist() for i in range(4)))
            for (group, number, guest, key), found in zip(where, read(batch)):
                if (group, number) != place:
                    if sets and block is None:
                        close()
                    place, ids, sets, block = (group, number), [], [], None
                if not guest:
                    ids.append(key)
                    sets.append(found)
                    continue
                block = block or close()
                own.extend((key, ids[r]) for r in np.unique(block.root[block.linked(found)]))
            yield batch_of(own)
            own.clear()
        if sets and block is None:
            close()
        yield batch_of(own)

    first = ["group", "block", "guest", "id"]
    return (sent.repartition("group", "block").sortWithinPartitions(*first[:3])
            .select(*first, *[c for c in sent.columns if c not in first]).mapInArrow(run, schema))


def _visit(home: DataFrame, guests: DataFrame, compare: Compare) -> DataFrame:
    """Links found when guests (id, mark, group, block) meet the members of those blocks."""
    guests = guests.distinct().checkpoint()
    hosts = home.join(guests.select("group", "block").distinct(), ["group", "block"], "left_semi")
    return compare(hosts.withColumn("guest", F.lit(False)).unionByName(
        guests.withColumn("guest", F.lit(True)))).checkpoint()


def _component(rows: DataFrame, known: DataFrame, name: str = "id",
               out: str = "component") -> DataFrame:
    """Add each row's component; a set that ``known`` lacks is its own."""
    found = known.select(F.col("id").alias(name), F.col("component").alias(out))
    return rows.join(found, name, "left").withColumn(out, F.coalesce(out, name))


def _adopt(known: DataFrame, links: DataFrame) -> DataFrame:
    """Let each component take the least name of those it links to, if that is less.

    This is one step, not a search: sets with equal names are connected, but connected ones may
    still differ, which costs a comparison and no link.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    new = (_component(_component(both, known, "a", "own"), known, "b", "new")
           .where(F.col("new") < F.col("own")).groupBy("own").agg(F.min("new").alias("new")))
    moved = known.join(new, F.col("component") == F.col("own"), "left").select(
        "id", F.coalesce("new", "component").alias("component"))
    return moved.unionByName(new.select(F.col("own").alias("id"), F.col("new").alias(
        "component"))).groupBy("id").agg(F.min("component").alias("component")).checkpoint()


def connect(home: DataFrame, shared: DataFrame, compare: Compare, percent: int) -> DataFrame:
    """Rows (id, component) of all sets with links; component is the least id reached.

    ``home`` has each set's group and block; ``shared`` its tokens, its size ``n`` and the
    ``room`` a token leaves: sets x and y link through a token only if ``room`` of each is
    ``percent`` times the other's ``n`` or more. ``compare`` gets rows (id, mark, group, block,
    guest) and returns links (a, b) among members of a block and between guests and members.
    """
    # Each member of a block comes with the one it is connected to: a component without more ado.
    inside = compare(home.withColumn("guest", F.lit(False))).checkpoint()
    known = inside.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).checkpoint()
    placed = shared.join(home, SET).select(
        *SET, "n", "token", "room", F.struct("group", "block").alias("own")).checkpoint()

    def cells(rows: DataFrame) -> DataFrame:
        return rows.groupBy("token", "component", "own").agg(
            F.count(F.lit(1)).alias("sets"), F.min("n").alias("least"), F.max("room").alias("most"))

    def may_link(cell: str = "") -> Column:
        return ((F.col("room") >= percent * F.col(f"{cell}least"))
                & (F.col(f"{cell}most") >= percent * F.col("n")))

    fullest = (cells(_component(placed, known)).groupBy("token")
               .agg(F.max(F.struct("sets", "own", "component", "least", "most")).alias("top"),
                    F.count(F.lit(1)).alias("cells"),
                    (F.min("component") < F.max("component")).alias("apart"))
               .where("apart").checkpoint())
    guests = _component(placed.join(fullest, "token"), known).where(
        (F.col("component") != F.col("top.component")) & (F.col("own") != F.col("top.own"))
        & may_link("top."))
    first = _visit(home, guests.select(*SET, "top.own.group", "top.own.block"), compare)

    left = _component(placed.join(fullest.where("cells > 2").select("token"), "token"),
                      _adopt(_adopt(known, first), first)).checkpoint()  # a star needs two steps
    largest = (left.groupBy("token", "component").agg(F.count(F.lit(1)).alias("sets"))
               .groupBy("token").agg(F.max(F.struct("sets", "component")).alias("top"),
                                     F.count(F.lit(1)).alias("components"))
               .where("components > 1")
               .select("token", F.col("top.component").alias("top")).checkpoint())
    left = left.join(largest, "token")
    hosts = left.groupBy("token", F.col("own").alias("to")).agg(
        F.max(F.col("component") == F.col("top")).alias("has_top"),
        F.min("n").alias("least"), F.max("room").alias("most"))
    guests = (left.where(F.col("component") != F.col("top")).join(hosts, "token")
              .where((F.col("to") != F.col("own"))
                     & (F.col("has_top") | (F.col("to") < F.col("own"))) & may_link()))
    last = _visit(home, guests.select(*SET, "to.group", "to.block"), compare)
    return connected_components(inside.unionByName(first).unionByName(last))
