"""Deal documents to shards by descending a weighted hash tree: region, rack, shard.

A tree is a nested list of shard weights, ``tree[region][rack][shard]``; shards are numbered in
that order. At each level every child draws ``-ln(u) / weight`` with ``u`` hashed from the key
and the child's place in the tree, and the least draw wins, so a child is chosen in proportion
to its weight. Draws of children whose weight stays the same do not change: rows move only into
subtrees that gained weight or out of those that lost some.

Everything is built from Spark's own functions, and a row's shard depends on its key alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Tree = list[list[list[float]]]

#: Rows that one task numbers at a time, about.
ROWS_PER_CHUNK = 100_000


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal shards: so many regions, racks in each, and shards in each rack."""
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def add_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    No weight of an existing subtree changes, so rows move into the new shard and nowhere else.
    """
    return [*tree, [[weight]]]


def _choose(key: Column, path: Column, weights: Column) -> Column:
    """The place of the child that wins the draw; one without weight loses to any other."""

    def draw(weight: Column, i: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, path, i), 11)
        unit = (bits.cast("double") + 0.5) / float(1 << 53)
        least = F.when(weight > 0, -F.log(unit) / weight).otherwise(float("inf"))
        return F.struct(least.alias("draw"), i.alias("i"))

    return F.array_min(F.transform(weights, draw))["i"]


def _numbers(values: list, kind: str) -> Column:
    """A nested list of numbers as a constant."""
    return F.array(*(_numbers(v, kind) if isinstance(v, list) else F.lit(v).cast(kind)
                     for v in values))


def place(df: DataFrame, key: str, tree: Tree, prefix: str = "") -> DataFrame:
    """Add ``region``, ``rack`` (counted within its region) and ``shard`` for a key column.

    ``prefix`` goes before the new names. A null key is a key like any other.
    """
    region, rack, shard = (F.col(prefix + x) for x in ("region", "rack", "shard"))
    count, first = 0, []
    for racks in tree:
        first.append([])
        for weights in racks:
            first[-1].append(count)
            count += len(weights)
    by_region = _numbers([float(sum(map(sum, racks))) for racks in tree], "double")
    by_rack = _numbers([[float(sum(x)) for x in racks] for racks in tree], "double")
    k = F.col(key)
    df = df.withColumn(prefix + "region", _choose(k, F.lit(""), by_region))
    df = df.withColumn(prefix + "rack", _choose(k, region.cast("string"), by_rack[region]))
    within = _choose(k, F.concat_ws("/", region, rack), _numbers(tree, "double")[region][rack])
    return df.withColumn(prefix + "shard", _numbers(first, "int")[region][rack] + within)


def number_slots(df: DataFrame, group: str, order: list[str], groups: int) -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... within each group, without sorting a group in one task.

    Rows are dealt to hashed chunks of about ``ROWS_PER_CHUNK``. Each chunk is numbered by
    itself and starts where the chunks before it end.
    """
    chunks = max(8, math.ceil(df.count() / groups / ROWS_PER_CHUNK))
    df = df.withColumn("chunk", F.pmod(F.xxhash64(F.lit("slot"), *order), F.lit(chunks)))
    before = Window.partitionBy(group).orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (df.groupBy(group, "chunk").agg(F.count(F.lit(1)).alias("rows"))
              .select(group, "chunk", F.coalesce(F.sum("rows").over(before), F.lit(0))
                      .alias("start")))
    within = F.row_number().over(Window.partitionBy(group, "chunk").orderBy(*order))
    return (df.withColumn("slot", within).join(starts, [group, "chunk"])
            .withColumn("slot", F.col("start") + F.col("slot") - 1).drop("chunk", "start"))


def assign_shards(docs: DataFrame, tree: Tree, key: str = "doc_id", text: str = "text"
                  ) -> DataFrame:
    """One row per document: key, size, text_crc32, region, rack, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 16 for the record's header. A null text counts as
    empty. Rows with equal keys, null included, share a shard; each has a slot of its own.
    Other columns of ``docs`` are left out.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), (F.octet_length(body) + 16).cast("long").alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"))
    shards = sum(len(rack) for region in tree for rack in region)
    return number_slots(place(rows, key, tree), "shard", [key, "text_crc32", "size"], shards)
