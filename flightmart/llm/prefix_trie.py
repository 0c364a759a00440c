"""Find what conversations have in common from their start: a trie of turns.

A node of the trie stands for the first turns of one or more conversations, and is named by a
128-bit digest of them. Conversations are first grouped by digests of whole blocks of turns. Where
all that share the blocks so far also share the next one, its turns are nodes as they are; only
where they part, the turns within the block are grouped one by one.

Sums over subtrees need no walk through the levels. Each conversation is the least one of the
nodes from some depth on; what it adds to each node above is one number, summed over blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.ordering import in_ranges
from flightmart.llm.words import mix

#: Turns in a block.
BLOCK = 4

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _node(p: str | Column = "p", q: str | Column = "q") -> Column:
    return F.struct(F.col(p).alias("p") if isinstance(p, str) else p.alias("p"),
                    F.col(q).alias("q") if isinstance(q, str) else q.alias("q"))


def _starts(keys: np.ndarray, last: int | None) -> np.ndarray:
    """Where a run of equal keys starts, given the key before the first."""
    return np.flatnonzero(np.append(len(keys) and keys[0] != last, keys[1:] != keys[:-1]))


def _running(values: np.ndarray, starts: np.ndarray, add: np.ufunc, before: int) -> np.ndarray:
    """Running totals that start anew at ``starts``; the first run goes on from ``before``."""
    total = add.accumulate(values)
    undo = np.zeros(len(values), dtype=values.dtype)
    if len(starts):
        lengths = np.diff(np.append(starts, len(values)))
        undo[starts[0]:] = np.repeat(np.where(starts > 0, total[starts - 1], 0), lengths)
    total = total ^ undo if add is np.bitwise_xor else total - undo
    first = slice(0, starts[0] if len(starts) else len(values))
    total[first] = add(total[first], np.array(before).astype(values.dtype))
    return total


def _prefixes(turns: DataFrame) -> DataFrame:
    """Rows (conv, depth, node, up, chars, total), one for each turn.

    ``node`` digests the turns up to this one, ``up`` those before it, and ``total`` counts their
    characters. A conversation may be spread over many ranges: each range works on its own, and
    what earlier ones hold of its first conversation is added after.
    """
    order = [F.asc("conv"), F.asc_nulls_first("turn"), F.asc("a"), F.asc("b")]
    rows = in_ranges(turns, order)
    spark, at, before = turns.sparkSession, {}, (None, 0)
    sizes = rows.groupBy("range", "conv").agg(F.count(F.lit(1)).alias("n")).groupBy("range").agg(
        F.min(F.struct("conv", "n")).alias("first"), F.max(F.struct("conv", "n")).alias("last"))
    for r in sizes.orderBy("range").collect():
        at[r.range] = before[1] if r.first.conv == before[0] else 0
        whole = r.first.conv == r.last.conv
        before = (r.last.conv, r.last.n + (at[r.range] if whole else 0))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, [0, 0, 0, 0]
        for batch in batches:
            if not len(batch):
                continue
            conv, chars, here = (batch.column(c).to_numpy() for c in ("conv", "chars", "range"))
            if last is None:
                last, state = conv[0], [at[int(here[0])], 0, 0, 0]
            new = _starts(conv, last)
            depth = _running(np.ones(len(conv), dtype=np.int64), new, np.add, state[0])
            values = [depth]
            for i, mark in enumerate("ab", 1):
                term = mix(batch.column(mark).to_numpy().view("u8") + depth.view("u8") * _STEP)
                total = _running(term, new, np.bitwise_xor, state[i])
                values += [total.view("i8"), (total ^ term).view("i8")]
                state[i] = total[-1]
            total = _running(chars, new, np.add, state[3])
            last, state[0], state[3] = conv[-1], depth[-1], total[-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (conv, *values, chars, total, here)],
                ["conv", "depth", "p", "up_p", "q", "up_q", "chars", "total", "range"])

    found = rows.select("conv", "a", "b", "chars", "range").mapInArrow(
        digest, "conv long, depth long, p long, up_p long, q long, up_q long, chars long, "
                "total long, range int").checkpoint()
    ends = found.groupBy("range").agg(
        F.min("conv").alias("first"),
        F.max(F.struct("conv", "depth", "p", "q", "total")).alias("last")).orderBy("range")
    carried, last = [], (None, 0, 0, 0)
    for r in ends.collect():
        more = last[1:] if r.first == last[0] else (0, 0, 0)
        carried.append((r.range, r.first, *more))
        more = more if r.first == r.last.conv else (0, 0, 0)
        last = (r.last.conv, r.last.p ^ more[0], r.last.q ^ more[1], r.last.total + more[2])
    carried = spark.createDataFrame(  # a row for each range
        carried, "range int, conv long, more_p long, more_q long, more long")
    joined = found.join(F.broadcast(carried), ["range", "conv"], "left").fillna(
        0, ["more_p", "more_q", "more"])

    def whole(name: str, more: str) -> Column:
        return F.col(name).bitwiseXOR(F.col(more))

    return joined.select(
        "conv", "depth", _node(whole("p", "more_p"), whole("q", "more_q")).alias("node"),
        _node(whole("up_p", "more_p"), whole("up_q", "more_q")).alias("up"),
        "chars", (F.col("total") + F.col("more")).alias("total"))


def _ends_digest(ends: DataFrame) -> DataFrame:
    """Rows (node, ends_sha256) from rows (node, conv): the ids that end there, in order.

    A digest is computed from start to end, so one task must see all ids of a node. It gets them
    as joined texts, made by many tasks, and holds one text at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p, q, conv = (batch.column(i).to_numpy() for i in range(3))
            new = np.append(True, (p[1:] != p[:-1]) | (q[1:] != q[:-1])) if len(p) else p
            at = np.flatnonzero(new)
            names = conv.astype(str).tolist()
            texts = [",".join(names[a:b]) for a, b in zip(at, np.append(at[1:], len(p)))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (p[at], q[at], conv[at])] + [pa.array(texts, pa.string())],
                ["p", "q", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, made, done = None, None, []

        def batch_of() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in done], t) for i, t in
                 enumerate((pa.int64(), pa.int64(), pa.string()))], ["p", "q", "ends_sha256"])

        for batch in batches:
            for p, q, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (p, q) == node:
                    made.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, made.hexdigest()))
                node, made = (p, q), hashlib.sha256(ids.encode())
            yield batch_of()
            done.clear()
        if node:
            done.append((*node, made.hexdigest()))
        yield batch_of()

    order = [F.asc("p"), F.asc("q"), F.asc("conv")]
    pieces = (in_ranges(ends.select("node.p", "node.q", "conv"), order).drop("range")
              .mapInArrow(join, "p long, q long, first long, ids string"))
    return (pieces.repartition("p", "q").sortWithinPartitions("p", "q", "first")
            .mapInArrow(digest, "p long, q long, ends_sha256 string")
            .select(_node().alias("node"), "ends_sha256"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id",
               turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct start of conversations, from the root without turns.

    conv_id is the least of the ``n_convs`` conversations that start so, and ``depth`` the number
    of turns. ``parent_conv_id`` names the node with one turn less (root: null). ``n_children`` and
    ``n_leaves`` count the nodes with one turn more and those below without any. ``saved_tokens``
    adds up, here and below, the characters of each node's last turn for all its conversations but
    one: what need not be computed again. ``ends_sha256`` digests the ids of the conversations that
    have no further turn.

    ``conversations`` may name further ones, without turns. Turns go by ``turn``, nulls first, and
    equal ones by their content; null roles and texts are empty. Repeated rows are turns of their
    own. Rows without a conversation are left out. No conversations make no nodes.
    """
    content = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    rows = _prefixes(turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"),
        F.xxhash64(F.lit(1), *content).alias("a"), F.xxhash64(F.lit(2), *content).alias("b"),
        F.char_length(content[1]).cast("long").alias("chars")))
    step = F.struct("depth", "node", "up", "chars", "total")
    blocks = (rows.groupBy("conv", F.floor((F.col("depth") - 1) / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(step)).alias("turns"))
              .select("conv", F.col("turns")[0]["up"].alias("start"),
                      F.element_at("turns", -1).alias("end"), "turns").checkpoint())
    root = _node(F.lit(0).cast("long"), F.lit(0).cast("long"))
    ends = blocks.select("conv", F.struct("end.depth", "end.node", "end.total").alias("end"))
    if conversations is not None:
        ends = ends.unionByName(
            conversations.where(F.col(conv).isNotNull()).select(
                F.col(conv).cast("long").alias("conv"),
                F.struct(F.lit(0).cast("long").alias("depth"), root.alias("node"),
                         F.lit(0).cast("long").alias("total")).alias("end")))
    ends = ends.groupBy("conv").agg(F.max("end").alias("end")).checkpoint()

    groups = blocks.groupBy("start", F.col("end.node").alias("end")).agg(
        F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.first("turns").alias("turns")).checkpoint()
    parting = (groups.groupBy("start").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .select("start").checkpoint())
    alike = groups.join(parting, "start", "left_anti").select(
        "conv_id", "n_convs", F.inline("turns"))
    apart = (groups.join(parting, "start", "left_semi")
             .select("conv_id", "n_convs", F.inline("turns"))
             .groupBy("node", "depth", "up", "chars", "total")
             .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")))
    zero = F.lit(0).cast("long")
    top = (ends.agg(F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
           .where("n_convs > 0").select(
               "conv_id", "n_convs", zero.alias("depth"), root.alias("node"),
               F.lit(None).cast("struct<p:bigint,q:bigint>").alias("up"), zero.alias("chars"),
               zero.alias("total")))
    nodes = alike.unionByName(apart).unionByName(top)
    children = nodes.where("depth > 0").groupBy(F.col("up").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"]).checkpoint()

    # The nodes that a conversation is the least one of: the highest, and whether the lowest is
    # a leaf. The characters before the highest count for all nodes above it.
    owners = nodes.groupBy("conv_id").agg(
        F.min(F.struct("depth", (F.col("total") - F.col("chars")).alias("before"), "up"))
        .alias("high"), F.max(F.struct("depth", "n_children")).alias("low"))
    owners = (owners.join(nodes.select(F.col("node").alias("above"),
                                       F.col("conv_id").alias("above_id")),
                          F.col("high.up") == F.col("above"), "left")
              .select("conv_id", "high", "low", "above_id").checkpoint())
    adds = ends.join(owners.withColumnRenamed("conv_id", "conv"), "conv", "left").select(
        "conv", F.coalesce("high.before", "end.total").alias("before"),
        F.when(F.col("low.n_children") == 0, 1).otherwise(0).alias("leaf"))
    sums = [F.sum("before").alias("before"), F.sum("leaf").alias("n_leaves")]
    below = (blocks.join(adds, "conv").groupBy("start", F.col("end.node").alias("end"))
             .agg(*sums[:1], F.sum("leaf").alias("leaf"), F.first("turns.node").alias("nodes"))
             .select("before", "leaf", F.explode("nodes").alias("node")).groupBy("node").agg(*sums)
             .unionByName(adds.agg(*sums).select(root.alias("node"), "before", "n_leaves")))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return (nodes.join(owners, "conv_id").join(below, "node")
            .join(_ends_digest(ends.select("end.node", "conv")), "node", "left").select(
                F.col("conv_id").alias(conv), "depth",
                F.when(F.col("depth") > F.col("high.depth"), F.col("conv_id"))
                .otherwise(F.col("above_id")).alias(f"parent_{conv}"),
                "n_convs", "n_children", "n_leaves",
                (F.col("before") - F.col("high.before") - (F.col("n_convs") - 1)
                 * (F.col("total") - F.col("chars"))).alias("saved_tokens"),
                F.coalesce("ends_sha256", none).alias("ends_sha256")))
