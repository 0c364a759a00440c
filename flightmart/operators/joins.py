"""Joins that stay balanced when one key holds a large share of the rows.

A fact table joined to a dimension on a key such as flight_id sends every row of a key to
one task. When one flight carries a tenth (or a third) of all bookings, that task does a
tenth of the join. ``skew_join`` salts the hot keys: a hot key's fact rows are spread over
sub-keys by a hash of the row, enough to cut each to about a quarter of the average
partition, and only that key's dimension rows are repeated once per sub-key. Everything happens in one
pass over the fact. Hot keys are those holding more than ``share`` of the rows, so there
are at most 1/share of them, which bounds the repeated dimension rows. The salt is a hash,
not a random draw, so a retried task routes every row exactly as before.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of the rows.
HOT_SHARE = 0.001
# At most this many hot keys are salted (1 / HOT_SHARE).
MAX_HOT_KEYS = 1000
# Fewest sub-keys a hot key's rows are spread over.
MIN_SALTS = 8
# Sub-keys per average partition's worth of a hot key's rows: several small sub-keys per
# partition even out where the hash puts them.
SALTS_PER_PARTITION = 4
SALT = "_salt"


def _partitions(df: DataFrame) -> int:
    try:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    except Exception:
        return 200


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE,
             max_keys: int = MAX_HOT_KEYS) -> dict:
    """Keys holding more than ``share`` of the non-NULL rows, with the number of sub-keys
    each should be salted over (at most ``max_keys`` keys).

    One Spark job: counts per key combine map-side, then the ``max_keys`` largest counts
    and the row total come back together; only those reach the driver. A key's salts cut
    its rows to about a quarter of the average shuffle partition each.
    """
    return hot_keys_by(df, [key], share, max_keys)[key]


def hot_keys_by(df: DataFrame, keys: list[str], share: float = HOT_SHARE,
                max_keys: int = MAX_HOT_KEYS) -> dict[str, dict]:
    """``hot_keys`` for several key columns of one type, answered by one Spark job."""
    types = {dict(df.dtypes)[k] for k in keys}
    if len(types) > 1:
        return {k: hot_keys(df, k, share, max_keys) for k in keys}
    key_type = types.pop()
    parts = []
    for i, key in enumerate(keys):
        counts = (df.select(key).where(F.col(key).isNotNull())
                  .groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
        parts.append(counts.orderBy(F.col("_n").desc()).limit(max_keys)
                     .select(F.lit(i).alias("_i"), F.col(key).alias("_k"), "_n",
                             F.lit(False).alias("_total")))
        parts.append(counts.agg(F.sum("_n").alias("_n"))
                     .select(F.lit(i).alias("_i"), F.lit(None).cast(key_type).alias("_k"),
                             "_n", F.lit(True).alias("_total")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rows = union.collect()
    per_partition_div = _partitions(df)
    out = {}
    for i, key in enumerate(keys):
        mine = [r for r in rows if r["_i"] == i]
        grand = next((r["_n"] for r in mine if r["_total"]), None)
        if not grand:
            out[key] = {}
            continue
        per_partition = max(1.0, grand / per_partition_div)
        out[key] = {r["_k"]: max(MIN_SALTS, math.ceil(SALTS_PER_PARTITION * r["_n"]
                                                      / per_partition))
                    for r in mine if not r["_total"] and r["_n"] > grand * share}
    return out


def skew_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
              hot: dict | list | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` with hot keys salted over several sub-keys.

    ``hot`` maps key → salts (``hot_keys``), or lists keys that get ``MIN_SALTS``; by
    default it is measured on ``fact``. ``how`` is inner, left, left_semi or left_anti;
    NULL keys get no salt and keep their join semantics.
    """
    hot = hot_keys(fact, key) if hot is None else hot
    if not hot:
        return fact.join(dim, key, how)
    if not isinstance(hot, dict):
        hot = {k: MIN_SALTS for k in hot}
    salts = F.create_map(*[x for k, n in hot.items() for x in (F.lit(k), F.lit(int(n)))])
    n = F.element_at(salts, F.col(key))
    salt = F.when(n.isNotNull(), F.pmod(F.xxhash64(*fact.columns), n)) \
        .otherwise(F.lit(0)).cast("int")
    spread = F.when(n.isNotNull(), F.sequence(F.lit(0), (n - 1).cast("int"))) \
        .otherwise(F.array(F.lit(0)))
    salted_fact = fact.withColumn(SALT, salt)
    salted_dim = dim.withColumn(SALT, F.explode(spread))
    return salted_fact.join(salted_dim, [key, SALT], how).drop(SALT)
