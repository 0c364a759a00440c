"""Global rank and running max computed range by range equal their one-window forms."""

import random

import pandas as pd

from flightmart.operators.ordered import global_rank, prefix_max_before


def test_global_rank_matches_min_rank_with_a_hot_value(spark):
    rnd = random.Random(3)
    # A third of the rows share one value, as a hot key would.
    rows = [(i, 0 if i % 3 == 0 else rnd.randint(1, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, v bigint")
    got = global_rank(df, "v", "id", "r", num_partitions=7).toPandas().set_index("id")["r"]
    pdf = pd.DataFrame(rows, columns=["id", "v"]).set_index("id")
    want = pdf["v"].rank(method="min", ascending=False).astype(int)
    assert (got.sort_index() == want.sort_index()).all()


def test_prefix_max_before_matches_running_max(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = prefix_max_before(df, "k", "v", "m", num_partitions=5).toPandas().set_index("k")["m"]
    running, want = None, {}
    for k, v in rows:
        want[k] = running
        running = v if running is None else max(running, v)
    for k, m in got.items():
        assert (None if pd.isna(m) else int(m)) == want[k]


def test_global_rank_with_nulls_and_ascending(spark):
    rnd = random.Random(9)
    # Made-up values: a hot value spanning many ranges, NULLs, and scattered values.
    rows = [(i, None if i % 11 == 0 else (7 if i % 2 == 0 else rnd.randint(0, 20)))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, v bigint")
    pdf = pd.DataFrame(rows, columns=["id", "v"]).set_index("id")
    for desc in (True, False):
        got = global_rank(df, "v", "id", "r", descending=desc, num_partitions=9) \
            .toPandas().set_index("id")["r"].sort_index()
        filled = pdf["v"].dropna()
        want = filled.rank(method="min", ascending=not desc).reindex(pdf.index)
        want = want.fillna(len(filled) + 1).astype(int).sort_index()
        assert (got == want).all()


def test_keyed_segments_match_a_plain_window(spark):
    import datetime as dt

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from flightmart.operators.ordered import keyed_segments

    rnd = random.Random(4)
    # Made-up event times: key 1 holds most rows, gaps around the 90-minute rule and across
    # midnight, and equal times broken by id.
    base = dt.datetime(2024, 1, 1, 22, 0)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5)), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp, id bigint")

    def rule(prev, cur):
        return (F.unix_micros(cur["t"]) - F.unix_micros(prev["t"])) > F.lit(90 * 60_000_000)

    got = keyed_segments(df, "k", "t", ["id"], ["t"], rule)
    w = Window.partitionBy("k").orderBy("t", "id")
    gap = F.unix_micros("t") - F.unix_micros(F.lag("t").over(w))
    flag = F.when(gap.isNull() | (gap > F.lit(90 * 60_000_000)), 1).otherwise(0)
    want = (df.withColumn("_f", flag)
            .withColumn("_segment", F.sum("_f").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_f"))
    cols = ["k", "t", "id", "_segment"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0



def test_keyed_sequence_next_values(spark):
    import datetime as dt

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from flightmart.operators.ordered import keyed_sequence

    rnd = random.Random(8)
    # Made-up times spread over several days per key, one key holding most rows.
    rows = [(rnd.choice([1, 1, 2]), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 9000)),
             i, rnd.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp, id bigint, v bigint")
    got = keyed_sequence(df, "k", "t", ["id"], carry_next=["v"])
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("k", "t", "id", "v", F.row_number().over(w).alias("_pos"),
                     F.lead("v").over(w).alias("_next_v"))
    cols = want.columns
    assert got.select(cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(cols)).count() == 0
