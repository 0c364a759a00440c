"""Salted joins give exactly the rows of the plain join."""

import pytest

from flightmart.operators.joins import hot_keys, skew_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_equals_plain_join(spark, how):
    # A third of the fact rows name key 1; some name no dimension row or a NULL key.
    fact = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else (None if i % 17 == 0 else i % 50), float(i)) for i in range(3000)],
        "id bigint, k bigint, v double")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 45)], "k bigint, name string")
    hot = hot_keys(fact, "k")
    assert 1 in hot and hot[1] >= 8
    got = skew_join(fact, dim, "k", how)
    want = fact.join(dim, "k", how)
    assert sorted(got.columns) == sorted(want.columns)
    cols = want.columns
    assert got.select(cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(cols)).count() == 0
