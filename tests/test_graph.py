"""Graph jobs against plain Python graph algorithms on the same edges."""

import numpy as np

from flightmart.operators import graph as G


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 150).selectExpr("id src", "id + 1 dst", "1L w")
    nodes = spark.range(1, 151)
    assert {r.comp for r in G.connected_components(nodes, edges).collect()} == {1}
