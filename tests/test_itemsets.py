"""Frequent airport sets against a count of all sets of every passenger's airports."""

from collections import Counter
from itertools import combinations

from flightmart.operators.itemsets import frequent_airport_sets, visited_airports
from flightmart.plans.network import frequent_airport_sets_job


def counted(visits, percent=1):
    """All frequent sets, built up from the frequent sets that are one airport smaller."""
    out, size, kept = {}, 2, None
    while kept is None or kept:
        counts = Counter()
        for airports in visits:
            for group in combinations(sorted(airports), size):
                if kept is None or all(part in kept for part in combinations(group, size - 1)):
                    counts[group] += 1
        kept = {g for g, n in counts.items() if 100 * n >= percent * len(visits)}
        out |= {",".join(map(str, g)): (size, counts[g], counts[g] / len(visits)) for g in kept}
        size += 1
    return out


def test_exactly_one_percent_is_enough(spark):
    rows = [(i, [1, 2] if i < 7 else [3, 10, 2] if i < 13 else [5]) for i in range(700)]
    visits = spark.createDataFrame(rows, "passenger_id bigint, items array<bigint>")
    assert [tuple(r) for r in frequent_airport_sets(visits).collect()] == [("1,2", 2, 7, 0.01)]
    assert frequent_airport_sets(visits.limit(0)).collect() == []


def test_airports_are_listed_once(spark):
    bookings = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (None, 7), (2, 9), (3, 99)],
                                     "passenger_id bigint, flight_id bigint")
    flights = spark.createDataFrame([(7, 4, 5), (8, 5, 4), (9, None, None)],
                                    "flight_id bigint, origin_airport_id bigint, "
                                    "destination_airport_id bigint")
    assert [(r.passenger_id, sorted(r["items"]))
            for r in visited_airports(bookings, flights).collect()] == [(1, [4, 5])]
