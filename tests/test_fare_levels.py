"""Fare levels against a search of all cuts, and on series with planted moves."""

from datetime import date
from itertools import combinations

import numpy as np

from flightmart.operators.fare_levels import cut_into_levels, fare_level_shifts
from flightmart.plans.analytics import fare_level_shifts_job, route_monthly_revenue_job


def best_cut(fares):
    n = len(fares)
    v = np.mean(np.diff(fares) ** 2) / 2 if n > 1 else 0.0
    cuts = []
    for k in range(n):
        for inner in combinations(range(1, n), k):
            starts = [0, *inner]
            spread = sum(np.var(fares[a:b]) * (b - a)
                         for a, b in zip(starts, [*inner, n], strict=True))
            cuts.append((round(spread + 3 * v * np.log(n) * len(starts), 6), len(starts), starts))
    return min(cuts)[2]


def test_equals_the_search_of_all_cuts():
    draw = np.random.default_rng(3)
    for n in (1, 2, 3, 5, 9, 11):
        for _ in range(12):
            fares = draw.integers(1, 9, n) + 40.0 * (np.arange(n) > draw.integers(0, n))
            assert cut_into_levels(fares) == best_cut(fares), fares
    assert cut_into_levels(np.full(12, 99.5)) == [0]
    # The odd month in the middle fits either side equally well; the earlier start wins.
    fares = np.array([0.0] * 3 + [50.0] + [100.0] * 3)
    assert cut_into_levels(fares) == [0, 3]


def test_planted_moves_are_found(spark):
    draw = np.random.default_rng(5)
    months = [date(2020 + i // 12, i % 12 + 1, 1) for i in range(48)]
    rows = [("A → B", m, float(f)) for m, f in zip(
        months, np.repeat([300.0, 420.0, 250.0], 16) + draw.normal(0, 8, 48), strict=True)]
    rows += [("A → C", months[5], 80.0)]
    fares = spark.createDataFrame(rows[::-1], "route string, month date, fare double")
    got = sorted(fare_level_shifts(fares).collect())
    assert [(r.route, r.level, r.from_month, r.to_month, r.months) for r in got] == [
        ("A → B", 1, months[0], months[15], 16), ("A → B", 2, months[16], months[31], 16),
        ("A → B", 3, months[32], months[47], 16), ("A → C", 1, months[5], months[5], 1)]
    assert abs(got[0].fare - np.mean([r[2] for r in rows[:16]])) < 1e-9


def test_levels_cover_the_months_of_each_route(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    levels = fare_level_shifts_job(spark, folder).collect()
    routes = {r.route for r in route_monthly_revenue_job(spark, folder).collect()}
    assert {r.route for r in levels} <= routes
    assert all(r.from_month <= r.to_month and r.months >= 1 for r in levels)
