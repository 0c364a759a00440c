"""Months in which a route's mean fare moved to a new level.

Bookings are summed per flight, then per route and month. What is left for a route is a series as long
as the calendar, which one task cuts into levels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ("route string, level int, from_month date, to_month date, months int, fare double")


def monthly_fares(bookings: DataFrame, routed_flights: DataFrame) -> DataFrame:
    """The mean fare per route and departure month; bookings without a price don't count."""
    per_flight = (bookings.where(F.col("ticket_price").isNotNull()).groupBy("flight_id")
                  .agg(F.sum("ticket_price").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    return (per_flight.join(routed_flights.select("flight_id", "route", "departure_date"),
                            "flight_id")
            .where(F.col("route").isNotNull())
            .groupBy("route", F.trunc("departure_date", "month").alias("month"))
            .agg((F.sum("_sum").cast("double") / F.sum("_n")).alias("fare")))


def cut_into_levels(fares: np.ndarray, weight: float = 3.0) -> list[int]:
    """Where each level of a series starts, so that spread and number of levels cost least.

    A level costs the squared distances of its fares from their mean, and ``weight`` · V · ln(n), where
    V is half the mean squared step between neighbours. Of equally good cuts, the one with the fewest
    levels wins, then the one whose levels start earliest.
    """
    n = len(fares)
    if n == 1:
        return [0]
    price = weight * np.mean(np.diff(fares) ** 2) / 2 * np.log(n)
    x = fares - fares.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    # spread[i, j]: the cost of one level over i to j - 1; a level can't be empty.
    i, j = np.ogrid[:n + 1, :n + 1]
    spread = np.where(j > i, squares[j] - squares[i]
                      - (sums[j] - sums[i]) ** 2 / np.maximum(j - i, 1), np.inf)
    same = 1e-9 * (squares[n] + price)
    # rest[k][i]: the least spread of i to the end in k levels.
    rest = [np.where(np.arange(n + 1) == n, 0.0, np.inf)]
    for _ in range(n):
        rest.append((spread + rest[-1][None, :]).min(axis=1))
    totals = np.array([rest[k][0] + k * price for k in range(1, n + 1)])
    levels = int(np.argmax(totals <= totals.min() + same)) + 1
    starts = [0]
    for k in range(levels - 1, 0, -1):
        at = starts[-1]
        starts.append(int(np.argmax(spread[at] + rest[k] <= rest[k + 1][at] + same)))
    return starts


def fare_level_shifts(fares: DataFrame) -> DataFrame:
    """The levels of each route's monthly fares (route, month, fare), in order of time."""

    def levels(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month", ignore_index=True)
        starts = cut_into_levels(series["fare"].to_numpy())
        ends = [*starts[1:], len(series)]
        return pd.DataFrame({
            "route": series["route"].iloc[0], "level": range(1, len(starts) + 1),
            "from_month": [series["month"][a] for a in starts],
            "to_month": [series["month"][b - 1] for b in ends],
            "months": [b - a for a, b in zip(starts, ends, strict=True)],
            "fare": [series["fare"][a:b].mean() for a, b in zip(starts, ends, strict=True)]})

    return fares.groupBy("route").applyInPandas(levels, LEVELS)
