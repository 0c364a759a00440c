"""How soon each airport can be reached from every other, with changes of flight.

Flights first become a timetable: for each airport pair and week, the earliest landing for every
departure time, and the earliest landing of all later weeks. Its size is bounded by the airports and
the calendar, however many flights there are. The search then goes out from all airports and months
at once; each round looks up one further flight for the arrivals that the round before improved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.session import checkpoint_root

#: Time to change from one flight to the next.
CHANGE_MINUTES = 45

_MICROS_PER_WEEK = 7 * 24 * 3600 * 1_000_000


def _week(micros) -> F.Column:
    return F.floor(F.col(micros) / F.lit(_MICROS_PER_WEEK))


def timetable(flights: DataFrame, first_week: int) -> DataFrame:
    """The flights of each airport pair by week, from ``first_week`` to the pair's last flight.

    Takes src, dst, departs and lands (in microseconds). ``flights`` holds the distinct departures
    with the earliest landing of each, and ``later`` the earliest landing of a flight in a later
    week. A week without flights repeats those of the next one that has some.
    """
    fastest = flights.groupBy("src", "dst", "departs").agg(F.min("lands").alias("lands"))
    weekly = (fastest.groupBy("src", "dst", _week("departs").alias("week"))
              .agg(F.collect_list(F.struct("departs", "lands")).alias("flights"),
                   F.min("lands").alias("_least")))
    of_pair = Window.partitionBy("src", "dst").orderBy("week")
    after = of_pair.rowsBetween(1, Window.unboundedFollowing)
    since = F.coalesce(F.lag("week").over(of_pair) + 1, F.lit(first_week))
    return (weekly.withColumn("later", F.min("_least").over(after)).withColumn("_since", since)
            .select("src", "dst", F.explode(F.sequence("_since", "week")).alias("week"),
                    "flights", "later"))


def earliest_arrivals(flights: DataFrame, change_minutes: int = CHANGE_MINUTES) -> DataFrame:
    """The earliest arrival at each airport when leaving each other one at the start of a month.

    Every month in which a flight departs counts. The first flight may leave at once, each further
    one ``change_minutes`` after landing. Flights without an airport, or that land no later than they
    depart, are left out; pairs without a journey have no row.
    """
    spark = flights.sparkSession
    checkpoint_root(spark)
    usable = flights.where(F.col("origin_airport_id").isNotNull()
                           & F.col("destination_airport_id").isNotNull()
                           & (F.col("arrival_date") > F.col("departure_date")))
    months = [r[0] for r in usable.select(F.trunc("departure_date", "month")).distinct().collect()]
    if not months:
        return spark.createDataFrame([], "month date, origin bigint, destination bigint, "
                                         "earliest_arrival timestamp")
    legs = (usable.where(F.col("origin_airport_id") != F.col("destination_airport_id"))
            .select(F.col("origin_airport_id").alias("src"),
                    F.col("destination_airport_id").alias("dst"),
                    F.unix_micros("departure_date").alias("departs"),
                    F.unix_micros("arrival_date").alias("lands")))
    start = F.unix_micros(F.col("month").cast("timestamp"))
    first_week = (spark.range(1).select(F.lit(min(months)).alias("month"))
                  .select(start.alias("_t")).select(_week("_t")).first()[0])
    # Dealt once by the key of every round's lookup, so that a round moves only its arrivals, and
    # every core looks up its share of them, however few bytes they are.
    table = (timetable(legs, first_week).withColumnRenamed("src", "at")
             .repartition(spark.sparkContext.defaultParallelism, "at", "week").checkpoint())

    found = (table.select(F.col("at").alias("origin")).distinct()
             .withColumn("month", F.explode(F.array(*[F.lit(m) for m in months])))
             .select("month", "origin", F.col("origin").alias("at"), start.alias("ready"),
                     F.lit(True).alias("improved")))
    while True:
        reached = (found.where("improved").withColumn("week", _week("ready"))
                   .join(table.hint("merge"), ["at", "week"])
                   .where(F.col("dst") != F.col("origin"))
                   .withColumn("_lands", F.least("later", F.array_min(F.expr(
                       "transform(filter(flights, f -> f.departs >= ready), f -> f.lands)"))))
                   .where(F.col("_lands").isNotNull())
                   .select("month", "origin", F.col("dst").alias("at"),
                           (F.col("_lands") + F.lit(change_minutes * 60_000_000)).alias("ready"),
                           F.lit(True).alias("new")))
        before = F.min(F.when(~F.col("new"), F.col("ready")))
        found = (found.select("month", "origin", "at", "ready", F.lit(False).alias("new"))
                 .unionByName(reached).groupBy("month", "origin", "at")
                 .agg(F.min("ready").alias("ready"), before.alias("_before"))
                 .select("month", "origin", "at", "ready",
                         (F.col("_before").isNull() | (F.col("ready") < F.col("_before")))
                         .alias("improved"))
                 .checkpoint())
        if found.where("improved").isEmpty():
            break
    lands = F.col("ready") - F.lit(change_minutes * 60_000_000)
    return (found.where(F.col("at") != F.col("origin"))
            .select("month", "origin", F.col("at").alias("destination"),
                    F.timestamp_micros(lands).alias("earliest_arrival")))
