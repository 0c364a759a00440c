"""Passenger records of one person whose name was misspelt.

Two slips leave one third of a name as it was. So every name is filed under each of its three thirds,
and looked up under the pieces of its text that may be such a third of an equally long or shorter
name. How far a third may have moved depends on the letters put in or left out before and after it,
which leaves twelve pieces for a name of any length. Names born on one day that share a piece are
compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.quality import fold_name_udf
from flightmart.session import checkpoint_root

#: Where an unharmed third of a name may stand in a name with up to two more letters: how many
#: letters more, which third, and how far it moved. Some third is unharmed with at most as many slips
#: before it as there are thirds before it, and likewise after it, so these places are enough.
PLACES = [(0, 0, 0), (0, 1, -1), (0, 1, 0), (0, 1, 1), (0, 2, 0),
          (1, 0, 0), (1, 1, 0), (1, 1, 1), (1, 2, 1),
          (2, 0, 0), (2, 1, 1), (2, 2, 2)]


def _pieces(names: DataFrame, places: list[tuple[int, int, int]]) -> DataFrame:
    """Each name once for every place, with a hash of the birth date, the shorter name's length, the
    third and the text there as ``key``."""
    at = F.array(*[F.struct(F.lit(m).alias("more"), F.lit(t).alias("third"), F.lit(s).alias("moved"))
                   for m, t, s in places])
    size = F.col("size") - F.col("more")
    # The thirds have size/3, (size+1)/3 and (size+2)/3 letters, rounded down.
    first, second = F.floor(size / 3), F.floor((size + 1) / 3)
    start = F.when(F.col("third") == 0, 0).when(F.col("third") == 1, first).otherwise(first + second)
    start = (start + F.col("moved") + 1).cast("int")
    letters = F.floor((size + F.col("third")) / 3).cast("int")
    return (names.select("*", F.length("name").alias("size")).select("*", F.inline(at))
            .where((size >= 0) & (start >= 1))
            .select("of", "dob", "name", "size",
                    F.xxhash64("dob", size, "third", F.substring("name", start, letters))
                    .alias("key")))


def passenger_name_typos(passengers: DataFrame) -> DataFrame:
    """Pairs of passengers born on one day whose names are one or two letters apart.

    Names are compared after Unicode, case and space folding; accents count. A letter put in, left
    out or replaced is one step. Records without a name or birth date match nothing, and equal names
    are no misspelling. Equal records are compared once, and their pairs written out at the end.
    """
    checkpoint_root(passengers.sparkSession)
    fold_name = fold_name_udf()
    people = (passengers.where(F.col("dob").isNotNull())
              .select("passenger_id", "dob", fold_name("first_name").alias("_f"),
                      fold_name("last_name").alias("_l"))
              .select("passenger_id", "dob", F.concat("_f", F.lit(" "), "_l").alias("name"))
              .where(F.col("name").isNotNull()).checkpoint())
    names = people.groupBy("dob", "name").agg(F.min("passenger_id").alias("of"))
    filed = _pieces(names, [(0, third, 0) for third in range(3)]).alias("a")
    sought = _pieces(names, PLACES).alias("b")
    # Of two equally long names, one looks for the other.
    once = (F.col("b.size") > F.col("a.size")) | (F.col("a.of") < F.col("b.of"))
    distance = F.levenshtein("a.name", "b.name", 2)
    # Names are small next to their pieces, which a broadcast by the names' size would overlook.
    alike = (filed.hint("merge").join(sought, (F.col("a.key") == F.col("b.key")) & once
                                      & (F.col("a.dob") == F.col("b.dob")) & (distance > 0))
             .select(F.col("a.of").alias("a"), F.col("b.of").alias("b"), distance.alias("distance"))
             .distinct())
    members = people.join(names, ["dob", "name"])
    one = members.select(F.col("of").alias("a"), F.col("passenger_id").alias("_one"))
    other = members.select(F.col("of").alias("b"), F.col("passenger_id").alias("_other"))
    return (alike.join(one, "a").join(other, "b")
            .select(F.least("_one", "_other").alias("passenger_id"),
                    F.greatest("_one", "_other").alias("other_id"), "distance"))
