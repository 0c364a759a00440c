"""Misspelt names against the edit distance of all pairs."""

import random
from datetime import date
from itertools import combinations

from flightmart.operators.similar_names import PLACES, passenger_name_typos

COLUMNS = "passenger_id bigint, first_name string, last_name string, dob date"


def fold(text):
    import unicodedata

    return " ".join(unicodedata.normalize("NFKC", text).split()).casefold()


def steps(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def all_pairs(rows):
    by_day = {}
    for key, first, last, dob in rows:
        if None not in (first, last, dob):
            by_day.setdefault(dob, []).append((key, f"{fold(first)} {fold(last)}"))
    out = set()
    for people in by_day.values():
        for (k, a), (m, b) in combinations(people, 2):
            if abs(len(a) - len(b)) <= 2 and 1 <= (d := steps(a, b)) <= 2:
                out.add((min(k, m), max(k, m), d))
    return out


def test_random_misspellings_of_short_and_long_names(spark):
    """Names made up for the test, with up to three random slips each."""
    draw = random.Random(7)
    rows = []
    for name in ("", "a", "Ana", "Zoë Ann", "𝒳 Æ", "Bartholomew Constantine", "x" * 160):
        for _ in range(25):
            letters = list(name)
            for _ in range(draw.randrange(4)):
                at = draw.randrange(len(letters) + 1)
                letters[at:at + draw.randrange(2)] = draw.choice(["", "e", "ß", "x", "É"])
            rows.append((draw.randrange(10**6) * 1000 + len(rows), "".join(letters),
                         draw.choice(["Li", " li", "Lo"]), date(1900, 1, 1)))
    rows += [(1, None, "Li", date(1900, 1, 1)), (2, "Ana", "Li", None), (3, "Ana", "Li", date.max)]
    got = passenger_name_typos(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == all_pairs(rows)
    assert len(got) > 100


def test_every_misspelling_leaves_a_piece_in_one_of_the_places():
    draw = random.Random(3)
    for _ in range(20000):
        name = draw.choices("ab", k=draw.randrange(14))
        other = list(name)
        for _ in range(2):
            at = draw.randrange(len(other) + 1)
            other[at:at + draw.randrange(2)] = draw.choice(["", "a", "b"])
        short, long = sorted((name, other), key=len)
        size = len(short)
        starts = [0, size // 3, size // 3 + (size + 1) // 3, size]
        assert any(starts[t] + moved >= 0 and short[starts[t]:starts[t + 1]]
                   == long[starts[t] + moved:starts[t + 1] + moved]
                   for more, t, moved in PLACES if more == len(long) - size)
    assert len(PLACES) == 12
