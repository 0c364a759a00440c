"""Checks without reference SQL, against plain Python over the same rows."""

import unicodedata
from collections import defaultdict

import pandas as pd

from flightmart.plans.checks import passenger_duplicate_candidates_job


def fold(v):
    if v is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", v).split()).casefold()


def test_duplicate_candidates(spark, data_dir):
    folder = data_dir / "sf0.1"
    p = pd.read_parquet(folder / "passenger.parquet")
    groups = defaultdict(list)
    for r in p.itertuples():
        f, l = fold(r.first_name), fold(r.last_name)
        if f is not None and l is not None and r.dob is not None and not pd.isna(r.dob):
            groups[(f, l, r.dob)].append(r.passenger_id)
    want = {pid: min(ids) for ids in groups.values() if len(ids) >= 2 for pid in ids}
    got = {r.passenger_id: r.group_id
           for r in passenger_duplicate_candidates_job(spark, str(folder)).collect()}
    assert got == want
    assert len(want) > 0


def test_fold_keeps_accents_and_ignores_case_and_spaces(spark):
    from flightmart.operators.quality import passenger_duplicate_candidates
    # Made-up passengers: 1 and 2 differ only in case and spacing; 3 has an accent.
    rows = [(1, " Ana  María ", "RUIZ", "2000-01-01"), (2, "ana maría", "ruiz", "2000-01-01"),
            (3, "Ana Maria", "Ruiz", "2000-01-01"), (4, "Ｂｏ", "Lind", "1990-05-05"),
            (5, "Bo", "Lind", "1990-05-05"), (6, None, "Lind", "1990-05-05"),
            (7, "  ", "Lind", "1990-05-05"), (8, " ", "lind", "1990-05-05")]
    df = spark.createDataFrame(rows, "passenger_id bigint, first_name string, last_name string, "
                                     "dob string").selectExpr("passenger_id", "first_name",
                                                              "last_name", "cast(dob as date) dob")
    got = {r.passenger_id: r.group_id for r in passenger_duplicate_candidates(df).collect()}
    assert got == {1: 1, 2: 1, 4: 4, 5: 4, 7: 7, 8: 7}
