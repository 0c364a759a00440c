"""Near copies: large groups cost in proportion to their size, and lose no link."""

import random

import numpy as np

from flightmart.llm import jaccard, minhash

from . import brute
from .test_corpus_operators import SCHEMA, VOCABULARY, docs, made_up, odd


def copies(n, changes, seed=2):
    """Made-up copies of one text, each with a few words replaced."""
    draw = random.Random(seed)
    words = [a + b for a in VOCABULARY for b in VOCABULARY]
    base = draw.choices(words, k=150)
    out = []
    for i in range(n):
        own = list(base)
        for _ in range(draw.randint(1, changes)):
            own[draw.randrange(len(own))] = draw.choice(words)
        out.append((i, " ".join(own)))
    return out


def test_a_large_group_sends_few_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    sent, find = [], jaccard._links

    def counted(rows, *rest):
        sent.append(rows.count())
        return find(rows, *rest)

    monkeypatch.setattr(jaccard, "_links", counted)
    total = []
    for n in (150, 300):
        sent.clear()
        rows = copies(n, 4)
        found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {r.doc_id: r.component_id for r in found.collect()} == brute.components(rows, 4, 85)
        total.append(sum(sent))
    assert total[1] < 2.6 * total[0]


def test_one_of_each_group_stays(spark):
    rows = [*copies(6, 2), (7, None), (8, ""), (9, " \n"), (10, "one"), (11, "ONE"), (None, "x")]
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in rows], SCHEMA)
    want = brute.components([r for r in rows if r[0] is not None], 5, 80)
    kept = [r.doc_id for r in jaccard.keep_one_of_each(docs).collect()]
    assert sorted(x for x in kept if x is not None) == [i for i, c in want.items() if i == c]
    assert kept.count(None) == 1


def test_rows_that_share_a_key_go_by_their_own_text(spark):
    a, b = (" ".join(VOCABULARY[i:i + 9]) for i in (0, 12))
    rows = [(1, a), (2, a), (2, b)]
    for order in (rows, rows[::-1]):
        got = jaccard.near_duplicates(spark.createDataFrame(order, "doc_id long, text string"))
        assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [(1, 1), (2, 1), (2, 2)]


def test_minhash_matches_all_pairs(spark, docs, odd, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 8)
    rows = made_up() + [(1000 + i, t) for i, t in copies(60, 12)]
    frame = spark.createDataFrame([(i, t, 1, None) for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in minhash.near_duplicates(frame).collect()}
    assert {i: r.component_id for i, r in got.items()} == brute.components(rows, 2, 80)
    assert {i: r.n_shingles for i, r in got.items()} == {
        i: len(brute.shingle_set(t, 2)) for i, t in rows}
    assert all(r.kept == (i == r.component_id) for i, r in got.items())
    assert minhash.near_duplicates(odd).count() == 5
    assert minhash.near_duplicates(odd.limit(0)).count() == 0


def test_signatures_estimate_the_similarity():
    draw = np.random.default_rng(1)
    tokens = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    for shared in (0, 1000, 2400, 3000):
        other = np.concatenate([tokens[:shared], draw.integers(0, 1 << 63, 3000 - shared,
                                                               dtype=np.uint64)])
        signatures = minhash.pack_signatures(minhash.least_values([tokens, other]))
        found = minhash.similarity(minhash.equal_values(signatures[:1], signatures[1]))[0]
        assert abs(found - shared / (6000 - shared)) < 0.15
    assert 0.5 < minhash.least_estimate(80) < 0.7
