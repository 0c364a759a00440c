"""Importance resampling on small made-up documents, against plain Python."""

import hashlib
import math
import random
import zlib
from collections import Counter

from flightmart.llm import importance

from . import brute
from .test_corpus_operators import docs, made_up, odd


def plain(rows, target, buckets, longest, least_words, percent):
    """Each document's features, weight, score and rank."""
    def found(text):
        w = brute.words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        runs = [" ".join(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
        return len(w), Counter(zlib.crc32(x.encode()) % buckets for x in runs)

    own, s, t = {k: found(x) for k, x in rows}, Counter(), Counter()
    for _, c in own.values():
        s.update(c)
    for x in target:
        t.update(found(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets)
                                       / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    out = {}
    for k, (_, c) in own.items():
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * n for b, n in c.items())
        out[k] = [c.total(), weight,
                  weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((k for k in own if own[k][0] >= least_words), key=lambda k: (-out[k][2], k))
    for rank, k in enumerate(able[:percent * len(able) // 100], 1):
        out[k][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def test_weights_and_ranks_match_plain_sums(spark, docs):
    target = [made_up()[9][1], None, "", "De ra ba"]
    frame = spark.createDataFrame([(x,) for x in target], "text string")
    for longest, buckets, percent in ((1, 10_000, 30), (2, 100, 50)):
        got = importance.resample(docs, frame, buckets=buckets, longest=longest, percent=percent)
        want = plain(made_up(), target, buckets, longest, 20, percent)
        assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want
        assert sum(v[3] is not None for v in want.values()) > 5


def test_odd_rows_are_weighed(spark, docs, odd):
    got = importance.resample(odd, docs.limit(0), least_words=1, percent=100).collect()
    assert len(got) == 5 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert all((r.weight, r["rank"]) == (0, None) for r in got if not r.n_features)
    assert importance.resample(odd.limit(0), docs).count() == 0


def test_planes_sum_as_plain_products_do():
    import numpy as np

    draw = random.Random(4)
    gains = np.array([draw.randint(-9000, 9000) for _ in range(77)])
    features = np.array([draw.randrange(77) for _ in range(5000)] + [5] * 3000)
    owner = np.array([draw.randrange(6) for _ in range(5000)] + [2] * 3000)
    got = importance.sum_gains(features, owner, 7, 77, importance.gain_planes(gains))
    assert got.tolist() == [int(gains[features[owner == i]].sum()) for i in range(7)]
