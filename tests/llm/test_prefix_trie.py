"""The trie of conversations on small made-up ones, against plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from flightmart.llm import ordering, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain(rows, empty=()):
    """Every node by its turns, with all columns."""
    turns = defaultdict(list, {c: [] for c in empty})
    for c, t, role, text, _ in rows:
        turns[c].append((-1 if t is None else t, role or "", text or ""))
    paths = {c: tuple(x[1:] for x in sorted(t)) for c, t in turns.items()}
    members = defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    out = {}
    for v, who in members.items():
        below = [u for u in members if u[:len(v)] == v]
        leaf = lambda u: not any(len(x) == len(u) + 1 and x[:len(u)] == u for x in members)
        ends = ",".join(str(c) for c in who if paths[c] == v)
        out[who[0], len(v)] = (
            members[v[:-1]][0] if v else None, len(who), sum(len(u) == len(v) + 1 for u in below),
            sum(leaf(u) for u in below),
            sum((len(members[u]) - 1) * len(u[-1][1]) for u in below if u),
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def made_up(seed, n=40, longest=14):
    """Made-up chats from few different turns, so that many start alike."""
    draw = random.Random(seed)
    return [(c, None if t == 3 and c % 5 == 0 else t, draw.choice(["user", "user", None]),
             draw.choice(["hello", "hello", "é\U0001f600", "", None] if t % 3 == 0 else ["yes"]), "x")
            for c in range(n) for t in range(draw.randint(1, longest))]


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_match_plain_python(spark, seed):
    rows = made_up(seed)
    # One conversation holds a third of all turns, so it is spread over ranges.
    rows += [(500, t, "user", f"turn {t}", "x") for t in range(len(rows) // 2)]
    random.Random(seed).shuffle(rows)
    empty = spark.createDataFrame([(900,), (3,), (None,)], "conv_id long")
    frame = spark.createDataFrame(rows, SCHEMA)
    got = prefix_trie.build_trie(frame, empty).collect()
    want = plain(rows, empty=[900])
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_no_conversations_make_no_nodes(spark):
    frame = spark.createDataFrame([(None, 1, "user", "hello", "x")], SCHEMA)
    assert prefix_trie.build_trie(frame).count() == 0
    assert ordering.in_ranges(frame, [frame.turn]).columns == [*frame.columns, "range"]
