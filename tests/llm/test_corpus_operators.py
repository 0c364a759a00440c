"""The corpus operators on small made-up documents, odd ones among them."""

import os
import random
import weakref
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from flightmart.llm import (
    decontaminate,
    jaccard,
    language,
    line_dedup,
    quality_rules,
    queries,
    sharding,
    simhash,
    token_files,
    unigram,
    url_filter,
)
from flightmart.llm.words import ALPHANUMERIC, hash_words

from . import brute

SCHEMA = "doc_id bigint, text string, row int, shard string"
VOCABULARY = [a + b for a in "ba de ki lo mu ñé".split() for b in "ra sta ne x. Po".split()]


def made_up(seed=1, n=60):
    """Documents with copies, near copies, shared lines, and null, empty and odd texts."""
    rng = random.Random(seed)
    line = lambda k: " ".join(rng.choices(VOCABULARY, k=k))
    texts = [None, "", "  \n ", "one", "A b c", "\U0001f600 ▁x  y\t", line(3000)]
    shared = [line(12), line(30), line(8)]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.4 and len(texts) > 12:
            w = rng.choice(texts[7:]).split(" ")
            for _ in range(rng.randint(0, 3)):
                w[rng.randrange(len(w))] = rng.choice(VOCABULARY)
            texts.append(" ".join(w))
        else:
            lines = [line(rng.randint(1, 40)) for _ in range(rng.randint(1, 5))]
            at = rng.randint(0, len(lines))
            texts.append("\n".join(lines[:at] + shared * (kind > 0.7) + lines[at:]))
    return [(3 * i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, None) for i, t in made_up()], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Rows without a key or with the same one, and repeated rows."""
    rows = [(None, "a b c d e f", 1, "x"), (1, "a b c d e f", 1, "x"), (1, "a b c d e f", 1, "x"),
            (1, None, None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards(docs, odd):
    tree = sharding.even_tree(2, 2, 2)
    rows = sharding.assign_shards(docs, tree)
    slots = defaultdict(list)
    for r in rows.collect():
        slots[r.shard].append(r.slot)
        text = (dict(made_up())[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    grown = sharding.place(rows, "doc_id", sharding.add_shard(tree), "new_")
    assert grown.where("new_shard not in (shard, 8)").count() == 0
    heavier = sharding.even_tree(2, 2, 2)
    heavier[1][0][1] = 3.0
    moved = sharding.place(rows, "doc_id", heavier, "new_").where("new_shard != shard")
    assert moved.where("new_region = 0").count() == 0
    assert moved.where("region = 1 and new_rack = 1").count() == 0
    assert sharding.assign_shards(odd, tree).count() == 5
    assert sharding.assign_shards(docs.limit(0), tree).count() == 0


def test_weights_decide_the_shares(spark):
    tree = [[[1.0, 3.0]], [[4.0], [0.0]]]
    n = {r.shard: r["count"] for r in
         sharding.place(spark.range(20_000), "id", tree).groupBy("shard").count().collect()}
    assert set(n) == {0, 1, 2}
    assert abs(n[1] / 20_000 - 3 / 8) < 0.02 and abs(n[2] / 20_000 - 1 / 2) < 0.02


def test_near_duplicates_match_all_pairs(docs, odd):
    want = brute.components(made_up(), 4, 85)
    got = jaccard.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == want and len(got) == len(want)
    assert len(set(want.values())) < len(want) - 5
    assert jaccard.near_duplicates(odd).count() == 5
    assert jaccard.keep_one_of_each(docs.limit(0)).columns == docs.columns


def test_benchmark_overlap_matches_all_windows(spark, docs, odd):
    texts = [t for _, t in made_up() if t and len(t.split()) > 30]
    items = [(1, " ".join(texts[3].split()[5:25])), (2, "one"), (3, None), (None, texts[5][:200]),
             (4, "A  b,C"), (5, "")]
    frame = spark.createDataFrame(items, "item_id int, text string")
    named = [("" if i is None else i, t) for i, t in items]
    found = {r.doc_id: r for r in decontaminate.benchmark_overlap(docs, frame).collect()}
    for key, text in made_up():
        r = found[key]
        assert (r.n_words, r.n_hit, r.item_ids) == brute.overlap(text, named)
    kept = {r.doc_id for r in decontaminate.remove_contaminated(docs, frame).collect()}
    assert kept == {k for k, r in found.items() if not r.n_hit or r.n_hit < 0.05 * r.n_words}
    assert decontaminate.benchmark_overlap(odd, frame.limit(0)).where("n_hit > 0").count() == 0


def test_one_benchmark_block_is_held_at_a_time(spark, docs, monkeypatch):
    texts = [t for _, t in made_up() if t and len(t.split()) > 30]
    items = spark.createDataFrame([(i, t[:300]) for i, t in enumerate(texts[:9])],
                                  "item_id int, text string")
    whole = sorted(decontaminate.benchmark_overlap(docs, items).collect())
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 1)
    assert sorted(decontaminate.benchmark_overlap(docs, items).collect()) == whole

    seen, held, find = [], [], decontaminate.find_matches

    def watched(words, block):
        seen.append(weakref.ref(block))
        held.append(sum(x() is not None for x in seen))
        return find(words, block)

    monkeypatch.setattr(decontaminate, "find_matches", watched)
    blocks = decontaminate.send_benchmark(items, "item_id", "text", 13)
    words = hash_words(pa.array(texts), ALPHANUMERIC)
    [report] = decontaminate.inspect([words], decontaminate.load_blocks(blocks))
    assert report.n_hit.any()
    assert held == [1] * 9


def test_each_benchmark_block_is_loaded_once_for_many_shards(spark, monkeypatch):
    texts = [t for _, t in made_up() if t and len(t.split()) > 30][:12]
    items = spark.createDataFrame([(i, t[:300]) for i, t in enumerate(texts[:3])],
                                  "item_id int, text string").coalesce(1)
    loads, load = [], decontaminate.load_blocks

    def counted(paths):
        for path, block in zip(paths, load(paths)):
            loads.append(path)
            yield block

    monkeypatch.setattr(decontaminate, "load_blocks", counted)
    monkeypatch.setattr(decontaminate, "SHARD_BYTES", 1)
    one_each = [pa.RecordBatch.from_arrays([pa.array([t])], ["text"]) for t in texts]
    found = []
    for words, expected in ((10 ** 6, 1), (1, 3 * 2)):  # one block; three, for 8 and 4 shards
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", words)
        blocks = decontaminate.send_benchmark(items, "item_id", "text", 13)
        loads.clear()
        found.append([(r.n_hit.tolist(), r.items, r.longest.tolist()) for _, r in
                      decontaminate.search_batches(iter(one_each), "text", blocks)])
        assert len(found[-1]) == 12 and len(loads) == expected
    assert found[0] == found[1]


def test_repeated_lines_match_all_runs(docs, odd):
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, min_words=20).collect()}
    want = brute.without_repeats(made_up(), 20)
    assert got == want and len(want) < len(made_up())
    assert line_dedup.drop_repeated_lines(odd, min_words=3).count() >= 3


def test_fingerprints(docs, odd):
    rows = {r.doc_id: r for r in simhash.compare_edits(docs).collect()}
    assert len(rows) == len(made_up())
    same = defaultdict(set)
    for key, text in made_up():
        same[text or ""].add(rows[key].fingerprint)
    assert all(len(x) == 1 for x in same.values())
    prints = simhash.add_fingerprint(docs)
    near = simhash.near_fingerprints(prints, prints, radius=6).collect()
    values = {r.fingerprint for r in prints.collect()}
    want = {(a, b) for a in values for b in values
            if (int(a, 16) ^ int(b, 16)).bit_count() <= 6}
    assert {(r.fingerprint, r.near) for r in near} == want
    assert simhash.compare_edits(odd).count() == 5
    assert simhash.compare_edits(docs.limit(0)).count() == 0


def test_near_copies_are_counted(spark, docs, tmp_path):
    draw = random.Random(5)
    words = [f"{a}{b}" for a in VOCABULARY for b in VOCABULARY]
    first, other = draw.choices(words, k=200), draw.choices(words, k=200)
    # Made-up copies with three of 200 words changed: they share over 80% of five-word shingles.
    copies = [[f"new{i}" if k % 60 == i + 20 else w for k, w in enumerate(first)] for i in range(8)]
    texts = {100: first, 200: other, 9: first} | dict(enumerate(copies, 1))
    rows = [(i, " ".join(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = queries.document_fingerprints(spark, str(tmp_path)).collect()
    found = {r.doc_id: r.n_near for r in rows}
    assert found == {100: 10, 200: 1} | {i: None for i in range(1, 10)}

    prints = simhash.add_fingerprint(docs)
    values = [int(r.fingerprint, 16) for r in prints.collect()]
    counts = simhash.near_counts(prints, prints.where("doc_id % 2 = 0"), radius=20).collect()
    asked = {r.fingerprint for r in prints.where("doc_id % 2 = 0").collect()}
    assert {r.fingerprint: r.n_near for r in counts} == {
        a: sum((int(a, 16) ^ b).bit_count() <= 20 for b in values) for a in asked}


def test_token_files_come_back(spark, docs, odd, tmp_path):
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    plain = token_files.Tokenizer.from_str(tokenizer)
    token_files.write_token_files(docs, f"{tmp_path}/a", tokenizer)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_path}/a").collect()}
    start = 0
    for key, text in made_up():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(got[key].ids, "<u4").tolist() == ids and got[key].start == start
        start += len(ids)
    token_files.write_token_files(odd, f"{tmp_path}/b", tokenizer)
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 5


def test_texts_are_cut_where_the_tokenizer_cuts():
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    encoder, draw = token_files.WordEncoder(tokenizer), random.Random(7)
    parts = ["a", "B", "é", "÷", "ª", "日", "😀", "\u0301", "1", "²", "ll", "'s", "'", ",", ".", "-",
             " ", " ", "  ", "\n", "\r", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u2003", "\u3000",
             "\0", "<|endoftext|>"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 12)))
                         for _ in range(20_000)), ""]
    plain = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    ids, starts = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [x.ids for x in plain]


def test_segments_open_in_part():
    ids = np.random.default_rng(0).integers(0, 1 << 32, 150_000, dtype=np.uint32)
    segment = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(segment) == ids).all()
    assert (token_files.unpack_ids(segment, 65_000, 140_000) == ids[65_000:140_000]).all()
    assert not len(token_files.unpack_ids(token_files.pack_ids(ids[:0])))


def test_pieces(docs, odd):
    model = unigram.load_model(str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    encoded = unigram.encode_documents(docs, model)
    assert {r.doc_id: r.text for r in unigram.decode_documents(encoded, model).collect()} == {
        k: t or "" for k, t in made_up()}
    assert unigram.encode_documents(odd, model).count() == 5


def test_best_split_has_the_greatest_score():
    pieces = {"▁": -2.0, "a": -3.0, "b": -3.5, "ab": -5.0, "▁a": -4.0, "ba": -4.5, "aba": -9.0}
    model = unigram.UnigramModel({p: (i, s) for i, (p, s) in enumerate(pieces.items())},
                                 list(range(100, 356)))

    def best(text):
        return max((s + best(text[len(p):]) for p, s in pieces.items() if text.startswith(p)),
                   default=0.0 if not text else -1e9)

    for word in ("ab", "aba", "abab", "baab", "aabbaba"):
        ids = model.solve(" " + word)
        assert sum(model.scores[i] for i in ids) == pytest.approx(best("▁" + word))
    assert model.solve("é") == [100 + 0xC3, 100 + 0xA9]
    draw = random.Random(3)
    words = ["".join(draw.choices("ab é😀▁", k=draw.randint(1, 6))) for _ in range(3000)]
    ids, starts = model.encode(pa.array([None, *words, ""]))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [
        [], *(model.solve(" " + w) for w in words), []]


def test_language(spark, odd):
    # Made-up sentences, repeated to give each language a profile.
    known = [("en", "the cat and the dog sat on the mat with this thing"),
             ("de", "der hund und die katze sind nicht auf dem schönen tisch")]
    rows = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(known * 3)] + [
        (9, None, "x"), (10, "en", None)], "doc_id int, lang string, text string")
    copies = spark.range(100, 20_100).selectExpr(
        "cast(id as int) doc_id", "'fr' lang", "'le chat et le chien sont dans la maison' text")
    assert language.learn_profiles(rows.unionByName(copies)).languages == ["de", "en", "fr"]
    profiles = language.learn_profiles(rows)
    for text in ("a thing", "die katze", "der cat 12", "zzz"):
        top = language.most_frequent(language.ngrams(text)).tolist()
        apart = {}
        for name, ranks in zip(profiles.languages, profiles.ranks):
            place = dict(zip(profiles.grams.tolist(), ranks.tolist()))
            apart[name] = sum(abs(place[g] - i) if g in place else language.PROFILE
                              for i, g in enumerate(top)) / (language.PROFILE * len(top))
        best = min(apart, key=apart.get)
        assert profiles.predict(text) == (best, pytest.approx(1 - apart[best]))
    assert profiles.predict("The dog, the THING!")[0] == "en"
    assert profiles.predict("die schöne katze und der tisch")[0] == "de"
    assert profiles.predict(None) == profiles.predict("12 !?") == ("und", 0.0)
    assert language.predict_languages(odd, profiles).count() == 5
    assert language.learn_profiles(rows.limit(0)).predict("text") == ("und", 0.0)


def test_urls(spark):
    model = url_filter.train(url_filter.example_labels(spark))
    rules = {"net/": "block", "a.net/en/": "allow"}
    urls = ["http://X.A.net/en/1?q", "http://a.net/de", "http://a.net", "https://ba.net/en/", None,
            "no url", "http://cheap-pills.example.com/buy", "https://www.library.example.com/en/4"]
    pages = spark.createDataFrame([(i, u, "p") for i, u in enumerate(urls)],
                                  "page_id int, url string, path string")
    r = {x.page_id: x for x in url_filter.judge_urls(pages, model, rules).collect()}
    assert [r[i].rule for i in range(6)] == ["a.net/en/", "net/", None, "net/", None, None]
    assert (r[0].host, r[0].path, r[0].verdict) == ("x.a.net", "/en/1", "allow")
    assert (r[4].host, r[4].path, r[5].host) == ("", "", "")
    assert (r[6].verdict, r[7].verdict) == ("block", "allow")


def test_quality(spark, odd):
    rng = random.Random(3)
    good = [" ".join(rng.choices(VOCABULARY, k=60)) for _ in range(60)]
    bad = ["".join(f"{w}$$$ " for w in t.split()) for t in good]
    texts = [(i, t) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(None, 1)],
                                   "doc_id bigint, quality int")
    model = quality_rules.train(docs, labels)
    assert model.rules
    scores = quality_rules.score_documents(docs, model).collect()
    assert all((r.score >= 0.5) == (r.doc_id < 60) for r in scores if r.doc_id % 2)
    assert quality_rules.keep_good(odd, model, least=0.0).columns == odd.columns
    assert quality_rules.score_documents(odd, model).where("score is null").count() == 0
    assert quality_rules.train(docs, labels.limit(0)).rules == []
