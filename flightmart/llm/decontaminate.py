"""Find benchmark passages in a corpus with suffix arrays over the training text.

Each task joins its documents to shards of about a million words and sorts the shard's
suffixes: a suffix array, to the depth of one window. Every suffix of every benchmark item is
then looked up by binary search, and neighbouring hits are joined to the longest verbatim
matches, with their places in the document and the item. Documents are never shuffled.

Only suffixes that start with enough benchmark words to hold a window are sorted; no other can
match. The benchmark is indexed by tasks too, in blocks of a fixed number of words that are stored
in the shared folder and loaded one at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from flightmart.llm.blocks import load_blocks, store_blocks
from flightmart.llm.words import ALPHANUMERIC, Words, hash_words, small_batches

#: Benchmark words held by a task at a time; their index takes about 80 bytes each.
BLOCK_WORDS = 1_000_000
#: Bytes of text whose suffixes are sorted together.
SHARD_BYTES = 6 << 20
#: Shards searched for a block before the next is loaded; each takes about 15 MB.
SHARDS = 8


@dataclass
class Windows:
    """The distinct windows of one length, sorted, and where the items have them."""

    size: int
    keys: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    places: np.ndarray


@dataclass
class TestBlock:
    """Benchmark items: their ids, vocabulary and windows by length."""

    ids: list[str]
    vocabulary: np.ndarray
    windows: list[Windows] = field(default_factory=list)
    __test__ = False


@dataclass
class Matches:
    """Maximal verbatim matches: word positions in the shard and the item, and words matched."""

    at: np.ndarray
    item: np.ndarray
    place: np.ndarray
    words: np.ndarray


def _keys(ranks: np.ndarray, at: np.ndarray, runs: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` word ranks from each position as byte strings that sort like them."""
    key = np.zeros((len(at), depth), dtype=">u4")
    for i in range(depth):
        inside = i < runs
        key[inside, i] = ranks[at[inside] + i]
    return np.ascontiguousarray(key).view(f"S{4 * depth}").ravel()


def build_block(ids: list[str], texts: list[str], window: int) -> TestBlock:
    """Index the windows of some benchmark items; an item shorter than a window is one."""
    words = hash_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
    block = TestBlock(ids, np.unique(words.hashes))
    ranks = np.searchsorted(block.vocabulary, words.hashes) + 1
    counts = np.diff(words.starts)
    item = np.repeat(np.arange(len(ids)), counts)
    place = np.arange(len(item)) - words.starts[item] if len(item) else item
    sizes = np.minimum(counts, window)[item] if len(item) else item
    full = place + sizes <= counts[item] if len(item) else np.zeros(0, dtype=bool)
    for size in np.unique(sizes):
        at = np.flatnonzero(full & (sizes == size))
        keys = _keys(ranks, at, np.full(len(at), size), int(size))
        order = np.argsort(keys, kind="stable")
        distinct, first = np.unique(keys[order], return_index=True)
        block.windows.append(Windows(int(size), distinct, np.append(first, len(at)),
                                     item[at][order], place[at][order]))
    return block


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of every range, and which range it is from."""
    n = high - low
    which = np.repeat(np.arange(len(n)), n)
    return np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + low[which], which


def find_matches(words: Words, block: TestBlock) -> Matches:
    """Look up every benchmark suffix in the suffix array of a shard."""
    empty = Matches(*(np.zeros(0, dtype=np.int64) for _ in range(4)))
    if not len(words.hashes) or not block.windows:
        return empty
    ranks = np.searchsorted(block.vocabulary, words.hashes)
    ranks[ranks == len(block.vocabulary)] = 0
    ranks = np.where(block.vocabulary[ranks] == words.hashes, ranks + 1, 0)
    # For each word, how many benchmark words follow without a break within its document.
    stop = np.zeros(len(ranks) + 1, dtype=bool)
    stop[:-1] = ranks == 0
    stop[words.starts[1:]] = True
    position = np.arange(len(ranks) + 1)
    after = np.minimum.accumulate(np.where(stop, position, len(ranks))[::-1])[::-1]
    runs = np.where(ranks > 0, np.append(after[1:], len(ranks))[:-1] - position[:-1], 0)
    found = [empty]
    depth = max(w.size for w in block.windows)
    suffixes = np.flatnonzero(runs >= min(w.size for w in block.windows))
    if not len(suffixes):
        return empty
    keys = _keys(ranks, suffixes, runs[suffixes], depth)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    for w in block.windows:
        if len(w.keys) <= len(keys):
            # The suffixes that start with a window lie between it and its last continuation.
            last = np.frombuffer(b"".join(k.ljust(4 * w.size, b"\0").ljust(4 * depth, b"\xff")
                                          for k in w.keys.tolist()), dtype=f"S{4 * depth}")
            low, high = np.searchsorted(keys, w.keys), np.searchsorted(keys, last, "right")
            entry, window = _expand(low, high)
        else:
            # More windows than suffixes: the same search from the shorter side.
            long = np.flatnonzero(runs[suffixes] >= w.size)
            heads = keys.view("u1").reshape(len(keys), -1)[long, :4 * w.size]
            heads = np.ascontiguousarray(heads).view(f"S{4 * w.size}").ravel()
            window = np.searchsorted(w.keys, heads)
            window[window == len(w.keys)] = 0
            same = w.keys[window] == heads
            entry, window = long[same], window[same]
        use, hit = _expand(w.starts[window], w.starts[window + 1])
        found.append(_join_runs(suffixes[entry][hit], w.items[use], w.places[use], w.size))
    return Matches(*(np.concatenate([getattr(m, k) for m in found])
                     for k in ("at", "item", "place", "words")))


def _join_runs(at: np.ndarray, item: np.ndarray, place: np.ndarray, size: int) -> Matches:
    """Join windows that follow each other in both the document and the item."""
    order = np.lexsort((at, at - place, item))
    at, item, place = at[order], item[order], place[order]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(at - place) != 0) | (np.diff(at) != 1)
    first = np.flatnonzero(new)
    return Matches(at[first], item[first], place[first],
                   np.diff(np.append(first, len(at))) + size - 1)


def _shards(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[list, Words]]:
    """Join small batches to shards, with the words of each hashed."""
    held, size = [], 0
    for batch in small_batches(batches, text):
        column = batch.column(batch.schema.get_field_index(text))
        held.append((batch, hash_words(column, ALPHANUMERIC)))
        size += column.nbytes
        if size >= SHARD_BYTES:
            yield _joined(held)
            held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple[pa.RecordBatch, Words]]) -> tuple[list, Words]:
    offsets = np.cumsum([0, *(len(w.hashes) for _, w in held)])
    return [b for b, _ in held], Words(
        np.concatenate([w.hashes for _, w in held]),
        np.concatenate([*(w.starts[:-1] + o for (_, w), o in zip(held, offsets)),
                        offsets[-1:]]))


@dataclass
class Report:
    """What was found in each document of a shard."""

    n_words: np.ndarray
    n_hit: np.ndarray
    longest: np.ndarray
    longest_at: np.ndarray
    items: list[list[str]]


def inspect(shards: list[Words], blocks: Iterable[TestBlock]) -> list[Report]:
    """Search some shards for each block of the benchmark in turn."""
    edges = [np.zeros(len(words.hashes) + 1, dtype=np.int64) for words in shards]
    reports = [Report(np.diff(words.starts), np.zeros(n, dtype=np.int64),
                      np.zeros(n, dtype=np.int64), np.full(n, -1), [[] for _ in range(n)])
               for words in shards for n in [len(words.starts) - 1]]
    for block in blocks:
        for words, edge, report in zip(shards, edges, reports):
            _add_matches(words, block, edge, report)
        del block  # before the next is loaded
    for words, edge, report in zip(shards, edges, reports):
        covered = np.concatenate(([0], np.cumsum(np.cumsum(edge[:-1]) > 0)))
        report.n_hit = np.diff(covered[words.starts])
        report.items = [sorted(set(x)) for x in report.items]
    return reports


def _add_matches(words: Words, block: TestBlock, edges: np.ndarray, report: Report) -> None:
    """Add a block's matches in a shard: their ends to ``edges``, the rest to the report."""
    m = find_matches(words, block)
    np.add.at(edges, m.at, 1)
    np.add.at(edges, m.at + m.words, -1)
    doc = np.searchsorted(words.starts, m.at, side="right") - 1
    for d, i in set(zip(doc.tolist(), m.item.tolist())):
        report.items[d].append(block.ids[i])
    # Of equally long matches the first in the document counts, whichever block it is from.
    longest, longest_at = report.longest, report.longest_at
    for d, n, at in zip(doc, m.words, m.at - words.starts[doc]):
        if n > longest[d] or n == longest[d] and at < longest_at[d]:
            longest[d], longest_at[d] = n, at


def search_batches(batches: Iterator[pa.RecordBatch], text: str, blocks: list[str]
                   ) -> Iterator[tuple[list[pa.RecordBatch], Report]]:
    """Each shard's batches, and what was found in them.

    A task keeps the index if it is a single block. Of several it holds one at a time, and loads
    each once for ``SHARDS`` shards.
    """
    kept = list(load_blocks(blocks)) if len(blocks) == 1 else None
    shards = _shards(batches, text)
    while group := list(islice(shards, 1 if kept else SHARDS)):
        found = inspect([words for _, words in group], kept or load_blocks(blocks))
        yield from zip([held for held, _ in group], found)


def send_benchmark(items: DataFrame, item_id: str, text: str, window: int) -> list[str]:
    """Index the benchmark in tasks, in stored blocks of about ``BLOCK_WORDS`` words at most."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[TestBlock]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for key, value in zip(*(c.to_pylist() for c in batch.columns)):
                if value:
                    ids.append("" if key is None else str(key))
                    texts.append(value)
                    size += len(value)
                if size >= BLOCK_WORDS * 6:
                    yield build_block(ids, texts, window)
                    ids, texts, size = [], [], 0
        if texts:
            yield build_block(ids, texts, window)

    return store_blocks(items.select(item_id, text), "benchmark", build)


def benchmark_overlap(docs: DataFrame, items: DataFrame, key: str = "doc_id",
                      text: str = "text", item_id: str = "item_id", item_text: str = "text",
                      window: int = 13) -> DataFrame:
    """What each document shares with the benchmark.

    Returns a row per document: the key, n_words, n_hit (words inside an occurrence of a
    window), longest and longest_at (the longest verbatim match and the word it starts at; 0
    and -1 if none) and item_ids (the ids of the items found, as sorted strings). A null or
    empty text has no words and no hits. Items without words match nothing; one without an id
    is listed as an empty string. Repeated rows each get their own result.
    """
    blocks = send_benchmark(items, item_id, item_text, window)
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()), T.StructField("longest", T.LongType()),
        T.StructField("longest_at", T.LongType()),
        T.StructField("item_ids", T.ArrayType(T.StringType()))])
    arrow = to_arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, r in search_batches(batches, text, blocks):
            keys = pa.concat_arrays([b.column(0) for b in held])
            values = [keys, r.n_words, r.n_hit, r.longest, r.longest_at, r.items]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, f.type) if v is not keys else keys.cast(f.type)
                 for v, f in zip(values, arrow)], schema=arrow)

    return docs.select(key, text).mapInArrow(search, schema)


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", window: int = 13,
                        share: float = 0.05) -> DataFrame:
    """The documents less than ``share`` of whose words lie in benchmark windows.

    Rows keep all their columns. A document without any hit stays, as do null and empty texts.
    """
    blocks = send_benchmark(items, item_id, item_text, window)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, r in search_batches(batches, text, blocks):
            keep, row = (r.n_hit == 0) | (r.n_hit < share * r.n_words), 0
            for batch in held:
                yield batch.filter(pa.array(keep[row:row + len(batch)]))
                row += len(batch)

    return docs.mapInArrow(search, docs.schema)
