r"""Vectorized words and shingles: 64-bit hashes of whole Arrow batches, without a Python loop.

Texts are read as UTF-8 bytes. Which bytes belong to words is a 256-entry mask, so any word
pattern that separates on ASCII characters can be used; bytes of non-ASCII characters always
belong to words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

#: Everything but white space: ``[^\x20\x09-\x0D]+``.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, letters a-z and non-ASCII characters: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes of text hashed at a time; one longer text is still taken whole.
CHUNK_BYTES = 1 << 20


@dataclass
class Words:
    """The words of consecutive texts: ``hashes[starts[i]:starts[i + 1]]`` are text i's."""

    hashes: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so it merges no two values."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of the hash base, grown to the longest word seen."""

    table = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> np.ndarray:
        if len(cls.table) < n:
            grown = np.full(max(n, 64), _BASE, dtype=np.uint64)
            grown[0] = 1
            cls.table = np.multiply.accumulate(grown)
        return cls.table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; a null has no bytes."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw, ends


def hash_words(column: pa.Array, mask: np.ndarray, fold: bool = True) -> Words:
    """Hash every word of every text of a string column; ``fold`` lower-cases A-Z first."""
    raw, ends = text_bytes(column)
    raw = raw[ends[0]:ends[-1]]
    raw = _LOWER[raw] if fold else raw
    ends = ends - ends[0]
    if not len(raw):
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(ends), dtype=np.int64))
    inside = mask[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = ends[:-1][ends[:-1] < len(raw)]
    first[edges] = inside[edges]
    begins = np.flatnonzero(first)
    if not len(begins):
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(ends), dtype=np.int64))
    at = np.flatnonzero(inside)
    word_start = np.searchsorted(at, begins)
    lengths = np.diff(np.append(word_start, len(at)))
    place = np.arange(len(at)) - np.repeat(word_start, lengths)
    powers = _Powers.upto(int(lengths.max()))
    values = (raw[at].astype(np.uint64) + np.uint64(1)) * powers[place]
    hashes = mix(np.add.reduceat(values, word_start) + lengths.astype(np.uint64))
    return Words(hashes, np.searchsorted(begins, ends))


def cut_words(column: pa.Array, mask: np.ndarray, fold: bool = True
              ) -> tuple[pa.Array, np.ndarray]:
    """Every word of every text as bytes, and the row of its text."""
    raw, ends = text_bytes(column)
    raw, ends = raw[ends[0]:ends[-1]], ends - ends[0]
    raw = _LOWER[raw] if fold else raw
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = mask[raw]
    begins, stops = inside.copy(), ~inside
    begins[1:] &= ~inside[:-1]
    stops[1:] &= inside[:-1]
    edges = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(raw))]
    touching = edges[inside[edges] & inside[edges - 1]]  # a word ends where the next text starts
    begins[touching] = stops[touching] = True
    stops[0] = False
    at = np.flatnonzero(begins)
    # Words and what stands between them take turns; every second one is a word.
    cuts = np.stack([at, np.flatnonzero(stops)], axis=1).reshape(-1)
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), max(len(cuts) - 1, 0),
        [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(raw)])
    return (pieces.take(pa.array(np.arange(0, len(pieces), 2))),
            np.searchsorted(ends, at, side="right") - 1)


def shingles(words: Words, size: int) -> Words:
    """Hashes of every ``size`` consecutive words of each text.

    A text of fewer words has its whole sequence as one shingle; one without words has none.
    """
    counts = np.diff(words.starts)
    n = len(words.hashes)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(starts[-1]) - np.repeat(starts[:-1] - words.starts[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    value = np.zeros(len(at), dtype=np.uint64)
    for i in range(size):
        word = words.hashes[np.minimum(at + i, max(n - 1, 0))] if n else value
        value = np.where(i < length, mix(value * np.uint64(3) + word), value)
    return Words(value, starts)


def spans(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``first[i]`` to ``first[i] + lengths[i]`` of every i, in a row."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(first - before, lengths)


def encode_units(raw: np.ndarray, ends: np.ndarray, cut: np.ndarray,
                 encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts unit by unit, each different unit once.

    The texts' bytes are ``raw``, text i ends at ``ends[i + 1]``, and a unit starts wherever
    ``cut`` is true. ``encode`` gives the ids of some units in a row, and where each one's start;
    so does the result for the texts.
    """
    at = np.flatnonzero(cut)
    units = pa.LargeStringArray.from_buffers(
        len(at), pa.py_buffer(np.append(at, len(raw))), pa.py_buffer(raw)).dictionary_encode()
    ids, starts = encode(units.dictionary)
    unit = units.indices.to_numpy()
    lengths = np.diff(starts)[unit]
    of_text = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(at, ends)]
    return ids[spans(starts[unit], lengths)], of_text


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                  limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of text, or one row."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        _, ends = text_bytes(column)
        row = 0
        while row < len(column):
            stop = int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1
            stop = min(max(stop, row + 1), len(column))
            yield batch.slice(row, stop - row)
            row = stop


def pack_texts(texts: pa.Array) -> pa.Array:
    """Compress each text of a column, to shuffle it at a third to half of its size."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([pack((t or "").encode()) for t in texts.to_pylist()], pa.binary())


def unpack_texts(packed: pa.Array) -> list[str]:
    """The texts of a packed column; a null stands for an empty text, as one was packed."""
    read = zstandard.ZstdDecompressor().decompress
    return ["" if x is None else read(x).decode() for x in packed.to_pylist()]
