"""Encode text to SentencePiece ids and back: the most probable split into pieces.

The pieces and their scores come from a model file. They are kept in a double-array trie over
UTF-8 bytes, and the Viterbi algorithm finds the split with the greatest sum of log scores. A
character that no piece covers becomes its bytes' pieces. A space is written as the marker
U+2581, and one marker is put before the text; decoding undoes both, so that every text comes
back exactly. A marker that stands in the text itself is encoded as bytes.

Where no piece holds two bytes side by side, every split has a cut. Texts are cut there, each
different part of a batch is solved once, and parts of equal length are solved together.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

from flightmart.llm.words import encode_units, small_batches, text_bytes

MARKER = "▁"
#: Bytes of text encoded at a time; one longer text is still taken whole.
CHUNK_BYTES = 1 << 23
#: Fewer parts of one length are solved one by one.
LEAST_TOGETHER = 32
#: How far a character without a piece scores below the least piece.
UNKNOWN_PENALTY = 10.0
#: Bytes of the UTF-8 character that starts with each byte.
WIDTHS = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])


class DoubleArray:
    """A trie in two arrays: child ``base[node] + byte + 1`` is node's if ``check`` says so.

    Child ``base[node]`` ends a key; its own base holds the value.
    """

    def __init__(self, values: dict[bytes, int]):
        keys = sorted(values)
        self.base, self.check = array("i", [0]), array("i", [0])
        todo, free = [(0, 0, len(keys), 0)], 1
        while todo:
            node, low, high, depth = todo.pop()
            children, at = [], low
            while at < high:
                code = keys[at][depth] + 1 if len(keys[at]) > depth else 0
                end = at + 1
                while end < high and len(keys[end]) > depth and keys[end][depth] + 1 == code:
                    end += 1
                children.append((code, at, end))
                at = end
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            start = max(free - children[0][0], 1)
            while any(start + c < len(self.check) and self.check[start + c] >= 0
                      for c, _, _ in children):
                start += 1
            missing = start + 257 - len(self.check)
            if missing > 0:
                self.base.extend([0] * missing)
                self.check.extend([-1] * missing)
            self.base[node] = start
            for code, a, b in children:
                self.check[start + code] = node
                if code:
                    todo.append((start + code, a, b, depth + 1))
                else:
                    self.base[start] = values[keys[a]]


@dataclass
class UnigramModel:
    """Pieces with log scores, and the ids of the 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    trie: DoubleArray = field(init=False)

    def __post_init__(self):
        # Spaces stand for markers within the trie, so a text's own markers match no piece.
        usable = {p.replace(MARKER, " ").encode(): v for p, v in self.pieces.items() if p}
        self.scores = {i: s for i, s in usable.values()}
        self.trie = DoubleArray({p: i for p, (i, _) in usable.items()})
        self.joined = np.zeros((256, 256), dtype=bool)
        for piece in usable:
            self.joined[list(piece[:-1]), list(piece[1:])] = True
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.bytes_of = {i: p.replace(MARKER, " ").encode() for p, (i, _) in self.pieces.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}

    def solve(self, part: str) -> list[int]:
        """The best split of a text with spaces for markers; of equals, the first found."""
        data = part.encode()
        base, check, scores, n = self.trie.base, self.trie.check, self.scores, len(data)
        best, start, piece_to = [0.0] + [-math.inf] * n, [0] * (n + 1), [-1] * (n + 1)
        for at in range(n):
            so_far = best[at]
            if so_far == -math.inf:
                continue
            end = at + int(WIDTHS[data[at]])
            node, covered = 0, False
            for i in range(at, n):
                child = base[node] + data[i] + 1
                if check[child] != node:
                    break
                node, leaf = child, base[child]
                if check[leaf] == node:
                    piece = base[leaf]
                    score = so_far + scores[piece]
                    covered = covered or i + 1 == end
                    if score > best[i + 1]:
                        best[i + 1], start[i + 1], piece_to[i + 1] = score, at, piece
            if not covered and so_far + self.unknown > best[end]:
                best[end], start[end], piece_to[end] = so_far + self.unknown, at, -1
        ids, at = [], n
        while at:
            if piece_to[at] >= 0:
                ids.append(piece_to[at])
            else:
                ids += [self.byte_ids[b] for b in data[start[at]:at][::-1]]
            at = start[at]
        return ids[::-1]

    def solve_together(self, data: np.ndarray) -> np.ndarray:
        """As ``solve``, for parts of equal length: their bytes are the rows of ``data``.

        Each row of the result has the part's ids in order, at the places where they start, and
        -1 elsewhere.
        """
        base, check = (np.frombuffer(x, np.int32) for x in (self.trie.base, self.trie.check))
        scores = np.zeros(max(self.scores, default=0) + 1)
        scores[list(self.scores)] = list(self.scores.values())
        count, n = data.shape
        best = np.full((n + 1, count), -math.inf)
        start = np.zeros((n + 1, count), dtype=np.int64)
        piece_to = np.full((n + 1, count), -1, dtype=np.int64)
        best[0] = 0.0

        def improve(end, rows: np.ndarray, score: np.ndarray, at: int, piece) -> None:
            better = score > best[end, rows]
            end = end[better] if isinstance(end, np.ndarray) else end
            rows = rows[better]
            best[end, rows], start[end, rows] = score[better], at
            piece_to[end, rows] = piece[better] if isinstance(piece, np.ndarray) else piece

        for at in range(n):
            reached = np.flatnonzero(best[at] > -math.inf)
            ends = at + WIDTHS[data[:, at]]
            covered = np.zeros(count, dtype=bool)
            rows, node = reached, np.zeros(len(reached), dtype=np.int64)
            for i in range(at, n):
                child = base[node] + data[rows, i] + np.int64(1)
                known = check[child] == node
                rows, node = rows[known], child[known]
                if not len(rows):
                    break
                leaf = base[node]
                whole = check[leaf] == node
                found, piece = rows[whole], base[leaf[whole]]
                covered[found[ends[found] == i + 1]] = True
                improve(i + 1, found, best[at, found] + scores[piece], at, piece)
            bare = reached[~covered[reached]]
            improve(ends[bare], bare, best[at, bare] + self.unknown, at, -1)

        out = np.full((count, n), -1, dtype=np.int32)
        rows, at = np.arange(count), np.full(count, n)
        byte_ids = np.array(self.byte_ids)
        while len(rows):
            first, piece = start[at, rows], piece_to[at, rows]
            out[rows, first] = piece
            for i in range(4):
                bare = (piece < 0) & (first + i < at)
                r, c = rows[bare], first[bare] + i
                out[r, c] = byte_ids[data[r, c]]
            rows, at = rows[first > 0], first[first > 0]
        return out

    def _solve_all(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in a row, and where each part's ids start."""
        raw, ends = text_bytes(parts)
        sizes = np.diff(ends)
        placed, lengths = np.full(len(raw), -1, dtype=np.int32), np.zeros(len(sizes), np.int64)
        order = np.argsort(sizes, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            if len(same) >= LEAST_TOGETHER:
                at = ends[same][:, None] + np.arange(sizes[same[0]])
                placed[at] = found = self.solve_together(raw[at])
                lengths[same] = (found >= 0).sum(1)
                continue
            for i in same.tolist():
                ids = self.solve(parts[i].as_py())
                placed[ends[i]:ends[i] + len(ids)] = ids
                lengths[i] = len(ids)
        return placed[placed >= 0], np.concatenate([[0], np.cumsum(lengths)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each one's start; null and empty have none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        empty = pc.equal(pc.binary_length(texts), 0)
        raw, ends = text_bytes(pc.if_else(
            empty, "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts,
                                                   pa.scalar("", pa.large_string()))))
        raw, ends = raw[ends[0]:ends[-1]], ends - ends[0]
        if not len(raw):
            return np.zeros(0, np.int32), np.zeros(len(ends), dtype=np.int64)
        cut = np.ones(len(raw), dtype=bool)
        cut[1:] = ~self.joined[raw[:-1], raw[1:]] & ((raw[1:] & 0xC0) != 0x80)
        cut[ends[:-1][ends[:-1] < len(raw)]] = True
        return encode_units(raw, ends, cut, self._solve_all)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; ids of control pieces stand for nothing."""
        data = b"".join([self.bytes_of.get(i, b"") for i in ids])
        return data.decode("utf-8", "replace").removeprefix(" ")


def load_model(path: str) -> UnigramModel:
    """Read a SentencePiece model that has byte pieces.

    A unigram model's scores are log probabilities. A merge model's are whole numbers, the
    negative rank of each piece by frequency; by Zipf's law a piece's log probability then falls
    with the logarithm of its rank.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i)
                                     or model.is_byte(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in normal}
    if all(s == int(s) for s in scores.values()):
        scores = {i: -math.log(2.0 - s) for i, s in scores.items()}
    return UnigramModel({model.id_to_piece(i): (i, scores[i]) for i in normal},
                        [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def encode_documents(docs: DataFrame, model: UnigramModel, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row per document: the key and its whole text's ``ids``; a null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType(), False))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            ids, starts = shared.value.encode(batch.column(1))
            ids = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) for c, f in zip((batch.column(0), ids), arrow)], schema=arrow)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model: UnigramModel, ids: str = "ids",
                     text: str = "text") -> DataFrame:
    """All columns of ``encoded`` and the ``text`` that its ids stand for; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())])
    arrow, at = to_arrow_schema(schema), encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = shared.value.decode
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                texts = [decode(x.values.to_numpy().tolist()) if x.is_valid else None
                         for x in rows.column(at)]
                columns = [*rows.columns, pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return encoded.mapInArrow(run, schema)
