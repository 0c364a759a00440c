"""Encode documents to token ids and keep them in files of compressed byte planes.

Documents are sorted by key. Each task writes its share as segments: whole documents, up to
about ``SEGMENT_IDS`` ids. A segment is one self-contained run of bytes:

    magic "IDPL" | blocks (u32) | for each block: ids (u32), bytes of each of 4 planes (u32)
    | the planes of all blocks

Ids are taken in blocks of fixed size. A block's ids are transposed, so that plane k holds the
k-th byte of each id, and each plane is compressed by itself with zstandard; the high planes are
almost constant and shrink to nothing. The list of blocks is the segment's chunk index: a
reader opens only the blocks it needs. Spark's own writer commits the segments, with the keys
and lengths of their documents beside them, so a retried task leaves nothing twice.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from flightmart.llm.words import encode_units, small_batches, spans, text_bytes

MAGIC = b"IDPL"
BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
#: Bytes of text encoded at a time; one longer text is still taken whole.
CHUNK_BYTES = 1 << 23
#: Words encoded in one call of the tokenizer.
RUN_UNITS = 500

#: ASCII letters.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[0x41:0x5B] = LETTERS[0x61:0x7B] = True
#: First bytes of characters that are never white space.
STARTS = np.zeros(256, dtype=bool)
STARTS[0x21:0x7F] = STARTS[0xC3:0xE1] = STARTS[0xE4:0xF5] = True
#: White space that never joins a visible character after it.
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[0x09, 0x0A, 0x0D]] = True


def pack_ids(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids to a segment."""
    compress = zstandard.ZstdCompressor(level=3).compress
    index, planes = [], []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at:at + BLOCK_IDS].astype("<u4")
        packed = [compress(p.tobytes()) for p in block.view(np.uint8).reshape(-1, 4).T]
        index += [len(block), *map(len, packed)]
        planes += packed
    return b"".join([MAGIC, struct.pack("<I", len(index) // 5), struct.pack(
        f"<{len(index)}I", *index), *planes])


def unpack_ids(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids of a segment from ``start`` to ``stop``; only the blocks that hold them open."""
    if segment[:4] != MAGIC:
        raise ValueError("not a segment of token ids")
    blocks, = struct.unpack_from("<I", segment, 4)
    index = np.frombuffer(segment, "<u4", blocks * 5, 8).reshape(-1, 5).astype(np.int64)
    ends = np.cumsum(index[:, 0])
    stop = int(ends[-1]) if stop is None and blocks else stop or 0
    read, at, parts, first = zstandard.ZstdDecompressor().decompress, 8 + 20 * blocks, [], None
    for (n, *sizes), end in zip(index.tolist(), ends.tolist()):
        if end > start and end - n < stop:
            first = end - n if first is None else first
            planes, here = [], at
            for size in sizes:
                planes.append(np.frombuffer(read(segment[here:here + size]), np.uint8))
                here += size
            parts.append(np.ascontiguousarray(np.stack(planes, 1)).view("<u4").ravel())
        at += sum(sizes)
    return np.concatenate(parts)[start - first:stop - first] if parts else np.zeros(0, "<u4")


class WordEncoder:
    """Encode texts with a byte-level BPE tokenizer, each different word of a batch once.

    Such a tokenizer never joins a letter with a mark, digit or white space after it, nor a space
    before a visible character with what stands before that. A text cut there has the same ids
    as the whole. Strings of special tokens count as ordinary text.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        # In such a vocabulary, each character of a piece stands for one byte.
        pieces = self.tokenizer.get_vocab(with_added_tokens=False)
        self.n_bytes = np.zeros(max(pieces.values(), default=-1) + 1, dtype=np.int64)
        self.n_bytes[list(pieces.values())] = [len(p) for p in pieces]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4") for x in found]

    def _encode_units(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in a row, and where each unit's ids start.

        Units that start with a space and a visible character are encoded in runs; how many
        bytes each id stands for tells where one unit ends and the next begins.
        """
        raw, ends = text_bytes(units)
        sizes = np.diff(ends)
        second = raw[np.minimum(ends[:-1] + 1, len(raw) - 1)]
        joins = (raw[ends[:-1]] == 0x20) & (sizes > 1) & STARTS[second]
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        n = int(joins.sum())
        units = units.take(pa.array(order))
        runs = ["".join(units[at:min(at + RUN_UNITS, n)].to_pylist())
                for at in range(0, n, RUN_UNITS)]
        ids = np.concatenate([np.zeros(0, "<u4"), *self._encode(runs + units[n:].to_pylist())])
        before = np.concatenate([[0], np.cumsum(self.n_bytes[ids])])
        starts = np.searchsorted(before, np.concatenate([[0], np.cumsum(sizes[order])]))
        lengths = np.empty(len(order), dtype=np.int64)
        lengths[order] = np.diff(starts)
        first = np.empty(len(order), dtype=np.int64)
        first[order] = starts[:-1]
        return ids[spans(first, lengths)], np.concatenate([[0], np.cumsum(lengths)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start; a null has none."""
        raw, ends = text_bytes(texts)
        raw, ends = raw[ends[0]:ends[-1]], ends - ends[0]
        if not len(raw):
            return np.zeros(0, "<u4"), np.zeros(len(ends), dtype=np.int64)
        letter = LETTERS[raw]
        # U+00C0 to U+00FF, without the signs for times and divided by, are letters as well.
        latin = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7))
        letter[latin] = letter[latin + 1] = True
        cut = np.zeros(len(raw), dtype=bool)
        cut[1:] = letter[:-1] & ~letter[1:] & (raw[1:] < 0x80)
        # Of white space before a visible character, the last one stands apart from the others.
        edges = ends[:-1][ends[:-1] < len(raw)]
        visible = STARTS[raw[1:]]
        visible[edges[edges > 0] - 1] = False
        cut[1:] |= BREAKS[raw[:-1]] & visible
        cut[:-1] |= (BREAKS[raw[:-1]] | (raw[:-1] == 0x20)) & visible
        cut[edges] = True
        return encode_units(raw, ends, cut, self._encode_units)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python worker, which its tasks share."""
    return WordEncoder(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id",
                      text: str = "text", end_id: int = 0) -> None:
    """Encode all documents and write them to the new folder ``path`` in ascending key order.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer. ``end_id`` follows each document. A
    null text counts as empty. Null keys come first; rows with equal keys are ordered by text.
    """
    key_type = docs.schema[key].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("segment", T.IntegerType()),
        T.StructField("n_ids", T.LongType()), T.StructField("keys", T.ArrayType(key_type)),
        T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("ids", T.BinaryType())])
    arrow = to_arrow_schema(schema)
    end = np.array([end_id], dtype="<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        keys, parts, lengths, size = [], [], [], 0

        def made() -> pa.RecordBatch:
            row = [part, segment, size, keys, lengths, pack_ids(np.concatenate(parts))]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(row, arrow)], schema=arrow)

        for batch in small_batches(batches, "t", CHUNK_BYTES):
            ids, starts = encoder.encode(batch.column(1))
            bounds = zip(starts[:-1].tolist(), starts[1:].tolist())
            for k, (a, b) in zip(batch.column(0).to_pylist(), bounds):
                keys.append(k)
                parts += [ids[a:b], end]
                lengths.append(b - a + 1)
                size += b - a + 1
                if size >= SEGMENT_IDS:
                    yield made()
                    keys, parts, lengths, size, segment = [], [], [], 0, segment + 1
        if keys:
            yield made()

    (docs.select(F.col(key).alias("k"), F.col(text).alias("t")).repartitionByRange("k")
     .sortWithinPartitions("k", "t").mapInArrow(run, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document of a folder: key, start (ids of all documents before it) and ids.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    files = spark.read.parquet(path)
    # Totals of the parts, one for each task that wrote, give each part its first position.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = (Window.partitionBy("part").orderBy("segment")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (files.select("part", "segment", F.coalesce(F.sum("n_ids").over(within), F.lit(0))
                           .alias("offset"))
              .join(parts, "part")
              .select("part", "segment", (F.col("first") + F.col("offset")).alias("start")))
    schema = T.StructType([
        T.StructField(key, files.schema["keys"].dataType.elementType),
        T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, lengths, keys, data = (c[row] for c in batch.columns)
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                ids = unpack_ids(data.as_py())
                each = [ids[e - n:e].tobytes() for e, n in zip(ends.tolist(), sizes.tolist())]
                columns = [keys.values, pa.array(start.as_py() + ends - sizes),
                           pa.array(each, pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return (files.join(starts, ["part", "segment"]).select("start", "lengths", "keys", "ids")
            .mapInArrow(run, schema))
