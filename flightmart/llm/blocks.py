"""Blocks of data that tasks build and store in the shared folder, for other tasks to search.

Each task loads one block at a time and lets it go before the next, so neither the driver nor a
Python worker ever holds more than one, however large the whole is.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from flightmart.session import new_run_folder


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a folder as Spark names it, and the folder's path there."""
    scheme, colon, rest = folder.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/") if colon else folder
    return fs.FileSystem.from_uri(folder.replace("s3a:", "s3:", 1))


def store_blocks(rows: DataFrame, name: str,
                 build: Callable[[Iterator[pa.RecordBatch]], Iterator[Any]]) -> list[str]:
    """Build blocks from each partition's batches, and store each in a file of a new folder.

    Returns the files' paths. Files of a task that was repeated are not among them.
    """
    folder = new_run_folder(rows.sparkSession, name)
    files, path = _open_folder(folder)
    files.create_dir(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open_folder(folder)
        for block in build(batches):
            file = uuid.uuid4().hex
            with files.open_output_stream(f"{path}/{file}") as out:
                pickle.dump(block, out, protocol=5)
            yield pa.RecordBatch.from_arrays([pa.array([file])], ["file"])

    return [f"{folder}/{r.file}" for r in rows.mapInArrow(run, "file string").collect()]


def load_blocks(paths: list[str]) -> Iterator[Any]:
    """Load stored blocks one after the other; the caller drops each before it takes the next."""
    for path in paths:
        files, at = _open_folder(path)
        with files.open_input_stream(at) as data:
            yield pickle.loads(data.read())
