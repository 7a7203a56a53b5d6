"""Write, list and read files on executors, using the paths in a DataFrame.

Spark's built-in writers cannot set output file names. Its readers list every file in a single
process up front, and skip names that start with `_` or `.`.
"""

from __future__ import annotations

import itertools
import posixpath
import re
import sys
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from waybill.sources.folders import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 16 * 2**20
_BATCH_FILES = 1000

Batches = Iterator[pa.RecordBatch]


def write_file_chunks(chunks_df: DataFrame, root: str) -> DataFrame:
    """Return each file's `path` and `checksum`, writing the files under `root` when evaluated.

    Each file concatenates the `text` of its chunks in `position` order; `pieces` is the expected
    chunk count. Files are distributed across tasks and streamed chunk by chunk, so none is held
    in memory in full. Each is renamed into place when complete, making task retries idempotent.
    """
    sorted_df = (
        chunks_df.select("path", "position", "pieces", chunks_df["text"].cast("binary"))
        .repartition("path")
        .sortWithinPartitions("path", "position")
    )
    return _map_with_filesystem(
        sorted_df, root, _write_files, "path string, checksum bigint"
    )


def list_entries(dirs_df: DataFrame, root: str) -> DataFrame:
    """List each directory in `path` non-recursively, returning `path`, `is_file` and `modified`."""
    return _map_with_filesystem(
        dirs_df, root, _list_folders, "path string, is_file boolean, modified bigint"
    )


def with_bodies(df: DataFrame, root: str) -> DataFrame:
    """Add the text of each row's `path` under `root` as `body`; null if the file is missing."""
    contents_df = _map_with_filesystem(
        df, root, _read_files, f"{df.schema.toDDL()}, body binary"
    )
    return contents_df.withColumn("body", contents_df["body"].cast("string"))


def with_checksums(df: DataFrame, root: str) -> DataFrame:
    """Add the checksum of each row's `path` as `found`, reading in chunks; null if missing."""
    return _map_with_filesystem(
        df, root, _checksum_files, f"{df.schema.toDDL()}, found bigint"
    )


def _map_with_filesystem(
    df: DataFrame, root: str, func: Callable[..., Batches], schema: str
) -> DataFrame:
    uri = re.sub(r"^s3[an]:", "s3:", Folder(df.sparkSession, root).uri)
    return df.mapInArrow(
        lambda batches: func(*FileSystem.from_uri(uri), batches), schema
    )


def _write_files(files: FileSystem, root: str, batches: Batches) -> Batches:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    results = (
        {
            "path": name,
            "checksum": _write_file(files, posixpath.join(root, name), file_chunks),
        }
        for name, file_chunks in itertools.groupby(
            chunks, key=lambda chunk: chunk["path"]
        )
    )
    for rows in itertools.batched(results, _BATCH_FILES):
        yield pa.RecordBatch.from_pylist(rows)


def _write_file(files: FileSystem, path: str, chunks: Iterator[dict]) -> int:
    parent_dir, checksum = posixpath.dirname(path), 0
    temp_path = posixpath.join(parent_dir, f".draft-{uuid.uuid4().hex}")
    files.create_dir(parent_dir)
    with files.open_output_stream(temp_path) as stream:
        for chunk_count, chunk in enumerate(chunks, start=1):
            stream.write(chunk["text"])
            checksum = zlib.crc32(chunk["text"], checksum)
    if chunk_count != chunk["pieces"]:
        files.delete_file(temp_path)
        raise ValueError(f"{path} has {chunk_count} of its {chunk['pieces']} pieces")
    files.move(temp_path, path)
    return checksum


def _list_folders(files: FileSystem, root: str, batches: Batches) -> Batches:
    root = posixpath.join(root, "")
    for dir_path in (
        dir_path for batch in batches for dir_path in batch["path"].to_pylist()
    ):
        try:
            entries = files.get_file_info(
                FileSelector(root + dir_path, allow_not_found=True)
            )
        except NotADirectoryError:
            continue
        if entries:
            yield pa.record_batch(
                {
                    "path": [
                        posixpath.join(dir_path, entry.base_name) for entry in entries
                    ],
                    "is_file": [entry.is_file for entry in entries],
                    "modified": [entry.mtime_ns or 0 for entry in entries],
                }
            )


def _read_files(files: FileSystem, root: str, batches: Batches) -> Batches:
    for batch in batches:
        bodies, buffered_bytes = [], 0
        for rows_read, name in enumerate(batch["path"].to_pylist(), start=1):
            bodies.append(
                _read_if_exists(files, posixpath.join(root, name), pa.NativeFile.read)
            )
            buffered_bytes += len(bodies[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or rows_read == batch.num_rows:
                batch_slice = batch.slice(rows_read - len(bodies), len(bodies))
                yield batch_slice.append_column("body", pa.array(bodies, pa.binary()))
                bodies, buffered_bytes = [], 0


def _checksum_files(files: FileSystem, root: str, batches: Batches) -> Batches:
    for batch in batches:
        paths = (posixpath.join(root, name) for name in batch["path"].to_pylist())
        checksums = [_read_if_exists(files, path, _checksum) for path in paths]
        yield batch.append_column("found", pa.array(checksums, pa.int64()))


def _checksum(file: pa.NativeFile) -> int:
    checksum = 0
    for chunk in iter(partial(file.read, min(file.size(), _BATCH_BYTES)), b""):
        checksum = zlib.crc32(chunk, checksum)
    return checksum


def _read_if_exists(
    files: FileSystem, path: str, read_fn: Callable[[pa.NativeFile], object]
) -> object:
    try:
        with files.open_input_file(path) as file:
            return read_fn(file)
    except FileNotFoundError:
        return None
