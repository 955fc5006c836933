"""Files that tasks write to, and read from, the session's shared folder.

Spark has no writer for binary formats such as Arrow or WARC, so tasks open
their files through Arrow's file systems, which reach local disks, HDFS, S3 and
GCS by URI. A task that runs again writes under a new name. The names that
count are the ones in the manifest, which Spark commits.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame

from crease.session import fresh_dir


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of `uri` and the path in it; a plain path is local."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def make_dir(uri: str) -> None:
    fs, path = resolve(uri)
    fs.create_dir(path, recursive=True)


def new_name(folder: str, suffix: str) -> str:
    """A file name that no other task, and no other attempt of this one, uses."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_output(uri: str):
    fs, path = resolve(uri)
    return fs.open_output_stream(path, compression=None)  # else the name decides


def open_input(uri: str):
    """Random access; a local file is memory-mapped, so reads copy nothing."""
    fs, path = resolve(uri)
    if isinstance(fs, pafs.LocalFileSystem):
        import pyarrow as pa

        return pa.memory_map(path)
    return fs.open_input_file(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to a new folder of the shared one and read back: cuts lineage for good."""
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
