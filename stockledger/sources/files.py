"""Helpers for listings, renames and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.session import java_class

_COMMIT_MARKER = "_SUCCESS"
_HIDDEN_PREFIXES = ("_", ".")


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    path: str


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def stamp(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return the modification time and size of a file or folder, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's entries sorted by name, excluding those Spark treats as hidden. For a file, list just that file.

    The listing is fetched from the JVM in a single call, regardless of its size.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    child_paths = java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        child_paths
    )[1:-1]
    scheme = f"{fs.getUri().getScheme()}:/"
    entries = (
        FileEntry(uri.rpartition("/")[2], uri)
        for uri in re.split(f",(?={re.escape(scheme)})", joined_paths)
        if uri
    )
    return sorted(
        entry for entry in entries if not entry.name.startswith(_HIDDEN_PREFIXES)
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries that ``list_entries`` finds in the folder."""
    return [entry.name for entry in list_entries(spark, folder)]


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list data files with their ``file_path``, ``file_size`` and ``file_modification_time``."""
    files_df = spark.read.load(
        list(map(literal_pattern, paths)), "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or below the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(*values: object) -> str:
    """Return a short hash of the values, such as input file listings, for change detection."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:20]


def version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes whenever a data file at or below the path is added, removed or rewritten."""
    if is_file(spark, path):
        return fingerprint(qualify_path(spark, path), stamp(spark, path))
    return fingerprint(
        *list_data_files(spark, path)
        .agg(F.count("*"), F.bit_xor(F.xxhash64("*")))
        .first()
    )


def literal_pattern(path: str) -> str:
    """Escape glob characters so that readers match the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the commit marker of a completed Spark write."""
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the commit marker if it is missing, for clusters where Spark is configured not to write it."""
    if not is_complete(spark, folder):
        write_text(spark, f"{folder}/{_COMMIT_MARKER}", "")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, creating parent folders as needed. The target must not exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not exist."""
    folder, _, name = path.rpartition("/")
    write_text(spark, f"{folder}/_{name}.new", text)
    rename(spark, f"{folder}/_{name}.new", path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
