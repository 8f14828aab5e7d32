"""Hadoop FileSystem helpers for listing, renaming and small-file I/O on Spark-supported storage."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, which resolves to the same location in every process."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def uri_without_scheme(spark: SparkSession, path: str) -> str:
    """Host and absolute path, escaped as they appear in a scan's `_metadata.file_path`."""
    fs, hadoop_path = _locate(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return (uri.getRawAuthority() or "") + uri.getRawPath().rstrip("/")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if the target exists."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hash that changes when any file under `paths` is added, removed or rewritten."""
    listing = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    digest = listing.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    )
    return digest.first()[0] or "empty"


class ScratchFolder:
    """A uniquely named temporary folder under `parent`. No other kind of path is ever deleted.

    It is deleted on application exit, or earlier by calling `remove`.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._storage, self._location = _locate(spark, self.path)
        self._storage.mkdirs(self._location)
        self._storage.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._storage.delete(self._location, True)
        self._storage.cancelDeleteOnExit(self._location)


def staging_path(spark: SparkSession, target: str) -> str:
    """Return an unused staging path on the same file system as `target`, to allow renames."""
    parent = posixpath.join(posixpath.dirname(target.rstrip("/")), "_staging")
    return f"{ScratchFolder(spark, parent).path}/files"
