"""File operations on any Hadoop-compatible file system (local, HDFS, S3, ...).

Used for the tiny completion markers of zone tables and to put a finished table in the
place of its earlier version; table data always goes through Spark's readers and writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``."""
    fs, hpath = _fs_and_path(spark, pattern)
    return sorted(str(status.getPath()) for status in fs.globStatus(hpath) or [])


# Tables that this process put in place; only these are deleted when they are replaced.
_placed: set[str] = set()


def staging_path(path: str) -> str:
    """A new hidden folder beside ``path`` for writing its next version."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_next/{name}-{uuid.uuid4().hex[:12]}"


def replaced_path(path: str) -> str:
    """A new place beside the table at ``path`` for its earlier version."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_replaced/{name}-{uuid.uuid4().hex[:12]}"


def put_in_place(spark: SparkSession, staged: str, path: str, replaced: str | None = None) -> None:
    """Make the finished folder ``staged`` the table at ``path``.

    The earlier version moves to ``replaced``, by default below the hidden folder
    ``_replaced`` beside it. It stays there for readers that still use it and for going
    back, unless this process wrote it too.
    """
    path = path.rstrip("/")
    fs, target = _fs_and_path(spark, path)
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    old = make(replaced or replaced_path(path))
    had = fs.exists(target)
    fs.mkdirs(target.getParent())
    if had:
        fs.mkdirs(old.getParent())
        if not fs.rename(target, old):
            raise OSError(f"cannot move {path} aside")
    if not fs.rename(make(staged), target):
        if had:
            fs.rename(old, target)
        raise OSError(f"cannot put {staged} in place of {path}")
    if had and path in _placed:
        fs.delete(old, True)
    _placed.add(path)


def _partitions(fs, folder) -> list:
    """The innermost ``column=value`` folders below ``folder``."""
    inner = [s.getPath() for s in fs.listStatus(folder) if s.isDirectory() and "=" in s.getPath().getName()]
    return [leaf for path in inner for leaf in _partitions(fs, path)] if inner else [folder]


def put_partitions_in_place(spark: SparkSession, staged: str, path: str, marker: str) -> list[str]:
    """Put every partition of the finished table ``staged`` in place of the same partition of
    the table at ``path``, and leave the files of all other partitions alone.

    The table's completion ``marker`` goes first, as the table is no longer what it vouches
    for. Returns the partitions. If this stops part way, repeat the write.
    """
    fs, root = _fs_and_path(spark, staged)
    old, make = replaced_path(path), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.exists(make(f"{path}/{marker}")):
        fs.mkdirs(make(old))
        fs.rename(make(f"{path}/{marker}"), make(f"{old}/{marker}"))
    top = fs.getFileStatus(root).getPath()
    found = [str(top.toUri().relativize(leaf.toUri()).getPath()).rstrip("/") for leaf in _partitions(fs, top) if leaf != top]
    for part in found:
        put_in_place(spark, f"{staged}/{part}", f"{path}/{part}", f"{old}/{part}")
    return sorted(found)


def discard(spark: SparkSession, staged: str) -> None:
    """Delete a folder from ``staging_path`` whose write failed."""
    fs, path = _fs_and_path(spark, staged)
    fs.delete(path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small UTF-8 file."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small UTF-8 file, or None when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
