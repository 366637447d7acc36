"""Folder listing through Hadoop's FileSystem API, so the same code works on
local disks, HDFS and object stores."""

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


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (none if it is absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of all entries of ``path``, hidden ones included."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one visible data file."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            return True
    return False


def has_files_below(spark: SparkSession, path: str) -> bool:
    """True when the folder or any folder below it holds a visible file."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """A written folder counts once its commit marker ``_SUCCESS`` exists."""
    return exists(spark, f"{path}/_SUCCESS")


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder.  Only for folders that the caller made itself in this run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (used for schema markers)."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Let a small text file appear whole or not at all; it must not exist yet."""
    draft = f"{path.rsplit('/', 1)[0]}/_draft_{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath) or not fs.rename(_fs_and_path(spark, draft)[1], hpath):
        raise FileExistsError(f"{path} was written by another job meanwhile")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
