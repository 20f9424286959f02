"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work on any Hadoop-compatible store (local disk, HDFS, object stores) because they go
through the same FileSystem classes Spark uses for its own reads and writes.  Only metadata
calls and tiny marker files pass through the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool, int, int]]:
    """(name, is_dir, length, modification_time) of the direct children of ``path``."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [
        (s.getPath().getName(), bool(s.isDirectory()), int(s.getLen()), int(s.getModificationTime()))
        for s in fs.listStatus(p)
    ]


def files_under(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification_time) of every file below ``path`` (or ``path`` itself)."""
    fs = _fs(spark, path)
    it = fs.listFiles(_path(spark, path), True)
    out = []
    while it.hasNext():
        s = it.next()
        out.append((str(s.getPath().toString()), int(s.getLen()), int(s.getModificationTime())))
    return sorted(out)


def summary(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """(total length, number of files, modification time) of a file or folder, in three calls
    however many files it holds."""
    fs, p = _fs(spark, path), _path(spark, path)
    content = fs.getContentSummary(p)
    return int(content.getLength()), int(content.getFileCount()), int(fs.getFileStatus(p).getModificationTime())


def last_modified(spark: SparkSession, path: str) -> dt.datetime:
    """When a file or folder, or any file below it, was last modified (UTC, without zone)."""
    latest = max([summary(spark, path)[2], *[modified for _, _, modified in files_under(spark, path)]])
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=latest)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file once: written aside, then renamed into place."""
    fs = _fs(spark, path)
    target = _path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    tmp = _path(spark, path + ".inprogress")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fs.rename(tmp, target)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = _jvm(spark).java.io.BufferedReader(
        _jvm(spark).java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file with its line end, without reading the rest."""
    stream = _fs(spark, path).open(_path(spark, path))
    line = b""
    while b"\n" not in line and (more := bytes(stream.readNBytes(1 << 14))):
        line += more
    stream.close()
    head, end, _ = line.partition(b"\n")
    return (head + end).decode("utf-8")


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` (scheme and authority added)."""
    fs = _fs(spark, path)
    return str(fs.makeQualified(_path(spark, path)).toString())


def is_file(spark: SparkSession, path: str) -> bool:
    fs = _fs(spark, path)
    p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
