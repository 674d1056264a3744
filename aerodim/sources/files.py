"""Files behind Spark's file system: what a folder holds, first lines, and removal of folders made here.

Everything goes through Hadoop's file system, so any path that Spark reads works.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_made: set[str] = set()


@dataclass(frozen=True)
class StoredFile:
    """A file as it lay there when listed; ``key`` changes when it moves or is written again."""

    path: str
    size: int
    modified_at: dt.datetime

    @property
    def key(self) -> str:
        return f"{self.path}?{self.modified_at.timestamp():.3f}&{self.size}"


def list_files(spark: SparkSession, path: str | Sequence[str]) -> list[StoredFile]:
    """The files that Spark would read from ``path``, by path; their contents are not read."""
    found = spark.read.format("binaryFile").load(path if isinstance(path, str) else list(path))
    rows = found.select("path", "length", F.unix_micros("modificationTime")).collect()
    return sorted((StoredFile(p, n, dt.datetime.fromtimestamp(t / 1e6, dt.timezone.utc)) for p, n, t in rows),
                  key=lambda f: f.path)


def _system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _first_line(spark: SparkSession, path: str) -> str | None:
    system, target = _system(spark, path)
    stream = system.open(target)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(system.getConf()).getCodec(target)
    java = spark._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str | None]:
    """The first line of every file, read from its start only; None for an empty file."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        return list(pool.map(lambda p: _first_line(spark, p), paths))


def new_folder(parent: str, prefix: str = "") -> str:
    """The path of a folder that this process is about to write, and may later remove."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def is_own(path: str) -> bool:
    """Whether ``path`` came from :func:`new_folder` in this process, or lies in such a folder."""
    return any(path == own or path.startswith(f"{own}/") for own in _made)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made (see :func:`is_own`); any other path is an error."""
    if not is_own(path):
        raise ValueError(f"{path} was not written by this process")
    system, target = _system(spark, path)
    system.delete(target, True)
    _made.discard(path)
