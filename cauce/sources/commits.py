"""A log of commits: numbered entries that decide which folders of a store count.

A writer first writes its data to new folders, then adds one entry that names every
folder in force. The entry appears whole or not at all, so readers see the state before
or after a write, whatever fails in between.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession


class CommitConflict(RuntimeError):
    """Another writer has committed since this one read the log."""


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def latest(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and content of the newest entry; (0, {}) for a store without any."""
    fs, folder = _file_system(spark, os.path.join(root, "_log"))
    if not fs.exists(folder):
        return 0, {}
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    numbers = [int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()]
    if not numbers:
        return 0, {}
    path = os.path.join(root, "_log", f"{max(numbers):012d}.json")
    stream = _file_system(spark, path)[0].open(_file_system(spark, path)[1])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return max(numbers), json.loads(text)


def commit(spark: SparkSession, root: str, after: int, entry: dict) -> int:
    """Add the entry that follows number ``after``; fails if another one already does."""
    fs, target = _file_system(spark, os.path.join(root, "_log", f"{after + 1:012d}.json"))
    draft = target.getParent().suffix(f"/.{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    out.write(bytearray(json.dumps(entry).encode()))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise CommitConflict(f"{target} exists already")
    return after + 1
