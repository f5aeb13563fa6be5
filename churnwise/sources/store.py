"""Stored intermediate tables in the shared folder, one copy per input version.

A derived table (the clean lines, the feature table, trained models) is
stored below the shared folder in a directory keyed by the input folder, the
path, size and time of each input file, the run parameters and the version of
the rules. Every build writes a fresh folder inside it, which counts once Spark
has marked it as complete, so parallel runs never touch each other's files and
a stopped run leaves nothing that could be read.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnwise.session import output_dir

_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()

INPUT_TABLES = ("invoice_lines", "admin_codes", "search_space", "persona_playbook", "profile_requests")

# Raise this whenever a change of rules alters a stored table, so that older copies are no longer read.
RULES_VERSION = 3


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the session's file system (local, HDFS, object store)."""
    p, fs = _fs(spark, path)
    return fs.exists(p)


def input_fingerprint(spark: SparkSession, root: str) -> str:
    """Path, size and modification time of every file of the input tables below ``root``."""
    parts = []
    for name in INPUT_TABLES:
        p, fs = _fs(spark, f"{root}/{name}.parquet")
        if fs.exists(p):
            files = fs.listFiles(p, True)
            while files.hasNext():
                f = files.next()
                parts.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return ";".join(sorted(parts))


def stored_dir(spark: SparkSession, root: str, kind: str, params=None) -> str:
    """The folder for ``kind`` derived from the inputs below ``root`` (and ``params``)."""
    key = hashlib.sha1(f"{root}|{input_fingerprint(spark, root)}|{params!r}|{RULES_VERSION}".encode()).hexdigest()[:16]
    return output_dir(spark, kind, key)


def stored(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    write: Callable[[DataFrame, str], None] | None = None,
    read: Callable[[SparkSession, str], DataFrame] | None = None,
) -> DataFrame:
    """Read the table stored below ``path``, building and writing it first if no complete copy exists."""
    write = write or (lambda df, p: df.write.parquet(p))
    read = read or (lambda s, p: s.read.parquet(p))
    with path_lock(path):
        copy = complete_copy(spark, path)
        if copy is None:
            copy = f"{path}/copy-{uuid.uuid4().hex}"
            write(build(), copy)
    return read(spark, copy)


def complete_copy(spark: SparkSession, path: str) -> str | None:
    """The folder of a completely written copy below ``path``; all copies hold the same rows."""
    p, fs = _fs(spark, f"{path}/copy-*/_SUCCESS")
    done = sorted(str(f.getPath().getParent()) for f in fs.globStatus(p) or ())
    return done[0] if done else None


def path_lock(path: str) -> threading.Lock:
    """One lock per stored path, so concurrent jobs in this process build a table once."""
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(path, threading.Lock())
