"""Intermediate tables in the folder that the whole cluster shares.

Writing a table cuts lineage: a lost executor costs a re-read, not a recomputation, row
numbers assigned before the write stay what they are, and Spark plans later joins from the
table's real size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

_made: list[str] = []  # parents of the folders that this process asked for
_of_last_step: list[str] = []


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below ``spark.checkpoint.dir`` that no other run uses; removed when the JVM ends.

    Only a session in local mode may leave the setting out; it then gets a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.gettempdir()
    path = f"{base.rstrip('/')}/corpus-{uuid.uuid4().hex}/{name}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getParent()
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    _made.append(str(folder))
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_at_a_time(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``step`` (spark, ...) for a chain in which each step's result is written before the next step is called.

    The tables that a step wrote on the way are then no longer needed, and the next step removes them.
    """

    @wraps(step)
    def run(spark: SparkSession, *args: object) -> DataFrame:
        remove(spark, _of_last_step)
        first = len(_made)
        result = step(spark, *args)
        _of_last_step[:] = _made[first:]
        return result

    return run


def remove(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that ``new_folder`` made for this process."""
    for folder in [f for f in folders if f in _made]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _made.remove(folder)
