"""Global positions over a sorted frame, and tables stored once per input version."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from churnwise.operators import cleaning
from churnwise.operators.cleaning import with_position
from churnwise.plans import retail
from churnwise.sources import store


def test_positions_follow_the_sort_on_many_partitions(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 1009).repartition(13)
    ordered = df.orderBy("k", "id")
    got = with_position(ordered, "pos").toPandas().sort_values("pos")
    assert list(got["pos"]) == list(range(1, 5001))
    expected = df.toPandas().sort_values(["k", "id"])["id"].tolist()
    assert got["id"].tolist() == expected


def test_stored_table_is_built_once(spark, tmp_path):
    calls = []

    def build():
        calls.append(1)
        return spark.range(10)

    path = str(tmp_path / "t")
    assert store.stored(spark, path, build).count() == 10
    assert store.stored(spark, path, build).count() == 10
    assert len(calls) == 1


def test_unfinished_copies_are_not_read(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/copy-0")
    assert store.complete_copy(spark, path) is None
    assert store.stored(spark, path, lambda: spark.range(10)).count() == 10
    # A second process that built the same table meanwhile leaves its own whole copy.
    spark.range(10).write.parquet(f"{path}/copy-1")
    assert store.stored(spark, path, lambda: spark.range(0)).count() == 10


def test_new_rules_and_replaced_part_files_get_a_new_folder(spark, tmp_path, monkeypatch):
    root = tmp_path / "tables"
    table = root / "invoice_lines.parquet"
    spark.range(3).coalesce(1).write.parquet(str(table))
    first = store.stored_dir(spark, str(root), "t")
    part = next(table.glob("part-*"))
    os.utime(part, (1, 1))  # same folder time and size, another file time
    second = store.stored_dir(spark, str(root), "t")
    monkeypatch.setattr(store, "RULES_VERSION", store.RULES_VERSION + 1)
    assert len({first, second, store.stored_dir(spark, str(root), "t")}) == 3


def test_fingerprint_changes_with_inputs(spark, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    spark.range(3).write.parquet(str(root / "invoice_lines.parquet"))
    before = store.input_fingerprint(spark, str(root))
    spark.range(30).write.mode("overwrite").parquet(str(root / "invoice_lines.parquet"))
    assert store.input_fingerprint(spark, str(root)) != before


def test_sorted_export_is_compressed_and_in_order(spark, sf001):
    lines = retail.sort_transactions(spark, sf001).orderBy("position").select("customer_id", "stock_code", "invoice").collect()
    folder = retail.job_dir(spark, sf001, "sorted-export")
    parts = sorted(name for name in os.listdir(folder) if name.startswith("part-"))
    assert all(name.endswith(".csv.gz") for name in parts)
    written = [row for name in parts for row in spark.read.option("header", True).csv(f"{folder}/{name}").select("customer_id", "stock_code", "invoice").collect()]
    assert [tuple(row) for row in written] == [(str(c), s, i) for c, s, i in lines]
    assert cleaning.CLEAN_COLUMNS == tuple(spark.read.option("header", True).csv(folder).columns)


def test_stored_lines_are_compressed_well(spark, sf001):
    files = retail.tables(spark, sf001).clean().inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
