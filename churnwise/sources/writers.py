"""Sinks for the retention tables. Every writer overwrites, so a rerun after a stop
replaces partial output with the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators.cleaning import CLEAN_COLUMNS
from churnwise.schemas import CLEAN_LINES, CUSTOMER_FEATURES, CUSTOMER_SEGMENTS, SEGMENT_PROFILES

CUSTOMER_TABLES = {"features": CUSTOMER_FEATURES, "segments": CUSTOMER_SEGMENTS, "profiles": SEGMENT_PROFILES}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Quoted CSV with a header (every field quoted, quotes escaped by doubling)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("compression", compression)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def write_clean_transactions(clean: DataFrame, path: str) -> None:
    """The clean table as Parquet partitioned by year and month, plus a quoted CSV copy (gzip)."""
    clean.write.mode("overwrite").partitionBy("year", "month").parquet(f"{path}/parquet")
    write_csv(clean.select(*CLEAN_COLUMNS), f"{path}/csv", "gzip")


def read_clean_transactions(spark: SparkSession, parquet_path: str) -> DataFrame:
    """Reload the year/month-partitioned clean table with its declared column order and types."""
    return spark.read.schema(CLEAN_LINES).parquet(parquet_path).select(*CLEAN_LINES.names)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reload the CSV copy with the declared schema (never inferred)."""
    return (
        spark.read.schema(CLEAN_LINES)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(f"{path}/csv")
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """A customer-level table (features, segments, profiles, risk) in Parquet or headed CSV."""
    if fmt == "csv":
        write_csv(df, path)
    else:
        df.write.mode("overwrite").parquet(path)


def read_customer_table(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Reload a features, segments or profiles table with its declared schema."""
    schema = CUSTOMER_TABLES[kind]
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path)
        )
    return spark.read.schema(schema).parquet(path)
