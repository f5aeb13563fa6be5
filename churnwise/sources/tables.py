"""Scans with declared schemas.

Raw invoice lines may arrive as several Parquet or CSV parts; they are read
by column name into the eight declared columns, appended with every row
kept, and their text and missing values normalised.
"""

from __future__ import annotations

import os
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.schemas import RAW_LINES, TABLE_SCHEMAS

TEXT_COLUMNS = ("invoice", "stock_code", "description", "country")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the named tables below ``root`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def snake_case(name: str) -> str:
    """``StockCode`` -> ``stock_code``, ``Customer ID`` -> ``customer_id``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def union_parts(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def normalize_raw_lines(df: DataFrame) -> DataFrame:
    """Trim spaces and tabs from text, turn empty text and NaN prices into null."""
    cols = []
    for field in RAW_LINES.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in TEXT_COLUMNS:
            trimmed = F.expr(f"trim(BOTH ' \\t' FROM {field.name})")
            c = F.nullif(trimmed, F.lit(""))
        elif field.name == "price":
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_raw_lines(spark: SparkSession, paths, fmt: str = "parquet") -> DataFrame:
    """Read raw invoice-line files with the declared schema and normalise them.

    ``paths`` is one path or a list; each part is read by column name and the
    parts are appended, so files with columns in another order still line up.
    CSV parts must carry a header; their headers may use other spellings such
    as ``StockCode`` or ``Customer ID``.
    """
    if isinstance(paths, str):
        paths = [paths]
    parts = []
    for path in paths:
        if fmt == "parquet":
            part = spark.read.schema(RAW_LINES).parquet(path)
        elif fmt == "csv":
            header = spark.read.option("header", True).csv(path).columns
            mapping = {h: snake_case(h) for h in header}
            schema_by_name = {f.name: f.dataType for f in RAW_LINES.fields}
            part = (
                spark.read.option("header", True)
                .option("mode", "FAILFAST")
                .option("escape", '"')
                .schema(",".join(f"`{h}` STRING" for h in header))
                .csv(path)
            )
            part = part.select(
                *[
                    F.col(f"`{h}`").cast(schema_by_name[mapping[h]]).alias(mapping[h])
                    for h in header
                    if mapping[h] in schema_by_name
                ]
            )
        else:
            raise ValueError(f"unsupported raw format: {fmt}")
        parts.append(part)
    return normalize_raw_lines(spread_input(union_parts(*parts)))


def spread_input(df: DataFrame) -> DataFrame:
    """Round-robin a small scan, with splits for less than half of the session's cores.

    Spark cuts larger inputs into about one split per core or more; they are left
    alone, because this shuffles every row.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
