"""Readers for the archive tables, always with a declared schema.

Each table lives in ``<data_dir>/<name>.parquet``. Declaring the schema skips
inference and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from commonground.schema import CATALOG_SCHEMA, COMMENT_SCHEMA, LINE_SCHEMA, UPDATE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment archive: one row per record read from the dumps."""
    return read_table(spark, table_path(data_dir, "comments"), COMMENT_SCHEMA)


def read_comment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The re-crawl feed: full new versions of comments, with a feed offset."""
    return read_table(spark, table_path(data_dir, "comment_updates"), UPDATE_SCHEMA)


def read_comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON Lines of the monthly dump files, one row per line."""
    return read_table(spark, table_path(data_dir, "comment_lines"), LINE_SCHEMA)


def read_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community catalogue."""
    return read_table(spark, table_path(data_dir, "communities"), CATALOG_SCHEMA)
