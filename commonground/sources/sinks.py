"""Result sinks: Parquet and CSV folders, written by the executors.

Each sink checks what it stored against what it computed (row count and a
checksum observed during the write) before returning the stored copy.
Writes replace the target folder, so rerunning a job never appends a second
copy; a folder is only replaced when this library wrote it (see
:mod:`commonground.sources.folders`). Each sink reads its folder back with a declared schema so the
caller can compare what was stored with what was computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commonground.sources.folders import replace_folder

# Quotes are doubled inside values; null is written as \N so that an empty
# string and a null stay distinct; surrounding spaces are kept as they are.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Writes ``df`` to ``path``, replacing an earlier output of this library there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    replace_folder(df.sparkSession, path, writer.parquet)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _fingerprint(df: DataFrame) -> list:
    """Row count and an order-insensitive checksum of every column."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("checksum"),
    ]


def _verified(observation: Observation, back: DataFrame, path: str) -> DataFrame:
    """Compares what the write saw with what the folder holds; raises on any difference."""
    written = observation.get
    stored = back.agg(*_fingerprint(back)).first().asDict()
    if int(written["rows"]) != int(stored["rows"]) or written["checksum"] != stored["checksum"]:
        raise IOError(f"{path}: stored rows differ from the computed result ({written} != {stored})")
    return back


def save_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as a Parquet folder (replacing it), checks it and returns it read back.

    The row count and checksum of the computed rows are observed during the
    write itself, so checking the stored copy costs one scan of the output
    and no recomputation.
    """
    schema = df.schema
    observation = Observation("written")
    write_parquet(df.observe(observation, *_fingerprint(df)), path)
    return _verified(observation, read_parquet(spark, path, schema), path)


def save_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes flat columns as UTF-8 CSV with one header line; returns them read back.

    Quotes inside values are doubled, so names holding commas, quotes or
    non-ASCII characters round-trip unchanged.
    """
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
            raise ValueError(f"CSV holds flat columns only; drop or flatten {field.name!r}")
    schema = df.schema
    observation = Observation("written")
    observed = df.observe(observation, *_fingerprint(df))
    replace_folder(spark, path, observed.write.mode("overwrite").options(**CSV_OPTIONS).csv)
    return _verified(observation, spark.read.schema(schema).options(**CSV_OPTIONS).csv(path), path)
