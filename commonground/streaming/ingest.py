"""Continuous ingest of dump lines into the typed, month-partitioned comment table.

Two streaming queries read the same arriving files: one appends the typed
comments, the other the quarantined lines, each through Spark's file sink,
which commits every micro-batch exactly once in its ``_spark_metadata`` log.
Readers of the table see only committed files, so a stop at any point and a
restart leave every line exactly once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.plans.ingest import INGEST_SCHEMA
from commonground.schema import INGEST_COLUMNS, LINE_SCHEMA
from commonground.session import run_folder
from commonground.sources import jsonlines as J
from commonground.sources.tables import table_path
from commonground.streaming.common import run_to_end, stream_table


def start(lines: DataFrame, table: str, quarantine: str, checkpoints: str, trigger: dict | None = None):
    """Starts both sinks over ``lines`` (a streaming DataFrame of dump lines)."""
    trig = trigger or {"availableNow": True}
    typed = (
        J.typed_comments(lines)
        .writeStream.format("parquet")
        .partitionBy("dump_month")
        .option("checkpointLocation", f"{checkpoints}/comments")
        .trigger(**trig)
        .start(table)
    )
    bad = (
        J.quarantined_lines(lines)
        .withColumn("dump_month", J.dump_month())
        .writeStream.format("parquet")
        .partitionBy("dump_month")
        .option("checkpointLocation", f"{checkpoints}/quarantine")
        .trigger(**trig)
        .start(quarantine)
    )
    return typed, bad


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(INGEST_SCHEMA).parquet(table).select(*INGEST_COLUMNS)


def streaming_dump_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streams the dump lines to completion and returns the typed comment table."""
    root = root or run_folder(spark, "streaming_dump_ingest")
    lines = stream_table(spark, table_path(data_dir, "comment_lines"), LINE_SCHEMA)
    for query in start(lines, f"{root}/comments", f"{root}/quarantine", f"{root}/checkpoints"):
        run_to_end(query)
    return read_table(spark, f"{root}/comments")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine").select("dump_file", "line_number", "line", "reason", F.col("dump_month").cast("string"))
