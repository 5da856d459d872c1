"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from commonground.sources.folders import MARKER, replace_folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its (Hadoop) file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the table at ``path``: the Parquet files arriving in a folder, or a table of one file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def write_run(df: DataFrame, root: str, batch_id: int, merge: Callable[[DataFrame], DataFrame], factor: int = 20) -> None:
    """Stores a micro-batch's rows as a run, and merges every ``factor`` runs of one length into one of the next.

    A row is rewritten once for each length, not at each merge. A repeated
    batch replaces its own runs and reads those of earlier batches only.
    """
    replace_folder(df.sparkSession, f"{root}/1/{batch_id}", df.write.mode("overwrite").parquet)
    length = 1
    while factor > 1 and (batch_id + 1) % (length * factor) == 0:
        shorter = [f"{root}/{length}/{batch_id - i * length}" for i in range(factor)]
        length *= factor
        merged = merge(df.sparkSession.read.schema(df.schema).parquet(*shorter))
        replace_folder(df.sparkSession, f"{root}/{length}/{batch_id}", merged.select(*df.columns).write.mode("overwrite").parquet)


def read_run(spark: SparkSession, root: str, schema: T.StructType | str, batch_id: int) -> DataFrame:
    """The rows that one micro-batch stored."""
    return spark.read.schema(schema).parquet(f"{root}/1/{batch_id}")


def read_runs(spark: SparkSession, root: str, schema: T.StructType | str, batches: int | None = None) -> DataFrame:
    """Rows of the first ``batches`` micro-batches (default: all), from the fewest runs that hold them."""
    names = lambda path: sorted(int(s.getPath().getName()) for s in _listed(spark, path) if s.getPath().getName().isdigit())
    lengths = names(root)
    if batches is None:
        batches = max(names(f"{root}/1"), default=-1) + 1 if lengths else 0
    found, end = [], 0
    for length in reversed(lengths):
        while end + length <= batches and path_exists(spark, f"{root}/{length}/{end + length - 1}/{MARKER}"):
            end += length
            found.append(f"{root}/{length}/{end - 1}")
    if end < batches:
        raise FileNotFoundError(f"{root} lacks batch {end}")
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def _listed(spark: SparkSession, path: str) -> list:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return list(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)) if path_exists(spark, path) else []


def run_to_end(query) -> None:
    """Waits for an ``availableNow`` query and re-raises its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
