"""Applying the re-crawl feed as a stream to the stored comment table.

The stored table is the archive's latest versions plus a change log: each
micro-batch of the feed is stored as a run and, every ``compact_every``
batches, runs are merged into a longer one that keeps the latest version of
each id. The large table is never rewritten. The current table is both
together, per id the version retrieved last (a feed row
beats an archive row on a tie, a higher update_seq beats a lower one).
Because that merge is a maximum, arrival order, redelivery, late rows and
replays of a batch all leave the result unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commonground.operators import dedup as D
from commonground.schema import COMMENT_COLUMNS, UPDATE_SCHEMA
from commonground.session import run_folder
from commonground.sources.folders import MARKER, replace_folder
from commonground.sources.tables import read_comments, table_path
from commonground.streaming.common import path_exists, read_run, read_runs, run_to_end, stream_table, write_run

SNAPSHOT_SCHEMA = T.StructType(list(UPDATE_SCHEMA.fields) + [T.StructField("source", T.IntegerType())])


def _as_candidates(df: DataFrame, source: int) -> DataFrame:
    seq = F.col("update_seq") if "update_seq" in df.columns else F.lit(-1).cast("bigint")
    return df.select(seq.cast("bigint").alias("update_seq"), *COMMENT_COLUMNS, F.lit(source).alias("source"))


def _latest(candidates: DataFrame) -> DataFrame:
    return D.latest_versions(candidates, order=("retrieved_on", "source", "update_seq"))


def init_table(spark: SparkSession, archive: DataFrame, root: str) -> None:
    """Writes the starting snapshot from the archive (its latest version per id)."""
    if not path_exists(spark, f"{root}/base/{MARKER}"):
        start = _latest(_as_candidates(archive, 0))
        replace_folder(spark, f"{root}/base", start.write.mode("overwrite").parquet)


def _state(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """Candidates of the table: the archive's versions and those of the first ``batches`` feed batches."""
    base = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{root}/base")
    return base.unionByName(read_runs(spark, f"{root}/changes", SNAPSHOT_SCHEMA, batches))


def apply_batch(feed: DataFrame, batch_id: int, root: str, compact_every: int = 20) -> None:
    """Stores one feed batch."""
    write_run(_latest(_as_candidates(feed, 1)), f"{root}/changes", batch_id, _latest, compact_every)


def start(feed: DataFrame, root: str, compact_every: int = 20, trigger: dict | None = None):
    """Starts applying ``feed`` (a streaming DataFrame of comment_updates rows)."""
    writer = (
        feed.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, bid: apply_batch(df, bid, root, compact_every))
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def replaced_versions(spark: SparkSession, root: str, batch_id: int, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``columns`` of the comments that a stored feed batch names: as they were before it, and as they are after it.

    An id that was unknown before is only in the second.
    """
    order = ["retrieved_on", "source", "update_seq"]
    fresh = read_run(spark, f"{root}/changes", SNAPSHOT_SCHEMA, batch_id).select("id", *order, *columns)
    earlier = _state(spark, root, batch_id).select("id", *order, *columns)
    named = fresh.select(F.col("id").alias("named")).distinct()
    before = _latest(earlier.join(named, F.col("id").eqNullSafe(F.col("named")), "left_semi"))
    return before.select(*columns), _latest(before.unionByName(fresh)).select(*columns)


def current(spark: SparkSession, root: str) -> DataFrame:
    """The comment table after every committed feed batch."""
    return _latest(_state(spark, root)).select(*COMMENT_COLUMNS)


def streaming_comment_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streams the re-crawl feed into the comment table and returns the result."""
    root = root or run_folder(spark, "streaming_comment_upsert")
    init_table(spark, read_comments(spark, data_dir), root)
    feed = stream_table(spark, table_path(data_dir, "comment_updates"), UPDATE_SCHEMA)
    run_to_end(start(feed, root))
    return current(spark, root)

