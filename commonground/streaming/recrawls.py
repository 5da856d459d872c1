"""Comments and their overlap, both kept current while re-crawls arrive.

A re-crawl can replace what was already counted: an author deletes the account,
a comment moves. The feed is applied to the stored comment table as in
:mod:`commonground.streaming.upsert`. For each comment that a batch names, the
version before it is taken back from the stored overlap and the version after
it is added, as a gain or loss of comments per author and community. Comments
whose author and community stay the same cancel out before anything is counted.

Both tables store what a batch changed under its id and derive it from earlier
batches only. A batch that is repeated after a stop replaces its own changes,
so nothing is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.plans.overlap import COMMUNITY_OVERLAP_SQL
from commonground.plans.quality import COMMENT_UPSERT_SQL
from commonground.schema import UPDATE_SCHEMA
from commonground.session import run_folder
from commonground.sources.folders import MARKER
from commonground.sources.tables import read_comments, table_path
from commonground.streaming import overlap, upsert
from commonground.streaming.common import path_exists, run_to_end, stream_table

COUNTED = ["author", "subreddit"]


def _counts(rows: DataFrame, sign: int) -> DataFrame:
    return rows.groupBy(*COUNTED).agg((F.count(F.lit(1)) * sign).alias("n"))


def init_tables(spark: SparkSession, archive: DataFrame, root: str, threshold: int = 3) -> None:
    """Stores the archive's current comments and their overlap, unless they are there."""
    upsert.init_table(spark, archive, f"{root}/comments")
    if not path_exists(spark, f"{root}/overlap/pairs/1/0/{MARKER}"):
        overlap.apply_batch(_counts(current_comments(spark, root), 1), 0, f"{root}/overlap", threshold)


def apply_batch(feed: DataFrame, batch_id: int, root: str, threshold: int = 3, compact_every: int = 20) -> None:
    """Applies one feed batch to the comments, then what it changed to the overlap, whose first batch is the archive."""
    upsert.apply_batch(feed, batch_id, f"{root}/comments", compact_every)
    before, after = upsert.replaced_versions(feed.sparkSession, f"{root}/comments", batch_id, COUNTED)
    change = _counts(before, -1).unionByName(_counts(after, 1)).groupBy(*COUNTED).agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    overlap.apply_batch(change, batch_id + 1, f"{root}/overlap", threshold, compact_every)


def start(feed: DataFrame, root: str, threshold: int = 3, compact_every: int = 20, trigger: dict | None = None):
    """Starts applying ``feed`` (a streaming DataFrame of comment_updates rows) to the tables under ``root``."""
    writer = (
        feed.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, bid: apply_batch(df, bid, root, threshold, compact_every))
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def current_comments(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every comment."""
    return upsert.current(spark, f"{root}/comments")


def current_overlap(spark: SparkSession, root: str) -> DataFrame:
    """The overlap of the current comments (community_overlap columns)."""
    return overlap.current(spark, f"{root}/overlap")


def overlap_under_recrawls(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streams the re-crawl feed into the stored comments and returns the overlap that is left."""
    root = root or run_folder(spark, "overlap_under_recrawls")
    init_tables(spark, read_comments(spark, data_dir), root)
    run_to_end(start(stream_table(spark, table_path(data_dir, "comment_updates"), UPDATE_SCHEMA), root))
    return current_overlap(spark, root)


OVERLAP_UNDER_RECRAWLS_SQL = COMMUNITY_OVERLAP_SQL.replace("FROM comments WHERE", f"FROM ({COMMENT_UPSERT_SQL}) WHERE")
