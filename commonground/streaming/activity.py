"""Running daily activity per community from the comment stream.

Each micro-batch counts its own rows per (community, day, author) and stores
the counts under its batch id; the current answer is their sum. No streaming
state is kept, so memory does not grow with the archive, and a row posted
weeks earlier adds to its own day whenever it arrives. A replayed batch
overwrites its earlier counts. Every ``compact_every`` batches their counts are
merged, and so are merged ones in turn, so there are never many to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commonground.functions.columns import day_of
from commonground.schema import COMMENT_SCHEMA
from commonground.session import run_folder
from commonground.sources.tables import table_path
from commonground.streaming.common import read_runs, run_to_end, stream_table, write_run

KEY_SCHEMA = T.StructType(
    [
        T.StructField("subreddit", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("author", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("subreddit", "day", "author").agg(F.sum("n").alias("n"))


def start(comments: DataFrame, root: str, trigger: dict | None = None, compact_every: int = 20):
    """Starts counting ``comments`` (a streaming DataFrame) into ``root``."""
    rows = comments.where(F.col("subreddit").isNotNull()).select("subreddit", day_of("created_utc").alias("day"), "author")

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("subreddit", "day", "author").agg(F.count(F.lit(1)).alias("n"))
        write_run(counts, f"{root}/keys", batch_id, _summed, compact_every)

    writer = rows.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(store).trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def current(spark: SparkSession, root: str) -> DataFrame:
    """The activity table as of the last committed micro-batch."""
    last = _summed(read_runs(spark, f"{root}/keys", KEY_SCHEMA))
    return last.groupBy("subreddit", "day").agg(
        F.sum("n").cast("bigint").alias("comments"), F.count("author").alias("authors")
    )


def streaming_community_activity(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streams the comment archive to completion and returns the daily activity table."""
    root = root or run_folder(spark, "streaming_community_activity")
    source = stream_table(spark, table_path(data_dir, "comments"), COMMENT_SCHEMA)
    run_to_end(start(source, root))
    return current(spark, root)


STREAMING_COMMUNITY_ACTIVITY_SQL = """
SELECT subreddit, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS comments, count(DISTINCT author) AS authors
FROM comments WHERE subreddit IS NOT NULL GROUP BY ALL
"""
