"""Authors' sessions from the comment stream, however late a comment arrives.

Each micro-batch stores the parts of sessions that it adds (see
:mod:`commonground.operators.sessions`) and the comments it has seen for the
first time. A comment seen before, in a repeated row or a later crawl, is not
counted again. Reading merges all parts, so a late comment extends a session
or joins two. No streaming state is kept: sessions may last any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.operators import sessions as S
from commonground.schema import COMMENT_SCHEMA
from commonground.session import run_folder
from commonground.sources.tables import table_path
from commonground.streaming.common import read_runs, run_to_end, stream_table, write_run

SEEN_SCHEMA = "day bigint, author string, id string"


def apply_batch(comments: DataFrame, batch_id: int, root: str, gap: int = S.GAP, factor: int = 20) -> None:
    """Stores what one micro-batch adds to the sessions under ``root``."""
    spark = comments.sparkSession
    known = read_runs(spark, f"{root}/seen", SEEN_SCHEMA, batch_id).withColumn("known", F.lit(True))
    found = S.visits(comments).join(known, ["day", "author", "id"], "left")
    added = found.withColumn("comments", F.when(F.col("known"), 0).otherwise(F.col("comments")))
    write_run(S.merged_parts(added, gap), f"{root}/parts", batch_id, lambda parts: S.merged_parts(parts, gap), factor)
    fresh = found.where(F.col("known").isNull() & F.col("id").isNotNull()).select("day", "author", "id")
    write_run(fresh.sort("day", "author"), f"{root}/seen", batch_id, lambda seen: seen.sort("day", "author"), factor)


def start(comments: DataFrame, root: str, gap: int = S.GAP, factor: int = 20, trigger: dict | None = None):
    """Starts following the sessions of ``comments`` (a streaming DataFrame)."""
    writer = (
        comments.select("author", "id", "created_utc", "subreddit")
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, bid: apply_batch(df, bid, root, gap, factor))
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def current(spark: SparkSession, root: str, gap: int = S.GAP) -> DataFrame:
    """All sessions as of the last stored micro-batch."""
    return S.sessions(read_runs(spark, f"{root}/parts", S.PART_SCHEMA), gap)


def author_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streams the comment archive to completion and returns every author's sessions."""
    root = root or run_folder(spark, "author_sessions")
    run_to_end(start(stream_table(spark, table_path(data_dir, "comments"), COMMENT_SCHEMA), root))
    return current(spark, root)


AUTHOR_SESSIONS_SQL = """
WITH visits AS (SELECT author, id, subreddit, created_utc AS t FROM comments WHERE author IS NOT NULL),
marked AS (SELECT *, t - lag(t) OVER (PARTITION BY author ORDER BY t) < 1800 AS goes_on FROM visits),
numbered AS (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY author ORDER BY t ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT author, min(t) AS session_start, max(t) AS session_end, count(DISTINCT id) AS comments, count(DISTINCT subreddit) AS communities
FROM numbered GROUP BY author, session
"""
