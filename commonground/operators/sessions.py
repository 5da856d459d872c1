"""Sessions: an author's comments without a long gap between them.

Sessions are put together from parts. A part is what an author wrote within
one day without a gap, and has its first and last second, its number of
comments and its communities. Parts of any origin can be merged, so a stored
part never has to be taken apart again when late comments arrive.

An author's day has at most as many parts as seconds before it is merged, and
48 of half an hour afterwards. So the passes in order of time stay small for
an account that writes a third of all comments, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

GAP = 1800
DAY = 86400
PART_SCHEMA = "author string, day bigint, started bigint, ended bigint, comments bigint, communities array<string>"


def visits(comments: DataFrame) -> DataFrame:
    """One part, plus its comment's ``id``, for each author and comment; crawls of the same comment are one.

    Rows without an author or a time are left out. A comment without an id
    extends a session, but isn't counted.
    """
    rows = comments.where(F.col("author").isNotNull() & F.col("created_utc").isNotNull())
    found = rows.groupBy("author", "id", "created_utc").agg(F.collect_set("subreddit").alias("communities"))
    day = F.floor(F.col("created_utc") / DAY)
    return found.select("author", "id", day.alias("day"), F.col("created_utc").alias("started"), F.col("created_utc").alias("ended"), F.col("id").isNotNull().cast("bigint").alias("comments"), "communities")


def _opening(by_time: WindowSpec, gap: int) -> Column:
    """The start of the session that a part belongs to, among the parts of a window."""
    before = F.max("ended").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    return F.when(before.isNull() | (F.col("started") - before >= gap), F.col("started"))


def _with_opening(parts: DataFrame, keys: list[str], gap: int) -> DataFrame:
    by_time = Window.partitionBy(*keys).orderBy("started", "ended")
    opened = parts.withColumn("opening", _opening(by_time, gap))
    return opened.withColumn("opening", F.last("opening", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def merged_parts(parts: DataFrame, gap: int = GAP) -> DataFrame:
    """``parts`` with those of the same author and day merged that lie less than ``gap`` seconds apart."""
    every = F.array_distinct(F.flatten(F.collect_set("communities"))).alias("communities")
    comments = F.sum("comments").alias("comments")
    moments = parts.groupBy("author", "day", "started", "ended").agg(comments, every)
    merged = _with_opening(moments, ["author", "day"], gap).groupBy("author", "day", F.col("opening").alias("started"))
    return merged.agg(F.max("ended").alias("ended"), comments, every)


def sessions(parts: DataFrame, gap: int = GAP) -> DataFrame:
    """author, session_start, session_end, comments and communities of every session, across days."""
    merged = merged_parts(parts, gap)
    openings = _with_opening(merged.select("author", "started", "ended"), ["author"], gap).select("author", "started", F.col("opening").alias("session_start"))
    single = merged.join(openings, ["author", "started"]).select("author", "session_start", "ended", "comments", F.posexplode_outer("communities").alias("at", "community"))
    return single.groupBy("author", "session_start").agg(
        F.max("ended").alias("session_end"),
        F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col("comments")).otherwise(0)).alias("comments"),
        F.countDistinct("community").alias("communities"),
    )
