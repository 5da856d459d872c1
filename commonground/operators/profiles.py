"""Summaries per community, author and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commonground.functions.columns import month_index_of, month_label
from commonground.operators import pairs as P


def community_profile(comments: DataFrame, threshold: int = 3) -> DataFrame:
    """comments, distinct and active authors, first/last time and mean score per community.

    Built from the (community, author) membership table so that distinct and
    active authors need no second pass over the comments.
    """
    rows = comments.where(F.col("subreddit").isNotNull())
    members = rows.groupBy("subreddit", "author").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("created_utc").alias("first_created"),
        F.max("created_utc").alias("last_created"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("score_n"),
    )
    totals = Window.partitionBy("author")
    members = members.withColumn(
        "author_total", F.when(F.col("author").isNotNull(), F.sum("n").over(totals))
    )
    return members.groupBy("subreddit").agg(
        F.sum("n").cast("bigint").alias("comments"),
        F.count("author").alias("authors"),
        F.count(F.when(F.col("author_total") > threshold, F.lit(1))).alias("active_authors"),
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
        (F.sum("score_sum") / F.sum("score_n")).cast("double").alias("mean_score"),
    )


def author_profile(comments: DataFrame) -> DataFrame:
    """comments, distinct communities, first/last time and total score per author."""
    return (
        comments.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.countDistinct("subreddit").alias("communities"),
            F.min("created_utc").alias("first_created"),
            F.max("created_utc").alias("last_created"),
            F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"),
        )
    )


def community_monthly_sizes(comments: DataFrame) -> DataFrame:
    """Comments and distinct authors per community and UTC month.

    Two aggregations instead of a distinct count: distinct (community, month,
    author) rows first, spread over tasks by all three keys, then a partially
    combined count per (community, month). A community holding a large share
    of all authors is therefore never counted by a single task.
    """
    rows = comments.where(F.col("subreddit").isNotNull()).withColumn("month_idx", month_index_of("created_utc"))
    per_author = rows.groupBy("subreddit", "month_idx", "author").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_author.groupBy("subreddit", "month_idx")
        .agg(F.sum("n").cast("bigint").alias("comments"), F.count("author").alias("authors"))
        .select("subreddit", month_label("month_idx").alias("month"), "comments", "authors")
    )


def community_growth(comments: DataFrame) -> DataFrame:
    """Month-over-month change in comments per community.

    Each month's count is emitted once as "this month" and once as "previous"
    for the following month; one aggregation then aligns the two. The month
    range comes from two scalar subqueries over the monthly counts.
    """
    rows = comments.where(F.col("subreddit").isNotNull()).withColumn("month_idx", month_index_of("created_utc"))
    monthly = rows.groupBy("subreddit", "month_idx").agg(F.count(F.lit(1)).alias("n"))
    cur = monthly.select("subreddit", "month_idx", F.col("n").alias("comments"), F.lit(0).cast("bigint").alias("prev_comments"))
    nxt = monthly.select("subreddit", (F.col("month_idx") + 1).alias("month_idx"), F.lit(0).cast("bigint").alias("comments"), F.col("n").alias("prev_comments"))
    first, last = monthly.agg(F.min("month_idx")).scalar(), monthly.agg(F.max("month_idx")).scalar()
    aligned = (
        cur.unionByName(nxt)
        .groupBy("subreddit", "month_idx")
        .agg(F.sum("comments").alias("comments"), F.sum("prev_comments").alias("prev_comments"))
        .where((F.col("month_idx") > first) & (F.col("month_idx") <= last))
    )
    return aligned.select(
        "subreddit",
        month_label("month_idx").alias("month"),
        F.col("comments").cast("bigint").alias("comments"),
        F.col("prev_comments").cast("bigint").alias("prev_comments"),
        (F.col("comments") - F.col("prev_comments")).cast("bigint").alias("change"),
    )


def author_fanout(comments: DataFrame, threshold: int = 3) -> DataFrame:
    """Active authors with their distinct community count k and comment count."""
    members = P.memberships(comments)
    return (
        members.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("n_communities"), F.sum("n").cast("bigint").alias("comments"))
        .where(F.col("comments") > threshold)
    )


def author_fanout_histogram(comments: DataFrame, threshold: int = 3) -> DataFrame:
    """Active authors per fan-out k, with the k(k-1)/2 pair load of each k."""
    return (
        author_fanout(comments, threshold)
        .groupBy("n_communities")
        .agg(F.count(F.lit(1)).alias("authors"))
        .withColumn("pairs", F.expr("authors * (n_communities * (n_communities - 1) div 2)"))
    )


def author_pair_load(comments: DataFrame, threshold: int = 3) -> DataFrame:
    """Per active author with k >= 2: k, the k(k-1)/2 pairs they add, and their comments."""
    k = F.col("n_communities")
    return (
        author_fanout(comments, threshold)
        .where(k >= 2)
        .select("author", "n_communities", F.expr("n_communities * (n_communities - 1) div 2").alias("pairs"), "comments")
    )


def author_retention(comments: DataFrame) -> DataFrame:
    """Per community and month: distinct authors, and how many post there again the next month.

    Months whose following calendar month is past the archive's last month are
    left out, since their retention is not yet known.
    """
    rows = comments.where(F.col("subreddit").isNotNull() & F.col("author").isNotNull())
    seen = rows.select("subreddit", "author", month_index_of("created_utc").alias("month_idx")).distinct()
    nxt = seen.select("subreddit", "author", (F.col("month_idx") - 1).alias("month_idx"), F.lit(1).alias("back"))
    last = seen.agg(F.max("month_idx")).scalar()
    joined = seen.where(F.col("month_idx") < last).join(nxt, ["subreddit", "author", "month_idx"], "left")
    return (
        joined.groupBy("subreddit", "month_idx")
        .agg(F.count(F.lit(1)).alias("authors"), F.count("back").alias("retained"))
        .select(
            "subreddit",
            month_label("month_idx").alias("month"),
            "authors",
            "retained",
            (F.col("retained") / F.col("authors")).alias("retention"),
        )
    )
