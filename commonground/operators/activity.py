"""Counting and selecting: community sizes, author activity, top communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonground.operators.ranking import global_rank, top_k
from commonground.session import checkpointed

HOT_SHARE = 0.001  # authors above this share of all comments number fewer than its inverse


def size_order(community: str = "subreddit") -> list:
    """Comments descending, then name ascending in code-point order."""
    return [F.col("comments").desc(), F.col(community).asc()]


def project_columns(comments: DataFrame, columns=("author", "body", "created_utc", "score", "subreddit", "subreddit_id")) -> DataFrame:
    """Narrows the archive to the analysis projection (pruned at the scan)."""
    return comments.select(*columns)


def community_counts(comments: DataFrame, community: str = "subreddit") -> DataFrame:
    """Comments per community; a null community is its own group."""
    return comments.groupBy(community).agg(F.count(F.lit(1)).alias("comments"))


def community_sizes(comments: DataFrame, community: str = "subreddit") -> DataFrame:
    """Comments per non-null community."""
    return community_counts(comments.where(F.col(community).isNotNull()), community)


def author_counts(comments: DataFrame, author: str = "author", community: str = "subreddit") -> DataFrame:
    """Comments per non-null author among comments that belong to a community."""
    return (
        comments.where(F.col(community).isNotNull() & F.col(author).isNotNull())
        .groupBy(author)
        .agg(F.count(F.lit(1)).alias("comments"))
    )


def active_authors(comments: DataFrame, threshold: int = 3, author: str = "author", community: str = "subreddit") -> DataFrame:
    """Authors with strictly more than ``threshold`` community comments."""
    return author_counts(comments, author, community).where(F.col("comments") > threshold)


def filter_by_active_authors(comments: DataFrame, threshold: int = 3, author: str = "author", community: str = "subreddit") -> DataFrame:
    """Every community comment written by an active author.

    Authors who wrote more than ``HOT_SHARE`` of the comments are fewer than a
    thousand, whatever the archive's size. They are broadcast, so their
    comments stay where they were read; only the others' comments are shuffled.
    """
    rows = comments.where(F.col(community).isNotNull())
    active = checkpointed(active_authors(comments, threshold, author, community))
    is_hot = F.col("comments") > HOT_SHARE * active.agg(F.sum("comments")).scalar()
    hot = F.broadcast(active.where(is_hot).select(author))
    others = rows.join(hot, author, "left_anti").join(active.where(~is_hot).select(author), author, "left_semi")
    return rows.join(hot, author, "left_semi").unionByName(others)


def filter_by_communities(comments: DataFrame, selected: DataFrame | None, community: str = "subreddit") -> DataFrame:
    """Keeps comments whose community is in ``selected`` (all non-null ones when None)."""
    rows = comments.where(F.col(community).isNotNull())
    if selected is None:
        return rows
    return rows.join(selected.select(community), community, "left_semi")


def rank_communities(sizes: DataFrame) -> DataFrame:
    """All communities numbered by comments descending, then name ascending."""
    return global_rank(sizes, size_order())


def top_communities(sizes: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest communities with rank 1..n (ties by name)."""
    return top_k(sizes, size_order(), n)


def non_null_counts(comments: DataFrame) -> DataFrame:
    """Non-null authors per community and non-null bodies per author."""
    per_community = (
        comments.where(F.col("subreddit").isNotNull())
        .groupBy(F.col("subreddit").alias("group_key"))
        .agg(F.count("author").alias("n"))
        .select(F.lit("community").alias("kind"), "group_key", "n")
    )
    per_author = (
        comments.where(F.col("author").isNotNull())
        .groupBy(F.col("author").alias("group_key"))
        .agg(F.count("body").alias("n"))
        .select(F.lit("author").alias("kind"), "group_key", "n")
    )
    return per_community.unionByName(per_author)


def author_communities(active_membership: DataFrame, author: str = "author", community: str = "subreddit") -> DataFrame:
    """Sorted distinct communities per active author, from an active membership table."""
    return active_membership.groupBy(author).agg(
        F.sort_array(F.collect_list(community)).alias("communities"),
        F.count(F.lit(1)).cast("int").alias("n_communities"),
    )
