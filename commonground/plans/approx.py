"""Approximate jobs for dashboards and threshold tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.operators import pairs as P
from commonground.operators import sketches as S
from commonground.sources.tables import read_comments

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_authors(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct authors per community from one HLL sketch each."""
    rows = read_comments(spark, data_dir).where(F.col("subreddit").isNotNull())
    return S.distinct_estimate(rows, "subreddit", "author", lg_k).withColumnRenamed("estimate", "authors_estimate")


def approx_activity_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of comments per author, to choose an activity threshold."""
    rows = read_comments(spark, data_dir).where(F.col("subreddit").isNotNull() & F.col("author").isNotNull())
    per_author = rows.groupBy("author").agg(F.count(F.lit(1)).alias("c"))
    return S.quantiles(per_author, "c", QUANTILES, accuracy)


def approx_overlap_minhash(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """Approximate Jaccard of active-author sets for strongly overlapping pairs."""
    active = P.active_members(P.memberships(read_comments(spark, data_dir)), threshold)
    return S.minhash_jaccard(active.select("subreddit", "author"))
