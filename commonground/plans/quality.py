"""Data-quality jobs: duplicates, versions, nulls, spellings and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.functions.columns import month_of
from commonground.operators import dedup as D
from commonground.schema import COMMENT_COLUMNS, COMMENT_SCHEMA
from commonground.session import run_folder
from commonground.sources.sinks import read_parquet, save_parquet
from commonground.sources.tables import read_comment_updates, read_comments, read_communities


def comment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comment id: its most recently retrieved version."""
    return D.latest_versions(read_comments(spark, data_dir)).select(*COMMENT_COLUMNS)


COMMENT_DEDUP_SQL = """
SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
"""


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that occur in more than one row, with rows, versions and retrieval range."""
    return D.duplicate_report(read_comments(spark, data_dir))


EXACT_DUPLICATE_REPORT_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT retrieved_on) AS versions,
       min(retrieved_on) AS first_retrieved, max(retrieved_on) AS last_retrieved
FROM comments GROUP BY id HAVING count(*) >= 2
"""


def comment_upsert(spark: SparkSession, data_dir: str, table: str | None = None, merged_before: str | None = None) -> DataFrame:
    """Merges the re-crawl feed into the comment table and returns the stored result.

    ``merged_before`` names the result of an earlier merge, to which the feed
    is then applied; without it the feed is applied to the original archive.
    The merged table is written to a new folder (never over the table being
    read), so a stopped run leaves the previous table intact and a rerun
    recomputes the same result; merging the same feed again changes nothing.
    """
    if table is not None and table == merged_before:
        raise ValueError("a merge needs a folder of its own; the earlier result stays as it is")
    before = read_parquet(spark, merged_before, COMMENT_SCHEMA) if merged_before else read_comments(spark, data_dir)
    merged = D.merge_versions(before, read_comment_updates(spark, data_dir))
    return save_parquet(spark, merged, table or run_folder(spark, "comment_upsert"))


COMMENT_UPSERT_SQL = """
WITH c AS (
  SELECT *, 0 AS src, -1 AS seq FROM comments
  UNION ALL
  SELECT * EXCLUDE (update_seq), 1 AS src, update_seq AS seq FROM comment_updates)
SELECT * EXCLUDE (src, seq) FROM c
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, src DESC, seq DESC) = 1
"""


def comment_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every comment column per month of posting.

    One aggregation computes all 20 null counts per month; ``unpivot`` then
    turns the wide row into one row per column.
    """
    rows = read_comments(spark, data_dir).withColumn("month", month_of("created_utc"))
    wide = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"nulls_{c}") for c in COMMENT_COLUMNS],
    )
    long = wide.unpivot(["month", "rows"], [f"nulls_{c}" for c in COMMENT_COLUMNS], "column_key", "nulls")
    return long.select("month", F.substring("column_key", 7, 64).alias("column_name"), "rows", "nulls")


COMMENT_NULL_PROFILE_SQL = (
    "WITH m AS (SELECT strftime(epoch_ms(created_utc * 1000), '%Y-%m') AS month, * FROM comments)\n"
    + "\nUNION ALL\n".join(
        f"SELECT month, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls FROM m GROUP BY month"
        for c in COMMENT_COLUMNS
    )
)


def community_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community ids seen with more than one exact name spelling."""
    rows = read_comments(spark, data_dir).where(F.col("subreddit_id").isNotNull() & F.col("subreddit").isNotNull())
    per_name = rows.groupBy("subreddit_id", "subreddit").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_name.groupBy("subreddit_id")
        .agg(F.sort_array(F.collect_list("subreddit")).alias("names"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.size("names") >= 2)
    )


COMMUNITY_ID_CONFLICTS_SQL = """
SELECT subreddit_id, list_sort(list(DISTINCT subreddit)) AS names, count(*) AS rows
FROM comments WHERE subreddit_id IS NOT NULL AND subreddit IS NOT NULL
GROUP BY subreddit_id HAVING count(DISTINCT subreddit) >= 2
"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per catalogued community, plus ids used but not catalogued."""
    used = (
        read_comments(spark, data_dir)
        .where(F.col("subreddit_id").isNotNull())
        .groupBy("subreddit_id")
        .agg(F.count(F.lit(1)).alias("comments"), F.countDistinct("subreddit").alias("distinct_names"))
    )
    catalog = read_communities(spark, data_dir).select("subreddit_id", F.col("subreddit").alias("catalog_name"))
    joined = catalog.join(used, "subreddit_id", "full_outer")
    return joined.select(
        "subreddit_id",
        F.col("catalog_name").isNotNull().alias("in_catalog"),
        "catalog_name",
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        F.coalesce("distinct_names", F.lit(0)).cast("bigint").alias("distinct_names"),
    )


CATALOG_COVERAGE_SQL = """
WITH used AS (
  SELECT subreddit_id, count(*) AS comments, count(DISTINCT subreddit) AS distinct_names
  FROM comments WHERE subreddit_id IS NOT NULL GROUP BY subreddit_id)
SELECT coalesce(c.subreddit_id, u.subreddit_id) AS subreddit_id, c.subreddit_id IS NOT NULL AS in_catalog,
       c.subreddit AS catalog_name, coalesce(u.comments, 0) AS comments,
       coalesce(u.distinct_names, 0) AS distinct_names
FROM communities c FULL OUTER JOIN used u ON c.subreddit_id = u.subreddit_id
"""
