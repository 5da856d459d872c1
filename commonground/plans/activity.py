"""Activity jobs: sizes, authors, ranking, samples and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commonground.operators import activity as A
from commonground.operators import profiles as PR
from commonground.operators.overlap import keyed_sample
from commonground.schema import COMMENT_COLUMNS
from commonground.sources.tables import read_comments


def community_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per community over the whole archive; null is its own group."""
    return A.community_counts(read_comments(spark, data_dir))


COMMUNITY_COUNTS_SQL = "SELECT subreddit, count(*) AS comments FROM comments GROUP BY subreddit"


def author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per author among comments that belong to a community."""
    return A.author_counts(read_comments(spark, data_dir))


AUTHOR_COUNTS_SQL = """
SELECT author, count(*) AS comments FROM comments
WHERE subreddit IS NOT NULL AND author IS NOT NULL GROUP BY author
"""


def active_authors(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """Authors whose community comment count exceeds the threshold."""
    return A.active_authors(read_comments(spark, data_dir), threshold)


ACTIVE_AUTHORS_SQL = AUTHOR_COUNTS_SQL + " HAVING count(*) > 3"


def rank_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every community numbered by comments descending, then name ascending."""
    return A.rank_communities(A.community_sizes(read_comments(spark, data_dir)))


RANK_COMMUNITIES_SQL = """
SELECT subreddit, count(*) AS comments,
       CAST(row_number() OVER (ORDER BY count(*) DESC, subreddit) AS INTEGER) AS rank
FROM comments WHERE subreddit IS NOT NULL GROUP BY subreddit
"""


def top_communities(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` communities with the most comments, ranked."""
    return A.top_communities(A.community_sizes(read_comments(spark, data_dir)), n)


TOP_COMMUNITIES_SQL = f"SELECT * FROM ({RANK_COMMUNITIES_SQL}) WHERE rank <= 100"


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null authors per community and non-null bodies per author."""
    return A.non_null_counts(read_comments(spark, data_dir))


NON_NULL_COUNTS_SQL = """
SELECT 'community' AS kind, subreddit AS group_key, count(author) AS n
FROM comments WHERE subreddit IS NOT NULL GROUP BY subreddit
UNION ALL
SELECT 'author' AS kind, author AS group_key, count(body) AS n
FROM comments WHERE author IS NOT NULL GROUP BY author
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-column analysis projection of every comment."""
    return A.project_columns(read_comments(spark, data_dir))


PROJECT_COLUMNS_SQL = "SELECT author, body, created_utc, score, subreddit, subreddit_id FROM comments"


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Repeatable keyed sample of whole comment rows (all copies of an id together)."""
    return keyed_sample(read_comments(spark, data_dir), fraction, seed).select(*COMMENT_COLUMNS)


SAMPLE_ROWS_SQL = """
SELECT * FROM comments
WHERE CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) < 0.5 * 4294967296
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` comments by id, then retrieved_on (a distributed top-n)."""
    return read_comments(spark, data_dir).orderBy("id", "retrieved_on").limit(n)


PREVIEW_ROWS_SQL = "SELECT * FROM comments ORDER BY id, retrieved_on LIMIT 20"


def community_profile(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """One summary row per community."""
    return PR.community_profile(read_comments(spark, data_dir), threshold)


COMMUNITY_PROFILE_SQL = """
WITH kept AS (SELECT * FROM comments WHERE subreddit IS NOT NULL),
active AS (SELECT author FROM kept WHERE author IS NOT NULL GROUP BY author HAVING count(*) > 3)
SELECT subreddit, count(*) AS comments, count(DISTINCT author) AS authors,
       count(DISTINCT CASE WHEN author IN (SELECT author FROM active) THEN author END) AS active_authors,
       min(created_utc) AS first_created, max(created_utc) AS last_created,
       CAST(avg(score) AS DOUBLE) AS mean_score
FROM kept GROUP BY subreddit
"""


def author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per author."""
    return PR.author_profile(read_comments(spark, data_dir))


AUTHOR_PROFILE_SQL = """
SELECT author, count(*) AS comments, count(DISTINCT subreddit) AS communities,
       min(created_utc) AS first_created, max(created_utc) AS last_created,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score
FROM comments WHERE author IS NOT NULL GROUP BY author
"""


def community_monthly_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and distinct authors per community per month of posting."""
    return PR.community_monthly_sizes(read_comments(spark, data_dir))


COMMUNITY_MONTHLY_SIZES_SQL = """
SELECT subreddit, strftime(epoch_ms(created_utc * 1000), '%Y-%m') AS month,
       count(*) AS comments, count(DISTINCT author) AS authors
FROM comments WHERE subreddit IS NOT NULL GROUP BY ALL
"""


def community_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in each community's comment count."""
    return PR.community_growth(read_comments(spark, data_dir))


COMMUNITY_GROWTH_SQL = """
WITH m AS (
  SELECT subreddit,
         CAST(strftime(epoch_ms(created_utc * 1000), '%Y') AS INTEGER) * 12
         + CAST(strftime(epoch_ms(created_utc * 1000), '%m') AS INTEGER) - 1 AS mi
  FROM comments WHERE subreddit IS NOT NULL),
c AS (SELECT subreddit, mi, count(*) AS n FROM m GROUP BY ALL),
keys AS (SELECT subreddit, mi FROM c UNION SELECT subreddit, mi + 1 FROM c)
SELECT k.subreddit, printf('%04d-%02d', k.mi // 12, k.mi % 12 + 1) AS month,
       coalesce(cur.n, 0) AS comments, coalesce(prev.n, 0) AS prev_comments,
       coalesce(cur.n, 0) - coalesce(prev.n, 0) AS change
FROM keys k
LEFT JOIN c cur ON cur.subreddit = k.subreddit AND cur.mi = k.mi
LEFT JOIN c prev ON prev.subreddit = k.subreddit AND prev.mi = k.mi - 1
WHERE k.mi > (SELECT min(mi) FROM m) AND k.mi <= (SELECT max(mi) FROM m)
"""


def author_fanout_histogram(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """Active authors per number of communities k, with their pair load."""
    return PR.author_fanout_histogram(read_comments(spark, data_dir), threshold)


AUTHOR_FANOUT_HISTOGRAM_SQL = """
WITH a AS (
  SELECT author, count(DISTINCT subreddit) AS k FROM comments
  WHERE subreddit IS NOT NULL AND author IS NOT NULL GROUP BY author HAVING count(*) > 3)
SELECT k AS n_communities, count(*) AS authors, CAST(count(*) * k * (k - 1) / 2 AS BIGINT) AS pairs
FROM a GROUP BY k
"""


def author_pair_load(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """Pairs contributed by each active author, to locate skew in the pair step."""
    return PR.author_pair_load(read_comments(spark, data_dir), threshold)


AUTHOR_PAIR_LOAD_SQL = """
SELECT author, count(DISTINCT subreddit) AS n_communities,
       CAST(count(DISTINCT subreddit) * (count(DISTINCT subreddit) - 1) / 2 AS BIGINT) AS pairs,
       count(*) AS comments
FROM comments WHERE subreddit IS NOT NULL AND author IS NOT NULL
GROUP BY author HAVING count(*) > 3 AND count(DISTINCT subreddit) >= 2
"""


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors per community and month, and the share who return the next month."""
    return PR.author_retention(read_comments(spark, data_dir))


AUTHOR_RETENTION_SQL = """
WITH s AS (
  SELECT DISTINCT subreddit, author,
         CAST(strftime(epoch_ms(created_utc * 1000), '%Y') AS INTEGER) * 12
         + CAST(strftime(epoch_ms(created_utc * 1000), '%m') AS INTEGER) - 1 AS m
  FROM comments WHERE subreddit IS NOT NULL AND author IS NOT NULL)
SELECT a.subreddit, printf('%04d-%02d', a.m // 12, a.m % 12 + 1) AS month, count(*) AS authors,
       count(b.author) AS retained, count(b.author) / count(*) AS retention
FROM s a LEFT JOIN s b ON b.subreddit = a.subreddit AND b.author = a.author AND b.m = a.m + 1
WHERE a.m < (SELECT max(m) FROM s)
GROUP BY a.subreddit, a.m
"""
