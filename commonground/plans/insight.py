"""Jobs that describe communities: what they talk about, and how their authors come and go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.operators import periods as P
from commonground.operators import terms as W
from commonground.session import run_folder
from commonground.sources.tables import read_comments

REMOVED_TEXTS = ["[deleted]", "[removed]"]


def community_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each community's comments apart from the rest of the archive."""
    rows = read_comments(spark, data_dir).where(F.col("subreddit").isNotNull() & F.col("body").isNotNull() & ~F.col("body").isin(REMOVED_TEXTS))
    return W.distinctive_words(rows, "subreddit", "body", k)


COMMUNITY_TERMS_SQL = r"""
WITH texts AS (
  SELECT subreddit, list_distinct(regexp_extract_all(
           replace(replace(replace(lower(body), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '[\pL\pN][\pL\pM\pN]*')) AS words
  FROM comments WHERE subreddit IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')),
sizes AS (SELECT subreddit, count(*) AS n, sum(count(*)) OVER () AS total FROM texts GROUP BY subreddit),
counts AS (SELECT subreddit, word, count(*) AS x FROM (SELECT subreddit, unnest(words) AS word FROM texts) GROUP BY subreddit, word),
cells AS (
  SELECT subreddit, word, CAST(x AS DOUBLE) AS x, CAST(n AS DOUBLE) AS n, CAST(total AS DOUBLE) AS t,
         CAST(sum(x) OVER (PARTITION BY word) AS DOUBLE) AS k
  FROM counts JOIN sizes USING (subreddit)),
scored AS (
  SELECT subreddit, word, CAST(x AS BIGINT) AS comments, 2 * (
           x * ln(x * t / (n * k))
           + CASE WHEN n > x THEN (n - x) * ln((n - x) * t / (n * (t - k))) ELSE 0 END
           + CASE WHEN k > x THEN (k - x) * ln((k - x) * t / ((t - n) * k)) ELSE 0 END
           + CASE WHEN t - n - k + x > 0 THEN (t - n - k + x) * ln((t - n - k + x) * t / ((t - n) * (t - k))) ELSE 0 END) AS score
  FROM cells WHERE x * t > k * n)
SELECT subreddit, word, CAST(row_number() OVER (PARTITION BY subreddit ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank, comments, score
FROM scored QUALIFY rank <= 10
"""


def community_flows(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """How many active authors changed their home community, stayed, arrived or left, month by month."""
    return P.home_changes(read_comments(spark, data_dir), threshold)


COMMUNITY_FLOWS_SQL = """
WITH kept AS (
  SELECT author, subreddit, date_trunc('month', epoch_ms(created_utc * 1000)) AS m
  FROM comments WHERE subreddit IS NOT NULL AND author IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY author) > 3),
homes AS (
  SELECT author, m, subreddit AS home FROM kept GROUP BY author, m, subreddit
  QUALIFY row_number() OVER (PARTITION BY author, m ORDER BY count(*) DESC, subreddit) = 1),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM kept) + INTERVAL 1 MONTH, (SELECT max(m) FROM kept), INTERVAL 1 MONTH)) AS m),
authors AS (SELECT DISTINCT author FROM kept)
SELECT strftime(months.m, '%Y-%m') AS month, b.home AS from_community, n.home AS to_community, count(*) AS authors
FROM months CROSS JOIN authors a
LEFT JOIN homes b ON b.author = a.author AND b.m + INTERVAL 1 MONTH = months.m
LEFT JOIN homes n ON n.author = a.author AND n.m = months.m
WHERE b.home IS NOT NULL OR n.home IS NOT NULL
GROUP BY ALL
"""


def authors_by_period(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Approximate authors of each community in the week and the four weeks that end with each day.

    The answers come from daily summaries stored at ``table``, where later
    batches of comments can be added, see :func:`~commonground.operators.periods.add_daily_authors`.
    """
    table = table or f"{run_folder(spark, 'authors_by_period')}/daily"
    P.add_daily_authors(spark, read_comments(spark, data_dir), table, "archive")
    return P.trailing_authors(P.daily_authors(spark, table))


# Exact counts; the job's estimates may differ by 5% from 100 authors on.
AUTHORS_BY_PERIOD_SQL = """
WITH daily AS (
  SELECT DISTINCT subreddit, author, CAST(epoch_ms(created_utc * 1000) AS DATE) AS day
  FROM comments WHERE subreddit IS NOT NULL AND author IS NOT NULL),
latest AS (SELECT max(day) AS latest FROM daily)
SELECT subreddit, CAST(day + CAST(later.d AS INTEGER) AS DATE) AS last_day, days, CAST(count(DISTINCT author) AS DOUBLE) AS authors_estimate
FROM daily, latest, (VALUES (7), (28)) AS p(days), range(0, 28) AS later(d)
WHERE later.d < days AND day + CAST(later.d AS INTEGER) <= latest
GROUP BY ALL
"""
