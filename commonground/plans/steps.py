"""Step-by-step pair jobs: the intermediate tables of the overlap, each on its own.

They expose what the fused flagship computes inside one plan, for inspection
and for pipelines that need an intermediate table. Every one is built on the
blocked pair generator, so none materialises an author's k^2 pairs in a row;
the k^2-array form exists only as the operator
:func:`commonground.operators.pairs.pair_array` for small inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.operators import activity as A
from commonground.operators import overlap as O
from commonground.operators import pairs as P
from commonground.sources.tables import read_comments

THRESHOLD = 3


def _different(spark: SparkSession, data_dir: str, threshold: int) -> DataFrame:
    """Ordered pairs of different communities, each with its tile."""
    _, active, counts = O.overlap_pairs(read_comments(spark, data_dir), threshold, tiles=True)
    ordered = P.ordered_pair_counts(counts, active)
    named = ordered.withColumnsRenamed({"community_x": "community_a", "community_y": "community_b", "authors": "shared_authors"})
    return P.drop_self_pairs(named).where(F.col("block_a").isNotNull())  # only the diagonal has no tile; without it, pairs stay where they are


def drop_self_pairs(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Active authors per ordered pair of different communities (the diagonal removed)."""
    return _different(spark, data_dir, threshold).drop(*P.BLOCKS)


_ORDERED_SQL = """
WITH kept AS (SELECT author, subreddit FROM comments WHERE subreddit IS NOT NULL),
active AS (SELECT author FROM kept WHERE author IS NOT NULL GROUP BY author HAVING count(*) > 3),
member AS (SELECT DISTINCT author, subreddit FROM kept WHERE author IN (SELECT author FROM active))
"""

DROP_SELF_PAIRS_SQL = _ORDERED_SQL + """
SELECT a.subreddit AS community_a, b.subreddit AS community_b, count(*) AS shared_authors
FROM member a JOIN member b ON a.author = b.author AND a.subreddit <> b.subreddit
GROUP BY a.subreddit, b.subreddit
"""


def canonical_pair(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """The ordered pair counts with the two names put in code-point order (mirrored rows repeat)."""
    return P.canonical_pair(drop_self_pairs(spark, data_dir, threshold))


CANONICAL_PAIR_SQL = _ORDERED_SQL + """
SELECT least(a.subreddit, b.subreddit) AS community_a, greatest(a.subreddit, b.subreddit) AS community_b,
       count(*) AS shared_authors
FROM member a JOIN member b ON a.author = b.author AND a.subreddit <> b.subreddit
GROUP BY a.subreddit, b.subreddit
"""


def distinct_pairs(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Mirrored rows collapsed, in the tile that counted them: one row per unordered pair with its shared authors."""
    return P.distinct_pairs(P.canonical_pair(_different(spark, data_dir, threshold))).drop(*P.BLOCKS)


DISTINCT_PAIRS_SQL = _ORDERED_SQL + """
SELECT a.subreddit AS community_a, b.subreddit AS community_b, count(*) AS shared_authors
FROM member a JOIN member b ON a.author = b.author AND a.subreddit < b.subreddit
GROUP BY a.subreddit, b.subreddit
"""


def attach_community_sizes(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Unordered pair counts joined twice to the community sizes."""
    comments = read_comments(spark, data_dir)
    _, _, counts = O.overlap_pairs(comments, threshold)
    return P.attach_community_sizes(counts, A.community_sizes(comments)).select(
        "community_a", "community_b", "shared_authors", "comments_a", "comments_b"
    )


def unpack_pair(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """The overlap with its ``pair`` struct next to the flat name columns."""
    return P.unpack_pair(O.community_overlap(read_comments(spark, data_dir), threshold))


def filter_by_communities(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Comments of the ``n`` largest communities (the top-N selection as a semi-join)."""
    comments = read_comments(spark, data_dir)
    top = A.top_communities(A.community_sizes(comments), n)
    return A.filter_by_communities(comments, F.broadcast(top.select("subreddit"))).select(
        "id", "author", "subreddit", "subreddit_id"
    )


FILTER_BY_COMMUNITIES_SQL = """
SELECT id, author, subreddit, subreddit_id FROM comments WHERE subreddit IN (
  SELECT subreddit FROM comments WHERE subreddit IS NOT NULL GROUP BY subreddit
  ORDER BY count(*) DESC, subreddit LIMIT 100)
"""
