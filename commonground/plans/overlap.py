"""Overlap jobs: the flagship question and its variants.

"For every pair of communities, how many active authors commented in both, and
how many comments does each community have?"
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.functions.columns import keyed_sample_hash, month_index_of, month_label, month_of, pair_struct
from commonground.operators import activity as A
from commonground.operators import overlap as O
from commonground.operators import pairs as P
from commonground.operators.dedup import latest_versions
from commonground.session import checkpointed, run_folder
from commonground.sources.sinks import save_csv, save_parquet
from commonground.sources.tables import read_comments

FLAGSHIP_THRESHOLD = 3


def community_overlap(
    spark: SparkSession,
    data_dir: str,
    threshold: int = FLAGSHIP_THRESHOLD,
    fraction: float = 1.0,
    out: str | None = None,
) -> DataFrame:
    """Flagship: shared active authors per community pair, with both sizes.

    Reads the archive with its declared schema, samples once (keyed on the
    comment id) upstream of sizes and pairs, writes the result as a Parquet
    folder and returns that folder.
    """
    result = O.community_overlap(read_comments(spark, data_dir), threshold, fraction)
    return save_parquet(spark, result, out or run_folder(spark, "community_overlap"))


COMMUNITY_OVERLAP_SQL = """
WITH kept AS (SELECT author, subreddit FROM comments WHERE subreddit IS NOT NULL),
sizes AS (SELECT subreddit, count(*) AS n FROM kept GROUP BY subreddit),
active AS (SELECT author FROM kept WHERE author IS NOT NULL GROUP BY author HAVING count(*) > 3),
member AS (SELECT DISTINCT author, subreddit FROM kept WHERE author IN (SELECT author FROM active))
SELECT a.subreddit AS community_a, b.subreddit AS community_b, count(*) AS shared_authors,
       sa.n AS comments_a, sb.n AS comments_b
FROM member a
JOIN member b ON a.author = b.author AND a.subreddit < b.subreddit
JOIN sizes sa ON sa.subreddit = a.subreddit
JOIN sizes sb ON sb.subreddit = b.subreddit
GROUP BY a.subreddit, b.subreddit, sa.n, sb.n
"""


def result_count(spark: SparkSession, data_dir: str, threshold: int = FLAGSHIP_THRESHOLD) -> DataFrame:
    """Number of rows of the flagship result, as a one-row table."""
    _, _, counts = O.overlap_pairs(read_comments(spark, data_dir), threshold, encode=True)
    return counts.agg(F.count(F.lit(1)).alias("result_rows"))


RESULT_COUNT_SQL = f"SELECT count(*) AS result_rows FROM ({COMMUNITY_OVERLAP_SQL})"


def parquet_sink(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stores the flagship result with its ``pair`` struct and reads it back."""
    result = O.community_overlap(read_comments(spark, data_dir), FLAGSHIP_THRESHOLD)
    result = result.withColumn("pair", pair_struct())
    return save_parquet(spark, result, out or run_folder(spark, "parquet_sink"))


def csv_sink(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Exports the flagship result as CSV with a header and reads it back."""
    result = O.community_overlap(read_comments(spark, data_dir), FLAGSHIP_THRESHOLD)
    return save_csv(spark, result, out or run_folder(spark, "csv_sink"))


CSV_SINK_SQL = COMMUNITY_OVERLAP_SQL


def top_community_overlap(spark: SparkSession, data_dir: str, n: int = 100, threshold: int = 1) -> DataFrame:
    """Overlap inside the ``n`` largest communities, activity counted only there, ranked."""
    return O.ranked_top_overlap(read_comments(spark, data_dir), n, threshold)


_TOP_OVERLAP_SQL = """
WITH sizes AS (SELECT subreddit, {measure} AS n FROM comments WHERE subreddit IS NOT NULL GROUP BY subreddit),
top AS (SELECT subreddit FROM sizes ORDER BY n DESC, subreddit LIMIT {n}),
kept AS (SELECT author, subreddit, body FROM comments WHERE subreddit IN (SELECT subreddit FROM top)),
active AS (SELECT author FROM kept WHERE author IS NOT NULL GROUP BY author HAVING {activity} > {t}),
member AS (SELECT DISTINCT author, subreddit FROM kept WHERE author IN (SELECT author FROM active)),
pairs AS (
  SELECT a.subreddit AS community_a, b.subreddit AS community_b, count(*) AS shared_authors
  FROM member a JOIN member b ON a.author = b.author AND a.subreddit < b.subreddit
  GROUP BY a.subreddit, b.subreddit)
SELECT community_a, community_b, shared_authors,
       CAST(row_number() OVER (ORDER BY shared_authors DESC, community_a, community_b) AS INTEGER) AS rank
FROM pairs
"""

TOP_COMMUNITY_OVERLAP_SQL = _TOP_OVERLAP_SQL.format(measure="count(*)", n=100, activity="count(*)", t=1)


def top_pairs(spark: SparkSession, data_dir: str, n: int = 100, threshold: int = 1, k: int = 20) -> DataFrame:
    """The ``k`` pairs with most shared authors within the top-``n`` overlap."""
    ranked = O.ranked_top_overlap(read_comments(spark, data_dir), n, threshold)
    return ranked.where(F.col("rank") <= k)


TOP_PAIRS_SQL = f"SELECT * FROM ({TOP_COMMUNITY_OVERLAP_SQL}) WHERE rank <= 20"


def non_null_overlap(spark: SparkSession, data_dir: str, n: int = 100, threshold: int = 1) -> DataFrame:
    """Top-``n`` overlap where size counts authored comments and activity counts bodies."""
    return O.ranked_top_overlap(
        read_comments(spark, data_dir),
        n,
        threshold,
        size_measure=F.count("author"),
        activity=F.count("body"),
    )


NON_NULL_OVERLAP_SQL = _TOP_OVERLAP_SQL.format(measure="count(author)", n=100, activity="count(body)", t=1)


def overlap_by_sample_fraction(spark: SparkSession, data_dir: str, threshold: int = FLAGSHIP_THRESHOLD, steps: int = 6) -> DataFrame:
    """Overlap on nested keyed samples at fractions 1/steps .. steps/steps.

    Each row's hash fixes the first sample that holds it. As the samples are
    nested, an author's pair appears from one sample on: the latest of the
    first with both memberships and the first in which the author is active.
    So comments are read once and pairs are generated once for all samples.
    """
    first = (F.shiftright(keyed_sample_hash("id") * steps, 32) + 1).cast("int")
    rows = read_comments(spark, data_dir).select("author", "subreddit", first.alias("first")).where(F.col("first").isNotNull())
    counts = checkpointed(rows.groupBy("author", "subreddit", "first").agg(F.count(F.lit(1)).alias("n")))
    ks = range(1, steps + 1)

    def up_to(k: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("first") <= k, F.col("n"))), F.lit(0))

    sampled = counts.agg(F.array(*[F.struct(F.lit(k).alias("fraction_sixths"), up_to(k).alias("sampled_rows")) for k in ks]).alias("s"))
    kept = counts.where(F.col("subreddit").isNotNull() & F.col("author").isNotNull())
    active = kept.groupBy("author").agg(F.coalesce(*[F.when(up_to(k) > threshold, k) for k in ks]).alias("active_from"))
    members = kept.groupBy("author", "subreddit").agg(F.min("first").alias("first"), F.lit(1).alias("n"))
    members = members.join(active.where(F.col("active_from").isNotNull()), "author").join(O.community_ids(counts.where(F.col("subreddit").isNotNull())), "subreddit")
    members = checkpointed(members.select("author", F.struct(F.col("_cid").alias("id"), "first").alias("community"), "active_from", "n"))
    _, pairs = P.pairs_from_members(members, threshold=0, community="community", carry=["active_from"], dealt_by="community.id")

    appears = F.greatest("active_from", "community_a.first", "community_b.first")
    per_pair = pairs.groupBy(*P.BLOCKS, "community_a.id", F.col("community_b.id").alias("other")).agg(*[F.count_if(appears <= k).alias(f"shared_{k}") for k in ks])
    summary = per_pair.agg(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("fraction_sixths"),
                    F.count_if(F.col(f"shared_{k}") > 0).alias("result_rows"),
                    F.coalesce(F.sum(f"shared_{k}"), F.lit(0)).alias("shared_total"),
                )
                for k in ks
            ]
        ).alias("s")
    )
    return sampled.select(F.inline("s")).join(summary.select(F.inline("s")), "fraction_sixths")


OVERLAP_BY_SAMPLE_FRACTION_SQL = """
WITH base AS (
  SELECT author, subreddit,
         CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) AS h FROM comments),
ks AS (SELECT CAST(k AS INTEGER) AS k FROM range(1, 7) t(k)),
s AS (SELECT ks.k, base.* FROM ks JOIN base ON base.h < ks.k / 6.0 * 4294967296),
kept AS (SELECT * FROM s WHERE subreddit IS NOT NULL),
active AS (SELECT k, author FROM kept WHERE author IS NOT NULL GROUP BY k, author HAVING count(*) > 3),
member AS (SELECT DISTINCT kept.k, kept.author, kept.subreddit FROM kept JOIN active USING (k, author)),
pairs AS (
  SELECT a.k, a.subreddit AS ca, b.subreddit AS cb, count(*) AS shared
  FROM member a JOIN member b ON a.k = b.k AND a.author = b.author AND a.subreddit < b.subreddit
  GROUP BY a.k, a.subreddit, b.subreddit)
SELECT ks.k AS fraction_sixths,
       (SELECT count(*) FROM s WHERE s.k = ks.k) AS sampled_rows,
       (SELECT count(*) FROM pairs p WHERE p.k = ks.k) AS result_rows,
       CAST(coalesce((SELECT sum(shared) FROM pairs p WHERE p.k = ks.k), 0) AS BIGINT) AS shared_total
FROM ks
"""


def monthly_community_overlap(spark: SparkSession, data_dir: str, threshold: int = FLAGSHIP_THRESHOLD) -> DataFrame:
    """The overlap computed separately for each UTC calendar month of posting."""
    rows = read_comments(spark, data_dir).withColumn("month", month_of("created_utc"))
    return O.community_overlap(rows, threshold, group_cols=["month"])


MONTHLY_COMMUNITY_OVERLAP_SQL = """
WITH kept AS (
  SELECT strftime(epoch_ms(created_utc * 1000), '%Y-%m') AS month, author, subreddit
  FROM comments WHERE subreddit IS NOT NULL),
sizes AS (SELECT month, subreddit, count(*) AS n FROM kept GROUP BY month, subreddit),
active AS (SELECT month, author FROM kept WHERE author IS NOT NULL GROUP BY month, author HAVING count(*) > 3),
member AS (SELECT DISTINCT kept.month, kept.author, kept.subreddit FROM kept JOIN active USING (month, author))
SELECT a.month, a.subreddit AS community_a, b.subreddit AS community_b, count(*) AS shared_authors,
       sa.n AS comments_a, sb.n AS comments_b
FROM member a
JOIN member b ON a.month = b.month AND a.author = b.author AND a.subreddit < b.subreddit
JOIN sizes sa ON sa.month = a.month AND sa.subreddit = a.subreddit
JOIN sizes sb ON sb.month = b.month AND sb.subreddit = b.subreddit
GROUP BY a.month, a.subreddit, b.subreddit, sa.n, sb.n
"""


def overlap_by_id(spark: SparkSession, data_dir: str, threshold: int = FLAGSHIP_THRESHOLD) -> DataFrame:
    """The overlap keyed by community id, immune to name spelling variants."""
    result = O.community_overlap(read_comments(spark, data_dir), threshold, community="subreddit_id")
    return result.select(
        F.col("community_a").alias("id_a"),
        F.col("community_b").alias("id_b"),
        "shared_authors",
        "comments_a",
        "comments_b",
    )


OVERLAP_BY_ID_SQL = (
    COMMUNITY_OVERLAP_SQL.replace("subreddit", "subreddit_id")
    .replace("AS community_a", "AS id_a")
    .replace("AS community_b", "AS id_b")
)


def overlap_threshold_sweep(spark: SparkSession, data_dir: str, max_threshold: int = 10) -> DataFrame:
    """Active authors, pair rows and shared total for thresholds 0..max_threshold.

    Pairs are generated once, carrying each author's activity. A pair exists at
    threshold t while its most active shared author has activity above t, and
    an author adds k(k-1)/2 to the shared total while their activity is above t.
    """
    rows = read_comments(spark, data_dir)
    members = checkpointed(P.memberships(rows))
    ids = O.community_ids(members)
    coded = members.join(ids, "subreddit").select("author", F.col("_cid").alias("_community"), "n")
    _, pairs = P.pairs_from_members(coded, threshold=0, community="_community", carry=["total_activity"])
    cap = max_threshold + 1
    per_pair = pairs.groupBy(*P.BLOCKS, "community_a", "community_b").agg(
        F.max(F.least(F.col("total_activity"), F.lit(cap))).alias("top")
    )
    pair_rows = (
        per_pair.select(F.explode(F.sequence(F.lit(0), F.col("top") - 1)).alias("threshold"))
        .groupBy("threshold")
        .agg(F.count(F.lit(1)).alias("result_rows"))
    )
    authors = members.where(F.col("author").isNotNull()).groupBy("author").agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("k")
    )
    author_rows = (
        authors.select(
            F.explode(F.sequence(F.lit(0), F.least(F.col("total"), F.lit(cap)) - 1)).alias("threshold"),
            F.expr("k * (k - 1) div 2").alias("pairs"),
        )
        .groupBy("threshold")
        .agg(F.count(F.lit(1)).alias("active_authors"), F.sum("pairs").alias("shared_total"))
    )
    ts = spark.range(0, max_threshold + 1).select(F.col("id").cast("int").alias("threshold"))
    return (
        ts.join(author_rows, "threshold", "left")
        .join(pair_rows, "threshold", "left")
        .select(
            "threshold",
            F.coalesce("active_authors", F.lit(0)).cast("bigint").alias("active_authors"),
            F.coalesce("result_rows", F.lit(0)).cast("bigint").alias("result_rows"),
            F.coalesce("shared_total", F.lit(0)).cast("bigint").alias("shared_total"),
        )
    )


OVERLAP_THRESHOLD_SWEEP_SQL = """
WITH kept AS (SELECT author, subreddit FROM comments WHERE subreddit IS NOT NULL),
totals AS (SELECT author, count(*) AS total FROM kept WHERE author IS NOT NULL GROUP BY author),
member AS (SELECT DISTINCT kept.author, kept.subreddit, totals.total FROM kept JOIN totals USING (author)),
pairs AS (
  SELECT a.subreddit AS ca, b.subreddit AS cb, a.total
  FROM member a JOIN member b ON a.author = b.author AND a.subreddit < b.subreddit),
ts AS (SELECT CAST(t AS INTEGER) AS t FROM range(0, 11) r(t))
SELECT ts.t AS threshold,
       (SELECT count(*) FROM totals WHERE total > ts.t) AS active_authors,
       (SELECT count(*) FROM (SELECT DISTINCT ca, cb FROM pairs WHERE total > ts.t)) AS result_rows,
       (SELECT count(*) FROM pairs WHERE total > ts.t) AS shared_total
FROM ts
"""


def _monthly_shared(rows: DataFrame, threshold: int) -> DataFrame:
    rows = rows.withColumn("month_idx", month_index_of("created_utc"))
    _, _, counts = O.overlap_pairs(rows, threshold, group_cols=["month_idx"], tiles=True)
    return counts


def overlap_month_change(spark: SparkSession, data_dir: str, threshold: int = FLAGSHIP_THRESHOLD) -> DataFrame:
    """Shared authors per pair in each calendar month next to the month before, with the change.

    A month without comments between others counts: everything drops to 0 there.
    """
    comments = read_comments(spark, data_dir)
    shared = _monthly_shared(comments, threshold)
    none, n = F.lit(0).cast("bigint"), F.col("shared_authors")
    now = F.struct(F.col("month_idx"), none.alias("before"), n.alias("after"))
    following = F.struct((F.col("month_idx") + 1).alias("month_idx"), n.alias("before"), none.alias("after"))
    sides = shared.select(*P.BLOCKS, "community_a", "community_b", F.inline(F.array(now, following)))
    months = comments.select(month_index_of("created_utc").alias("month_idx"))
    first, last = months.agg(F.min("month_idx"), F.max("month_idx")).first()
    both = (
        sides.groupBy(*P.BLOCKS, "month_idx", "community_a", "community_b")
        .agg(F.sum("before").alias("shared_before"), F.sum("after").alias("shared_after"))
        .where((F.col("month_idx") > F.lit(first)) & (F.col("month_idx") <= F.lit(last)))
    )
    return both.select(
        month_label("month_idx").alias("month"),
        "community_a",
        "community_b",
        "shared_before",
        "shared_after",
        (F.col("shared_after") - F.col("shared_before")).alias("change"),
    )


OVERLAP_MONTH_CHANGE_SQL = """
WITH base AS (
  SELECT CAST(strftime(epoch_ms(created_utc * 1000), '%Y') AS INTEGER) * 12
         + CAST(strftime(epoch_ms(created_utc * 1000), '%m') AS INTEGER) - 1 AS m, author, subreddit
  FROM comments),
kept AS (SELECT * FROM base WHERE subreddit IS NOT NULL),
active AS (SELECT m, author FROM kept WHERE author IS NOT NULL GROUP BY m, author HAVING count(*) > 3),
member AS (SELECT DISTINCT kept.m, kept.author, kept.subreddit FROM kept JOIN active USING (m, author)),
shared AS (
  SELECT a.m, a.subreddit AS ca, b.subreddit AS cb, count(*) AS s
  FROM member a JOIN member b ON a.m = b.m AND a.author = b.author AND a.subreddit < b.subreddit
  GROUP BY a.m, a.subreddit, b.subreddit),
months AS (SELECT unnest(range(min(m) + 1, max(m) + 1)) AS m FROM base),
keys AS (SELECT m, ca, cb FROM shared UNION SELECT m + 1, ca, cb FROM shared)
SELECT printf('%04d-%02d', k.m // 12, k.m % 12 + 1) AS month, k.ca AS community_a, k.cb AS community_b,
       coalesce(p.s, 0) AS shared_before, coalesce(c.s, 0) AS shared_after,
       coalesce(c.s, 0) - coalesce(p.s, 0) AS change
FROM keys k
JOIN months USING (m)
LEFT JOIN shared c ON c.m = k.m AND c.ca = k.ca AND c.cb = k.cb
LEFT JOIN shared p ON p.m = k.m - 1 AND p.ca = k.ca AND p.cb = k.cb
"""


def deduplicated_overlap(spark: SparkSession, data_dir: str, threshold: int = FLAGSHIP_THRESHOLD) -> DataFrame:
    """The overlap after keeping only the latest retrieved version of each comment.

    Only the columns the overlap reads travel through the de-duplication, so
    the scan and the per-id maximum carry four columns instead of twenty.
    """
    latest = latest_versions(read_comments(spark, data_dir), columns=["id", "author", "subreddit"])
    return O.community_overlap(latest, threshold)


DEDUPLICATED_OVERLAP_SQL = COMMUNITY_OVERLAP_SQL.replace(
    "FROM comments WHERE subreddit IS NOT NULL",
    "FROM (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1) "
    "WHERE subreddit IS NOT NULL",
)


PLACEHOLDER_AUTHOR = "[deleted]"


def overlap_without_placeholder(spark: SparkSession, data_dir: str, threshold: int = FLAGSHIP_THRESHOLD) -> DataFrame:
    """The overlap where the ``[deleted]`` placeholder can never be an active author."""
    return O.community_overlap(read_comments(spark, data_dir), threshold, excluded_authors=[PLACEHOLDER_AUTHOR])


OVERLAP_WITHOUT_PLACEHOLDER_SQL = COMMUNITY_OVERLAP_SQL.replace(
    "WHERE author IS NOT NULL GROUP BY author", "WHERE author IS NOT NULL AND author <> '[deleted]' GROUP BY author"
)


def pair_counts(spark: SparkSession, data_dir: str, threshold: int = FLAGSHIP_THRESHOLD) -> DataFrame:
    """Active authors per ordered pair, both directions plus the diagonal."""
    _, active, counts = O.overlap_pairs(read_comments(spark, data_dir), threshold)
    return P.ordered_pair_counts(counts, active)


PAIR_COUNTS_SQL = """
WITH kept AS (SELECT author, subreddit FROM comments WHERE subreddit IS NOT NULL),
active AS (SELECT author FROM kept WHERE author IS NOT NULL GROUP BY author HAVING count(*) > 3),
member AS (SELECT DISTINCT author, subreddit FROM kept WHERE author IN (SELECT author FROM active))
SELECT a.subreddit AS community_x, b.subreddit AS community_y, count(*) AS authors
FROM member a JOIN member b ON a.author = b.author
GROUP BY a.subreddit, b.subreddit
"""


def author_communities(spark: SparkSession, data_dir: str, threshold: int = FLAGSHIP_THRESHOLD) -> DataFrame:
    """Sorted set of communities of each active author."""
    members = P.memberships(read_comments(spark, data_dir))
    return A.author_communities(P.active_members(members, threshold))


AUTHOR_COMMUNITIES_SQL = """
WITH kept AS (SELECT author, subreddit FROM comments WHERE subreddit IS NOT NULL AND author IS NOT NULL)
SELECT author, list_sort(list(DISTINCT subreddit)) AS communities,
       CAST(count(DISTINCT subreddit) AS INTEGER) AS n_communities
FROM kept GROUP BY author HAVING count(*) > 3
"""


def filter_by_active_authors(spark: SparkSession, data_dir: str, threshold: int = FLAGSHIP_THRESHOLD) -> DataFrame:
    """Every community comment of an active author: the input of the pair step."""
    rows = A.filter_by_active_authors(read_comments(spark, data_dir), threshold)
    return rows.select("id", "author", "subreddit", "subreddit_id")


FILTER_BY_ACTIVE_AUTHORS_SQL = """
SELECT id, author, subreddit, subreddit_id FROM comments
WHERE subreddit IS NOT NULL AND author IN (
  SELECT author FROM comments WHERE subreddit IS NOT NULL AND author IS NOT NULL
  GROUP BY author HAVING count(*) > 3)
"""
