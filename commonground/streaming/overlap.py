"""Keeping the community overlap current as comments stream in.

Each micro-batch stores what it changed, under its batch id:

* ``sizes``: comments per community;
* ``members``: comments per (author, community);
* ``pairs``: shared active authors per pair.

Only authors present in the batch can change pairs, and most do not: they were
active before and write where they wrote before. An author who becomes active
adds every pair of their communities, built in blocks. One who was active adds
the pairs of a new community with the known ones. What is lost is counted the
same way, with the other sign.

The current overlap is the sum of all changes. They are kept as runs that are
merged now and then, so there are never many to read. Replaying a batch
recomputes its changes from the batches before it and overwrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commonground.operators import pairs as P
from commonground.schema import COMMENT_SCHEMA
from commonground.session import checkpointed, run_folder
from commonground.sources.tables import table_path
from commonground.streaming.common import read_run, read_runs, run_to_end, stream_table, write_run

SIZE_SCHEMA = T.StructType([T.StructField("subreddit", T.StringType()), T.StructField("n", T.LongType())])
MEMBER_SCHEMA = T.StructType(
    [T.StructField("author", T.StringType()), T.StructField("subreddit", T.StringType()), T.StructField("n", T.LongType())]
)
PAIR_SCHEMA = T.StructType(
    [
        T.StructField("community_a", T.StringType()),
        T.StructField("community_b", T.StringType()),
        T.StructField("delta", T.LongType()),
    ]
)


def _summed(changes: DataFrame) -> DataFrame:
    """Adds up changes to the same thing; those that cancel out are dropped."""
    *keys, value = changes.columns
    return changes.groupBy(*keys).agg(F.sum(value).alias(value)).where(F.col(value) != 0)


def pair_changes(before: DataFrame, change: DataFrame, threshold: int) -> DataFrame:
    """How ``change`` to the memberships ``before`` it alters the shared active authors of each pair.

    A pair can have several rows, to be added up: one for authors who became
    active, one for those who no longer are, and one for those who moved. The
    first two are counted where the pairs are expanded, so they are not shuffled.
    """
    now = before.select("author", "subreddit", F.col("n").alias("old"), F.col("n").alias("new"))
    more = change.select("author", "subreddit", F.lit(0).cast("bigint").alias("old"), F.col("n").alias("new"))
    whole = Window.partitionBy("author")
    members = now.unionByName(more).groupBy("author", "subreddit").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    members = checkpointed(members.withColumns({"was": F.sum("old").over(whole) > threshold, "is": F.sum("new").over(whole) > threshold}))

    def turned(active: str, other: str, n: str, sign: int) -> DataFrame:
        rows = members.where(F.col(active) & ~F.col(other) & (F.col(n) > 0)).select("author", "subreddit", F.col(n).alias("n"))
        _, pairs = P.pairs_from_members(rows, threshold)
        return P.shared_author_counts(pairs).select("community_a", "community_b", (F.col("shared_authors") * sign).alias("delta"))

    stayed = members.where("was AND is").select("author", "subreddit", (F.col("old") > 0).alias("had"), (F.col("new") > 0).alias("has"))
    moved = stayed.where("had != has").select("author", F.col("subreddit").alias("moved"), F.col("has").alias("gained"))
    # two communities that moved the same way meet twice and count once
    counts = F.when(F.col("gained"), F.col("has") & (F.col("had") | (F.col("subreddit") > F.col("moved")))).otherwise(F.col("had") & (F.col("has") | (F.col("subreddit") > F.col("moved"))))
    met = stayed.join(moved, "author").where((F.col("subreddit") != F.col("moved")) & counts)
    met = met.select(F.least("subreddit", "moved").alias("community_a"), F.greatest("subreddit", "moved").alias("community_b"), F.when(F.col("gained"), 1).otherwise(-1).cast("bigint").alias("delta"))
    return _summed(met).unionByName(turned("is", "was", "new", 1)).unionByName(turned("was", "is", "old", -1))


def apply_batch(batch: DataFrame, batch_id: int, root: str, threshold: int = 3, compact_every: int = 20) -> None:
    """Stores what one micro-batch changes in sizes, memberships and pairs.

    ``batch`` has author, subreddit and ``n``, the number of comments that
    they gain, or lose if it is negative.
    """
    spark = batch.sparkSession
    rows = batch.where(F.col("subreddit").isNotNull()).select("author", "subreddit", "n")
    write_run(_summed(rows.select("subreddit", "n")), f"{root}/sizes", batch_id, _summed, compact_every)
    write_run(_summed(rows.where(F.col("author").isNotNull())), f"{root}/members", batch_id, _summed, compact_every)
    change = read_run(spark, f"{root}/members", MEMBER_SCHEMA, batch_id)
    prior = read_runs(spark, f"{root}/members", MEMBER_SCHEMA, batch_id)
    before = _summed(prior.join(change.select("author").distinct(), "author", "left_semi"))
    write_run(pair_changes(before, change, threshold), f"{root}/pairs", batch_id, _summed, compact_every)


def start(comments: DataFrame, root: str, threshold: int = 3, trigger: dict | None = None, compact_every: int = 20):
    """Starts the incremental overlap over ``comments`` (a streaming DataFrame)."""
    writer = (
        comments.select("author", "subreddit", F.lit(1).cast("bigint").alias("n"))
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, bid: apply_batch(df, bid, root, threshold, compact_every))
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def current(spark: SparkSession, root: str) -> DataFrame:
    """The overlap as of the last committed micro-batch (community_overlap columns).

    Changes are added up where they meet the size of their first community, so
    pairs are shuffled once for each of their communities and not for the sum.
    """
    pairs = read_runs(spark, f"{root}/pairs", PAIR_SCHEMA)
    sizes = read_runs(spark, f"{root}/sizes", SIZE_SCHEMA).groupBy("subreddit").agg(F.sum("n").alias("comments"))
    size_a, size_b = (sizes.select(F.col("subreddit").alias(f"community_{x}"), F.col("comments").alias(f"comments_{x}")) for x in "ab")
    shared = pairs.join(size_a, "community_a").groupBy("community_a", "community_b", "comments_a").agg(F.sum("delta").alias("shared_authors"))
    return shared.where(F.col("shared_authors") > 0).join(size_b, "community_b").select("community_a", "community_b", "shared_authors", "comments_a", "comments_b")


def streaming_community_overlap(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streams the comment archive to completion and returns the maintained overlap."""
    root = root or run_folder(spark, "streaming_community_overlap")
    source = stream_table(spark, table_path(data_dir, "comments"), COMMENT_SCHEMA)
    run_to_end(start(source, root))
    return current(spark, root)
