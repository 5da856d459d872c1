"""The community overlap: shared active authors per pair, with community sizes.

All variants (sampled, per month, per fraction, keyed by id, without a
placeholder author, top-N) are the same plan with different inputs, keys and
thresholds:

1. sample once, upstream of both branches;
2. one aggregation to distinct (group, author, community) memberships, stored;
3. sizes and active memberships come from that table, so the comments are
   scanned once;
4. pairs from :func:`commonground.operators.pairs.member_pairs`;
5. a count per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commonground.functions.columns import keyed_sample_keep
from commonground.operators import pairs as P
from commonground.operators.ranking import global_rank, rank_small, top_k
from commonground.session import checkpointed

def overlap_order() -> list[Column]:
    """Shared authors descending, then both names ascending: a total order on pairs."""
    return [F.col("shared_authors").desc(), F.col("community_a").asc(), F.col("community_b").asc()]


def keyed_sample(rows: DataFrame, fraction: float, seed: int = 42, key: str = "id") -> DataFrame:
    """Repeatable sample: keeps rows whose keyed hash is under ``fraction``."""
    if fraction >= 1.0:
        return rows
    return rows.where(keyed_sample_keep(key, fraction, seed))


def overlap_pairs(
    rows: DataFrame,
    threshold: int = 3,
    author: str = "author",
    community: str = "subreddit",
    group_cols: Sequence[str] = (),
    block_size: int = P.DEFAULT_BLOCK_SIZE,
    activity: Column | None = None,
    excluded_authors: Sequence[str] = (),
    encode: bool = False,
    tiles: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(members, active memberships, shared-author counts per pair).

    ``activity`` overrides what counts toward the threshold (default: rows).
    With ``encode`` the pair step runs on dense integer community ids (see
    :func:`community_ids`) and the active memberships and pair counts carry
    those ids instead of names: for callers that only count pairs. With
    ``tiles`` the counts keep ``P.BLOCKS``, for callers that go on aggregating pairs.
    """
    extra = {"activity_n": activity} if activity is not None else None
    members = checkpointed(P.memberships(rows, author, community, group_cols, extra))
    key = community
    if encode:
        ids = community_ids(members, community)
        members = members.join(ids, community).drop(community).withColumnRenamed("_cid", "_community")
        key = "_community"
    active, pairs = P.pairs_from_members(
        members,
        threshold,
        author,
        key,
        group_cols,
        block_size,
        activity="activity_n" if activity is not None else "n",
        excluded_authors=excluded_authors,
    )
    return members, active, P.shared_author_counts(pairs, group_cols, tiles)


def community_ids(names: DataFrame, community: str = "subreddit") -> DataFrame:
    """Dense integer ids 1..N for the distinct names, in code-point order.

    Because the ids follow the names' order, a pair with id_a < id_b also has
    name_a < name_b, so pairs can be generated and counted on integers.
    """
    return global_rank(names.select(community).distinct(), [F.col(community).asc()], "_cid")


def community_overlap(
    rows: DataFrame,
    threshold: int = 3,
    fraction: float = 1.0,
    seed: int = 42,
    author: str = "author",
    community: str = "subreddit",
    group_cols: Sequence[str] = (),
    block_size: int = P.DEFAULT_BLOCK_SIZE,
    excluded_authors: Sequence[str] = (),
) -> DataFrame:
    """community_a < community_b, shared_authors, comments_a, comments_b (per group).

    Every membership carries its community's size through the pair step, so the
    pairs, which may be far more than the memberships, are not joined to anything.
    """
    g = list(group_cols)
    members = checkpointed(P.memberships(keyed_sample(rows, fraction, seed), author, community, g))
    sizes = members.groupBy(*g, community).agg(F.sum("n").alias("comments"))
    sized = members.join(sizes, [*g, community]).select(*g, author, F.struct(F.col(community).alias("name"), "comments").alias("_community"), "n")
    _, pairs = P.pairs_from_members(sized, threshold, author, "_community", g, block_size, excluded_authors=excluded_authors)
    return P.shared_author_counts(pairs, g).select(
        *g,
        F.col("community_a.name").alias("community_a"),
        F.col("community_b.name").alias("community_b"),
        "shared_authors",
        F.col("community_a.comments").alias("comments_a"),
        F.col("community_b.comments").alias("comments_b"),
    )


def overlap_with_authors(rows: DataFrame, threshold: int = 3) -> tuple[DataFrame, DataFrame]:
    """(active memberships, pairs with shared_authors, authors_a and authors_b): the active authors of each side.

    As in :func:`community_overlap`, memberships carry the sizes, not the pairs.
    """
    active = checkpointed(P.active_members(P.memberships(rows), threshold).select("author", "subreddit", "n"))
    authors = active.groupBy("subreddit").agg(F.count(F.lit(1)).alias("authors"))
    sized = active.join(authors, "subreddit").select("author", F.struct(F.col("subreddit").alias("name"), "authors").alias("_community"), "n")
    _, pairs = P.pairs_from_members(sized, threshold, community="_community")
    return active, P.shared_author_counts(pairs).select(
        F.col("community_a.name").alias("community_a"),
        F.col("community_b.name").alias("community_b"),
        "shared_authors",
        F.col("community_a.authors").alias("authors_a"),
        F.col("community_b.authors").alias("authors_b"),
    )


def ranked_top_overlap(
    rows: DataFrame,
    n: int = 100,
    threshold: int = 1,
    size_measure: Column | None = None,
    activity: Column | None = None,
    block_size: int = P.DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Overlap inside the ``n`` largest communities, ranked by shared authors.

    The top-n set has at most ``n`` rows, so it is broadcast into the semi
    join; the ranked result has at most n(n-1)/2 rows.
    """
    rows = rows.where(F.col("subreddit").isNotNull())
    measure = size_measure if size_measure is not None else F.count(F.lit(1))
    sizes = rows.groupBy("subreddit").agg(measure.alias("comments"))
    top = top_k(sizes, [F.col("comments").desc(), F.col("subreddit").asc()], n).select("subreddit")
    kept = rows.join(F.broadcast(top), "subreddit", "left_semi")
    _, _, counts = overlap_pairs(kept, threshold, activity=activity, block_size=block_size)
    return rank_small(counts, overlap_order()).select("community_a", "community_b", "shared_authors", "rank")
