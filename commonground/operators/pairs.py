"""Pair generation: the weighted one-mode projection of a member-group table.

An author active in k communities contributes to k(k-1)/2 unordered pairs. The
generator never materialises k^2 elements in one row and never leaves one hot
author's pairs to a single task:

* memberships are first reduced to distinct (author, community) rows with a
  map-side combine, so repeated comments cost nothing downstream;
* communities are dealt to blocks by a hash of their name, the same blocks for
  all authors. A pair belongs to the tile of its two blocks;
* an author's communities go to the tiles as lists, one for each block, and
  are expanded into pairs only there. So what is shuffled grows with an author's
  communities times the number of blocks, not with the square;
* all pairs of two communities meet in one tile, so they are counted where they
  were expanded: pairs themselves are never shuffled (:func:`shared_author_counts`);
* the number of tasks follows the number of pairs (:func:`pair_tasks`), so that
  a task's memory does not grow with the input.

The smaller name of a pair is always ``community_a``; no canonicalisation or
de-duplication of mirrored pairs is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 256
PAIRS_PER_TASK = 1_000_000
TILES_PER_TASK = 8  # so that tasks get about equally many
BLOCKS = ("block_a", "block_b")


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count (the default parallelism when it is not a number)."""
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return df.sparkSession.sparkContext.defaultParallelism


def memberships(
    rows: DataFrame,
    author: str = "author",
    community: str = "subreddit",
    group_cols: Sequence[str] = (),
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Distinct (group..., author, community) with ``n`` = number of rows.

    Rows with a null community are dropped; a null author stays as its own
    group so that community sizes can still count its rows.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return rows.where(F.col(community).isNotNull()).groupBy(*group_cols, author, community).agg(*aggs)


def active_members(
    members: DataFrame,
    threshold: int,
    author: str = "author",
    community: str = "subreddit",
    group_cols: Sequence[str] = (),
    activity: str = "n",
    excluded_authors: Sequence[str] = (),
) -> DataFrame:
    """Memberships of authors whose activity is strictly above ``threshold``.

    Adds ``activity`` (the author's total), ``k`` (their number of distinct
    communities) and ``pos`` (1-based position of the community in the
    author's code-point-sorted list). One window sort per author computes all
    three; the window holds distinct memberships only, so a group is bounded by
    the number of communities, not by the author's comment volume.
    """
    m = members.where(F.col(author).isNotNull())
    if excluded_authors:
        m = m.where(~F.col(author).isin(list(excluded_authors)))
    ordered = Window.partitionBy(*group_cols, author).orderBy(community)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    m = (
        m.withColumn("total_activity", F.sum(activity).over(whole))
        .withColumn("k", F.count(F.lit(1)).over(whole))
        .withColumn("pos", F.row_number().over(ordered))
    )
    return m.where(F.col("total_activity") > threshold)


def pair_tasks(
    members: DataFrame,
    author: str = "author",
    group_cols: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> tuple[int, int]:
    """(tasks, blocks) for the pairs of ``members``, from one aggregation of the membership table.

    Tasks get about ``PAIRS_PER_TASK`` pairs each, and an author with very many
    communities has about ``block_size`` of them in each block.
    """
    k = members.where(F.col(author).isNotNull()).groupBy(*group_cols, author).agg(F.count(F.lit(1)).cast("double").alias("k"))
    pairs, most = k.agg(F.sum(F.col("k") * (F.col("k") - 1) / 2), F.max("k")).first()
    tasks = max(shuffle_partitions(members), math.ceil((pairs or 0) / PAIRS_PER_TASK))
    return tasks, max(_least_blocks(tasks), math.ceil((most or 0) / block_size))


def _least_blocks(tasks: int) -> int:
    return math.ceil(math.sqrt(2 * TILES_PER_TASK * tasks))


def _blocks(active: DataFrame, keep: list[str], community: str, blocks: int, tasks: int | None = None, dealt_by: str | None = None) -> DataFrame:
    """Each author's communities as two lists for every tile (block_a, block_b), dealt to tasks by tile."""
    lists = (
        active.where(F.col("k") >= 2)
        .groupBy(*keep, F.pmod(F.xxhash64(dealt_by or community), F.lit(blocks)).cast("int").alias("block"))
        .agg(F.collect_list(community).alias("items"))
        .groupBy(*keep)
        .agg(F.collect_list(F.struct("block", "items")).alias("lists"))
    )
    left = lists.select(*keep, "lists", F.explode("lists").alias("a"))
    later = F.filter("lists", lambda x: (x["block"] > F.col("a.block")) | ((x["block"] == F.col("a.block")) & (F.size(x["items"]) > 1)))
    tiles = left.select(*keep, "a", F.explode(later).alias("b"))
    tiles = tiles.select(*keep, F.col("a.block").alias("block_a"), F.col("b.block").alias("block_b"), F.col("a.items").alias("left_items"), F.col("b.items").alias("right_items"))
    return tiles.repartition(tasks or shuffle_partitions(tiles), *BLOCKS)


def member_pairs(
    active: DataFrame,
    author: str = "author",
    community: str = "subreddit",
    group_cols: Sequence[str] = (),
    blocks: int | None = None,
    carry: Sequence[str] = (),
    tasks: int | None = None,
    dealt_by: str | None = None,
) -> DataFrame:
    """One row per (group..., author, community_a, community_b) with a < b, and the pair's tile (block_a, block_b).

    ``active`` comes from :func:`active_members`. ``carry`` names per-author
    columns (for example ``total_activity``) to keep on each pair row.
    ``tasks`` and ``blocks`` come from :func:`pair_tasks`. Aggregations whose
    keys include ``BLOCKS`` need no further shuffle. When ``community`` is a struct
    that differs between authors, ``dealt_by`` names its field that does not, so
    that a pair still belongs to one tile.
    """
    keep = [*group_cols, author, *carry]
    tasks = tasks or shuffle_partitions(active)
    tiles = _blocks(active, keep, community, blocks or _least_blocks(tasks), tasks, dealt_by)
    met = tiles.select(*keep, *BLOCKS, "right_items", F.explode("left_items").alias("x")).select(*keep, *BLOCKS, "x", F.explode("right_items").alias("y"))
    once = (F.col("block_a") < F.col("block_b")) | (F.col("x") < F.col("y"))
    return met.where(once).select(*keep, F.least("x", "y").alias("community_a"), F.greatest("x", "y").alias("community_b"), *BLOCKS)


def pairs_from_members(
    members: DataFrame,
    threshold: int,
    author: str = "author",
    community: str = "subreddit",
    group_cols: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
    activity: str = "n",
    excluded_authors: Sequence[str] = (),
    carry: Sequence[str] = (),
    dealt_by: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(active memberships, pair rows) from a membership table."""
    if block_size < 1:
        raise ValueError("block_size must be positive")
    active = active_members(members, threshold, author, community, group_cols, activity, excluded_authors)
    counted = members.where(~F.col(author).isin(list(excluded_authors))) if excluded_authors else members
    tasks, blocks = pair_tasks(counted, author, group_cols, block_size)
    return active, member_pairs(active, author, community, group_cols, blocks, carry, tasks, dealt_by)


def shared_author_counts(pairs: DataFrame, group_cols: Sequence[str] = (), tiles: bool = False) -> DataFrame:
    """Authors per unordered pair, counted in the pair's tile; with ``tiles``, the tile's columns stay."""
    counts = pairs.groupBy(*BLOCKS, *group_cols, "community_a", "community_b").agg(F.count(F.lit(1)).alias("shared_authors"))
    return counts if tiles else counts.drop(*BLOCKS)


def attach_community_sizes(
    pair_counts: DataFrame,
    sizes: DataFrame,
    community: str = "subreddit",
    group_cols: Sequence[str] = (),
    size_col: str = "comments",
) -> DataFrame:
    """Adds comments_a and comments_b with two equi-joins to the size table.

    The size table has one row per community; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and sort-merge
    joins it otherwise.
    """
    g = list(group_cols)
    a = sizes.select(*g, F.col(community).alias("community_a"), F.col(size_col).alias("comments_a"))
    b = sizes.select(*g, F.col(community).alias("community_b"), F.col(size_col).alias("comments_b"))
    return pair_counts.join(a, [*g, "community_a"]).join(b, [*g, "community_b"])


def drop_self_pairs(pairs: DataFrame) -> DataFrame:
    """Removes (x, x) rows from an ordered pair table."""
    return pairs.where(F.col("community_a") != F.col("community_b"))


def canonical_pair(pairs: DataFrame) -> DataFrame:
    """Orders the two names inside each pair (both names are non-null)."""
    return pairs.select(
        F.least("community_a", "community_b").alias("community_a"),
        F.greatest("community_a", "community_b").alias("community_b"),
        *[c for c in pairs.columns if c not in ("community_a", "community_b")],
    )


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Collapses mirrored rows once :func:`canonical_pair` has ordered them."""
    return pairs.distinct()


def unpack_pair(counts: DataFrame) -> DataFrame:
    """Adds the ``pair`` struct next to the flat name columns."""
    return counts.withColumn(
        "pair", F.struct(F.col("community_a").alias("community_a"), F.col("community_b").alias("community_b"))
    )


def ordered_pair_counts(
    unordered: DataFrame, active: DataFrame, community: str = "subreddit", author: str = "author"
) -> DataFrame:
    """Authors per ordered pair, both directions and the diagonal.

    The diagonal (x, x) is the number of active authors in x. If ``unordered``
    has the tile's columns, they stay, and are null on the diagonal.
    """
    a, b = F.col("community_a"), F.col("community_b")
    ways = F.array(*[F.struct(x.alias("community_x"), y.alias("community_y")) for x, y in ((a, b), (b, a))])
    both = unordered.select(F.inline(ways), F.col("shared_authors").alias("authors"), *[c for c in BLOCKS if c in unordered.columns])
    diag = active.groupBy(community).agg(F.count(F.lit(1)).alias("authors")).select(
        F.col(community).alias("community_x"), F.col(community).alias("community_y"), "authors"
    )
    return both.unionByName(diag, allowMissingColumns=True)


def pair_array(sets: DataFrame, items: str = "communities") -> DataFrame:
    """Adds ``pairs``: every ordered pair of an author's set, self-pairs included.

    This is the k^2 form, kept for step-by-step inspection of small inputs;
    :func:`member_pairs` is the scalable generator.
    """
    s = F.col(items)
    return sets.withColumn(
        "pairs",
        F.flatten(
            F.transform(s, lambda x: F.transform(s, lambda y: F.struct(x.alias("community_a"), y.alias("community_b"))))
        ),
    )


def explode_pairs(with_pairs: DataFrame, keep: Sequence[str] = ("author",)) -> DataFrame:
    """One row per element of the ``pairs`` array."""
    return with_pairs.select(*keep, F.inline("pairs"))
