"""Approximate answers with bounded error: distinct counts, quantiles, MinHash.

* Distinct authors use mergeable HLL sketches (``hll_sketch_agg``). Below a
  few hundred items the sketch keeps exact coupons, so small counts are exact;
  at lg_k = 14 the relative standard error of large counts is about 0.8 %.
* Quantiles use ``percentile_approx`` with a rank error of 1 / accuracy.
* Similar communities are found by MinHash bands: two communities become a
  candidate when all minimum hashes of a band agree. With 128 bands of two, a
  pair of similarity 0.3 is missed about once in a hundred thousand. Each
  author is hashed once, into one of 256 bins that keep their lowest hash;
  authors of small communities are thrown again until the bins are filled.
* Their Jaccard similarity is estimated from bottom-k sketches: the k smallest
  author hashes of each community. A community with at most k active authors
  keeps its whole set, so its similarities are exact; larger ones are sampled
  with standard error at most sqrt(J(1 - J) / k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commonground.operators import pairs as P
from commonground.session import checkpointed

SKETCH = 1024
BANDS = 128
BAND_ROWS = 2
THROWS_PER_BIN = 6  # leaves one bin in 400 empty


def distinct_estimate(rows: DataFrame, key: str, item: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null ``item`` per ``key`` from one sketch per key."""
    return rows.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(item, lg_k)).cast("double").alias("estimate")
    )


def quantiles(values: DataFrame, column: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """One row per q: an element of ``column`` whose rank fraction is within 1/accuracy of q."""
    est = values.agg(F.percentile_approx(column, qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("value").cast("bigint").alias("value"),
    )


def bottom_k_sketches(members: DataFrame, k: int = SKETCH, salts: int = 64, community: str = "subreddit", author: str = "author") -> DataFrame:
    """(community, sketch, full): the k smallest author hashes per community.

    A first top-k runs per (community, salt) so a community with millions of
    authors is sorted by many tasks; the second top-k sees at most salts * k
    rows per community. ``full`` is true when the sketch holds the whole set.
    """
    hashed = members.select(community, F.xxhash64(author).alias("h")).distinct()
    hashed = hashed.withColumn("salt", F.pmod(F.col("h"), F.lit(salts)))
    first = Window.partitionBy(community, "salt").orderBy("h")
    local = hashed.withColumn("r", F.row_number().over(first)).where(F.col("r") <= k).drop("r")
    final = Window.partitionBy(community).orderBy("h")
    best = local.withColumn("r", F.row_number().over(final)).where(F.col("r") <= k)
    sizes = hashed.groupBy(community).agg(F.count(F.lit(1)).alias("n_authors"))
    return (
        best.groupBy(community)
        .agg(F.sort_array(F.collect_list("h")).alias("sketch"))
        .join(sizes, community)
        .select(community, "sketch", (F.col("n_authors") <= k).alias("full"))
    )


def similar_candidates(
    members: DataFrame, bands: int = BANDS, rows: int = BAND_ROWS, community: str = "subreddit", author: str = "author", sketches: DataFrame | None = None
) -> DataFrame:
    """(community_a, community_b) for communities whose minimum author hashes agree in a whole band.

    An author's first throw picks a bin and a hash in it. Communities whose
    sketch holds all their authors take further throws from the sketch; a later
    throw counts only in bins that no earlier one has reached, so communities
    of different sizes stay comparable. Every task keeps one minimum per
    community and bin before the shuffle.
    """
    bins = bands * rows
    whole = (bottom_k_sketches(members, community=community, author=author) if sketches is None else sketches).where("full")
    throws = F.ceil(F.lit(THROWS_PER_BIN * bins) / F.size("sketch")).cast("int")
    first = members.select(F.col(community).alias("c"), F.xxhash64(author).alias("h"), F.lit(0).alias("throw"))
    more = whole.select(F.col(community).alias("c"), F.explode("sketch").alias("h"), throws.alias("n")).where("n > 1")
    thrown = first.unionByName(more.select("c", "h", F.explode(F.sequence(F.lit(1), F.col("n") - 1)).alias("throw")))
    mixed = F.xxhash64("h", "throw")
    placed = thrown.select(
        "c", F.pmod(mixed, F.lit(bins)).alias("bin"), F.shiftleft(F.col("throw").cast("bigint"), 48).bitwiseOR(F.shiftrightunsigned(mixed, 16)).alias("v")
    )
    minima = [f"m{r}" for r in range(rows)]
    band = F.floor(F.col("bin") / rows).alias("band")
    lowest = placed.groupBy("c", band).agg(*[F.min(F.when(F.col("bin") % rows == r, F.col("v"))).alias(m) for r, m in enumerate(minima)])
    buckets = lowest.dropna(subset=minima).select(F.xxhash64("band", *minima).alias("bucket"), "c", F.lit(1).alias("n"))
    _, pairs = P.pairs_from_members(checkpointed(buckets), threshold=0, author="bucket", community="c")
    return pairs.select("community_a", "community_b").distinct()


def minhash_jaccard(members: DataFrame, k: int = SKETCH, min_estimate: float = 0.175, community: str = "subreddit", author: str = "author") -> DataFrame:
    """Estimated Jaccard of the pairs of :func:`similar_candidates`, kept when >= ``min_estimate``.

    For a pair, tau is the smaller of the two sketches' largest hash (a full
    set has no limit). The elements of either set with hash <= tau are a
    uniform sample of the union, and both sketches contain all of them, so
    the estimate is |A' & B'| / |A' | B'| on the sketches cut at tau.
    """
    members = checkpointed(members)
    sk = checkpointed(bottom_k_sketches(members, k, community=community, author=author))
    candidates = similar_candidates(members, community=community, author=author, sketches=sk)
    a = sk.select(F.col(community).alias("community_a"), F.col("sketch").alias("sa"), F.col("full").alias("fa"))
    b = sk.select(F.col(community).alias("community_b"), F.col("sketch").alias("sb"), F.col("full").alias("fb"))
    joined = candidates.join(a, "community_a").join(b, "community_b")
    inf = F.lit(2**63 - 1).cast("bigint")
    tau = F.least(
        F.when(F.col("fa"), inf).otherwise(F.element_at("sa", -1)),
        F.when(F.col("fb"), inf).otherwise(F.element_at("sb", -1)),
    )
    cut_a = F.filter("sa", lambda x: x <= tau)
    cut_b = F.filter("sb", lambda x: x <= tau)
    inter = F.size(F.array_intersect(cut_a, cut_b))
    union = F.size(cut_a) + F.size(cut_b) - inter
    est = joined.select("community_a", "community_b", (inter / union).alias("jaccard_estimate"))
    return est.where(F.col("jaccard_estimate") >= min_estimate)
