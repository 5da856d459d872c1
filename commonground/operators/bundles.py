"""Sets of communities that the same authors frequent."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonground.session import checkpointed


def community_bundles(members: DataFrame, least: int = 3, min_authors: int = 5, min_share: float = 0.005) -> DataFrame:
    """communities (sorted), n_communities and authors of each set of ``least`` or more that enough authors belong to at once.

    ``members`` has one row per author and community. Frequent-pattern growth
    deals the communities into groups, and each group's sets are mined by
    themselves. Communities that too few authors have are left out first, so
    even an author who is everywhere adds a short list.
    """
    members = checkpointed(members.select("author", "subreddit"))
    total = members.select("author").distinct().count()
    needed = max(min_authors, -int(-total * min_share // 1))
    common = members.groupBy("subreddit").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed).select("subreddit")
    baskets = members.join(common, "subreddit", "left_semi").groupBy("author").agg(F.collect_list("subreddit").alias("items")).where(F.size("items") >= least)
    baskets = checkpointed(baskets)
    # the share is of the baskets that are left; half an author less keeps it clear of rounding
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(baskets.count(), needed))).fit(baskets)
    found = model.freqItemsets.where(F.size("items") >= least)
    return found.select(F.sort_array("items").alias("communities"), F.size("items").alias("n_communities"), F.col("freq").alias("authors"))
