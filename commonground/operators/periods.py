"""Authors over time: where they are at home each month, and how many a community has in any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.functions.columns import day_of, month_index_of, month_label
from commonground.session import checkpointed
from commonground.sources.sinks import write_parquet

SKETCH_SIZE = 14  # 2**14 registers: a standard error of 0.8%, and 16 KB at most
SUMMARY_SCHEMA = "subreddit string, day date, authors binary"


def home_changes(comments: DataFrame, threshold: int = 3) -> DataFrame:
    """month, from_community, to_community, authors: how active authors' homes changed from one month to the next.

    A home is the community with most of an author's comments of a month, the
    smallest name among equals; a month without comments has none. Every
    author's home counts as arrival in its month and as departure in the month
    after, so months without comments need no rows of their own.
    """
    rows = comments.where(F.col("subreddit").isNotNull() & F.col("author").isNotNull())
    counts = checkpointed(rows.groupBy("author", month_index_of("created_utc").alias("month"), "subreddit").agg(F.count(F.lit(1)).alias("n")))
    active = counts.groupBy("author").agg(F.sum("n").alias("n")).where(F.col("n") > threshold).select("author")
    homes = counts.join(active, "author", "left_semi").groupBy("author", "month").agg(F.min(F.struct((-F.col("n")).alias("n"), "subreddit"))["subreddit"].alias("home"))
    homes = checkpointed(homes)
    first, last = homes.agg(F.min("month"), F.max("month")).first()
    none = F.lit(None).cast("string")
    moves = homes.select("author", "month", none.alias("before"), F.col("home").alias("now"))
    moves = moves.unionByName(homes.select("author", (F.col("month") + 1).alias("month"), F.col("home").alias("before"), none.alias("now")))
    moves = moves.where((F.col("month") > F.lit(first)) & (F.col("month") <= F.lit(last)))
    per_author = moves.groupBy("author", "month").agg(F.max("before").alias("from_community"), F.max("now").alias("to_community"))
    return per_author.groupBy(month_label("month").alias("month"), "from_community", "to_community").agg(F.count(F.lit(1)).alias("authors"))


def add_daily_authors(spark: SparkSession, comments: DataFrame, table: str, batch: str) -> None:
    """Adds a sketch of the authors of each community and day to the summaries at ``table``.

    Every ``batch`` of comments has a folder of its own, which a rerun
    replaces; earlier comments are not read again. A comment that comes in two batches counts once.
    """
    rows = comments.where(F.col("subreddit").isNotNull() & F.col("author").isNotNull())
    daily = rows.groupBy("subreddit", day_of("created_utc").alias("day")).agg(F.hll_sketch_agg("author", SKETCH_SIZE).alias("authors"))
    write_parquet(daily, f"{table}/batch={batch}")


def daily_authors(spark: SparkSession, table: str) -> DataFrame:
    """The stored summaries of all batches: one sketch per community and day."""
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(table)
    return stored.groupBy("subreddit", "day").agg(F.hll_union_agg("authors").alias("authors"))


def authors_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """subreddit, authors_estimate: the different authors of each community in any range of days."""
    chosen = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return chosen.groupBy("subreddit").agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("authors_estimate"))


def trailing_authors(summaries: DataFrame, weeks: Sequence[int] = (1, 4)) -> DataFrame:
    """subreddit, last_day, days, authors_estimate for the periods of so many weeks that end with each day.

    Longer periods are put together from whole weeks, so a day's sketch is
    passed on 7 times for the weeks it is in, and those only once per week.
    """
    summaries = checkpointed(summaries)
    latest = summaries.agg(F.max("day")).first()[0]

    def later(rows: DataFrame, days: list[int]) -> DataFrame:
        """The union of each community's sketches of the given numbers of days before."""
        moved = rows.withColumn("day", F.explode(F.array(*(F.date_add("day", d) for d in days)))).where(F.col("day") <= F.lit(latest))
        return moved.groupBy("subreddit", "day").agg(F.hll_union_agg("authors").alias("authors"))

    week = checkpointed(later(summaries, list(range(7))))
    periods = [(week if n == 1 else later(week, [7 * k for k in range(n)])).withColumn("days", F.lit(7 * n)) for n in weeks]
    found = periods[0]
    for more in periods[1:]:
        found = found.unionByName(more)
    return found.select("subreddit", F.col("day").alias("last_day"), "days", F.hll_sketch_estimate("authors").cast("double").alias("authors_estimate"))
