"""Words that set one group of texts apart from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commonground.session import checkpointed

WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"
ENTITIES = {"&lt;": "<", "&gt;": ">", "&amp;": "&"}


def text_words(body: str | Column) -> Column:
    """The different words of a comment's text, in lower case."""
    text = F.lower(body)
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def log_likelihood(both: Column, group: Column, word: Column, total: Column) -> Column:
    """How strongly ``word`` and ``group`` depend on each other (G-squared): 2 * sum of observed * ln(observed / expected)."""
    cells = [(both, group, word), (group - both, group, total - word), (word - both, total - group, word), (total - group - word + both, total - group, total - word)]
    score = F.lit(0.0)
    for seen, row, column in cells:
        score = score + F.when(seen > 0, seen * F.ln(seen * total / (row.cast("double") * column))).otherwise(0.0)
    return 2 * score


def distinctive_words(texts: DataFrame, group: str, body: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each group that are most over-represented in it: group, word, rank, comments, score.

    Texts are counted, not occurrences. Counting starts within the tasks and
    goes by group and word together, so neither a large group nor a word that is in
    every text gathers in one task.
    """
    rows = texts.select(group, text_words(body).alias("words"))
    sizes = checkpointed(rows.groupBy(group).agg(F.count(F.lit(1)).alias("n")))
    total = F.lit(sizes.agg(F.sum("n")).first()[0] or 0)
    counts = checkpointed(rows.select(group, F.explode("words").alias("word")).groupBy(group, "word").agg(F.count(F.lit(1)).alias("comments")))
    spread = counts.groupBy("word").agg(F.sum("comments").alias("k"))
    both, n, k_all = F.col("comments"), F.col("n"), F.col("k")
    scored = (
        counts.join(spread, "word")
        .join(sizes, group)
        .where(both.cast("decimal(38,0)") * total > k_all.cast("decimal(38,0)") * n)
        .select(group, "word", "comments", log_likelihood(both, n, k_all, total).alias("score"))
    )
    order = Window.partitionBy(group).orderBy(F.desc("score"), F.asc("word"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(group, "word", "rank", "comments", "score")
