"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of equal blocks of words. Blocks go to the sources with the
highest quotients of their targets, and a source's blocks go to its shards the
same way, so every shard has an integer quota and works on its own from there:
it puts its documents in a seeded random order and takes as many blocks from
the front as its quota says, starting over when it runs out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commonground.llm.text import packed, read_documents, stored, unpacked, word_count

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 16
SHARD_DOCUMENTS = 20_000
SEED = 17


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``source_no`` (code-point order, null last) and ``target`` words to (source, source_size).

    Targets share the sum of all sizes by weight. A target stops at
    ``max_repeats`` times its source's size, and what it cannot take is shared
    by weight among the rest. Sources are filled in the order in which they
    reach their limit; the first one that does not reach it sets the level for
    all that follow. There is one row per source, so a global window is small.
    """
    everything = Window.partitionBy()
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "source_no")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") - 1) % len(weights) + 1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum(
        "weight"
    ).over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", level)
        .withColumn("open", F.col("limit") > F.col("weight") * F.col("level"))
        .withColumn("level", F.min_by(F.when(F.col("open"), F.col("level")), F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "source_no"))).over(everything))
        .withColumn("target", F.coalesce(F.least("limit", F.col("weight") * F.col("level")), F.col("limit")))
        .drop("weight", "limit", "level", "open")
    )


def apportion(units: DataFrame, votes: str, seats: Column, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds ``quota``: the seats each unit wins under Sainte-Laguë within its group ``by``.

    Seats go to the highest quotients votes / 1, votes / 3, votes / 5, ...
    With n units, a unit with share p of the votes gets between p (seats - n/2)
    - 1/2 and p (seats + n/2) + 1/2 of them, so only that range is contested:
    about four quotients per unit, however many seats there are. Equal
    quotients go to the unit that comes first in ``order``.
    """
    group = Window.partitionBy(*by)
    share = F.col(votes) / F.sum(votes).over(group)
    half = F.count(F.lit(1)).over(group) / 2
    ranged = units.withColumns(
        {
            "_seats": seats,
            "_base": F.when(F.col(votes) > 0, F.greatest(F.lit(0), F.floor(share * (seats - half) - 1.5))).otherwise(0).cast("bigint"),
            "_top": F.when(F.col(votes) > 0, F.floor(share * (seats + half) + 1.5)).otherwise(0).cast("bigint"),
        }
    ).withColumn("_open", F.col("_seats") - F.sum("_base").over(group))
    contested = F.when(F.col("_top") > F.col("_base"), F.sequence(F.col("_base") + 1, F.col("_top")))
    ranking = group.orderBy(F.col("_quotient").desc_nulls_last(), *order)
    return (
        ranged.withColumn("_seat", F.explode_outer(contested))
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") - 1))
        .withColumn("_won", (F.row_number().over(ranking) <= F.col("_open")) & F.col("_seat").isNotNull())
        .groupBy(*units.columns, "_base")
        .agg(F.count_if("_won").alias("_extra"))
        .withColumn("quota", F.col("_base") + F.col("_extra"))
        .drop("_base", "_extra")
    )


def mix_plan(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    One row per input row: doc_id, size, source_size, target (of its source),
    taken, and text_hash, which tells rows apart that share an id or have none. Documents without words take no part (taken 0); a null source
    is a source. No document is taken more than ``max_repeats`` times. The
    same rows and seed give the same plan, however they are partitioned.
    """
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), F.xxhash64(text).alias("text_hash")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    sources = source_targets(sources, weights, max_repeats).withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("bigint"))
    sources = stored(apportion(sources, "target", F.col("blocks"), [], ["source_no"]).withColumnRenamed("quota", "source_quota"))

    facts = sources.withColumnRenamed("source", "_source").withColumn("shards", F.ceil(F.col("documents") / SHARD_DOCUMENTS))
    dealt = sized.join(facts, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "text_hash", "size", "source_no", "source_size", "target", "source_quota", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "shards").alias("shard")
    )
    shards = dealt.groupBy("source_no", "source_quota", "shard").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, "shard_size", F.col("source_quota"), ["source_no"], ["shard"]).select("source_no", "shard", "shard_size", "quota")

    drawn = Window.partitionBy("source_no", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    wanted = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    return (
        dealt.join(shards, ["source_no", "shard"])
        .withColumn("_end", F.sum("size").over(drawn.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_rounds", F.when(F.col("shard_size") > 0, F.floor(wanted / F.col("shard_size"))).otherwise(0))
        .withColumn("_rest", wanted - F.col("_rounds") * F.col("shard_size"))
        .withColumn("_part", F.greatest(F.lit(0), F.least("_end", "_rest") - F.col("_end") + F.col("size")))
        .select("doc_id", "size", "source_size", "target", (F.col("_rounds") * F.col("size") + F.col("_part")).cast("bigint").alias("taken"), "text_hash")
    )


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word, white space included."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, 1, n), "")


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", n_chars: str = "n_chars", **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``.

    A document taken several times comes out as several rows, and one taken in
    part ends after the last word taken; ``n_chars``, if there, follows the
    text. Rows that share id and text, or have the same text and no id, are one document.
    """
    plan = mix_plan(docs, doc_id, text, source, **options).where(F.col("taken") > 0).dropDuplicates(["doc_id", "text_hash"])
    same = F.col("row")[doc_id].eqNullSafe(F.col("doc_id")) & (F.xxhash64(F.col("row")[text]) == F.col("text_hash"))
    copies = packed(docs).join(plan, same).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.ceil(F.col("taken") / F.col("size")))))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    cut = F.when(left >= F.col("size"), F.col("row")[text]).otherwise(first_words(F.col("row")[text], left.cast("int")))
    mixed = copies.select(*unpacked(docs.columns, {text: cut}))
    if n_chars in docs.columns:
        mixed = mixed.withColumn(n_chars, F.char_length(text).cast(docs.schema[n_chars].dataType))
    return mixed


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus mixed to the default weights: words taken from each document."""
    return mix_plan(read_documents(spark, data_dir))
