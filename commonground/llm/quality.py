"""Document quality rules: counts per text, and lines that a host repeats everywhere.

Boilerplate shows up as the same line in many documents of one host. Lines are
normalised and hashed, the distinct texts holding each line are counted per
host, and lines above the host's limit are taken out. A document that keeps
too little of itself is depleted and rejected. Exact copies of one text count
once, so a document is not rejected for having been copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.llm.lines import line_key
from commonground.llm.text import WHITE_SPACE, WORD, let, read_documents, stored, words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
LINE_DOCUMENTS = 20
LINE_SHARE = 0.001
MIN_LEFT = 0.3


def repeated_window_words(tokens: Column, width: int = WINDOW_WORDS) -> Column:
    """How many words lie in a run of ``width`` words that occurs twice or more in ``tokens``."""

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            twin = lambda r, k: (F.get(rows, k - 1)["h"] == r["h"]) | (F.get(rows, k + 1)["h"] == r["h"])
            return F.sort_array(F.filter(rows, lambda r, k: F.coalesce(twin(r, k), F.lit(False)))["i"])

        def length(at: Column) -> Column:
            steps = F.transform(at, lambda p, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - p, F.lit(width))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return let(let(ranked, starts), length)

    windows = F.transform(F.sequence(F.lit(1), F.size(tokens) - width + 1), lambda i: F.xxhash64(F.slice(tokens, i, width)))
    found = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(tokens) <= width, F.lit(0)).otherwise(found).cast("bigint")


def text_counts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of every row."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(F.col("body"), "\n"), lambda line: line.rlike(WORD))
    return (
        docs.select(F.col(doc_id).alias("doc_id"), body.alias("body"))
        .select(
            "doc_id",
            words(F.col("body")).alias("tokens"),
            F.char_length(F.translate("body", WHITE_SPACE, "")).cast("bigint").alias("word_chars"),
            (F.char_length("body") - F.char_length(F.translate("body", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        )
        .select(
            "doc_id",
            F.size("tokens").cast("bigint").alias("n_words"),
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            repeated_window_words(F.col("tokens")).alias("n_repeat_words"),
        )
    )


def line_frequency_verdicts(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    line_documents: int = LINE_DOCUMENTS,
    line_share: float = LINE_SHARE,
    min_left: float = MIN_LEFT,
) -> DataFrame:
    """doc_id and the share of its words left after removing its host's frequent lines, for depleted documents.

    A line is frequent on a host when more than ``line_documents`` distinct
    texts there hold it, and more than ``line_share`` of the host's distinct texts.
    Rows with a null host form one host; rows without an id get no verdict;
    rows that share an id are judged together.
    """
    lines = (
        docs.where(F.col(doc_id).isNotNull())
        .select(
            F.col(doc_id).alias("doc_id"),
            F.col(host).alias("host"),
            F.xxhash64(text).alias("text_hash"),
            F.explode(F.split(F.col(text), "\n")).alias("line"),
        )
        .select("doc_id", "host", "text_hash", F.xxhash64("host", line_key(F.col("line"))).alias("line_hash"), F.regexp_count("line", F.lit(WORD)).alias("n"))
        .where(F.col("n") > 0)
    )
    lines = stored(lines)
    hosts = lines.select(F.col("host").alias("_host"), "text_hash").distinct().groupBy("_host").agg(F.count(F.lit(1)).alias("host_texts"))
    frequent = (
        lines.select("host", "line_hash", "text_hash")
        .distinct()
        .groupBy("host", "line_hash")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") > line_documents)
        .join(hosts, F.col("host").eqNullSafe(F.col("_host")))
        .where(F.col("documents") > line_share * F.col("host_texts"))
        .select("line_hash", F.lit(True).alias("frequent"))
    )
    left = F.sum(F.when(F.col("frequent"), 0).otherwise(F.col("n"))) / F.sum("n")
    return (
        lines.select("doc_id", "line_hash", "n")
        .join(stored(frequent), "line_hash", "left")
        .groupBy("doc_id")
        .agg(left.alias("left"))
        .where(F.col("left") < min_left)
    )


def quality_verdicts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per input row: its counts, whether it fails the basic rules, and whether it is kept.

    A null text has no words and fails. A document is kept when it passes the
    basic rules and is not depleted by its host's frequent lines. Other
    columns are ignored.
    """
    depleted = line_frequency_verdicts(docs, doc_id, text, host).select(F.col("doc_id").alias("_id"), F.lit(True).alias("depleted"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        text_counts(docs, doc_id, text)
        .withColumn("base_failed", failed)
        .join(depleted, F.col("doc_id") == F.col("_id"), "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("depleted").isNull())
        .drop("_id", "depleted")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts for the whole corpus, one row per document."""
    return quality_verdicts(read_documents(spark, data_dir))
