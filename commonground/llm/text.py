"""Column expressions and readers shared by the corpus operators.

Words are runs of anything but ASCII white space (space, tab, newline,
vertical tab, form feed, carriage return). A null text has no words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.session import checkpoint_root
from commonground.sources.tables import table_path

WHITE_SPACE = " \t\n\u000b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: one row per document."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def words(text: Column) -> Column:
    """The words of ``text`` in order; empty for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged.

    Spark's own ``lower`` agrees with that on pure ASCII, where it is much
    faster than a character mapping.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def place_in_table(h: Column, longs: int | Column) -> tuple[Column, Column]:
    """Which long of a bit table stands for the hash ``h``, and which of its bits."""
    return F.pmod(F.shiftright(h, 6), F.lit(longs)).cast("int"), F.pmod(h, F.lit(64)).cast("int")


def bit_table(hashes: DataFrame, bits: int, most: int) -> Column:
    """A literal array of longs that marks the hashes ``h``, with about ``bits`` for each, but no more than ``most`` longs.

    It sorts out rows before a join. A fuller table lets more of them through by chance, so it only ever saves work.
    """
    longs = min(most, max(1, bits * hashes.count() // 64))
    long, bit = place_in_table(F.col("h"), longs)
    filled = dict(map(tuple, hashes.groupBy(long).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))).collect()))
    return F.split(F.lit(",".join(str(filled.get(i, 0)) for i in range(longs))), ",").cast("array<bigint>")


def marked(h: Column, table: Column) -> Column:
    """Whether the bit table has a mark for the hash ``h``."""
    long, bit = place_in_table(h, F.size(table))
    return F.getbit(F.get(table, long), bit) == 1


def packed(df: DataFrame) -> DataFrame:
    """``df`` as one column ``row``, so that columns added for a while can't clash with its own."""
    return df.select(F.struct("*").alias("row"))


def unpacked(columns: Sequence[str], replaced: dict[str, Column] | None = None) -> list[Column]:
    """The columns of the packed rows, with some of them replaced."""
    return [(replaced or {}).get(c, F.col("row")[c]).alias(c) for c in columns]


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps neither recompute nor lose it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
