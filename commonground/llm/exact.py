"""Exact de-duplication by content-defined chunk recipes.

A text is cut where its own content says so: at the first line end or full
stop after ``CHUNK_MIN`` characters. Every distinct chunk gets a small integer
id, verified by its SHA-256, and a document becomes the ordered list of its
chunk ids, its recipe. Two documents are equal exactly when their recipes are.
Only digests and ids are shuffled; no text ever moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.llm.text import ascii_lower, read_documents, stored

CHUNK_MIN = 512
CHUNK_MAX = 8192
CHUNK = rf"(?s).{{{CHUNK_MIN},{CHUNK_MAX - 1}}}?[\n.]|.{{1,{CHUNK_MAX}}}"


def chunks(text: Column) -> Column:
    """``text`` cut into content-defined chunks; an empty text is one empty chunk."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: which document stands for its text.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text counts as empty, and so do empty texts among each other. Of equal
    texts the row with the largest id stays (null ids are smallest). Rows that
    repeat an id and text are separate members of the group, and all of those
    with the largest id are kept. Other columns are ignored.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    normal = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    pieces = (
        docs.select(F.col(doc_id).alias("doc_id"), normal.alias("normal"))
        .select("doc_id", F.unhex(F.sha2("normal", 256)).alias("text_sha"), F.posexplode(chunks(F.col("normal"))).alias("pos", "chunk"))
        .select("doc_id", "text_sha", "pos", F.unhex(F.sha2("chunk", 256)).alias("chunk_sha"))
    )
    pieces = stored(pieces)
    identified = stored(pieces.select("chunk_sha").distinct().withColumn("chunk_id", F.monotonically_increasing_id()))
    recipes = (
        pieces.join(identified, "chunk_sha")
        .groupBy("doc_id", "text_sha")
        .agg(
            F.sort_array(F.collect_set(F.struct("pos", "chunk_id"))).alias("parts"),
            F.count_if(F.col("pos") == 0).alias("copies"),
        )
        .select("doc_id", "text_sha", "copies", F.col("parts.chunk_id").alias("recipe"))
    )
    recipes = stored(recipes)
    groups = stored(
        recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")).where(F.col("group_size") > 1)
    )
    return (
        recipes.join(groups, "recipe", "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))))
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
            F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
            F.lower(F.hex("text_sha")).alias("text_sha256"),
        )
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over the whole corpus, one row per document."""
    return exact_duplicates(read_documents(spark, data_dir))


# The same groups by comparing whole texts.
EXACT_DEDUP_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM t WINDOW w AS (PARTITION BY t)
"""
