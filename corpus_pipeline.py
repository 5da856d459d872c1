"""From raw documents to training sequences in five stages.

Every stage is a function ``(spark, docs, data_dir) -> DataFrame``. Its result
is written as Parquet and read again as the next stage's documents. All but
the last return the columns of the documents; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.llm import lines, mixing, near, packing, toxicity
from commonground.llm.text import WORD, read_documents
from commonground.session import run_folder
from commonground.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents predicted to be toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes lines that an earlier document has, and documents that consist of nothing else."""
    rest = lines.drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(WORD))
    return rest.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near.one_of_each(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats, cuts and leaves out documents so that the sources have their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the tokens of all documents into sequences of equal length."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_similar),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the corpus and returns the packed pieces."""
    docs = read_documents(spark, data_dir)
    folder = run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
