"""Packing token sequences by reciprocal classes.

A piece of length n belongs to class ``capacity // n``: that many pieces of
its kind fill one sequence. Document ends that would fill their class badly
are cut at the next smaller reciprocal of the capacity, so every class packs
tightly with a fixed number of pieces per sequence. Sequences of a class are
then just consecutive runs of its numbered pieces: workers number their own
pieces, and a small table of counts tells each where its numbers start.
What is left over, less than one sequence per class, is packed largest first.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commonground.llm.text import read_documents, stored
from commonground.llm.tokens import Memory

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
SLACK = 32
END_OF_TEXT = 2
BUCKET_PIECES = 50_000


class WordTokenizer:
    """Token ids, as little-endian unsigned 32-bit, of a tokenizer that never joins words across white space.

    Distinct words are encoded once and remembered. Plain words skip the
    library's normaliser and splitter, which only lower-case them; anything
    else goes through the library whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.chunks = Memory(self._chunk)
        self.plain = Memory(self._plain)
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
        moved = [b for b in range(256) if b not in kept]
        self.byte_letters = {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(moved)}

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))

    def _chunk(self, chunk: str) -> bytes:
        word = chunk.rstrip(".,")
        if word.isalpha() and "Σ" not in word:  # a capital sigma's lower case depends on its place
            return self.plain[unicodedata.normalize("NFC", word).lower()] + (self._library(chunk[len(word) :]) if len(word) < len(chunk) else b"")
        return self._library(chunk)

    def _plain(self, word: str) -> bytes:
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.byte_letters)
        return np.array([t.id for t in self.library.model.tokenize(letters)], "<u4").tobytes()

    @lru_cache(maxsize=10_000)
    def _library(self, chunk: str) -> bytes:
        return np.array(self.library.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


@lru_cache(maxsize=100_000)
def cut(length: int, capacity: int = CAPACITY, slack: int = SLACK) -> tuple[int, ...]:
    """Piece lengths for a document: full sequences, then parts that fill their class up to ``slack`` tokens."""
    pieces, rest = [capacity] * (length // capacity), length % capacity
    while rest:
        fit = capacity // rest
        piece = rest if capacity - fit * rest <= slack else capacity // (fit + 1)
        pieces.append(piece)
        rest -= piece
    return tuple(pieces)


def document_pieces(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """doc_id, start, length, ids_crc32 and doc_tokens of each piece of each document.

    A document is its token ids and a closing end-of-text id; a null text is
    just that id. Rows that share an id are separate documents.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(definition)
        for batch in batches:
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, body in enumerate(batch.column("text").to_pylist()):
                ids = memoryview(encode(body or "") + end)
                start, total = 0, len(ids) // 4
                for length in cut(total, capacity):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    sums.append(zlib.crc32(ids[4 * start : 4 * (start + length)]))
                    totals.append(total)
                    start += length
            numbers = [pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *numbers], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(tokenize, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Each class fills whole sequences with its fixed number of pieces. The
    leftover of all classes is bounded by the capacity alone, whatever the
    input, and goes to one task.
    """
    pieces = stored(pieces.withColumn("fit", F.floor(F.lit(capacity) / F.col("length"))))
    buckets = -(-pieces.count() // BUCKET_PIECES) or 1
    own = Window.partitionBy("fit", "bucket")
    numbered = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    before = Window.partitionBy("fit").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    classes = Window.orderBy("fit").rowsBetween(Window.unboundedPreceding, -1)
    counts = numbered.groupBy("fit", "bucket").agg(F.count(F.lit(1)).alias("n"))
    firsts = counts.select("fit", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    totals = counts.groupBy("fit").agg(F.floor(F.sum("n") / F.col("fit")).alias("full"))
    totals = stored(totals.select("fit", "full", F.coalesce(F.sum("full").over(classes), F.lit(0)).alias("first_sequence")))
    placed = (
        numbered.withColumn("number", F.row_number().over(own.orderBy("doc_id", "start", "ids_crc32")) - 1)
        .join(firsts, ["fit", "bucket"])
        .join(totals, "fit")
        .withColumn("number", F.col("number") + F.col("first"))
        .withColumn("run", F.floor(F.col("number") / F.col("fit")))
    )
    placed = stored(placed.select(*[c for c in pieces.columns if c != "fit"], "fit", "number", "run", "full", "first_sequence"))
    columns = [c for c in pieces.columns if c != "fit"]
    inside = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    full = (
        placed.where(F.col("run") < F.col("full"))
        .withColumn("sequence_id", F.col("first_sequence") + F.col("run"))
        .select(*columns, "sequence_id", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))
    )
    used = totals.agg(F.coalesce(F.sum("full"), F.lit(0))).first()[0]

    def leftover(rest: pd.DataFrame) -> pd.DataFrame:
        rest = rest.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        filled: list[int] = []
        where = []
        for length in rest["length"]:
            sequence = next((i for i, n in enumerate(filled) if n + length <= capacity), len(filled))
            if sequence == len(filled):
                filled.append(0)
            where.append((used + sequence, filled[sequence]))
            filled[sequence] += length
        return rest.assign(sequence_id=[s for s, _ in where], offset=[o for _, o in where])

    rest = placed.where(F.col("run") >= F.col("full")).select(*columns).groupBy().applyInPandas(leftover, full.schema)
    return full.unionByName(rest)


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None, **columns) -> DataFrame:
    """Every document's pieces with their places; the tokenizer defaults to the one in TOKENIZER_DIR."""
    return pack(document_pieces(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), **columns))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus packed into sequences of 4096 tokens, one row per piece."""
    return packed_documents(read_documents(spark, data_dir))
