"""Exact token counts for every prefix of a text.

Truncating a document or filling a token budget needs the token count of
prefixes, not only of whole texts. A dynamic program over the characters finds
them all in one pass: the last token of a prefix is the one vocabulary piece
that ends there and may follow the last token of what stands before it. The
counts are stored as one signed step per character, so later questions are
answered by summing steps, without encoding anything again.

Vocabularies that keep spaces at the start of their pieces never join two
words, so the program runs once per distinct word and texts are assembled from
remembered words.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commonground.llm.text import read_documents

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
REMEMBERED_BYTES = 150_000_000  # of each table of words in a Python worker
REMEMBERED_LETTERS = 64
ENTRY_BYTES = 180  # of a short word and its value, with what Python adds
SPACE = "▁"  # how the vocabulary writes a space


class Memory(dict):
    """A dict that works out missing values, and starts over when it is full.

    It is full at ``limit`` bytes, roughly. Long keys are not remembered: in a
    language without spaces they are whole sentences, which hardly ever come again.
    """

    def __init__(self, work_out: Callable, limit: int = REMEMBERED_BYTES):
        super().__init__()
        self.work_out, self.limit, self.held = work_out, limit, 0

    def __missing__(self, key):
        value = self.work_out(key)
        if len(key) <= REMEMBERED_LETTERS:
            if self.held >= self.limit:
                self.clear()
                self.held = 0
            self[key] = value
            self.held += ENTRY_BYTES + len(key) + (len(value) if isinstance(value, bytes) else 0)
        return value


class PrefixCounter:
    """Token counts of prefixes under a sentencepiece BPE model with byte fallback."""

    #: No vocabulary piece may reach across two of these matches.
    WORDS = re.compile(r" *[A-Za-zÀ-ɏ]+(?=[.,])| *[^ \n]+| +|\n")
    UNUSUAL = re.compile(r"  |[^A-Za-zÀ-ɏ][.,]|\0")

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)
        self.score = {library.id_to_piece(i): library.get_score(i) for i in ids if not special(i)}
        if any(re.search(rf"[^{SPACE}]{SPACE}|.\n|\n.|[A-Za-zÀ-ɏ][.,]", piece) for piece in self.score):
            raise ValueError("the vocabulary joins words, so texts can't be counted word by word")
        if [library.id_to_piece(i) for i in library.encode(" \n")] != [SPACE * 2, "<0x0A>"]:
            raise ValueError("the model must put a space before each text, keep white space and fall back to bytes")
        self.steps = Memory(self._steps)
        self.follows = Memory(lambda before: Memory(lambda piece: self._follows(before, piece)))

    def __call__(self, text: str) -> bytes:
        """One signed byte per character: how it changes the number of tokens."""
        if not text:
            return b""
        steps = b"".join(map(self.steps.__getitem__, self.words(" " + text)))
        return bytes([(steps[0] + steps[1]) & 255]) + steps[2:]

    def words(self, text: str) -> list[str]:
        """``text`` cut where no token reaches across; plain prose takes a path several times faster."""
        if self.UNUSUAL.search(text):
            return self.WORDS.findall(text)
        for mark in " ,.":
            text = text.replace(mark, "\0" + mark)
        return text.replace("\n", "\0\n\0").split("\0")

    def _steps(self, word: str) -> bytes:
        """The dynamic program: ``last[i]`` is the last token of the first i characters, ``counts[i]`` their tokens."""
        score, follows = self.score, self.follows
        word = word.replace(" ", SPACE)
        last, counts = [""], [0]
        for end, letter in enumerate(word, 1):
            piece = last[-1] + letter  # most often, the last token just grows
            start = end - len(piece)
            if piece not in score or not follows[last[start]][piece]:
                start = end - 1
                while not ((start == end - 1 or word[start:end] in score) and follows[last[start]][word[start:end]]):
                    start -= 1
                piece = word[start:end]
            last.append(piece)
            counts.append(counts[start] + (1 if piece in score else len(piece.encode())))
        return bytes([(b - a) & 255 for a, b in zip(counts, counts[1:], strict=False)])

    def _follows(self, before: str, piece: str) -> bool:
        """Whether the two, written together, are encoded as just these two."""
        parts = list(before + piece)
        while True:
            best, at = min(((-self.score.get(a + b, -math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))), default=(math.inf, 0))
            if best == math.inf:
                return parts == [x for x in (before, piece) if x]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]


@lru_cache(maxsize=2)
def prefix_counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def prefix_token_steps(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_tokens and token_steps of every row's whole text.

    ``token_steps`` holds one signed byte per character; the sum of the first k
    is the exact number of tokens of the first k characters. Counts are those
    of the model's own library without begin and end tokens. A null text
    counts as empty. Other columns are ignored.
    """
    model = Path(model_file).read_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(model)
        for batch in batches:
            steps = [counter(x) for x in batch.column("text").to_pylist()]
            totals = [int(np.frombuffer(x, np.int8).sum(dtype=np.int64)) for x in steps]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64()), pa.array(steps, pa.binary())],
                ["doc_id", "n_bytes", "n_tokens", "token_steps"],
            )

    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"), F.octet_length(body).cast("bigint").alias("n_bytes"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, token_steps binary")


@F.pandas_udf(T.LongType())
def tokens_of_prefix(steps: pd.Series, n_chars: pd.Series) -> pd.Series:
    """Exact token count of the first ``n_chars`` characters, from ``token_steps``."""
    return pd.Series([int(np.frombuffer(s, np.int8)[: int(n)].sum(dtype=np.int64)) for s, n in zip(steps, n_chars, strict=True)])


@F.pandas_udf(T.LongType())
def longest_prefix(steps: pd.Series, budget: pd.Series) -> pd.Series:
    """The most characters from the start that fit ``budget`` tokens, from ``token_steps``."""

    def fits(s: bytes, most: int) -> int:
        ends = np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= most)
        return int(ends[-1]) + 1 if len(ends) else 0

    return pd.Series([fits(s, int(b)) for s, b in zip(steps, budget, strict=True)])


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the whole corpus and of every prefix; ``tokenizer_dir`` defaults to the TOKENIZER_DIR of the environment."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    counted = prefix_token_steps(read_documents(spark, data_dir), model_file)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "token_steps")
