"""Toxicity scores from class-conditional Kneser-Ney models of word spelling.

Abuse is inflected, compounded and misspelt, so the models read words letter
by letter: how likely is the word's spelling in toxic texts, how likely in
ordinary ones? Each class discounts its own letter counts and hands the rest
to continuation counts shared by both classes. A spelling that neither class
knows therefore speaks for neither. A document is judged by its
length-normalised log-likelihood ratio and by its two most telling words, which
a long harmless remainder cannot dilute.

The letter counts come from every labelled document that is not held out, so
rare spellings are learnt wherever they occur. Only the three weights that turn
the evidence into a probability are fitted on a bounded sample.
Scoring covers every word of every document and uses every letter group; if there
are too many for a worker's memory, the texts are read once for each part of them.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commonground.llm.text import bit_table, marked, packed, read_documents, stored, unpacked
from commonground.llm.tokens import ENTRY_BYTES, REMEMBERED_BYTES, REMEMBERED_LETTERS
from commonground.sources.tables import table_path

ORDER = 5
DISCOUNT = 0.75
MAX_LABELLED = 5_000  # documents of each class that the three weights are fitted on, at most
MAX_GROUPS = 8_000_000  # letter groups that one pass over the texts looks up, about: 96 MB in each Python worker
BITS_PER_LABEL = 16
MAX_LONGS = 2**18  # of the bit table of labelled ids, 2 MB
TOXIC_FROM = 0.3
FOLDS = 4
HELD_OUT = 2
BOTH = 2  # stands for the two halves, 0 and 1, together
LETTERS = re.compile(r"[^\W\d_]+")
#: A letter group is looked up by the sum of its code points times these, modulo 2**64.
PLACES = np.cumprod(np.full(ORDER, 0x9E3779B97F4A7C15, np.uint64))


def fold(doc_id: Column) -> Column:
    """The document's fold, from the checksum of its id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


class SpellingRatio:
    """log p(word | toxic) - log p(word | ordinary), letter by letter.

    Holds one number per known letter group, and one per known context for
    letters that never followed it. The numbers lie in sorted arrays, which take
    12 bytes each.
    """

    def __init__(self, ratios: DataFrame):
        """``ratios`` has gram and ratio, see :func:`letter_ratios`."""
        found = ratios.select("gram", F.col("ratio").cast("float")).toArrow()
        letters = (np.array(c.to_pylist(), f"U{ORDER}").view(np.uint32).reshape(-1, ORDER) for c in found["gram"].chunks)
        codes = np.concatenate([np.zeros(1, np.uint64), *(x.astype(np.uint64) @ PLACES for x in letters)])
        order = np.argsort(codes, kind="stable")
        self.codes = codes[order]
        self.ratios = np.concatenate([np.array([np.nan], np.float32), found["ratio"].to_numpy()])[order]

    def __call__(self, words: Collection[str]) -> list[float]:
        """The ratio of each word."""
        if not words:
            return []
        letters = np.frombuffer("".join(map(padded, words)).encode("utf-32-le"), np.uint32).astype(np.uint64)
        groups = np.lib.stride_tricks.sliding_window_view(letters, ORDER)
        groups = groups[groups[:, -1] != ord("^")]  # the others begin in the word before
        contexts = groups[:, :-1] @ PLACES[:-1]
        ratio = self.look_up(contexts + groups[:, -1] * PLACES[-1])
        new = np.isnan(ratio)
        ratio[new] = np.nan_to_num(self.look_up(contexts[new]))
        ends = np.cumsum([len(word) + 1 for word in words])
        return np.add.reduceat(ratio, [0, *ends[:-1]], dtype=float).tolist()

    def look_up(self, codes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.codes, codes, side="right") - 1  # code 0 comes first
        return np.where(self.codes[at] == codes, self.ratios[at], np.float32(np.nan))


def padded(word: str) -> str:
    return "^" * (ORDER - 1) + word + "$"


def in_parts(ratios: DataFrame) -> list[DataFrame]:
    """``ratios`` in parts of about ``MAX_GROUPS``; a letter group and its context are in the same part."""
    n = max(1, math.ceil(ratios.count() / MAX_GROUPS))
    part = F.pmod(F.xxhash64(F.substring("gram", 1, ORDER - 1)), F.lit(n))
    return [ratios.where(part == i) for i in range(n)] if n > 1 else [ratios]


def letter_counts(labelled: DataFrame) -> DataFrame:
    """(half, gram, toxic, ordinary): how often each letter group occurs in the words of each class.

    ``labelled`` has half (0 or 1), toxic and text; the result also has the sums
    of both halves. Words are counted before they are
    taken apart, so the work follows the vocabulary, not the text.
    """
    words = labelled.select("half", "toxic", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    words = words.groupBy("half", "word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary"))
    spelt = F.concat(F.lit("^" * (ORDER - 1)), F.col("word"), F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.char_length("word") + 1), lambda i: F.substring(spelt, i, F.lit(ORDER)))
    halves = words.select("half", "toxic", "ordinary", F.explode(grams).alias("gram")).groupBy("half", "gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    counted = halves.withColumn("half", F.explode(F.array(F.col("half").cast("int"), F.lit(BOTH))))
    return counted.groupBy("half", "gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def letter_ratios(counts: DataFrame) -> DataFrame:
    """(half, gram, ratio): log p(last letter | toxic) - log p(last letter | ordinary) after the letters before it.

    Groups that are one letter shorter are contexts, with the ratio for letters
    that never followed them. There the shared counts cancel out, so only the
    mass that each class gave away remains.
    """
    same = lambda start, length: Window.partitionBy("half", F.substring("gram", start, length))
    context = same(1, ORDER - 1)
    shared = F.count(F.lit(1)).over(same(2, ORDER - 1)) / F.count(F.lit(1)).over(same(2, ORDER - 2))
    columns = {"shared": shared, "first": F.row_number().over(context.orderBy("gram")) == 1}
    for c in ("toxic", "ordinary"):
        columns[f"{c}_total"] = F.greatest(F.sum(c).over(context), F.lit(1))
        columns[f"{c}_kinds"] = F.count_if(F.col(c) > 0).over(context)
    known = counts.withColumns(columns)
    given = {c: F.when(F.col(f"{c}_kinds") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_total")).otherwise(1.0) for c in ("toxic", "ordinary")}
    p = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"{c}_total") + given[c] * F.col("shared") for c in given}
    seen = F.struct("gram", F.log(p["toxic"] / p["ordinary"]).alias("ratio"))
    unseen = F.struct(F.substring("gram", 1, ORDER - 1).alias("gram"), F.log(given["toxic"] / given["ordinary"]).alias("ratio"))
    found = known.select("half", F.explode(F.when(F.col("first"), F.array(seen, unseen)).otherwise(F.array(seen))).alias("r"))
    return found.select("half", "r.gram", "r.ratio")


def word_evidence(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``_mean`` and ``_most``: the mean log ratio of its words, and the sum of the two largest.

    A word's ratio is the sum over its letters, so each part of ``ratios`` adds
    its letters to what the parts before it found.
    """
    *others, last = in_parts(ratios)
    for part in others:
        docs = stored(weighed(docs, SpellingRatio(part), last=False))
    return weighed(docs, SpellingRatio(last), last=True)


def weighed(docs: DataFrame, ratio: SpellingRatio, last: bool) -> DataFrame:
    """Adds ``ratio`` of each word to ``_words``; the last time, ``_mean`` and ``_most`` replace that column and the text."""
    shared = docs.sparkSession.sparkContext.broadcast(ratio)
    kept = [c for c in docs.columns if c != "_words" and not (last and c == "text")]
    begun = "_words" in docs.columns

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}

        def ratios(body: str) -> list[float]:
            words = LETTERS.findall(body.lower())
            if len(known) > REMEMBERED_BYTES // ENTRY_BYTES:
                known.clear()
            new = set(words).difference(known)
            known.update(zip(new, shared.value(new), strict=True))
            found = [known[word] for word in words]
            for word in new:
                if len(word) > REMEMBERED_LETTERS:
                    del known[word]
            return found

        for batch in batches:
            found = [ratios(x or "") for x in batch.column("text").to_pylist()]
            if begun:
                found = [[x + y for x, y in zip(*both, strict=True)] for both in zip(found, batch.column("_words").to_pylist(), strict=True)]
            if not last:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.list_(pa.float64()))], [*kept, "_words"])
                continue
            mean = [sum(x) / len(x) if x else 0.0 for x in found]
            most = [sum(heapq.nlargest(2, x)) for x in found]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(mean, pa.float64()), pa.array(most, pa.float64())], [*kept, "_mean", "_most"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema]
    return docs.mapInArrow(weigh, ", ".join([*schema, *(["_mean double", "_most double"] if last else ["_words array<double>"])]))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last one is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.diag([1.0] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


class ToxicityModel(NamedTuple):
    """The letter ratios of a spelling model and the weights of its two kinds of evidence and of the constant."""

    ratio: DataFrame
    weights: tuple[float, float, float]

    def score(self) -> Column:
        """The probability of the toxic label from the columns of :func:`word_evidence`."""
        mean, most, constant = map(F.lit, self.weights)
        return 1 / (1 + F.exp(-(mean * F.col("_mean") + most * F.col("_most") + constant)))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learns spellings from all labelled documents outside the held-out fold.

    The weights are fitted on at most ``max_labelled`` documents of each class,
    chosen by a hash of the id, and on evidence from a model that has not seen
    them: each half of the documents is scored by the other half's model. With
    labels of one class only, or none, every score is that class (0 without any).
    """
    names = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic"))
    names = names.where(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id")) != HELD_OUT)).withColumn("half", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)))
    bodies = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    table = bit_table(names.select(F.xxhash64("doc_id").alias("h")), BITS_PER_LABEL, MAX_LONGS)  # most texts without a label stay where they are
    labelled = bodies.where(marked(F.xxhash64("doc_id"), table)).join(names.hint("merge"), "doc_id")
    ratios = stored(letter_ratios(letter_counts(labelled)))
    chosen = [names.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) for k in (0, 1)]
    sample = stored(bodies.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"))  # two classes of max_labelled ids at most
    scored = []
    for half in (0, 1):
        others = ratios.where(F.col("half") == 1 - half)
        scored += word_evidence(sample.where(F.col("half") == half).select("toxic", "text"), others).collect()
    seen = np.array([tuple(r) for r in scored], float).reshape(-1, 3)
    classes = set(seen[:, 0])
    weights = logistic(seen[:, 1:], seen[:, 0]) if len(classes) == 2 else (0.0, 0.0, 30.0 if classes == {1.0} else -30.0)
    return ToxicityModel(ratios.where(F.col("half") == BOTH), tuple(map(float, weights)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``.

    Only the text enters a score. Texts without words, null ones included, get
    the score of no evidence. Other columns are ignored.
    """
    model = fit(docs, labels, doc_id, text)
    evidence = word_evidence(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), model.ratio)
    return evidence.select("doc_id", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic, unchanged."""
    model = fit(docs, labels, doc_id, text)
    rows = packed(docs).withColumn("text", F.col("row")[text])
    return word_evidence(rows, model.ratio).where(model.score() < TOXIC_FROM).select(*unpacked(docs.columns))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the whole corpus, learnt from its labels."""
    return toxicity_scores(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))
