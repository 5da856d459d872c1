"""Ranked lexical search of many queries at once, over all documents.

Documents are read once, into an index of the terms that the queries name.
Tasks then take the documents in blocks. For each query, the presence bitmaps of its
terms are laid side by side, so that each document shows a mask of the terms it
has, and documents with equal masks form a group. No document of a group can score more than
the group's terms at their best. Groups are scored from the highest such
maximum downwards, until it falls below the last score that a result needs.
Tasks return their best documents only, and the best of those are the result.

All scores are whole numbers, so they don't depend on the order of adding.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commonground.llm.near import flat_lists
from commonground.llm.text import read_documents
from commonground.session import run_folder
from commonground.sources.tables import table_path

RESULTS = 10
QUERIES_AT_ONCE = 1000  # a pass over the documents answers about this many
SHARDS = 64  # of each query's candidates, ranked separately first
FIRST_SCORED = 64
NO_ID = -(2**63)
#: Bytes that separate terms become spaces, and A-Z lower case; bytes from 0x80 on belong to terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def term_weight(documents: int, with_term: int) -> int:
    """How much a term counts: the more, the fewer documents have it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term + 1)))


def length_norms(sizes: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What divides the score of each document, from 10 upwards with its length."""
    if int(sizes.max(initial=0)) * 90 * documents >= 2**63:
        return np.array([10 + 90 * int(n) * documents // all_terms for n in sizes], np.int64)
    return 10 + 90 * sizes * documents // all_terms


def index_of_terms(docs: DataFrame, doc_id: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, size, terms, counts) of each document with a term: its length, and the numbered terms it has, with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for body in batch.column("body").to_pylist():
                words = (body or b"").translate(TERM_BYTES).split()
                found = Counter(words)
                named = known.keys() & found.keys()
                sizes.append(len(words))
                terms.append([known[w] for w in named])
                counts.append([found[w] for w in named])
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "terms", "counts"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("body"))
    return rows.mapInArrow(read, "doc_id bigint, size bigint, terms array<int>, counts array<bigint>").where(F.col("size") > 0)


class Postings:
    """The documents of one block that have each term, and what the term adds to their scores."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, all_terms: int):
        self.ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        terms, starts = flat_lists(batch.column("terms"))
        counts, _ = flat_lists(batch.column("counts"))
        norms = length_norms(batch.column("size").to_numpy(), documents, all_terms)
        doc = np.repeat(np.arange(len(self.ids)), np.diff(starts))
        adds = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norms[doc]))
        order = np.argsort(terms, kind="stable")
        self.doc, self.adds = doc[order], adds[order]
        self.bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def __getitem__(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.bounds[term], self.bounds[term + 1])
        return self.doc[part], self.adds[part]


def masks(found: list[tuple[np.ndarray, np.ndarray]], documents: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct masks of matched terms, one row of bits each, and the mask of each document."""
    present = np.zeros((-(-len(found) // 64) * 64, documents), bool)
    for bitmap, (doc, _) in zip(present, found, strict=False):
        bitmap[doc] = True
    packed = np.ascontiguousarray(np.packbits(present, axis=0).T)
    words = packed.view(np.uint64)
    distinct, group = np.unique(words[:, 0] if words.shape[1] == 1 else words, axis=0, return_inverse=True)
    return np.unpackbits(distinct.reshape(-1, words.shape[1]).view(np.uint8), axis=1)[:, : len(found)], group.ravel()


def best_of_block(postings: Postings, terms: list[int], best: np.ndarray, results: int) -> np.ndarray:
    """``best``, rows of (-score, doc_id) in order, with the documents of this block that belong there."""
    found = [p for p in map(postings.__getitem__, terms) if len(p[0])]
    if not found:
        return best
    bits, group = masks(found, len(postings.ids))
    highest = (bits @ np.array([adds.max() for _, adds in found]))[group]
    order = np.argsort(-highest, kind="stable")
    falling = -highest[order]
    done, upto = 0, FIRST_SCORED
    while done < len(order):
        needed = -best[results - 1, 0] if len(best) == results else 1
        enough = int(np.searchsorted(falling, -needed, side="right"))  # the others can't reach what is needed
        upto = min(enough, int(np.searchsorted(falling, falling[min(upto, len(order)) - 1], side="right")))  # whole groups
        if upto <= done:
            break
        scored = order[done:upto]
        place = np.full(len(order), -1)
        place[scored] = np.arange(len(scored))
        scores = np.zeros(len(scored), np.int64)
        for doc, adds in found:
            at = place[doc]
            scores[at[at >= 0]] += adds[at >= 0]
        best = np.concatenate([best, np.column_stack([-scores, postings.ids[scored]])[scores > 0]])
        best = best[np.lexsort((best[:, 1], best[:, 0]))][:results]
        done, upto = upto, 8 * upto
    return best


def ranked_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", results: int = RESULTS) -> DataFrame:
    """The ``results`` highest-scoring documents of each item: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z in lower case. An item's terms count once each. Documents
    that share no term with an item, or only terms of no weight, are not its
    results. Equal scores go by ascending id, missing ids first. Null texts
    have no terms, rows that repeat an id are ranked separately, and items that
    share an id are one item with the terms of all. Ids are whole numbers;
    items' ids may be of any type. Other columns are ignored.
    """
    named = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("binary").alias("body"))
    passes = max(1, -(-named.count() // QUERIES_AT_ONCE))
    parts = [ranked_in_one_pass(docs, named.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k), doc_id, text, results) for k in range(passes)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def ranked_in_one_pass(docs: DataFrame, items: DataFrame, doc_id: str, text: str, results: int) -> DataFrame:
    queries: dict = {}
    for item, body in items.toLocalIterator():
        queries.setdefault(item, set()).update(bytes(body or b"").translate(TERM_BYTES).split())
    names = list(queries)
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    asked = [sorted(numbers[t] for t in queries[item]) for item in names]

    spark = docs.sparkSession
    path = f"{run_folder(spark, 'search')}/index"
    index_of_terms(docs, doc_id, text, numbers).write.parquet(path)
    index = spark.read.schema("doc_id bigint, size bigint, terms array<int>, counts array<bigint>").parquet(path)
    documents, all_terms = index.agg(F.count(F.lit(1)), F.sum("size")).first()
    with_term = dict(map(tuple, index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weights = np.array([term_weight(documents, with_term.get(i, 0)) for i in range(len(numbers))], np.int64)
    shared = spark.sparkContext.broadcast((asked, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        best = [np.empty((0, 2), np.int64)] * len(asked)
        for batch in batches:
            if batch.num_rows:
                postings = Postings(batch, weights, documents, all_terms)
                best = [best_of_block(postings, terms, b, results) for terms, b in zip(asked, best, strict=True)]
        item = np.repeat(np.arange(len(best)), list(map(len, best)))
        rows = np.concatenate([np.empty((0, 2), np.int64), *best])
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(rows[:, 1]), pa.array(-rows[:, 0])], ["item", "doc_id", "score"])

    found = index.mapInArrow(search, "item int, doc_id bigint, score bigint")
    order = [F.desc("score"), F.asc("doc_id")]
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS))
    first = found.withColumn("rank", F.row_number().over(Window.partitionBy("item", shard).orderBy(*order))).where(F.col("rank") <= results)
    last = first.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= results)
    kind = items.schema["item_id"].dataType.simpleString()
    ids = spark.createDataFrame(list(enumerate(names)), f"item int, item_id {kind}")
    return last.join(ids, "item").select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents of the whole corpus for each benchmark item."""
    return ranked_documents(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
