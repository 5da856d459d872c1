"""Similarity join of documents on the Jaccard coefficient of their word n-grams.

Equal texts are joined first and only one of them goes on. MinHash signatures
are cut into bands; documents that agree in a band meet in its bucket. The
number of bands and of rows in each follows from the recall asked for. In a
bucket, every pair is verified on the full n-gram sets, in the first band in
which it agrees and nowhere else. Tasks return a count and a leader for each
document, never the pairs, so a group of thousands of variants yields
thousands of rows; large buckets are cut into blocks that meet in pairs, each
pair of blocks a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.llm.text import read_documents, stored, words
from commonground.operators.graph import components

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
HASHES = 100
BLOCK = 1024
BLOCK_WORDS = 400_000  # long texts make smaller blocks
COLUMNS = 2048
ROWS = 256
SEED = 29


def bands_for(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective banding within ``hashes`` that finds pairs at ``similarity`` with ``recall``."""
    choices = []
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= hashes:
            choices.append((rows, bands))
    if not choices:
        raise ValueError(f"{hashes} hashes can't reach a recall of {recall} at {similarity}")
    rows, bands = max(choices)
    return bands, rows


def ngrams(flat: np.ndarray, starts: np.ndarray, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of many texts, one after the other, and where each text's begin.

    ``flat`` has the word hashes of all texts and ``starts`` their bounds. A
    text of 1 to n - 1 words has one n-gram, all of its words.
    """
    flat = flat.view(np.uint64)
    sizes = np.diff(starts)
    counts = np.where(sizes > 0, np.maximum(sizes - n + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(starts[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(sizes, n), counts)
    mixed = np.zeros(len(first), np.uint64)
    for k in range(n):
        word = flat[np.minimum(first + k, max(len(flat) - 1, 0))] if len(flat) else flat
        mixed = np.where(k < length, (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15) + (mixed >> np.uint64(29)), mixed)
    return mixed ^ (mixed >> np.uint64(32)), bounds


def flat_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values and bounds of a list column without nulls."""
    starts = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy(zero_copy_only=False)[starts[0] : starts[-1]], starts - starts[0]


def band_hashes(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Replaces ``tokens``, the word hashes of each text, by ``bands``, its MinHash bands."""
    random = np.random.default_rng(SEED)
    factors = random.integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mixers = random.integers(1, 2**63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, bounds = ngrams(*flat_lists(batch.column("tokens")))
            lowest = np.empty((batch.num_rows, bands * rows), np.uint64)
            for k, factor in enumerate(factors):
                if batch.num_rows:
                    lowest[:, k] = np.minimum.reduceat(grams * factor, bounds[:-1])
            mixed = np.zeros((batch.num_rows, bands), np.uint64)
            for r, mixer in enumerate(mixers):
                mixed = (mixed ^ lowest[:, r::rows]) * mixer
                mixed ^= mixed >> np.uint64(31)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * bands, pa.int32()), pa.array(mixed.ravel().view(np.int64)))
            kept = [c for c in batch.schema.names if c != "tokens"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, "bands"])

    kept = ", ".join(f"{n} {t}" for n, t in docs.dtypes if n != "tokens")
    return docs.mapInArrow(sign, f"{kept}, bands array<bigint>")


def linked_pairs(sets: list[np.ndarray], wanted: np.ndarray, similarity: float) -> np.ndarray:
    """The pairs of ``sets``, by row and column of ``wanted``, that are marked there and similar enough.

    Many pairs are counted together, as products of slices of the matrix that
    says which set holds which n-gram, so memory follows the number of pairs at one byte each, and a few more for a while.
    """
    sizes = np.array(list(map(len, sets)))
    pairs = np.argwhere(wanted) if np.count_nonzero(wanted) < 4 * len(sets) else None
    if pairs is not None:
        common = np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in pairs], np.int64)
        return pairs[common * (1 + similarity) >= similarity * sizes[pairs].sum(1) - 1e-9]
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(uses > 1, np.cumsum(uses > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros(wanted.shape, np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[part], column[part] - low] = 1
        for row in range(0, len(sets), ROWS):
            common[row : row + ROWS] += held[row : row + ROWS] @ held.T
    for row in range(0, len(sets), ROWS):
        part = slice(row, row + ROWS)
        wanted[part] &= common[part] * (1 + similarity) >= similarity * (sizes[part, None] + sizes) - 1e-9
    return np.argwhere(wanted)


def verified(members: list[dict], band: int, within: bool, similarity: float) -> Iterator[tuple[int, int, int]]:
    """(doc_id, links, leader) of each document of a bucket, or of two of its blocks, that has a link there.

    ``links`` counts documents, copies included. The leader is the smallest id
    that the document reaches by links within the group. ``within`` says that
    the members are one block; otherwise only documents of different blocks meet.
    """
    starts = np.cumsum([0, *(len(m["tokens"]) for m in members)])
    grams, bounds = ngrams(np.concatenate([m["tokens"] for m in members]), starts)
    sets = [np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
    bands = np.array([m["bands"] for m in members])
    side = np.array([m["block"] for m in members])
    sizes = np.array(list(map(len, sets)))
    wanted = np.zeros((len(members), len(members)), bool)
    for a in range(len(members) - 1):
        alike = np.minimum(sizes[a], sizes[a + 1 :]) >= similarity * np.maximum(sizes[a], sizes[a + 1 :])
        wanted[a, a + 1 :] = alike & ((bands[a + 1 :] == bands[a]).argmax(axis=1) == band) & (within | (side[a + 1 :] != side[a]))
    pairs = linked_pairs(sets, wanted, similarity)
    copies = np.array([m["copies"] for m in members])
    links = np.zeros(len(members), np.int64)
    np.add.at(links, pairs[:, 0], copies[pairs[:, 1]])
    np.add.at(links, pairs[:, 1], copies[pairs[:, 0]])
    ids = np.array([m["doc_id"] for m in members])
    leader, before = ids.copy(), None
    while before is None or (leader != before).any():
        before = leader.copy()
        np.minimum.at(leader, pairs[:, 0], before[pairs[:, 1]])
        np.minimum.at(leader, pairs[:, 1], before[pairs[:, 0]])
    for i in np.flatnonzero(links):
        yield int(ids[i]), int(links[i]), int(leader[i])


def member_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, with their word hashes as arrays."""
    for batch in batches:
        tokens, starts = flat_lists(batch.column("tokens"))
        others = batch.select([c for c in batch.schema.names if c != "tokens"])
        for row, a, b in zip(others.to_pylist(), starts, starts[1:], strict=False):
            yield row | {"tokens": tokens[a:b]}


def bucket_members(signed: DataFrame, block: int) -> DataFrame:
    """(bucket, band, left, right, block, doc_id): which documents meet, and in which task.

    Buckets of one document are left out, and so are those with the same
    members as a bucket of an earlier band, where all of their pairs agree too.
    """
    spread = stored(signed.select("doc_id", "size", F.posexplode("bands").alias("band", "value")).select("doc_id", "size", "band", F.xxhash64("band", "value").alias("bucket")))
    buckets = spread.groupBy("band", "bucket").agg(
        F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"), F.min("doc_id").alias("first_doc"), F.sum("size").alias("words")
    )
    buckets = buckets.where(F.col("members") > 1).groupBy("members", "who", "first_doc", "words").agg(F.min(F.struct("band", "bucket")).alias("b"))
    blocks = F.ceil(F.greatest(F.col("members") / block, F.least(F.col("members"), F.col("words") / BLOCK_WORDS)))
    buckets = stored(buckets.select("b.band", "b.bucket", blocks.cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), "blocks").cast("int")
    met = spread.join(buckets, ["band", "bucket"]).withColumn("block", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return met.withColumn("other", other).select("bucket", "band", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "doc_id")


def similar_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL, block: int = BLOCK
) -> DataFrame:
    """One row per document: its class and how many other documents are similar to it.

    Similar means that the sets of word 5-grams have a Jaccard coefficient of
    at least ``similarity``. ``class_id`` is the smallest id among all the
    documents that links lead to. A text without words is similar to nothing.
    Rows without an id are left out, and rows that share one are one document.
    """
    bands, rows = bands_for(similarity, recall)
    hashed: Column = F.transform(words(F.col(text)), lambda w: F.xxhash64(w))
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    tokens = texts.select("doc_id", hashed.alias("tokens"))
    named = tokens.select("doc_id", F.xxhash64("tokens").alias("k1"), F.xxhash64(F.lit("text"), "tokens").alias("k2"), F.size("tokens").alias("size"), "tokens")
    signed = stored(band_hashes(named.where(F.size("tokens") > 0), bands, rows).dropDuplicates(["doc_id"]))
    copies = stored(signed.groupBy("k1", "k2").agg(F.min("doc_id").alias("copy_of"), F.count(F.lit(1)).alias("copies")))
    single = signed.join(copies, (F.col("doc_id") == F.col("copy_of")) & (signed["k1"] == copies["k1"]), "inner").select("doc_id", "size", "bands", "copies")
    single = stored(single)

    meetings = stored(bucket_members(single, block))
    needed = meetings.select("doc_id").distinct()
    bodies = stored(texts.join(needed, "doc_id").dropDuplicates(["doc_id"]).join(single, "doc_id"))
    grouped = (
        meetings.join(bodies, "doc_id")
        .repartition("bucket", "left", "right")
        .sortWithinPartitions("bucket", "band", "left", "right", "doc_id")
        .select("bucket", "band", "left", "right", "block", "doc_id", "copies", "bands", hashed.alias("tokens"))
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, band, left, right), members in groupby(member_rows(batches), lambda r: (r["bucket"], r["band"], r["left"], r["right"])):
            found = list(verified(list(members), band, left == right, similarity))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["doc_id", "links", "leader"])

    linked = stored(grouped.mapInArrow(verify, "doc_id bigint, links bigint, leader bigint"))
    links = linked.groupBy("doc_id").agg(F.sum("links").alias("links"))
    edges = linked.where(F.col("doc_id") != F.col("leader")).select(F.col("doc_id").alias("community_a"), F.col("leader").alias("community_b")).distinct()
    classes = components(edges).select(F.col("community").alias("doc_id"), F.col("component").alias("class_id"))
    found = copies.join(links, F.col("copy_of") == F.col("doc_id"), "left").drop("doc_id").join(classes, F.col("copy_of") == F.col("doc_id"), "left").drop("doc_id")
    found = stored(found.select("k1", "k2", F.coalesce("class_id", "copy_of").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    joined = signed.select("doc_id", "k1", "k2").join(found, ["k1", "k2"]).select("doc_id", "class_id", "n_links")
    wordless = texts.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    return joined.unionByName(wordless.dropDuplicates(["doc_id"]))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; rows without an id stay."""
    others = similar_documents(docs, doc_id, text, **options).where(F.col("doc_id") != F.col("class_id")).select(F.col("doc_id").alias(doc_id))
    return docs.join(others, doc_id, "left_anti")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes and link counts of near-duplicate documents over the whole corpus."""
    return similar_documents(read_documents(spark, data_dir))
