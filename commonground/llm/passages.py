"""Removing passages that an earlier document already has, to the byte.

Every string of ``SPAN`` bytes that two documents share also shares the
positions where its sampled hashes are lowest, its anchors. Anchors that occur
in one document only are sorted out by their hashes. For the rest, the bytes
around each anchor are lined up, and the collection is sorted column by column
from the right, one symbol of every passage each round, as the Burrows-Wheeler
transform of a document collection is built. After each round, neighbours with
a common prefix of ``SPAN`` bytes are equal passages, and all but those of the
smallest document are marked.

Documents are dealt into parts of bounded size, which exchange packed arrays:
hashes in the first exchange, surroundings of repeated anchors in the second.

An anchor that stands in very many documents, such as part of a line that every
page of a site has, would bring all their surroundings into one task. The
passages around such a crowded anchor are exchanged one by one instead, each
to where its own bytes send it, and only those of the part's smallest document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.llm.text import read_documents

SPAN = 50
ANCHOR = 25
STARTS = SPAN - ANCHOR + 1  # windows that can hold an anchor, and anchors that a window can hold
AROUND = SPAN + STARTS - 1
PART_BYTES = 2_000_000
PARTS_PER_RANGE = 8  # anchors of so many parts' size are compared at once
CROWDED = 100_000  # documents, give or take a factor of two, above which an anchor's passages are compared one by one
OUTSIDE = 255  # no byte of UTF-8
FACTOR = 0x9E3779B97F4A7C15


def _joined(texts: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The part's documents in a fixed order, their bytes end to end, and where each begins."""
    texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    bodies = [t.encode() for t in texts.column("text").to_pylist()]
    return texts, np.frombuffer(b"".join(bodies), np.uint8), np.cumsum([0, *map(len, bodies)])


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` over every run of ``width`` values, by runs that double in length."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def _anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all documents."""
    if len(data) < SPAN:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    powers = {1: np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)[data]}
    for n in (1, 2, 4, 8):
        powers[2 * n] = powers[n][:-n] * np.uint64(FACTOR) ^ (powers[n][n:] >> np.uint64(7)) + powers[n][n:]
    hashes, at, left = None, 0, ANCHOR
    for n in (16, 8, 1):
        while left >= n:
            part = powers[n][at : at + len(data) - ANCHOR + 1]
            hashes = part if hashes is None else (hashes ^ (hashes >> np.uint64(31))) * np.uint64(FACTOR) + part
            at, left = at + n, left - n
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(FACTOR) | np.uint64(1)
    lowest = _slide(hashes, STARTS, np.minimum)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(lowest)]
    lowest = np.where(np.arange(len(lowest)) + SPAN <= ends, lowest, np.uint64(0))
    edge = np.zeros(STARTS - 1, np.uint64)
    chosen = np.flatnonzero(_slide(np.concatenate([edge, lowest, edge]), STARTS, np.maximum) == hashes)
    return chosen, hashes[chosen]


def _packed(part: int, keys: np.ndarray, **arrays: np.ndarray) -> pa.Table:
    """One row for each distinct key with the bytes of its share of each array; ``keys`` is sorted."""
    names, first = np.unique(keys, return_index=True)
    cuts = [*first, len(keys)]
    columns = {n: pa.array([a[i:j].tobytes() for i, j in zip(cuts, cuts[1:], strict=False)], pa.binary()) for n, a in arrays.items()}
    return pa.table({"part": pa.array([part] * len(names), pa.int64()), "range": pa.array(names.astype(np.int64))} | columns)


def _key(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The range that compares a hash, and the 32 bits compared there: more ranges, longer hashes."""
    return (hashes >> np.uint64(32)) % np.uint64(ranges), hashes.astype(np.uint32)


def _named(shared: pa.Table, column: str) -> np.ndarray:
    """The anchors that a column lists, with their ranges."""
    lists = zip(shared.column("range").to_pylist(), shared.column(column).to_pylist(), strict=True)
    return np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(h, np.uint32).astype(np.uint64) | np.uint64(r << 32) for r, h in lists)])


def _first_owners(passages: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each passage, a row of bytes, the smallest id that has an equal one."""
    if not len(ids):
        return ids
    _, same = np.unique(np.ascontiguousarray(passages).view(f"V{passages.shape[1]}").ravel(), return_inverse=True)
    smallest = np.full(same.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, same, ids)
    return smallest[same]


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part_bytes: int = PART_BYTES, crowded: int = CROWDED) -> DataFrame:
    """One row per document: what is left without the passages that smaller ids have.

    A byte is removed if it lies in a string of ``SPAN`` bytes that also starts
    in a document with a smaller id; strings are compared as they are in the
    input. A null text is empty. Rows without an id are left out; rows that
    share one don't count as smaller than each other. ``crowded`` decides how
    passages are compared, not which ones are found.

    Columns: doc_id, n_bytes, n_removed, n_spans, spans (start and end byte of
    each removed run) and kept_sha256 of the remaining bytes.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("doc_id"), body.alias("text"))
    parts = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes) + 1
    ranges = -(-parts // PARTS_PER_RANGE)
    spread = np.random.default_rng(7).integers(1, 2**63, SPAN, dtype=np.uint64)  # sends equal passages to the same range
    texts = rows.select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"), "doc_id", "text")

    def hashes(table: pa.Table) -> pa.Table:
        """The part's anchor hashes; one in several of its documents is there twice, and once more for each doubling."""
        part = table.column("part")[0].as_py()
        _, data, bounds = _joined(table)
        at, found = _anchors(data, bounds)
        where, short = _key(found, ranges)
        keys = where.astype(np.uint64) << np.uint64(32) | short
        in_documents = np.unique(np.column_stack([keys, np.searchsorted(bounds, at, "right").astype(np.uint64)]), axis=0)[:, 0] if len(at) else keys
        names, documents = np.unique(in_documents, return_counts=True)
        whole = np.repeat(names, 1 + np.ceil(np.log2(documents)).astype(np.int64))
        return _packed(part, whole >> np.uint64(32), hashes=whole.astype(np.uint32))

    def repeated(table: pa.Table) -> pa.Table:
        """For each part, those of its hashes that other documents have too, and which of them are crowded."""
        lists = [np.frombuffer(x, np.uint32) for x in table.column("hashes").to_pylist()]
        _, name, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        copy = np.concatenate([np.arange(len(x)) - np.searchsorted(x, x) for x in lists])
        documents = np.bincount(name, np.ceil(2.0 ** (copy - 1)))
        ends = np.cumsum(list(map(len, lists)))[:-1]
        columns = {}
        for column, chosen in (("hashes", counts > 1), ("crowded", (counts > 1) & (documents > crowded))):
            picked = np.split(chosen[name] & (copy == 0), ends)
            columns[column] = pa.array([x[p].tobytes() for x, p in zip(lists, picked, strict=True)], pa.binary())
        return pa.table({"part": table.column("part"), "range": table.column("range")} | columns)

    def surroundings(table: pa.Table, shared: pa.Table) -> pa.Table:
        """The bytes around the repeated anchors. Those of an earlier document of the part are known to be repeats."""
        if not table.num_rows:
            return _packed(0, np.empty(0, np.int64), docs=np.empty(0), at=np.empty(0), marks=np.empty(0), around=np.empty(0))
        part = table.column("part")[0].as_py()
        table, data, bounds = _joined(table)
        at, found = _anchors(data, bounds)
        where, short = _key(found, ranges)
        keys = where << np.uint64(32) | short
        picked = np.isin(keys, _named(shared, "hashes"))
        many = np.isin(keys[picked], _named(shared, "crowded"))
        at, where = at[picked], where[picked].astype(np.int64)
        owner = np.searchsorted(bounds, at, "right") - 1
        column = at[:, None] + np.arange(AROUND) - (STARTS - 1)
        inside = (column >= bounds[owner][:, None]) & (column < bounds[owner + 1][:, None])
        around = np.where(inside, data[np.clip(column, 0, max(len(data) - 1, 0))] if len(at) else 0, OUTSIDE).astype(np.uint8)
        ids = table.column("doc_id").to_numpy()[owner]
        own = _first_owners(around, ids) < ids
        marks = np.where(own, (1 << STARTS) - 1, 0).astype(np.uint32)
        where = np.where(own, -1 - part, where)
        single = many & ~own
        order = np.flatnonzero(~single)[np.argsort(where[~single], kind="stable")]
        tables = [_packed(part, where[order], docs=ids[order], at=at[order], marks=marks[order], around=around[order])]
        for start in range(STARTS if single.any() else 0):
            passage, places = around[single, start : start + SPAN], np.flatnonzero(single)
            whole = (passage != OUTSIDE).all(axis=1)
            passage, places = passage[whole], places[whole]
            target = ranges + (passage @ spread % np.uint64(ranges * STARTS)).astype(np.int64)
            target = np.where(_first_owners(passage, ids[places]) < ids[places], -1 - part, target)
            order = np.argsort(target, kind="stable")
            places, bit = places[order], np.full(len(order), 1 << start, np.uint32)
            tables.append(_packed(part, target[order], docs=ids[places], at=at[places], marks=bit, around=passage[order]))
        return pa.concat_tables(tables)

    def compared(table: pa.Table) -> pa.Table:
        """Marks, for each anchor, the windows around it that a smaller document has."""
        target = table.column("range")[0].as_py()
        if target < 0:
            return table.select(["part", "at", "marks"])
        sizes = [len(x) // 8 for x in table.column("at").to_pylist()]
        ids = np.frombuffer(b"".join(table.column("docs").to_pylist()), np.int64)
        around = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8).reshape(len(ids), -1)
        marks = np.zeros(len(ids), np.uint32)
        order = np.arange(len(ids))
        if target >= ranges:  # single passages, each with the bit of its place
            bits = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint32)
            marks = np.where(_first_owners(around, ids) < ids, bits, np.uint32(0))
        for column in reversed(range(AROUND if target < ranges else 0)):
            order = order[np.argsort(around[order, column], kind="stable")]
            if column < STARTS:
                window = around[order, column : column + SPAN]
                begins = np.flatnonzero(np.concatenate([[True], (window[1:] != window[:-1]).any(axis=1)]))
                smallest = np.repeat(np.minimum.reduceat(ids[order], begins), np.diff([*begins, len(order)]))
                marks[order[smallest < ids[order]]] |= np.uint32(1 << column)
        cuts = np.cumsum([0, *sizes])
        return pa.table({"part": table.column("part"), "at": table.column("at"), "marks": pa.array([marks[i:j].tobytes() for i, j in zip(cuts, cuts[1:], strict=False)], pa.binary())})

    def remaining(table: pa.Table, found: pa.Table) -> pa.Table:
        """Takes the marked windows out of the part's documents."""
        table, data, bounds = _joined(table)
        at = np.frombuffer(b"".join(found.column("at").to_pylist()), np.int64)
        marks = np.frombuffer(b"".join(found.column("marks").to_pylist()), np.uint32)
        change = np.zeros(len(data) + AROUND + SPAN, np.int64)
        owner = np.searchsorted(bounds, at, "right") - 1
        for column in range(STARTS):
            start = at - (STARTS - 1) + column
            real = (marks >> np.uint32(column) & 1 > 0) & (start >= bounds[owner]) & (start + SPAN <= bounds[owner + 1])
            np.add.at(change, start[real], 1)
            np.add.at(change, start[real] + SPAN, -1)
        gone = np.cumsum(change)[: len(data)] > 0
        spans, digests, removed = [], [], []
        for a, b in zip(bounds, bounds[1:], strict=False):
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
            spans.append([{"start": int(i), "end": int(j)} for i, j in turns.reshape(-1, 2)])
            removed.append(int(gone[a:b].sum()))
            digests.append(hashlib.sha256(data[a:b][~gone[a:b]].tobytes()).hexdigest())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        numbers = {"n_bytes": np.diff(bounds), "n_removed": removed, "n_spans": list(map(len, spans))}
        return pa.table({"doc_id": table.column("doc_id")} | {n: pa.array(v, pa.int64()) for n, v in numbers.items()} | {"spans": pa.array(spans, kind), "kept_sha256": pa.array(digests, pa.string())})

    by_part = texts.groupBy("part")
    packed = by_part.applyInArrow(hashes, "part bigint, range bigint, hashes binary")
    shared = packed.groupBy("range").applyInArrow(repeated, "part bigint, range bigint, hashes binary, crowded binary")
    placed = by_part.cogroup(shared.groupBy("part")).applyInArrow(surroundings, "part bigint, range bigint, docs binary, at binary, marks binary, around binary")
    marked = placed.groupBy("range").applyInArrow(compared, "part bigint, at binary, marks binary")
    result = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, spans array<struct<start: bigint, end: bigint>>, kept_sha256 string"
    return by_part.cogroup(marked.groupBy("part")).applyInArrow(remaining, result)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of the corpus without passages of smaller ids."""
    return repeated_passages(read_documents(spark, data_dir)).drop("spans")
