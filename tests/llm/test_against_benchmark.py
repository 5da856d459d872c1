"""Decontamination, search and whitening against brute-force versions, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from commonground.llm import decontaminate, search, whitening

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id bigint, text string, item_id string, row int, w string, places int, score int, shingle string"
ITEMS = "item_id bigint, text string, doc_id int, window int, size int"


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    """(documents, items): made-up words, passages of every length, copies, a long text, empty ones, nulls and repeated ids."""
    draw = random.Random(11)
    vocabulary = ["".join(draw.choice("abcéß1") for _ in range(draw.randint(1, 4))) for _ in range(150)]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    items = [(i, prose(draw.randint(8, 40))) for i in range(12)] + [(20, prose(10)), (21, "One, two;three"), (22, "solo"), (23, ""), (24, None), (3, prose(12)), (None, prose(15))]
    items += [(25, items[0][1]), (26, "the same ten words again " * 5)]
    docs = [prose(draw.randint(1, 80)) for _ in range(30)]
    for _, text in items:
        words = (text or "").split()
        at = draw.randint(0, max(0, len(words) - 11))
        docs += [f"{prose(5)} {text} {prose(5)}", (text or "").upper(), f"{prose(3)} {' '.join(words[at : at + 10])}", " ".join(words[at : at + 9])]
    docs += ["", None, " ,.", "solo", "x-SOLO-one two three", prose(20_000) + " " + (items[1][1] or "") * 2, "İ ΑΣ İ", docs[3], docs[3], "one two"]
    rows = [(i, t) for i, t in enumerate(docs)] + [(5, docs[40]), (None, docs[41])]
    return rows, items


@pytest.fixture(scope="module")
def tables(spark, corpus):
    docs, items = corpus
    clash = lambda rows, more: [(*r, *[None] * more) for r in rows]
    return spark.createDataFrame(clash(docs, 6), DOCUMENTS).repartition(3).cache(), spark.createDataFrame(clash(items, 3), ITEMS).repartition(2).cache()


@pytest.mark.parametrize("longs", [1, 2**20])
def test_benchmark_passages(tables, corpus, monkeypatch, longs):
    monkeypatch.setattr(decontaminate, "MAX_LONGS", longs)  # a full bit table must not change the result
    windows: dict[tuple, set] = {}
    for item, text in corpus[1]:
        words = terms(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item)
    expected = []
    for i, text in corpus[0]:
        words, hit, items = terms(text), set(), set()
        for n in set(map(len, windows)):
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        names = sorted(str(x) for x in items if x is not None)
        expected.append((i, len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    got = [tuple(r) for r in decontaminate.benchmark_passages(*tables).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(("first", "at_once"), [(64, 1000), (1, 3)])
def test_ranked_documents(tables, corpus, monkeypatch, first, at_once):
    monkeypatch.setattr(search, "FIRST_SCORED", first)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", at_once)
    docs = [(i, c, sum(c.values())) for i, c in ((i, Counter(terms(t))) for i, t in corpus[0]) if c]
    count, total, having = len(docs), sum(n for *_, n in docs), Counter(t for _, c, _ in docs for t in c)
    items: dict = {}
    for item, text in corpus[1]:
        items.setdefault(item, set()).update(terms(text))
    expected = []
    for item, asked in items.items():
        scores = []
        for i, c, n in docs:
            norm = 10 + 90 * n * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in asked & c.keys())
            scores += [(-score, i is not None, i)] if score else []
        expected += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:10], 1)]
    got = [tuple(r) for r in search.ranked_documents(*tables).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_a_query_of_many_terms(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(i, 200, 7))) for i in range(9)], "doc_id int, text string")
    items = spark.createDataFrame([("all", " ".join(f"w{k}" for k in range(200)))], "item_id string, text string")
    assert {r.doc_id for r in search.ranked_documents(docs, items).collect()} == set(range(9))


def vectors(kind: str) -> list[list | None]:
    random = np.random.default_rng(4)
    if kind == "plane":  # 2 of 6 dimensions vary
        return [[a, b, 1.0, 0.0, 2.0, 3.0] for a, b in random.normal(size=(200, 2)).tolist()]
    if kind == "narrow":
        return random.normal(size=(50, 3)).tolist()
    rows = (random.normal(size=(400, 40)) * np.linspace(1, 3, 40)).tolist()
    odd = [None, [1.0, None, *[0.0] * 38], [math.nan] * 40, [math.inf] * 40, [0.5] * 7, [-0.0] * 40]
    return rows + rows[:1] * 300 + odd


@pytest.mark.parametrize(("kind", "components"), [("plane", 2), ("narrow", 3), ("full", 4)])
def test_whitening(spark, kind, components):
    rows = [(i if i else None, v, 0, "w") for i, v in enumerate(vectors(kind))]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, x int, white string")
    usable = {i: v for i, v, *_ in rows if v and all(c is not None and math.isfinite(c) for c in v)}
    width = max(map(len, usable.values()))
    x = {i: np.floor(256 * np.pad(np.array(v), (0, width - len(v)))).astype(int) for i, v in usable.items()}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums, covariance = len(fit), fit.sum(0), np.cov(fit.T, bias=True)
    values, turn = np.linalg.eigh(covariance)
    got = whitening.whitened_vectors(table).collect()
    assert len(got) == components * len(x)
    signs = {}
    for r in sorted(got, key=lambda r: -abs(r.whitened)):
        wanted = (x[r.vec_id] - sums / n) @ turn[:, -r.component] / math.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, math.copysign(1, wanted * r.whitened))
        assert r.whitened * sign == pytest.approx(wanted, abs=1e-8)
        assert (r.n, r.deviation) == (n, ((n * x[r.vec_id] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-9


def test_nothing_to_work_on(spark, tables):
    docs, items = tables
    assert decontaminate.benchmark_passages(docs.limit(0), items).count() == 0
    assert not any(r.contaminated for r in decontaminate.benchmark_passages(docs, items.limit(0)).collect())
    assert search.ranked_documents(docs.limit(0), items).count() == search.ranked_documents(docs, items.limit(0)).count() == 0
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [])], "vec_id int, embedding array<float>")
    assert [whitening.whitened_vectors(table.where(c)).count() for c in ("false", "vec_id < 3", "vec_id = 3")] == [0, 0, 0]
