"""Graph jobs: oracles where SQL states them, exact solves and brute force elsewhere."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from commonground.operators import bundles
from commonground.operators import graph as G


def _edges(spark, triples):
    return spark.createDataFrame(triples, "community_a string, community_b string, shared_authors bigint")


def test_pagerank_needs_no_list_of_pairs(spark):
    # One author in 30,000 communities: 450 million pairs, each community ranked alike.
    hub = spark.range(30_000).selectExpr("'hub' AS party", "CAST(id AS STRING) AS community", "1 AS w")
    ranks = G.party_pagerank(hub).selectExpr("count(*) AS n", "min(pagerank) AS low", "max(pagerank) AS high").first()
    assert ranks.n == 30_000 and ranks.low == pytest.approx(1 / 30_000) == ranks.high
    links = [(p, c, 1) for p, cs in {"x": "abc", "y": "bcd", "z": "ad", "alone": "e"}.items() for c in cs]
    edges = _edges(spark, [("a", "b", 1), ("a", "c", 1), ("a", "d", 1), ("b", "c", 2), ("b", "d", 1), ("c", "d", 1)])
    got = {r.community: r.pagerank for r in G.party_pagerank(spark.createDataFrame(links, "party string, community string, w int")).collect()}
    assert got == pytest.approx({r.community: r.pagerank for r in G.pagerank(edges).collect()}, rel=1e-6)


def test_components_on_a_long_chain(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}", 2) for i in range(60)] + [("x", "y", 5), ("Zed", "zed", 3)]
    got = {r.community: (r.component, r.component_size) for r in G.components(_edges(spark, chain)).collect()}
    assert got["n060"] == ("n000", 61)
    assert got["y"] == ("x", 2)
    assert got["zed"] == ("Zed", 2)


def test_components_keep_few_links_of_a_dense_graph(spark):
    edges = _edges(spark, [(f"{g}{a:02}", f"{g}{b:02}", 2) for g in "xy" for a, b in itertools.combinations(range(60), 2)]).repartition(3)
    assert G.spanning_links(edges).count() <= 3 * 2 * 59
    assert {(r.community[0], r.component, r.component_size) for r in G.components(edges).collect()} == {("x", "x00", 60), ("y", "y00", 60)}


def test_triangles_brute_force(spark):
    import random

    rnd = random.Random(7)
    names = [f"c{i}" for i in range(25)] + ["Hub"]
    triples = [(a, b, 1) for a, b in itertools.combinations(sorted(names), 2) if rnd.random() < 0.3 or "Hub" in (a, b)]
    got = {r.community: (r.degree, r.triangles) for r in G.triangles(_edges(spark, triples)).collect()}
    adj = {n: set() for n in names}
    for a, b, _ in triples:
        adj[a].add(b)
        adj[b].add(a)
    for n in names:
        tri = sum(1 for u, v in itertools.combinations(sorted(adj[n]), 2) if v in adj[u])
        assert got[n] == (len(adj[n]), tri)


def test_label_propagation_partitions_nodes(spark):
    triples = [("a", "b", 5), ("b", "c", 5), ("a", "c", 5), ("x", "y", 4), ("y", "z", 4), ("x", "z", 4), ("c", "x", 1)]
    rows = G.label_propagation(_edges(spark, triples)).collect()
    labels = {r.community: r.label for r in rows}
    assert set(labels) == {"a", "b", "c", "x", "y", "z"}
    assert labels["a"] == labels["b"] == labels["c"]
    assert labels["x"] == labels["y"] == labels["z"]
    assert labels["a"] != labels["x"]
    for r in rows:
        assert r.cluster_size == sum(1 for v in labels.values() if v == r.label)


def test_triangles_across_bitmap_spans(spark, monkeypatch):
    monkeypatch.setattr(G, "SPAN_WORDS", 1)
    edges = [(f"n{a:03d}", f"n{b:03d}", 1) for a, b in itertools.combinations(range(150), 2) if b - a in (1, 2, 70)]
    adjacent = {(a, b) for a, b, _ in edges}
    names = sorted({n for e in adjacent for n in e})
    expected = dict.fromkeys(names, 0)
    for a, b in adjacent:
        for c in names:
            if (b, c) in adjacent and (a, c) in adjacent:
                for n in (a, b, c):
                    expected[n] += 1
    assert {r.community: r.triangles for r in G.triangles(_edges(spark, edges)).collect()} == expected


def test_triangles_from_memberships(spark, monkeypatch):
    monkeypatch.setattr(G, "NODES_PER_GROUP", 7)
    monkeypatch.setattr(G, "SPAN_WORDS", 1)
    draw = random.Random(12)
    belongs = [draw.sample(range(150), k) for k in [40, 25] + [3] * 60 + [1] * 5]
    near = {x: {y for cs in belongs if x in cs for y in cs} - {x} for x in range(150)}
    expected = {str(x): (len(ys), sum(b in near[a] for a, b in itertools.combinations(ys, 2))) for x, ys in near.items() if ys}
    members = spark.createDataFrame([(str(a), str(c)) for a, cs in enumerate(belongs) for c in cs], "author string, subreddit string")
    assert {r.community: (r.degree, r.triangles) for r in G.party_triangles(G.author_parties(members)).collect()} == expected
    assert G.party_triangles(G.author_parties(members.limit(0))).count() == 0


def test_cores_match_repeated_peeling(spark):
    draw = random.Random(8)
    weights = {(a, b): draw.randint(1, 6) for a in range(40) for b in range(a + 1, 40) if draw.random() < 0.2}
    edges = spark.createDataFrame([(f"{a:02}", f"{b:02}", w) for (a, b), w in weights.items()], "community_a string, community_b string, shared_authors bigint")
    left, level, expected = {x for e in weights for x in e}, 0, {}
    total = lambda x: sum(w for e, w in weights.items() if x in e and set(e) <= left)
    totals = {x: total(x) for x in left}
    while left:
        loosest = min(left, key=total)
        level = max(level, total(loosest))
        expected[f"{loosest:02}"] = (level, totals[loosest])
        left.discard(loosest)
    assert {r.community: (r.core, r.shared_total) for r in G.cores(edges).collect()} == expected
    assert G.cores(edges.limit(0)).count() == 0


def test_bundles_match_all_sets(spark):
    draw = random.Random(9)
    belongs = {a: {c for c in "abcdefgh" if draw.random() < (0.9 if a % 7 == 0 else 0.4)} for a in range(150)}
    members = spark.createDataFrame([(str(a), c) for a, cs in belongs.items() for c in cs], "author string, subreddit string")
    authors = sum(map(bool, belongs.values()))
    for least_authors, share in ((5, 0.005), (2, 0.2)):
        expected = {}
        for n in range(3, 9):
            for chosen in itertools.combinations("abcdefgh", n):
                count = sum(set(chosen) <= cs for cs in belongs.values())
                if count >= least_authors and count >= share * authors:
                    expected[chosen] = (n, count)
        found = bundles.community_bundles(members, min_authors=least_authors, min_share=share).collect()
        assert {tuple(r.communities): (r.n_communities, r.authors) for r in found} == expected
    assert bundles.community_bundles(members.limit(0)).count() == 0


def test_label_propagation_needs_no_list_of_pairs(spark):
    # Two authors in 2,000 communities each, and one who links two of them: 4 million pairs.
    groups = spark.range(4_000).selectExpr("IF(id < 2000, 'x', 'y') AS party", "format_string('%05d', id) AS community", "1 AS w")
    link = spark.createDataFrame([("z", "00001", 1), ("z", "03000", 1)], "party string, community string, w int")
    found = G.party_label_propagation(groups.unionByName(link)).groupBy("label", "cluster_size").count().collect()
    assert sorted(tuple(r) for r in found) == [("00000", 2_000, 2_000), ("02000", 2_000, 2_000)]


def test_cores_need_no_list_of_pairs(spark):
    # One author in 2,000 communities, and two who link one of them to another.
    hub = spark.range(2_000).selectExpr("'hub' AS party", "format_string('%05d', id) AS community", "1 AS w")
    pair = spark.createDataFrame([(p, c, 1) for p in ("p", "q") for c in ("00001", "rim")], "party string, community string, w int")
    found = {r.community: (r.core, r.shared_total) for r in G.party_cores(hub.unionByName(pair)).collect()}
    assert found.pop("rim") == (2, 2) and found.pop("00001") == (1_999, 2_001)
    assert len(found) == 1_999 and set(found.values()) == {(1_999, 1_999)}
