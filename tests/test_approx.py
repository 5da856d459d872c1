"""Approximate jobs stay inside their promised error against exact answers."""

from __future__ import annotations

import duckdb

from commonground.operators import sketches as S
from commonground.plans import approx


def test_distinct_authors_error(spark, sf01):
    got = {r.subreddit: r.authors_estimate for r in approx.approx_distinct_authors(spark, sf01).collect()}
    exact = dict(
        duckdb.sql(
            f"SELECT subreddit, count(DISTINCT author) FROM read_parquet('{sf01}/comments.parquet') "
            "WHERE subreddit IS NOT NULL GROUP BY subreddit"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for name, n in exact.items():
        if n < 100:
            assert got[name] == n
        else:
            assert abs(got[name] - n) <= 0.05 * n


def test_distinct_authors_large_synthetic(spark):
    rows = spark.range(0, 200_000).selectExpr("'big' AS subreddit", "concat('u', CAST(id % 150000 AS STRING)) AS author")
    est = S.distinct_estimate(rows, "subreddit", "author").first()["estimate"]
    assert abs(est - 150_000) <= 0.05 * 150_000


def test_quantiles_rank_error(spark, sf01):
    got = {r.quantile: r.value for r in approx.approx_activity_quantiles(spark, sf01).collect()}
    counts = sorted(
        c
        for (c,) in duckdb.sql(
            f"SELECT count(*) FROM read_parquet('{sf01}/comments.parquet') "
            "WHERE subreddit IS NOT NULL AND author IS NOT NULL GROUP BY author"
        ).fetchall()
    )
    n = len(counts)
    assert sorted(got) == approx.QUANTILES
    for q, v in got.items():
        below = sum(1 for c in counts if c < v) / n
        at_most = sum(1 for c in counts if c <= v) / n
        assert v in counts
        assert below - 0.001 <= q <= at_most + 0.001


def test_minhash_on_large_sampled_sets(spark):
    # Two made-up communities of 5,000 authors sharing 2,000, plus a disjoint one.
    rows = (
        spark.range(0, 5000).selectExpr("'A' AS subreddit", "concat('u', CAST(id AS STRING)) AS author")
        .unionByName(spark.range(3000, 8000).selectExpr("'B' AS subreddit", "concat('u', CAST(id AS STRING)) AS author"))
        .unionByName(spark.range(9000, 9500).selectExpr("'C' AS subreddit", "concat('u', CAST(id AS STRING)) AS author"))
    )
    got = {(r.community_a, r.community_b): r.jaccard_estimate for r in S.minhash_jaccard(rows).collect()}
    assert set(got) == {("A", "B")}
    assert abs(got[("A", "B")] - 2000 / 8000) <= 0.1


def test_candidates_are_few_beside_all_pairs(spark):
    # Made-up communities of 60 authors each; all share one author, and every other one copies most of its predecessor.
    rows = spark.range(200 * 60).selectExpr(
        "concat('c', lpad(id DIV 60, 3, '0')) AS subreddit",
        "CASE WHEN id % 60 = 0 THEN 'bot' WHEN id % 60 < 40 THEN concat('u', id DIV 120, '-', id % 60) ELSE concat('v', id) END AS author",
    )
    found = {tuple(r) for r in S.similar_candidates(rows).collect()}
    assert {(f"c{i:03d}", f"c{i + 1:03d}") for i in range(0, 200, 2)} <= found
    assert len(found) < 0.1 * 200 * 199 / 2


def test_estimates_on_communities_of_thousands(spark):
    # Made-up communities of 6,000 authors, each sharing a different part with the first.
    parts = [6000, 4000, 3000, 2800]
    rows = spark.range(0, 6000).selectExpr("'A' AS subreddit", "CAST(id AS STRING) AS author")
    for i, shared in enumerate(parts):
        own = spark.range(6000).selectExpr(f"'B{i}' AS subreddit", f"IF(id < {shared}, CAST(id AS STRING), concat('{i}-', id)) AS author")
        rows = rows.unionByName(own)
    got = {r.community_b: r.jaccard_estimate for r in S.minhash_jaccard(rows).where("community_a = 'A'").collect()}
    for i, shared in enumerate(parts):
        assert abs(got[f"B{i}"] - shared / (12000 - shared)) <= 0.1


def test_small_community_inside_a_larger_one(spark):
    # Made-up communities on both sides of the sketch size; each small one is a third or more of its large one.
    parts = [(40, 100), (300, 900), (700, 2000), (1000, 1100)]
    rows = spark.range(0).selectExpr("'' AS subreddit", "'' AS author")
    for i, (small, large) in enumerate(parts):
        for name, n in (("s", small), ("t", large)):
            rows = rows.unionByName(spark.range(n).selectExpr(f"'{name}{i}' AS subreddit", f"concat('{i}-', id) AS author"))
    got = {(r.community_a, r.community_b): r.jaccard_estimate for r in S.minhash_jaccard(rows).collect()}
    assert set(got) == {(f"s{i}", f"t{i}") for i in range(len(parts))}
    for i, (small, large) in enumerate(parts):
        assert abs(got[f"s{i}", f"t{i}"] - small / large) <= 0.1
