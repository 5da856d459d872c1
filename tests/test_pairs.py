"""The pair step: skew, blocking, composition, golden rows, properties and plan shape."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commonground.operators import activity as A
from commonground.operators import overlap as O
from commonground.operators import pairs as P
from commonground.plans import overlap, steps

SCHEMA = "id string, author string, subreddit string, body string"

# Golden rows: (author, community, body, copies); 25 rows in total.
GOLDEN = [
    ("ann", "AskReddit", "x", 2),
    ("ann", "gaming", "x", 1),
    ("ann", "politics", "x", 1),
    ("bob", "AskReddit", "x", 1),
    ("bob", "gaming", "x", 2),
    ("bob", "gaming", None, 1),
    ("cy", "AskReddit", "x", 1),
    ("cy", "politics", "x", 1),
    ("cy", "hockey", "x", 1),
    ("cy", None, "x", 1),
    ("dee", "politics", "x", 4),
    ("eve", "hockey", "x", 1),
    ("fay", "Zelda", "x", 2),
    ("fay", "gaming", "x", 2),
    (None, "AskReddit", "x", 1),
    (None, "hockey", "x", 2),
    (None, "Zelda", "x", 1),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for author, community, body, copies in GOLDEN:
        rows += [(f"g{len(rows) + i}", author, community, body) for i in range(copies)]
    assert len(rows) == 25
    return spark.createDataFrame(rows, SCHEMA)


def _set(df, cols=("community_a", "community_b", "shared_authors", "comments_a", "comments_b")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_golden_flagship(golden):
    assert _set(O.community_overlap(golden, 3)) == [
        ("AskReddit", "gaming", 2, 5, 6),
        ("AskReddit", "politics", 1, 5, 6),
        ("Zelda", "gaming", 1, 3, 6),
        ("gaming", "politics", 1, 6, 6),
    ]
    assert O.community_overlap(golden, 4).count() == 0


def test_golden_top_n(golden):
    cols = ("community_a", "community_b", "shared_authors")
    assert _set(O.ranked_top_overlap(golden, 3, 1), cols) == [("AskReddit", "gaming", 2), ("AskReddit", "politics", 2), ("gaming", "politics", 1)]
    assert _set(O.ranked_top_overlap(golden, 3, 2), cols) == [("AskReddit", "gaming", 2), ("AskReddit", "politics", 1), ("gaming", "politics", 1)]
    nn = O.ranked_top_overlap(golden, 100, 3, size_measure=F.count("author"), activity=F.count("body"))
    assert _set(nn, cols) == [("AskReddit", "gaming", 1), ("AskReddit", "politics", 1), ("Zelda", "gaming", 1), ("gaming", "politics", 1)]
    top1 = A.top_communities(A.community_sizes(golden), 1).collect()
    assert [(r.subreddit, r.comments, r.rank) for r in top1] == [("gaming", 6, 1)]


def test_filter_by_communities(golden):
    top = A.top_communities(A.community_sizes(golden), 3)
    kept = A.filter_by_communities(golden, top)
    assert sorted({r.subreddit for r in kept.collect()}) == ["AskReddit", "gaming", "politics"]
    assert kept.count() == 17
    assert A.filter_by_communities(golden, None).count() == 24


def test_empty_input(spark):
    assert O.community_overlap(spark.createDataFrame([], SCHEMA)).count() == 0


def test_hot_author_in_two_thousand_communities(spark):
    rows = spark.range(2000).select(
        F.concat(F.lit("h"), F.col("id").cast("string")).alias("id"),
        F.lit("hot_author").alias("author"),
        F.format_string("c%04d", F.col("id")).alias("subreddit"),
        F.lit("x").alias("body"),
    )
    result = O.community_overlap(rows, 3, block_size=300)
    stats = result.agg(
        F.count(F.lit(1)).alias("n"),
        F.max("shared_authors").alias("s"),
        F.max("comments_a").alias("a"),
        F.max("comments_b").alias("b"),
        F.min(F.col("community_a") < F.col("community_b")).alias("ordered"),
    ).first()
    assert (stats.n, stats.s, stats.a, stats.b, stats.ordered) == (1_999_000, 1, 1, 1, True)


def test_block_size_does_not_change_the_result(spark, sf01):
    from commonground.sources.tables import read_comments

    c = read_comments(spark, sf01)
    assert _set(O.community_overlap(c, 3, block_size=7)) == _set(O.community_overlap(c, 3))


def test_step_by_step_equals_flagship(golden, spark, sf001):
    from commonground.sources.tables import read_comments

    for rows in (golden, read_comments(spark, sf001)):
        members = P.memberships(rows)
        active = P.active_members(members, 3)
        sets = A.author_communities(active)
        ordered = P.explode_pairs(P.pair_array(sets)).groupBy("community_a", "community_b").agg(F.count(F.lit(1)).alias("shared_authors"))
        unordered = P.distinct_pairs(P.canonical_pair(P.drop_self_pairs(ordered)))
        sizes = A.community_sizes(rows)
        stepwise = P.attach_community_sizes(unordered, sizes)
        assert _set(stepwise) == _set(O.community_overlap(rows, 3))
        pairs = P.unpack_pair(O.community_overlap(rows, 3))
        assert pairs.where((F.col("pair.community_a") != F.col("community_a")) | (F.col("pair.community_b") != F.col("community_b"))).count() == 0


def brute_force(rows, threshold):
    """Brute-force overlap in plain Python."""
    kept = [(a, c) for _, a, c, _ in rows if c is not None]
    sizes = Counter(c for _, c in kept)
    activity = Counter(a for a, _ in kept if a is not None)
    sets = defaultdict(set)
    for a, c in kept:
        if a is not None and activity[a] > threshold:
            sets[a].add(c)
    shared = Counter()
    for s in sets.values():
        for x, y in itertools.combinations(sorted(s), 2):
            shared[(x, y)] += 1
    return sorted((x, y, n, sizes[x], sizes[y]) for (x, y), n in shared.items())


NAMES = st.sampled_from(["a", "B", "b", "Zeta", "zeta", "é", "日本", " sp", "x,y", None])
AUTHORS = st.sampled_from(["u1", "u2", "U1", "[deleted]", "bot", "u3", None])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.tuples(AUTHORS, NAMES), min_size=0, max_size=60), st.integers(min_value=0, max_value=4))
def test_matches_brute_force(spark, pairs, threshold):
    rows = [(f"i{i}", a, c, "b") for i, (a, c) in enumerate(pairs)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = _set(O.community_overlap(df, threshold, block_size=2))
    assert got == brute_force(rows, threshold)
    for a, b, n, sa, sb in got:
        assert a < b and n <= min(sa, sb)


def test_threshold_monotone_and_total(spark, sf01):
    from commonground.sources.tables import read_comments

    c = read_comments(spark, sf01)
    previous = None
    for t in range(0, 6):
        counts = dict(((r.community_a, r.community_b), r.shared_authors) for r in O.community_overlap(c, t).collect())
        if previous is not None:
            assert all(counts.get(k, 0) <= v for k, v in previous.items())
            assert set(counts) <= set(previous)
        previous = counts
    active = P.active_members(P.memberships(c), 3)
    ks = active.groupBy("author").agg(F.count(F.lit(1)).alias("k")).collect()
    total = sum(r.k * (r.k - 1) // 2 for r in ks)
    assert O.community_overlap(c, 3).agg(F.sum("shared_authors")).first()[0] == total


def test_flagship_plan_has_no_python_or_cartesian(spark, sf01):
    from commonground.sources.tables import read_comments

    plan = O.community_overlap(read_comments(spark, sf01), 3)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    plan = P.memberships(read_comments(spark, sf01))._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    for line in schemas:
        assert "body" not in line and "created_utc" not in line


def test_hot_author_with_default_blocks_and_a_second_author(spark):
    hot = spark.range(2000).select(
        F.concat(F.lit("h"), F.col("id").cast("string")).alias("id"),
        F.lit("hot").alias("author"),
        F.format_string("c%04d", F.col("id")).alias("subreddit"),
        F.lit("x").alias("body"),
    )
    # A second active author in the first 10 communities, twice each.
    other = spark.range(20).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("id"),
        F.lit("other").alias("author"),
        F.format_string("c%04d", F.col("id") % 10).alias("subreddit"),
        F.lit("x").alias("body"),
    )
    result = O.community_overlap(hot.unionByName(other), 3)
    stats = result.groupBy("shared_authors").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {r.shared_authors: r.n for r in stats} == {2: 45, 1: 1_999_000 - 45}
    sizes = result.where("community_a = 'c0000' AND community_b = 'c0001'").first()
    assert (sizes.comments_a, sizes.comments_b) == (3, 3)


def test_blocks_of_one_author_are_shuffled_apart_before_expansion(spark):
    rows = spark.range(400).selectExpr("'hot' AS author", "format_string('c%03d', id) AS subreddit", "1L AS n")
    active, pairs = P.pairs_from_members(rows, 0, block_size=10)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString().splitlines()
    explode = next(i for i, line in enumerate(plan) if "Generate" in line)
    shuffle = next(i for i, line in enumerate(plan) if "RepartitionByExpression" in line and "block" in line)
    window = next(i for i, line in enumerate(plan) if "Window" in line)
    assert explode < shuffle < window
    tasks = P._blocks(active, ["author"], "subreddit", 10).select(F.spark_partition_id()).distinct().count()
    assert tasks > 3
    assert pairs.count() == 400 * 399 // 2


def test_comments_of_hot_authors_are_not_shuffled_and_none_is_lost(spark):
    # Made-up comments: one author wrote most, a null author and inactive ones are left out.
    rows = spark.range(6000).selectExpr(
        "CAST(id AS STRING) AS id",
        "CASE WHEN id < 4000 THEN 'hot' WHEN id < 5990 THEN concat('u', id % 398) WHEN id < 5995 THEN concat('once', id) END AS author",
        "IF(id % 10 = 0, NULL, 'c') AS subreddit",
    )
    kept = A.filter_by_active_authors(rows, 3)
    active = {r.author for r in A.active_authors(rows, 3).collect()}
    expected = sorted(r.id for r in rows.collect() if r.subreddit and r.author in active)
    assert "hot" in active and len(active) > 100
    assert sorted(r.id for r in kept.collect()) == expected


def test_pairs_are_counted_without_being_shuffled(spark):
    rows = spark.range(3000).selectExpr("concat('a', id % 3) AS author", "format_string('c%04d', id div 3) AS subreddit", "1L AS n")
    _, pairs = P.pairs_from_members(rows, 0)
    counts = P.shared_author_counts(pairs)
    assert counts.agg(F.count(F.lit(1)), F.min("shared_authors"), F.max("shared_authors")).first() == (1000 * 999 // 2, 3, 3)
    plan = counts._jdf.queryExecution().executedPlan().toString().splitlines()
    expanded = next(i for i, line in enumerate(plan) if "Generate" in line)
    assert not any("Exchange" in line for line in plan[:expanded])
    assert P.pair_tasks(rows)[0] == P.shuffle_partitions(rows)


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(P, "PAIRS_PER_TASK", 1000)
    rows = spark.range(200).selectExpr("'a' AS author", "CAST(id AS STRING) AS subreddit", "1L AS n")
    assert P.pair_tasks(rows)[0] == 20
    assert P.pairs_from_members(rows, 0)[1].count() == 200 * 199 // 2


@pytest.mark.parametrize("job", [steps.distinct_pairs, overlap.overlap_by_sample_fraction])
def test_jobs_on_pairs_do_not_shuffle_them(spark, tmp_path, job):
    # Made-up comments of three authors; small tables are not broadcast, as if they were large.
    rows = spark.range(600).selectExpr("CAST(id AS STRING) AS id", "concat('a', id % 3) AS author", "format_string('c%02d', id div 3 % 40) AS subreddit")
    rows.write.parquet(f"{tmp_path}/comments.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    expanded = next(i for i, line in enumerate(plan) if "Generate explode(right_items" in line)
    small = ("(fraction_sixths", "(author")  # one row for each sample or author
    assert not [line for line in plan[:expanded] if "Exchange hashpartitioning" in line and not any(key in line for key in small)]
