"""Streaming jobs: many micro-batches, a replayed batch and a restart equal the batch answer."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from commonground.plans import ingest as plan_ingest
from commonground.plans import overlap as plan_overlap
from commonground.plans import quality as plan_quality
from commonground.schema import COMMENT_SCHEMA, LINE_SCHEMA, UPDATE_SCHEMA
from commonground.sources.tables import read_comment_lines, read_comment_updates, read_comments
from commonground.streaming import activity, common, ingest, overlap, recrawls, sessions, upsert
from tests.conftest import duck_for, rows_of, sql_rows



def _split(df, order: str, folder: str, parts: int) -> list[str]:
    """Writes ``df`` as ``parts`` single-file Parquet folders in arrival order; returns their files."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    files = []
    for i in range(1, parts + 1):
        out = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        files += [os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")]
    return files


def _arrive(files: list[str], inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(inbox, f"{len(os.listdir(inbox)):03d}.parquet"))


def _forget_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _two_phases(spark, files, inbox, schema, run, checkpoint):
    """Three files as three batches, a crash before the third commit, then the rest.

    With snapshots every three batches the replayed batch is also a compaction.
    """
    _arrive(files[:3], inbox)
    src = common.stream_table(spark, inbox, schema, files_per_batch=1)
    common.run_to_end(run(src))
    _forget_last_commit(checkpoint)
    _arrive(files[3:], inbox)
    src = common.stream_table(spark, inbox, schema, files_per_batch=1)
    common.run_to_end(run(src))


@pytest.fixture(scope="module")
def comment_files(spark, sf01, tmp_path_factory):
    return _split(read_comments(spark, sf01), "retrieved_on", str(tmp_path_factory.mktemp("comments")), 6)


def test_activity_survives_replay_and_restart(spark, sf01, comment_files, tmp_dir):
    root = os.path.join(tmp_dir, "state")
    _two_phases(spark, comment_files, os.path.join(tmp_dir, "in"), COMMENT_SCHEMA, lambda s: activity.start(s, root, compact_every=3), f"{root}/checkpoint")
    got = activity.current(spark, root)
    assert rows_of(got) == sql_rows(duck_for(sf01), activity.STREAMING_COMMUNITY_ACTIVITY_SQL)
    assert not os.path.exists(f"{root}/checkpoint/state")  # the counts live in files alone


def test_overlap_survives_replay_and_restart(spark, sf01, comment_files, tmp_dir):
    root = os.path.join(tmp_dir, "state")
    _two_phases(spark, comment_files, os.path.join(tmp_dir, "in"), COMMENT_SCHEMA, lambda s: overlap.start(s, root, compact_every=3), f"{root}/checkpoint")
    got = overlap.current(spark, root)
    assert rows_of(got) == sql_rows(duck_for(sf01), plan_overlap.COMMUNITY_OVERLAP_SQL)


def test_dump_ingest_survives_replay_and_restart(spark, sf01, tmp_dir):
    files = _split(read_comment_lines(spark, sf01), "line_number", os.path.join(tmp_dir, "lines"), 6)
    root = os.path.join(tmp_dir, "state")

    def run(src):
        typed, bad = ingest.start(src, f"{root}/comments", f"{root}/quarantine", f"{root}/ck")
        common.run_to_end(bad)
        return typed

    _two_phases(spark, files, os.path.join(tmp_dir, "in"), LINE_SCHEMA, run, f"{root}/ck/comments")
    got = ingest.read_table(spark, f"{root}/comments")
    assert rows_of(got) == sql_rows(duck_for(sf01), plan_ingest.ARCHIVE_INGEST_SQL)
    assert ingest.read_quarantine(spark, root).count() == plan_ingest.dump_line_quarantine(spark, sf01).count()


def test_upsert_survives_replay_and_restart(spark, sf01, tmp_dir):
    feed = read_comment_updates(spark, sf01)
    files = _split(feed, "update_seq", os.path.join(tmp_dir, "feed"), 6)
    root = os.path.join(tmp_dir, "state")
    upsert.init_table(spark, read_comments(spark, sf01), root)
    _two_phases(spark, files, os.path.join(tmp_dir, "in"), UPDATE_SCHEMA, lambda s: upsert.start(s, root, compact_every=3), f"{root}/checkpoint")
    got = upsert.current(spark, root)
    assert rows_of(got) == sql_rows(duck_for(sf01), plan_quality.COMMENT_UPSERT_SQL)


def test_upsert_ignores_redelivery(spark, sf01, tmp_dir):
    feed = read_comment_updates(spark, sf01)
    files = _split(feed.unionByName(feed.limit(200)), "update_seq", os.path.join(tmp_dir, "feed"), 3)
    root = os.path.join(tmp_dir, "state")
    upsert.init_table(spark, read_comments(spark, sf01), root)
    _arrive(files, os.path.join(tmp_dir, "in"))
    src = common.stream_table(spark, os.path.join(tmp_dir, "in"), UPDATE_SCHEMA, files_per_batch=1)
    common.run_to_end(upsert.start(src, root, compact_every=0))
    assert rows_of(upsert.current(spark, root)) == sql_rows(duck_for(sf01), plan_quality.COMMENT_UPSERT_SQL)


def test_sessions_survive_replay_and_restart(spark, sf01, comment_files, tmp_dir):
    root = os.path.join(tmp_dir, "state")
    _two_phases(spark, comment_files, os.path.join(tmp_dir, "in"), COMMENT_SCHEMA, lambda s: sessions.start(s, root, factor=3), f"{root}/checkpoint")
    assert rows_of(sessions.current(spark, root)) == sql_rows(duck_for(sf01), sessions.AUTHOR_SESSIONS_SQL)
    assert len(common.read_runs(spark, f"{root}/parts", sessions.S.PART_SCHEMA).inputFiles()) < len(comment_files)


def test_late_comment_joins_two_sessions(spark, tmp_dir):
    day = 86400
    columns = "author string, id string, created_utc bigint, subreddit string"
    batches = [
        [("ann", "a", day - 1700, "X"), ("ann", "b", day + 1700, "Y"), ("bob", "c", 0, None), (None, "d", 5, "X")],
        [("ann", "b", day + 1700, "Y"), ("bob", "e", 1800, "X"), ("bob", None, 3599, "Z")],
        [("ann", "f", day, "X")],
    ]
    seen = []
    for i, rows in enumerate(batches):
        sessions.apply_batch(spark.createDataFrame(rows, columns), i, tmp_dir, factor=2)
        seen.append(sorted(tuple(r) for r in sessions.current(spark, tmp_dir).collect()))
    bob = [("bob", 0, 0, 1, 0), ("bob", 1800, 3599, 1, 2)]
    apart = [("ann", day - 1700, day - 1700, 1, 1), ("ann", day + 1700, day + 1700, 1, 1)]
    assert seen == [apart + bob[:1], apart + bob, [("ann", day - 1700, day + 1700, 3, 2), *bob]]


def test_overlap_under_recrawls_survives_replay_and_restart(spark, sf01, tmp_dir):
    files = _split(read_comment_updates(spark, sf01), "update_seq", os.path.join(tmp_dir, "feed"), 6)
    root = os.path.join(tmp_dir, "state")
    recrawls.init_tables(spark, read_comments(spark, sf01), root)
    _two_phases(spark, files, os.path.join(tmp_dir, "in"), UPDATE_SCHEMA, lambda s: recrawls.start(s, root, compact_every=3), f"{root}/checkpoint")
    assert rows_of(recrawls.current_overlap(spark, root)) == sql_rows(duck_for(sf01), recrawls.OVERLAP_UNDER_RECRAWLS_SQL)
    assert rows_of(recrawls.current_comments(spark, root)) == sql_rows(duck_for(sf01), plan_quality.COMMENT_UPSERT_SQL)


def test_pairs_vanish_when_an_author_is_deleted(spark, sf01, tmp_dir):
    """Four comments of one author in two communities; the feed then shows one of them without its author."""
    sample = read_comments(spark, sf01).limit(4)
    order = F.monotonically_increasing_id()
    own = sample.coalesce(1).withColumns({"id": order.cast("string"), "author": F.lit("ann"), "subreddit": F.when(order < 2, "A").otherwise("B"), "retrieved_on": F.lit(10).cast("bigint")})
    own.write.parquet(f"{tmp_dir}/own")
    own = spark.read.schema(COMMENT_SCHEMA).parquet(f"{tmp_dir}/own")
    recrawls.init_tables(spark, own, f"{tmp_dir}/state")
    assert [tuple(r) for r in recrawls.current_overlap(spark, f"{tmp_dir}/state").collect()] == [("A", "B", 1, 2, 2)]
    feed = own.where("id = '0'").withColumns({"author": F.lit("[deleted]"), "retrieved_on": F.lit(20).cast("bigint"), "update_seq": F.lit(1).cast("bigint")})
    recrawls.apply_batch(feed, 0, f"{tmp_dir}/state")
    assert recrawls.current_overlap(spark, f"{tmp_dir}/state").count() == 0


def test_pair_changes_equal_a_recount(spark, tmp_dir):
    """Random gains and losses: what the stored changes add up to is the overlap of what is left."""
    random, left = Random(7), Counter()
    for batch_id in range(7):
        change = Counter({(f"u{random.randrange(6)}", random.choice("ABCDE")): random.randint(1, 3) for _ in range(6)})
        for key in random.sample(sorted(left), len(left) // 2):
            change[key] -= left[key]
        left = Counter({k: left[k] + change[k] for k in left | change if left[k] + change[k]})
        rows = [(author, community, n) for (author, community), n in change.items()]
        overlap.apply_batch(spark.createDataFrame(rows, "author string, subreddit string, n bigint"), batch_id, tmp_dir, compact_every=2)
        total = Counter()
        for (author, _), n in left.items():
            total[author] += n
        homes = [sorted(c for a, c in left if a == author) for author in total if total[author] > 3]
        want = Counter(pair for home in homes for pair in combinations(home, 2))
        assert {(r.community_a, r.community_b): r.shared_authors for r in overlap.current(spark, tmp_dir).collect()} == want


def test_pairs_are_counted_where_they_are_expanded(spark):
    members = spark.createDataFrame([("u", c, 2) for c in "ABC"], "author string, subreddit string, n bigint")
    found = overlap.pair_changes(members.limit(0), members, 3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Union")]
    assert sorted(map(tuple, found.collect())) == [("A", "B", 1), ("A", "C", 1), ("B", "C", 1)]
