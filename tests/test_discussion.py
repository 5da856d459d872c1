"""Reply trees, version histories, words, homes and period summaries on rows made up here."""

from __future__ import annotations

import glob
import os
import random

import pytest
from commonground.operators import periods as P
from commonground.plans import insight, overlap
from commonground.schema import COMMENT_COLUMNS, COMMENT_SCHEMA, UPDATE_SCHEMA
from commonground.sources.dumpfiles import read_dump_files, write_dump_files
from commonground.sources.jsonlines import scan_key_columns, typed_comments

from .conftest import duck_for, sql_rows

DAY = 86400


def comments(spark, *rows: dict):
    blank = dict.fromkeys(COMMENT_COLUMNS) | {"created_utc": 0, "retrieved_on": 0, "link_id": "t3_x", "parent_id": "t3_x"}
    schema = UPDATE_SCHEMA if rows and "update_seq" in rows[0] else COMMENT_SCHEMA
    return spark.createDataFrame([tuple((blank | r)[c] for c in schema.names) for r in rows], schema)


def test_flows_over_a_month_without_comments(spark):
    month = lambda m: {"created_utc": m * 31 * DAY}
    rows = [{"author": "a", "subreddit": "x", **month(0)}] * 3 + [{"author": "a", "subreddit": "y", **month(3)}] * 2 + [{"author": "idle", "subreddit": "x", **month(5)}]
    rows += [{"author": "b", "subreddit": s, **month(3)} for s in "zyzy"]
    found = P.home_changes(comments(spark, *rows))
    assert sorted(map(tuple, found.collect()), key=repr) == [("1970-02", "x", None, 1), ("1970-04", None, "y", 2)]


def test_authors_of_any_period(spark, sf01, tmp_dir):
    exact = {r[:3]: r[3] for r in sql_rows(duck_for(sf01), insight.AUTHORS_BY_PERIOD_SQL)}
    found = {(r.subreddit, r.last_day, r.days): r.authors_estimate for r in insight.authors_by_period(spark, sf01, f"{tmp_dir}/t").collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= (0.05 * n if n >= 100 else 0) for k, n in exact.items())
    more = comments(spark, *({"author": f"new-{i}", "subreddit": "fresh", "created_utc": i * DAY} for i in range(3000)), {"author": "new-1", "subreddit": "fresh", "created_utc": 5 * DAY})
    for batch in ("2", "2", "3"):
        P.add_daily_authors(spark, more, f"{tmp_dir}/t", batch)
    counts = lambda a, b: {r.subreddit: r.authors_estimate for r in P.authors_between(P.daily_authors(spark, f"{tmp_dir}/t"), a, b).collect()}
    assert counts("1970-01-05", "1970-01-08") == {"fresh": 5}  # one of them posted before, too
    assert counts("1970-01-01", "1979-01-01")["fresh"] == pytest.approx(3000, rel=0.05)


def test_month_change_over_a_month_without_comments(spark, tmp_dir):
    rows = [{"author": "a", "subreddit": s, "created_utc": m * 31 * DAY} for s in "xy" for m in (0, 3) for _ in range(2)]
    comments(spark, *rows).write.parquet(f"{tmp_dir}/comments.parquet")
    found = overlap.overlap_month_change(spark, tmp_dir).select("month", "change").collect()
    assert sorted(map(tuple, found)) == [("1970-02", -1), ("1970-04", 1)]


def test_the_last_value_of_a_repeated_key_counts(spark):
    texts = ['{"author":"a","author":"b","subreddit":"x","score":"1","score":2}', '{"author":"a","author":null,"author":7}', '{"author":"a","author":"b",}', '{"author":"a","author":"b"} {}']
    lines = spark.createDataFrame([("comments_2010-03_s0", i, t) for i, t in enumerate(texts)], "dump_file string, line_number bigint, line string")
    assert sorted((r.line_number, r.author, r.corrupt_record is None) for r in scan_key_columns(lines).collect()) == [(0, "b", True), (1, None, True), (2, None, False), (3, None, False)]
    assert [(r.author, r.subreddit, r.score) for r in typed_comments(lines.limit(1)).collect()] == [("b", "x", 2)]


def test_dump_files_round_trip(spark, tmp_dir):
    rows = [(f"f{i % 3}.jsonl", i, f"é {i}" if i % 7 else "") for i in range(5000)]
    lines = spark.createDataFrame(rows, "dump_file string, line_number bigint, line string").repartition(5)
    for _ in range(2):  # the second run replaces the first
        assert write_dump_files(lines, f"{tmp_dir}/dumps") == 3
    assert sorted(f for f in os.listdir(f"{tmp_dir}/dumps") if f[0] not in "._") == ["f0.jsonl.zst", "f1.jsonl.zst", "f2.jsonl.zst"]
    back = [r for r in read_dump_files(spark, f"{tmp_dir}/dumps/*.zst").collect()]
    assert sorted((r.dump_file, r.line_number, r.line) for r in back) == sorted((f, i // 3 + 1, t) for f, i, t in rows)
