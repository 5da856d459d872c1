"""Stored results: round trips, replacement on rerun, idempotent merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from commonground.plans import ingest, overlap, quality
from commonground.schema import COMMENT_SCHEMA, UPDATE_SCHEMA
from commonground.sources.sinks import save_csv
from tests.conftest import duck_for, rows_of, sql_rows


def test_parquet_sink_round_trip_and_replace(spark, sf01, tmp_dir):
    out = os.path.join(tmp_dir, "overlap")
    first = overlap.parquet_sink(spark, sf01, out=out)
    want = sql_rows(duck_for(sf01), overlap.COMMUNITY_OVERLAP_SQL)
    flat = first.select("community_a", "community_b", "shared_authors", "comments_a", "comments_b")
    assert rows_of(flat) == want
    assert first.where((F.col("pair.community_a") != F.col("community_a")) | (F.col("pair.community_b") != F.col("community_b"))).count() == 0
    assert dict(first.dtypes)["pair"] == "struct<community_a:string,community_b:string>"
    again = overlap.parquet_sink(spark, sf01, out=out)
    assert again.count() == len(want)


def test_csv_keeps_awkward_names(spark, tmp_dir):
    # Made-up community names with commas, quotes, newlines and non-ASCII text.
    rows = [("a,b", 'say "hi"', 1, 2, 3), ("日本語", "ümlaut\nline", 4, 5, 6), ("", " padded ", 7, 8, 9)]
    df = spark.createDataFrame(rows, "community_a string, community_b string, shared_authors bigint, comments_a bigint, comments_b bigint")
    back = save_csv(spark, df, os.path.join(tmp_dir, "csv"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    header = next(p for p in os.listdir(os.path.join(tmp_dir, "csv")) if p.endswith(".csv"))
    with open(os.path.join(tmp_dir, "csv", header), encoding="utf-8") as fh:
        assert fh.readline().strip() == "community_a,community_b,shared_authors,comments_a,comments_b"


def test_overlap_run_rerun_replaces(spark, sf01, tmp_dir):
    out = os.path.join(tmp_dir, "run")
    a = ingest.overlap_run(spark, sf01, out=out).first()
    b = ingest.overlap_run(spark, sf01, out=out).first()
    assert a == b
    assert spark.read.parquet(out).count() == a.result_rows


def test_refuses_to_replace_foreign_folders(spark, sf01, tmp_dir):
    foreign = os.path.join(tmp_dir, "foreign")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "notes.txt"), "w") as fh:
        fh.write("someone else's file")
    with pytest.raises(FileExistsError):
        overlap.parquet_sink(spark, sf01, out=foreign)
    assert os.path.exists(os.path.join(foreign, "notes.txt"))


def test_sink_detects_a_changed_folder(spark, tmp_dir):
    from pyspark.sql import Observation

    from commonground.sources import sinks

    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    path = os.path.join(tmp_dir, "p")
    sinks.save_parquet(spark, df, path)
    observation = Observation("w")
    df.observe(observation, *sinks._fingerprint(df)).write.format("noop").mode("overwrite").save()
    other = spark.createDataFrame([("a", 1), ("b", 3)], "k string, v bigint")

    with pytest.raises(IOError):
        sinks._verified(observation, other, path)


def test_second_feed_is_applied_to_the_merged_table(spark, tmp_dir):
    # Made-up comments: the first feed changes a, the second changes b and adds c.
    def stored(folder, name, rows, schema):
        full = spark.createDataFrame(rows, "id string, retrieved_on bigint, score bigint, update_seq bigint")
        columns = [(F.col(f.name) if f.name in full.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
        full.select(*columns).write.mode("overwrite").parquet(f"{tmp_dir}/{folder}/{name}.parquet")

    for folder, feed in (("one", [("a", 20, 2, 1)]), ("two", [("b", 30, 3, 2), ("c", 30, 4, 3)])):
        stored(folder, "comments", [("a", 10, 1, 0), ("b", 10, 1, 0)], COMMENT_SCHEMA)
        stored(folder, "comment_updates", feed, UPDATE_SCHEMA)
    first = f"{tmp_dir}/merged-1"
    quality.comment_upsert(spark, f"{tmp_dir}/one", table=first)
    for run in (2, 3):
        merged = quality.comment_upsert(spark, f"{tmp_dir}/two", table=f"{tmp_dir}/merged-{run}", merged_before=first)
        assert sorted((r.id, r.score) for r in merged.collect()) == [("a", 2), ("b", 3), ("c", 4)]
        first = f"{tmp_dir}/merged-{run}"
    with pytest.raises(ValueError):
        quality.comment_upsert(spark, f"{tmp_dir}/two", table=first, merged_before=first)
