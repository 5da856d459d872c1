"""Tables of several files, reruns after a stop, and the way from dump files to an overlap."""

from __future__ import annotations

import json
import os
import shutil

import pytest

from commonground import cli
from commonground.operators import graph
from commonground.plans import ingest
from commonground.sources import jsonlines as J
from commonground.sources.folders import replace_folder
from commonground.streaming import activity, overlap, recrawls, sessions, upsert
from commonground.streaming import ingest as stream_ingest

from .conftest import rows_of

STREAMS = [
    activity.streaming_community_activity,
    overlap.streaming_community_overlap,
    stream_ingest.streaming_dump_ingest,
    upsert.streaming_comment_upsert,
    recrawls.overlap_under_recrawls,
    sessions.author_sessions,
]


@pytest.fixture(scope="module")
def split_tables(spark, sf001, tmp_path_factory):
    """The smallest archive with every table stored as a folder of three files."""
    folder = tmp_path_factory.mktemp("split")
    for name in ("comments", "comment_updates", "comment_lines", "communities"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_streams_read_tables_of_several_files(spark, sf001, split_tables, job):
    whole = rows_of(job(spark, sf001))
    assert whole and rows_of(job(spark, split_tables)) == whole


def test_a_killed_write_can_be_repeated(spark, tmp_dir):
    path = f"{tmp_dir}/table"

    def killed(to):
        os.makedirs(f"{to}/_temporary/0")
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        replace_folder(spark, path, killed)
    replace_folder(spark, path, spark.range(3).write.mode("overwrite").parquet)
    assert spark.read.parquet(path).count() == 3
    os.makedirs(f"{tmp_dir}/foreign/data")
    with pytest.raises(FileExistsError):
        replace_folder(spark, f"{tmp_dir}/foreign", shutil.rmtree)


def dump(spark, *lines):
    """Made-up dump lines of April 2010."""
    rows = [("comments_2010-04_s000.jsonl", i, line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "dump_file string, line_number bigint, line string")


def test_a_corrected_month_leaves_no_old_quarantine(spark, tmp_dir):
    table, quarantine = f"{tmp_dir}/comments.parquet", f"{tmp_dir}/quarantine.parquet"
    ingest.ingest_lines(spark, dump(spark, '{"id": "a"}', "{broken"), table, quarantine)
    assert spark.read.parquet(quarantine).count() == 1
    assert ingest.ingest_lines(spark, dump(spark, '{"id": "a"}', '{"id": "b"}'), table, quarantine).count() == 2
    assert spark.read.parquet(quarantine).count() == 0


def test_numbers_and_times_at_the_edge(spark):
    lines = dump(spark, json.dumps({"id": "a", "created_utc": "123\n"}), json.dumps({"id": "b", "created_utc": 1270080000000000000}))
    assert [r.created_utc for r in J.typed_comments(lines).orderBy("id").collect()] == [None, 1270080000000000000]
    assert J.late_lines(lines).count() == 0


def test_dump_files_to_overlap_on_the_command_line(spark, tmp_dir, capsys):
    os.makedirs(f"{tmp_dir}/dumps")
    with open(f"{tmp_dir}/dumps/comments_2010-04_s000.jsonl", "w", encoding="utf-8") as out:
        for i in range(12):  # made up: two authors in the same two communities
            out.write(json.dumps({"id": str(i), "author": f"u{i % 2}", "subreddit": f"c{i // 2 % 2}", "created_utc": 1270080000}) + "\n")
    files = f"{tmp_dir}/dumps/*.jsonl"
    cli.main(["ingest", "--files", files, "--out", f"{tmp_dir}/tables"])
    cli.main(["overlap", "--data", f"{tmp_dir}/tables", "--out", f"{tmp_dir}/overlap"])
    cli.main(["overlap-run", "--files", files, "--month", "2010-04", "--out", f"{tmp_dir}/month"])
    said = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert [x.get("rows", x.get("result_rows")) for x in said] == [12, 1, 1]


@pytest.mark.parametrize(
    ("edges", "clusters"),
    [([("a", "b")], 1), ([("a", x) for x in "bcde"], 1), ([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")], None)],
    ids=["edge", "star", "chain"],
)
def test_label_propagation_settles(spark, edges, clusters):
    counts = spark.createDataFrame([(a, b, 1) for a, b in edges], "community_a string, community_b string, shared_authors bigint")
    labels = {r.community: r.label for r in graph.label_propagation(counts).collect()}
    assert clusters is None or len(set(labels.values())) == clusters
    for node, own in labels.items():
        near = [labels[b if a == node else a] for a, b in edges if node in (a, b)]
        assert near.count(own) == max(map(near.count, near))
