"""JSON line ingest: validity, typing, quarantine, key inventory and file reading."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from commonground.plans import ingest
from commonground.sources import jsonlines as J
from commonground.sources.dumpfiles import read_dump_files
from tests.conftest import duck_for, rows_of, sql_rows

# Made-up dump lines for the test, covering the odd shapes a dump can hold.
ODD_LINES = [
    '{"id":"a1","author":"x","subreddit":"b","edited":false,"created_utc":"1270080000","score":3}',
    '{"id": "a2", "author": 7, "subreddit": "Zeta", "edited": 1259625700, "created_utc": 1267408138}',
    '{"author":"z"}',
    "{broken",
    "",
    "   \t ",
    '﻿{"id":"a3"}',
    '{"id":"a4","author":"y"} }',
    '{"id":"a5","author":"y"} x',
    '{"id":"a6","body":"brace } and quote \\" inside","author":"\\u00e5ngstr\\u00f6m"} \t',
    '[1, 2]',
    '"just a string"',
    '{"id":"a7","created_utc":"12a","score":-4,"gilded":2.5,"stickied":"true"}',
    '{"id":"a8","nested":{"k":[1,{"z":null}]},"subreddit":"n"}',
    '{"id":"a9","nested":{"k":1}}{"id":"b"}',
    '{"id":"a10","subreddit":"comma, \\"quoted\\"","created_utc":12.0}',
]


def python_valid(line: str):
    """Independent rule with Python's strict json module: exactly one object after trimming."""
    text = line.strip(" \t")
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def python_bigint(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and v.isascii() and v.isdigit():
        n = int(v)
        return n if n < 2**63 else None
    return None


def python_typed(obj: dict) -> dict:
    out = {}
    for name, dtype in [(f.name, f.dataType.simpleString()) for f in ingest.COMMENT_SCHEMA.fields]:
        v = obj.get(name)
        if dtype == "string":
            out[name] = v if isinstance(v, str) else None
        elif dtype == "bigint":
            out[name] = python_bigint(v)
        else:
            if isinstance(v, bool):
                out[name] = v
            elif name in J.NUMERIC_TRUE_FIELDS and isinstance(v, (int, float)):
                out[name] = True
            else:
                out[name] = None
    return out


@pytest.fixture(scope="module")
def odd_lines(spark):
    rows = [("comments_2010-04_s000.jsonl", i + 1, line) for i, line in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, "dump_file string, line_number bigint, line string")


def test_validity_matches_python(odd_lines):
    got = {r.line_number: r._valid for r in J.with_parsed(odd_lines).collect()}
    want = {i + 1: python_valid(line) is not None for i, line in enumerate(ODD_LINES)}
    assert got == want


def test_typed_values_match_python(odd_lines):
    got = {r.line_number: r.asDict() for r in J.typed_comments(odd_lines).collect()}
    for i, line in enumerate(ODD_LINES):
        obj = python_valid(line)
        if obj is None:
            assert i + 1 not in got
            continue
        row = got[i + 1]
        assert row["dump_month"] == "2010-04"
        assert {k: row[k] for k in python_typed(obj)} == python_typed(obj)


def test_quarantine_reasons(odd_lines):
    got = {r.line_number: r.reason for r in J.quarantined_lines(odd_lines).collect()}
    want = {}
    for i, line in enumerate(ODD_LINES):
        if python_valid(line) is None:
            want[i + 1] = "empty" if line.strip(" \t") == "" else "malformed"
    assert got == want


def test_one_parse_gives_comments_and_quarantine(odd_lines):
    parsed = J.parsed_lines(odd_lines)
    typed = parsed.where("comment IS NOT NULL").select("comment.*", "dump_month", "dump_file", "line_number")
    assert rows_of(typed) == rows_of(J.typed_comments(odd_lines).select(*typed.columns))
    bad = parsed.where("comment IS NULL").select("dump_file", "line_number", "line", "reason")
    assert rows_of(bad) == rows_of(J.quarantined_lines(odd_lines))


def test_scan_keeps_corrupt_text(odd_lines):
    got = {r.line_number: r for r in J.scan_key_columns(odd_lines).collect()}
    assert 5 not in got  # the zero-length line is skipped
    assert got[4].corrupt_record == "{broken" and got[4].author is None
    assert got[2].author is None and got[2].subreddit == "Zeta" and got[2].corrupt_record is None
    assert got[6].corrupt_record == "   \t "


def test_key_inventory_types(spark, odd_lines):
    got = {(r.key_name): (r.lines, list(r.json_types)) for r in J.key_inventory(spark, odd_lines).collect()}
    assert got["id"][0] == sum(1 for line in ODD_LINES if python_valid(line) and "id" in python_valid(line))
    assert got["author"][1] == ["number", "string"]
    assert got["nested"][1] == ["object"]
    assert got["stickied"][1] == ["string"]


def _python_lines(data_dir):
    con = duckdb.connect()
    return con.execute(
        f"SELECT dump_file, line_number, line FROM read_parquet('{data_dir}/comment_lines.parquet')"
    ).fetchall()


def test_ingest_matches_python_on_archive_lines(spark, sf01, tmp_dir):
    table = ingest.archive_ingest(spark, sf01, out=tmp_dir)
    got = {(r.dump_file, r.line_number): r.asDict() for r in table.collect()}
    want = {}
    for f, n, line in _python_lines(sf01):
        obj = python_valid(line)
        if obj is not None:
            want[(f, n)] = dict(python_typed(obj), dump_month=f.split("_")[1], dump_file=f, line_number=n)
    assert got == want
    quarantine = spark.read.parquet(f"{tmp_dir}/quarantine.parquet")
    assert quarantine.count() == sum(1 for _, _, line in _python_lines(sf01) if python_valid(line) is None)


def test_rerun_replaces_only_its_month(spark, sf01, tmp_dir):
    lines = ingest.read_comment_lines(spark, sf01)
    table, quarantine = f"{tmp_dir}/t", f"{tmp_dir}/q"
    full = ingest.ingest_lines(spark, lines, table, quarantine).count()
    april = lines.where("dump_file LIKE 'comments_2010-04_%'")
    again = ingest.ingest_lines(spark, april, table, quarantine).count()
    assert again == full


@pytest.mark.parametrize("name", ["json_scan", "dump_line_quarantine", "dump_key_inventory", "late_dump_lines", "overlap_run"])
def test_ingest_jobs_match_sql(spark, sf01, name):
    df = getattr(ingest, name)(spark, sf01)
    assert rows_of(df) == sql_rows(duck_for(sf01), getattr(ingest, name.upper() + "_SQL"))


def test_read_plain_and_zstd_files(spark, tmp_dir):
    import zstandard

    text = "\n".join(ODD_LINES) + "\n"
    with open(os.path.join(tmp_dir, "comments_2010-05_s000.jsonl"), "w", encoding="utf-8") as fh:
        fh.write(text)
    params = zstandard.ZstdCompressionParameters.from_level(3, window_log=28)
    with open(os.path.join(tmp_dir, "comments_2010-06_s000.jsonl.zst"), "wb") as fh:
        fh.write(zstandard.ZstdCompressor(compression_params=params).compress(text.encode("utf-8")))
    lines = read_dump_files(spark, os.path.join(tmp_dir, "comments_*"))
    got = sorted((r.dump_file, r.line_number, r.line) for r in lines.collect())
    want = sorted(
        (f, i + 1, line)
        for f in ("comments_2010-05_s000.jsonl", "comments_2010-06_s000.jsonl")
        for i, line in enumerate(ODD_LINES)
    )
    assert got == want
    assert J.typed_comments(lines).count() == 2 * sum(1 for line in ODD_LINES if python_valid(line) is not None)


# Made-up dirty dump lines: a quoted time, a numeric flag, a missing key and a broken line.
DIRTY = [
    '{"subreddit":"b","author":"x","edited":false,"created_utc":"1259625600"}',
    '{"subreddit":"a","author":"y","edited":1259625700,"created_utc":1259625601}',
    '{"author":"z"}',
    "{broken",
]


def test_spark_json_reader_permissive(spark, tmp_dir):
    from pyspark.sql import types as T

    from commonground.sources.dumpfiles import read_json_lines

    path = os.path.join(tmp_dir, "dirty.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(DIRTY) + "\n")
    inferred = read_json_lines(spark, path)
    assert inferred.count() == 4
    assert dict(inferred.dtypes)["created_utc"] == "string"
    declared = T.StructType(
        [
            T.StructField("author", T.StringType()),
            T.StructField("subreddit", T.StringType()),
            T.StructField("created_utc", T.LongType()),
            T.StructField("edited", T.BooleanType()),
        ]
    )
    rows = {r.author: r for r in read_json_lines(spark, path, declared).collect()}
    assert rows["x"].subreddit == "b" and rows["x"].created_utc is None and rows["x"].edited is False
    assert rows["y"].created_utc == 1259625601 and rows["y"].edited is None
    assert rows[None]._corrupt_record == "{broken"
