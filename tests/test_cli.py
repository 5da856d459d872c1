"""The command line runs the stored jobs end to end."""

from __future__ import annotations

import json
import os

from commonground import cli
from tests.test_ingest import ODD_LINES, python_valid


def test_overlap_run_command(spark, sf01, tmp_dir, capsys):
    out = os.path.join(tmp_dir, "run")
    assert cli.main(["overlap-run", "--data", sf01, "--month", "2010-04", "--out", out]) == 0
    row = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert row["month"] == "2010-04" and row["threshold"] == 3
    assert row["result_rows"] == spark.read.parquet(out).count() > 0


def test_ingest_from_files(spark, tmp_dir, capsys):
    src = os.path.join(tmp_dir, "dumps")
    os.makedirs(src)
    with open(os.path.join(src, "comments_2010-05_s000.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(ODD_LINES) + "\n")
    out = os.path.join(tmp_dir, "tables")
    assert cli.main(["ingest", "--files", os.path.join(src, "*.jsonl"), "--out", out]) == 0
    row = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert row["rows"] == sum(1 for line in ODD_LINES if python_valid(line) is not None)
