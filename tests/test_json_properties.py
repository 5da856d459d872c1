"""Property test: the JVM-side validity check and typing agree with Python's json module."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from commonground.sources import jsonlines as J
from tests.test_ingest import python_typed, python_valid

TEXT = st.text(alphabet=st.sampled_from(list('ab{}[]":,\\ \té日\n') + ["å", "😀"]), max_size=12)
SCALAR = st.one_of(st.none(), st.booleans(), st.integers(-(2**70), 2**70), TEXT, st.sampled_from(["123", "007", "-5", "1e3"]))
VALUE = st.recursive(SCALAR, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(TEXT, inner, max_size=3)), max_leaves=6)
FIELDS = st.sampled_from(["id", "author", "subreddit", "created_utc", "score", "edited", "stickied", "extra", "body"])
OBJECT = st.dictionaries(st.one_of(FIELDS, TEXT), VALUE, max_size=6)
JUNK = st.sampled_from(["", "", "", " ", "\t", " }", "}", "x", "{}", ' "', "]", ",", "﻿"])


@st.composite
def lines(draw):
    obj = draw(OBJECT)
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()), separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    if draw(st.integers(0, 5)) == 0:
        text = text[: draw(st.integers(0, len(text)))]
    prefix = draw(st.sampled_from(["", "", " \t", "﻿", "["]))
    return prefix + text + draw(JUNK)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(lines(), min_size=1, max_size=80))
def test_validity_and_types_match_python(spark, texts):
    rows = [("comments_2010-04_s000.jsonl", i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "dump_file string, line_number bigint, line string")
    valid = {r.line_number: r._valid for r in J.with_parsed(df).select("line_number", "_valid").collect()}
    typed = {r.line_number: r.asDict() for r in J.typed_comments(df).collect()}
    for i, text in enumerate(texts):
        obj = python_valid(text)
        if obj is not None and len(obj) != len(json.loads(text.strip(" \t"), object_pairs_hook=lambda p: p)):
            continue  # an object that repeats a key: Spark's parser rejects it, see the wanted list
        assert valid[i + 1] == (obj is not None), text
        if obj is not None:
            row = typed[i + 1]
            assert {k: row[k] for k in python_typed(obj)} == python_typed(obj), text
