"""The corpus pipeline from end to end, on documents made up here."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    draw = random.Random(21)
    syllables = ["ra", "ten", "mo", "lis", "ka", "der", "un", "vi"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 4)))
    texts = {}
    for i in range(500):
        body = [word() for _ in range(80)]
        if i % 4 == 0:  # toxic words are made up: "zog" with any ending
            body[7], body[30] = "Zog" + word(), "zog" + word()
        texts[i] = " ".join(body)
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    clean = [i for i in texts if i % 4]
    near = {1000 + i: f"{texts[i]} {word()}" for i in clean[:20]}
    copies = {2000 + i: texts[i].upper() for i in clean[:20]}
    rows = [(i, t, "en", "s", len(t)) for i, t in (texts | near | copies).items()] + [(3000, None, None, None, None), (3001, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert not kept & (near.keys() | copies.keys())
    assert len(kept & set(clean)) > 0.97 * len(clean)
    assert sum(i % 4 == 0 for i in kept) < 0.03 * len(texts)
    assert all(r.offset + r.length <= 4096 for r in pieces)
    assert len({(r.sequence_id, r.offset) for r in pieces}) == len(pieces)
