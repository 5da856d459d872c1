"""Every corpus operator against a brute-force version or an exact round trip, on rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from commonground.llm import exact, lines, mixing, near, packing, pages, passages, quality, tokens, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint, number bigint, copies string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def texts() -> dict[int, str | None]:
    """Made-up texts: copies, variants, shared lines, odd white space, junk, a long one, empty ones and nulls."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    base, passage = prose(120), prose(15)
    out = [prose(draw.randint(1, 60)) for _ in range(25)] + [base, base.upper(), base, base + " end", "start " + base, base.replace(" ", "\n", 3)]
    out += [prose(20) + "\n" + passage + "\n" + prose(9) for _ in range(6)] + [passage, passage + "\r\n\r\n" + passage]
    out += ["", None, "", " \t\n", "x", "é" * 60, "# * $ <p> " * 12, "a b c d e f g h " * 5, prose(9000), "<|endoftext|> it's ΑΣ 12.5 İ x", "  two  spaces ,. "]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, [None, "b", "a", "a"][i % 4], None, 7, 8, "x") for i, t in texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def stored(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents") / "documents.parquet")
    docs.write.parquet(path)
    return path


def sql(stored: str, statement: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{stored}/*.parquet'")
    return sorted(con.execute(statement).fetchall())


def test_exact_duplicates_match_whole_texts(docs, stored):
    assert sorted(map(tuple, exact.exact_duplicates(docs).collect())) == sql(stored, exact.EXACT_DEDUP_SQL)


def test_repeated_rows_are_separate_members(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, None)], "doc_id bigint, text string")
    found = exact.exact_duplicates(rows).collect()
    assert sorted(((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found)) == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]


@pytest.mark.parametrize("batches", [1, 7])
def test_line_dedup_matches_whole_lines(docs, stored, batches):
    found = lines.drop_repeated_lines(docs, batches=batches)
    assert found.columns[: len(docs.columns)] == docs.columns
    got = sorted((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in found.collect())
    assert got == sql(stored, lines.LINE_DEDUP_SQL)


def test_quality_counts(docs):
    for row in quality.quality_verdicts(docs).collect():
        text = texts()[row.doc_id] or ""
        words = WORD.findall(text)
        filled = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(filled) - len(set(filled)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and row.kept == (not row.base_failed)


def test_boilerplate_depletes_documents(spark):
    draw = random.Random(1)
    own = lambda n: " ".join(str(draw.random()) for _ in range(n))
    notice = own(30)
    rows = [(i, f"{notice}\n{own(2 if i % 5 == 0 else 60)}", "h") for i in range(40)] + [(100, notice, None)] + [(200 + i, "copied " * 3 + own(0) + notice[:200], "c") for i in range(40)]
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect() if not r.base_failed}
    assert all(kept[i] == (i % 5 != 0) for i in range(40))
    assert all(k for i, k in kept.items() if i >= 100)


def test_copies_do_not_raise_the_limit_of_frequent_lines(spark):
    rows = [(i, f"the same notice on every page\n{i}", "h") for i in range(4)] + [(i, "another text", "h") for i in range(4, 24)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = quality.line_frequency_verdicts(docs, line_documents=2, line_share=0.5).collect()
    assert {r.doc_id for r in found} == {0, 1, 2, 3}  # 4 of 5 texts, though only 4 of 24 documents


def test_mix_reaches_its_targets(docs):
    plan = mixing.mix_plan(docs).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in plan:
        source = [None, "b", "a", "a"][r.doc_id % 4]
        assert r.size == len(WORD.findall(texts()[r.doc_id] or "")) and 0 <= r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
    left, open_, weights = sum(sizes.values()), {"a", "b", None}, {"a": 1, "b": 2, None: 3}
    expected = {}
    while full := [s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) > 3 * sizes[s]]:
        for s in full:
            expected[s] = 3 * sizes[s]
        left -= sum(expected[s] for s in full)
        open_ -= set(full)
    expected |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= mixing.BLOCK_WORDS for s in sizes)
    assert sorted(plan) == sorted(mixing.mix_plan(docs.repartition(5)).collect())
    mixed = mixing.mixed_documents(docs)
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(WORD.findall(r.text))
        assert r.n_chars == len(r.text)
    assert mixed.columns == docs.columns and words == Counter({r.doc_id: r.taken for r in plan if r.taken})


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 1001])
def test_apportionment_follows_the_highest_quotients(spark, seats):
    from pyspark.sql import functions as F

    votes = {i: v for i, v in enumerate([500, 300, 300, 20, 1, 0, 7])}
    won = Counter(u for _, u in sorted((-v / (2 * k + 1), u) for u, v in votes.items() if v for k in range(seats))[:seats])
    units = spark.createDataFrame(list(votes.items()), "unit int, votes bigint")
    assert {r.unit: r.quota for r in mixing.apportion(units, "votes", F.lit(seats), [], ["unit"]).collect()} == {u: won[u] for u in votes}


@needs_tokenizers
def test_prefix_counts_match_the_library(docs):
    import sentencepiece

    path = os.path.join(TOKENIZERS, tokens.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    counted = tokens.prefix_token_steps(docs, path)
    from pyspark.sql import functions as F

    asked = counted.withColumns({"half": tokens.tokens_of_prefix("token_steps", F.lit(30)), "fits": tokens.longest_prefix("token_steps", F.lit(12))})
    for r in asked.collect():
        text = texts()[r.doc_id] or ""
        assert (r.n_tokens, r.n_bytes) == (len(library.encode(text)), len(text.encode()))
        assert r.half == len(library.encode(text[:30]))
        if len(text) < 500:
            assert r.fits == max(k for k in range(len(text) + 1) if len(library.encode(text[:k])) <= 12)


@needs_tokenizers
def test_packing_places_every_id_once(docs):
    import tokenizers

    path = os.path.join(TOKENIZERS, packing.TOKENIZER_FILE)
    library = tokenizers.Tokenizer.from_file(path)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts().items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(docs, path).collect():
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (zlib.crc32(own.tobytes()), len(ids[r.doc_id])) == (r.ids_crc32, r.doc_tokens)
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    gapless = lambda parts: all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:], strict=False)) and parts[0][0] == 0
    assert all(gapless(sorted(p)) and sum(n for _, n in p) == len(ids[i]) for i, p in pieces.items()) and len(pieces) == len(ids)
    assert all(gapless(sorted(s)) and sum(n for _, n in s) <= packing.CAPACITY for s in sequences.values())
    assert len(sequences) <= sum(map(len, ids.values())) / packing.CAPACITY + 2


@pytest.mark.parametrize("block", [1024, 2])
def test_similarity_join_finds_every_link(docs, block):
    sets = {}
    for i, t in texts().items():
        words = WORD.findall(t or "")
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    alike = {i: [j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    found = {r.doc_id: r for r in near.similar_documents(docs, block=block).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in alike.items()}
    assert all(found[i].class_id == found[j].class_id for i, x in alike.items() for j in x)
    assert near.one_of_each(docs).count() == len({r.class_id for r in found.values()})


def without_repeated_passages(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Bytes, removed bytes, removed runs and digest of the rest, by looking every string of 50 bytes up."""
    seen, expected = set(), {}
    for i, t in texts.items():
        data = (t or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + n for k, w in enumerate(windows) if w in seen for n in range(50)}
        seen.update(windows)
        expected[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest())
    return expected


@pytest.mark.parametrize(("part_bytes", "crowded"), [(2_000_000, passages.CROWDED), (3_000, passages.CROWDED), (2_000_000, 1), (3_000, 4)])
def test_passages_are_removed_to_the_byte(docs, part_bytes, crowded):
    found = passages.repeated_passages(docs, part_bytes=part_bytes, crowded=crowded).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == without_repeated_passages(texts())
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in found)


@pytest.mark.parametrize("crowded", [passages.CROWDED, 50])
def test_line_of_every_document_between_other_texts(spark, crowded):
    draw = random.Random(11)
    letters = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    line = "All rights reserved by the owners of this site"  # too short to be removed alone
    bodies = {i: letters(70) + line + letters(70) for i in range(300)}
    bodies |= {300 + i: letters(40) + bodies[i][60:130] + letters(40) for i in range(0, 300, 3)}
    rows = spark.createDataFrame(list(bodies.items()), "doc_id bigint, text string")
    found = passages.repeated_passages(rows, part_bytes=5_000, crowded=crowded).collect()
    expected = without_repeated_passages(dict(sorted(bodies.items())))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected
    assert sum(r.n_removed >= 70 for r in found) == 100


def test_toxicity_on_held_out_inflections(spark):
    draw = random.Random(5)
    syllables = ["ra", "ten", "mo", "lis", "ka", "der", "un", "vi"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 4)))
    rows, labels = [], []
    for i in range(600):  # toxic words are made up: "zog" with any ending
        body = [word() for _ in range(60)]
        if i % 4 == 0:
            body[7] = "Zog" + word()
            body[30] = "zog" + word()
        rows.append((i, " ".join(body), "x"))
        labels.append((i, int(i % 4 == 0)))
    rows += [(1000, None, None), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic string")
    known = spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, known).collect()}
    held = [r for r in found.values() if r.held_out and r.doc_id < 1000]
    assert np.mean([r.predicted == int(r.doc_id % 4 == 0) for r in held]) > 0.97
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in found.items())
    assert toxicity.without_toxic(docs, known).columns == docs.columns
    assert {r.score < 0.01 for r in toxicity.toxicity_scores(docs, known.limit(0)).collect()} == {True}


def test_toxic_spellings_are_learnt_from_every_labelled_document(spark):
    stems = ["".join(x) for x in itertools.product("bdfgk", "aeiou", "lmnrs")]
    rows = [(i, f"plain words here {stem}{stem}" if i % 2 else "plain words here and there", i % 2) for i, stem in enumerate(stems)]  # made-up words, each in one document
    known = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(known.drop("toxic"), known.drop("text"), max_labelled=5)
    found = toxicity.word_evidence(known.where("toxic = 1"), model.ratio).collect()
    learnt = [r._most for r in found if zlib.crc32(str(r.doc_id).encode()) % 4 != 2]
    assert len(learnt) > 40 and min(learnt) > 3


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><p>Site, name.</p></header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, as all do.</div>
<article><h1>A &amp; B</h1><p>First   paragraph, with <b>bold</b>&nbsp;words. And more of it.<br>Next line.<p>Second, unclosed one.
<div class="ad">Buy now, cheap.</div><form><label>Name</label></form><p>Last, and long enough to count.</p></article>
<aside><p>Related, of course.</p></aside><section id="comments"><article><p>A reader, angry.</p></article></section><script>var a="<p>no</p>";</script><footer>End.</footer></body></html>"""


def test_page_text_is_the_article(spark):
    rows = [(1, "u", PAGE, "old"), (2, None, None, None), (3, "u", "", None), (4, "u", "plain text, no tags", None)]
    found = {r.page_id: r for r in pages.extracted_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()}
    assert found[1].text.split("\n") == ["A & B", "First paragraph, with bold words. And more of it. Next line.", "Second, unclosed one.", "Last, and long enough to count."]
    assert [found[i].text for i in (2, 3, 4)] == ["", "", "plain text, no tags"]
    assert all(r.n_chars == len(r.text) for r in found.values())


PROSE = "A paragraph of the article, long enough to tell, with commas and all. It goes on for a while; then it ends."
ARTICLE = f"<h1>Head</h1><p>{PROSE}</p><p>{PROSE} Twice.</p>"
TEXT = ["Head", PROSE, f"{PROSE} Twice."]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (f'<div class="layout has-sidebar"><nav>Home</nav><article>{ARTICLE}</article></div>', TEXT),
        (f'<form id="main-form"><div>{ARTICLE}</div></form>', TEXT),
        (f'<article>{ARTICLE}<section id="related-work"><h2>Related work</h2><p>{PROSE}</p></section></article>', [*TEXT, "Related work", PROSE]),
        (f'<div class="lead"><p>{PROSE}</p></div><div class="text">{ARTICLE}</div><div>Menu</div>', [PROSE, *TEXT]),
        (f"<article>{ARTICLE}<div>Buy two now</div><p>Short end.</p></article>", [*TEXT, "Short end."]),
        (f'<article>{ARTICLE}</article><section id="comments"><article><p>{PROSE}</p></article></section>', TEXT),
        (f'<article><h1>Only this</h1></article><footer><p>{PROSE}</p></footer>', ["Only this"]),
        ("<div>" * 30_000 + f"<p>{PROSE}</p>" + "<b></i></p>" * 30_000, [PROSE]),
    ],
    ids=["wrapper", "form", "section", "lead", "advert", "comments", "footer", "nesting"],
)
def test_path_ratios_choose_the_text(page, expected):
    assert pages.main_text(page).split("\n") == expected


def test_stages_keep_rows_with_clashing_columns_and_no_id(spark):
    names = ["_id", "row", "_mean", "_most", "_drop", "taken", "copy", "size", "text_hash"]
    rows = [(i, f"{i} some words that nobody else has {i}", "s", *names) for i in (1, 2)] + [(None, f"no id {k} but words", "s", *names) for k in "ab"] + [(1, "same id, other text", "s", *names)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, " + ", ".join(f"{c} string" for c in names))
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id bigint, toxic int")
    stages = [toxicity.without_toxic(docs, labels), lines.drop_repeated_lines(docs).select(*docs.columns), near.one_of_each(docs), mixing.mixed_documents(docs, weights=(1,), block_words=1)]
    assert [sorted(map(tuple, x.collect()), key=repr) for x in stages] == [sorted(rows, key=repr)] * len(stages)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    results = [exact.exact_duplicates(none), lines.drop_repeated_lines(none), quality.quality_verdicts(none), mixing.mix_plan(none), mixing.mixed_documents(none)]
    results += [near.similar_documents(none), passages.repeated_passages(none), toxicity.toxicity_scores(none, labels)]
    if TOKENIZERS:
        results += [packing.packed_documents(none), tokens.prefix_token_steps(none, os.path.join(TOKENIZERS, tokens.MODEL_FILE))]
    assert [r.count() for r in results] == [0] * len(results)


def test_toxicity_uses_every_letter_group(spark, monkeypatch):
    # Made-up texts and labels.
    docs = spark.createDataFrame([(i, f"word{'abcdefgh'[i % 8]}x plain{'klmnop'[i % 6]}y " + ("vilest" if i % 3 == 0 else "kindly")) for i in range(120)] + [(120, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int")
    scores = lambda: {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    whole = scores()
    monkeypatch.setattr(toxicity, "MAX_GROUPS", 100)
    assert scores() == pytest.approx(whole, rel=1e-9)


def test_filter_of_toxic_texts_uses_every_letter_group(spark, monkeypatch):
    # Made-up texts and labels.
    docs = spark.createDataFrame([(i, "some vile words" if i % 3 == 0 else f"some kind words {i % 7}", "web") for i in range(90)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "MAX_GROUPS", 20)
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in docs.where("doc_id % 3 != 0").collect()}
