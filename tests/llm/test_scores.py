"""Text scores, vector search, page text and tool calls on small made-up rows."""

import json
import math
import random
import tracemalloc
import zlib

import pytest
from pyspark.sql import functions as F

from rentlens.llm import block_search, context_tree, page_text, tool_calls
from rentlens.session import written


def test_scores_learn_from_the_corpus(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["the", "other", "Reader", "writes"], k=60))) for i in range(120)]
    rows += [(500, None), (501, ""), (None, "the reader"), (1, rows[1][1])]
    docs = spark.createDataFrame([(*row, 0.0) for row in rows], "doc_id long, text string, score double")
    found = context_tree.score_documents(docs).collect()
    assert len(found) == len(rows)
    counts, tokens = {}, {i: [*(t or "").lower().split(), ""] for i, t in rows}
    for i, text in rows:
        if i is None or zlib.crc32(str(i).encode()) % 10:
            for token in [*(text or "").lower().split(), ""]:
                counts[token] = counts.get(token, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for row in found:
        base = sum(math.log10((counts.get(x, 0) + 0.1) / (n + 0.1 * (v + 1))) for x in tokens[row.doc_id])
        assert abs(row.base_score - base) < 1e-6 and row.train_tokens == n and row.score < 0
    held_out = [row for row in found if row.held_out and row.n_tokens > 10]
    assert held_out and all(row.bits_per_byte < 1.0 for row in held_out)
    assert context_tree.score_documents(docs.limit(0)).count() == 0


def test_tables_of_sequences_are_written_small(spark, monkeypatch):
    kept = []

    def watched(df, *names, **options):
        kept.append(written(df, *names, **options))
        return kept[-1]

    monkeypatch.setattr(context_tree, "written", watched)
    docs = spark.createDataFrame([(1, "one text"), (2, "another")], "doc_id long, text string")
    assert context_tree.score_documents(docs).count() == 2
    tables = [table for table in kept if {"gram", "n"} <= set(table.columns)]
    assert len(tables) == 2
    for table in tables:
        assert all(".zstd." in file for file in table.inputFiles())


def test_repeated_sequences_are_not_held_in_memory():
    np = context_tree.np
    text = np.random.default_rng(3).integers(0, 255, 1 << 20, np.uint8).tobytes()  # made up, no real text
    counts = context_tree.GramCounts()
    tracemalloc.start()
    for _ in range(12):
        counts.add(text)
    grams, n = counts.result()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(grams, np.unique(context_tree.sequences(text)))
    assert n.sum() == 12 * (len(text) + 1)
    assert peak < 150 << 20, peak


def test_chances_of_all_bytes_sum_to_one():
    np = context_tree.np
    grams = np.unique(context_tree.sequences(b"abracadabra" * 3))
    context = grams[5] >> 8 << 8
    every = np.unique(np.concatenate([grams, context + np.arange(256)]))
    tree = context_tree.Contexts(every, np.isin(every, grams).astype(int) * 3, top=2)
    chances = tree.chances().prod(axis=1)[every >> 8 == context >> 8]
    assert abs(chances.sum() - 1.0) < 1e-9


def test_search_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [float(rng.randint(-3, 3)) for _ in range(6)]) for i in range(900)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (None, [1.0] * 6), (903, [2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", block_search.integer_weights("embedding", 4).alias("weights"))
    found = {}
    for row in block_search.top_k(vectors, F.col("vec_id") % 100 == 0, 10).collect():
        found.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    usable = {i: [int(4 * x) for x in v] for i, v in rows if i is not None and i not in (900, 901, 902)}
    assert set(found) == set(range(0, 900, 100))
    for query, hits in found.items():
        best = sorted((-sum(a * b for a, b in zip(usable[query], v, strict=False)), i)
                      for i, v in usable.items() if i != query)[:10]
        assert sorted(hits) == [(n + 1, i, -score) for n, (score, i) in enumerate(best)]
    assert block_search.top_k(vectors.limit(0), F.lit(True), 3).count() == 0


# A made-up page with the furniture that has to go.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href=x>One</a></ul></nav><!-- ad -->
<div class="cookie-notice">We use cookies on this site for many good reasons.</div>
<article><h1>A &amp; B</h1><p>First   paragraph<br>goes&nbsp;on.<p>Short.</p><div class="ad">Buy now!</div>
<p>Last <b>bold</b> one, a < b.</p><section id="comments"><p>I liked this article very much indeed.</p></section>
</article><aside>More to read</aside><form>Name <input></form><footer>&copy; all of us</footer></body></html>"""


@pytest.fixture(scope="module")
def page_tree(spark):
    return page_text.learn_tree(spark)


def test_page_text_is_the_article(spark, page_tree):
    pages = spark.createDataFrame([(1, "u", PAGE, 0), (2, None, None, 0), (3, "v", "", 0), (4, "w", "<p", 0)],
                                  "page_id long, url string, html string, n_chars long")
    found = {row.page_id: row for row in page_text.extract_main_text(pages, page_tree).collect()}
    assert found[1].text == "A & B\nFirst paragraph goes on.\nShort.\nLast bold one, a < b."
    assert found[1].n_chars == len(found[1].text)
    assert [found[i].text for i in (2, 3, 4)] == ["", "", ""]


ARTICLE = "<h1>A title</h1><p>" + "Some words of it. " * 9 + "</p><p>Short.</p>"
ARTICLE_TEXT = "A title\n" + " ".join(["Some words of it."] * 9) + "\nShort."
REST = ('<div id="comments"><article class="comment"><p>' + "I liked this very much. " * 12 + "</p></article></div>"
        '<div class="cookie-banner"><p>' + "We use cookies here. " * 9 + '</p></div><div class="ad">Buy now!</div>')


@pytest.mark.parametrize("around", [
    '<div class="content has-sidebar">{}</div>', '<main class="site-main no-comments">{}</main>',
    '<article class="post comments-open">{}</article>', '<div class="sidebar-right"><main>{}</main></div>',
    '<div class="layout-sidebar"><div class="with-ads">{}</div></div>', '<form id="page">{}</form>',
    '<div id="search-result-page"><article>{}</article></div>', "<div>{}</div>", "{}",
    '<div class="banner"><h1>Our site</h1></div><article>{}</article>'])
def test_names_of_wrappers_do_not_hide_the_article(page_tree, around):
    for page in (around.format(ARTICLE) + REST, around.format(ARTICLE + REST), REST + around.format(ARTICLE)):
        assert page_text.main_text(f"<body class='menu'><nav><a>Home</a></nav>{page}</body>", page_tree) == ARTICLE_TEXT


def test_deeply_nested_and_unclosed_elements(page_tree):
    page = '<div class="ad">' * 50_000 + "Buy" + "</div>" * 50_000 + f"<article>{ARTICLE}"
    assert page_text.main_text(page, page_tree) == ARTICLE_TEXT


def test_tool_calls_are_linked_in_order(spark):
    schemas = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                       "properties": {"a": {"type": "integer"}, "b": {"type": "number"}}}}
    calls = [(1, 1, "x", "add", '{"b": 2.0, "a": {"$result": "y"}}'), (1, 2, "y", "add", '{"a": 1}'),
             (1, 3, "p", "add", '{"a": {"$result": "q"}}'), (1, 4, "q", "add", '{"a": {"$result": "p"}}'),
             (2, 1, "x", "add", '{"a": "text", "c": 1}'), (2, 2, "z", "sub", "{}"), (2, 3, "n", "add", None),
             (2, 4, "w", "add", '{"a": 5}'), (None, 1, "x", "add", "{}"), (1, 9, "y", "add", '{"a": 7}')]
    results = [(1, "x", "3"), (1, "y", "1"), (1, "y", "2"), (3, "x", "0")]
    found = {(row.conv_id, row.call_id): row for row in tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"), schemas).collect()}
    assert {key: row.status for key, row in found.items()} == {
        (1, "x"): "linked", (1, "y"): "linked", (1, "p"): "unresolved", (1, "q"): "unresolved",
        (2, "x"): "invalid", (2, "z"): "invalid", (2, "n"): "invalid", (2, "w"): "unanswered"}
    assert (found[1, "y"].step, found[1, "x"].step, found[1, "p"].step) == (0, 1, None)
    assert found[1, "x"].message == '{"arguments":{"a":{"$result":"y"},"b":2},"id":"x","name":"add","result":"3"}'
    assert found[2, "x"].errors == ["$.a: not integer", "$.c: unknown"]
    assert json.loads(found[1, "y"].message)["result"] == "1"


def test_long_chains_and_odd_arguments_of_tool_calls(spark):
    schemas = {"t": {"type": "object", "properties": {"n": {"type": "integer"}, "e": {"enum": [1, "a"]}}}}
    order = random.Random(1).sample(range(200), 200)
    rows = [(7, i, f"c{i}", "t", json.dumps({"of": {"$result": f"c{i - 1}"}} if i else {})) for i in order]
    # Made up for the test: half a surrogate pair, a whole number with a fraction, true for 1.
    rows += [(8, 1, "half", "t", '{"x": "\\ud800"}'), (8, 2, "whole", "t", '{"n": 1.0}'),
             (8, 3, "true", "t", '{"e": true}'), (8, 4, "one", "t", '{"e": 1.0}'),
             (8, 5, "part", "t", '{"n": 1.5}'), (8, 5, "part", "t", '{"n": 1.5}')]
    calls = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([], "conv_id long, call_id string, content string")
    found = {row.call_id: row for row in tool_calls.link_calls(calls, results, schemas).collect()}
    assert len(found) == 205 and all(found[f"c{i}"].step == i for i in range(200))
    assert {x: found[x].status for x in ("half", "whole", "true", "one", "part")} == {
        "half": "invalid", "whole": "unanswered", "true": "invalid", "one": "unanswered", "part": "invalid"}
    assert tool_calls.link_calls(calls.limit(0), results, schemas).count() == 0
