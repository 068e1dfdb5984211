"""Page text extraction, nearest neighbours and the corpus pipeline on small rows made up for the test."""

import time

import numpy as np
import pytest

import corpus_pipeline
from glyphdraw.llm import extraction, neighbours
from glyphdraw.llm.page_tree import parse

PAGE = """<html><head><title>x</title><script>var a = "<p>no</p>";</script></head><body>
<header><div class="logo">Site</div><ul class=menu><li><a href=/>Home</a><li><a href=/b>About</a></ul></header>
<div class="cookie-banner">We use cookies. <button>Accept</button></div>
<div id="main-content"><h1>Big news   today</h1><p>First paragraph &amp; more,<br>with several words in it. It goes on.<p>Third, short.
<form><label>Email</label><input name=q><button>Join</button></form></div>
<div class="sidebar"><h3>Related</h3><ul><li><a>One</a><li><a>Two</a></ul></div>
<section id="comments"><h2>Comments</h2><div class="comment"><p>I liked this article, it was long and good to read.</p></div></section>
<footer>&copy; Site</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<article><p>Unclosed <b>bold text here.")]
    got = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Big news today\n\nFirst paragraph & more, with several words in it. It goes on.\n\nThird, short."
    assert (got[2], got[3], got[4]) == ("", "", "Unclosed bold text here.")


@pytest.mark.parametrize(("html", "texts"), [
    ('<p class="a"">One</p><p>Two', ["One", "Two"]),
    ("<p title=it's>One</p><p>It's two</p>", ["One", "It's two"]),
    ('<p title="a > b">One</p>', ["One"]),
    ("<p>One</p><video src=x><p>Two</p><video><p>no</p></video><p>Three</p>", ["One", "Two", "Three"]),
    ("<p>One</p><svg><svg>no</svg>no</svg><p>Two</p><script>no <p>no</p>", ["One", "Two"]),
    ('<p>One</p><a href="cut', ["One"]),
])
def test_broken_markup_is_no_text(html, texts):
    assert [text for _, text in parse(html).pieces] == texts


@pytest.mark.parametrize("piece", ['<a "x ', "<a b='", "<!x ", "<x>", "<video>", "<p><x>", "<li><x>", "</y><x>", "<svg></svg>", "<"])
def test_long_broken_pages_are_parsed_in_linear_time(piece):
    start = time.process_time()
    parse(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 15


def test_tree_model_on_unseen_pages():
    model, right, total = extraction.train(), 0, 0
    for seed in range(5000, 5100):
        page = extraction.parse(extraction.training_page(seed))
        for block, p in zip(page.blocks[1:], model.marginals(page)[1:]):
            total += block.length
            right += block.length * ((p >= 0.5) == bool(block.content))
    assert right / total > 0.97


def test_nearest_neighbours_reach_the_exact_ones(spark):
    data = np.random.default_rng(2).normal(size=(1500, 16))
    data[700:760] = data[3]  # many equal vectors: ties go to the smaller id
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0, None] * 8), (5004, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + odd, "id long, vector array<double>")
    found = neighbours.nearest(rows.where("id % 50 = 3 or id >= 5000"), rows, k=5).toPandas()
    hits = 0
    for q, group in found.groupby("query_id"):
        far = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        assert np.allclose(group.sort_values("rank").score, far[group.sort_values("rank")["id"]])
        hits += len(set(np.lexsort((np.arange(1500), far))[:5]) & set(group["id"]))
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 150
    assert found[found.query_id == 3].sort_values("rank")["id"].tolist() == [700, 701, 702, 703, 704]
    assert neighbours.nearest(rows.limit(0), rows.limit(0)).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    word = lambda i, j: f"w{i * 7919 + j * 104729:x}"
    clean = {i: " ".join(word(i, j) for j in range(80)) for i in range(30)}
    toxic = {i: f"{' '.join(word(i, j) for j in range(40))} dunderhead" for i in range(100, 140)}
    near = clean[0].replace(word(0, 40), "other")
    leak = " ".join(word(500, j) for j in range(30))
    texts = clean | toxic | {200: near, 201: f"{clean[1]}", 202: f"{leak} and some more", 203: ""}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in clean | toxic], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()} == {*clean, 203}
