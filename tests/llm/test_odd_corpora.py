"""Repeated ids, empty tables and unusual pages. All texts here are made up for the tests."""

import random
from hashlib import sha256

import pytest

import corpus_pipeline
from plantpulse.llm.fingerprints import compare_in_order, fingerprints
from plantpulse.llm.html_text import extract_main_text
from plantpulse.llm.language import identify_languages, learn_languages
from plantpulse.llm.near_dedup import group_near_duplicates
from plantpulse.llm.toxicity import classify_toxicity, learn_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, count=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(count))


def test_neighbours_and_edits(spark):
    texts = [(7, prose(1)), (3, None), (5, prose(2)), (5, "é😀x"), (None, "no id"), (4, "a" * 50_000)]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, fingerprint string")

    def edit(text, following):
        return text[:-1] + following[:2]

    ordered = [t or "" for _, t in sorted(texts, key=lambda t: (-(t[0] or -1), t[1] or ""))]
    edited = [edit(a, b) for a, b in zip(ordered, ordered[1:] + ordered[:1])]
    own = fingerprints(ordered)
    want = sorted(zip(map(len, ordered), (sha256(e.encode()).hexdigest() for e in edited), own,
                      fingerprints(edited), own[1:] + own[:1]))
    assert sorted(tuple(r)[1:] for r in compare_in_order(docs, edit).collect()) == want
    assert compare_in_order(docs.where("false"), edit).count() == 0
    [alone] = compare_in_order(docs.where("doc_id = 7"), edit).collect()
    assert alone.next_fingerprint == alone.fingerprint


def test_near_duplicates_with_repeated_ids(spark):
    one, other = prose(1), prose(2)
    texts = [(1, one), (2, one + " end"), (2, None), (3, other), (4, other + " end"), (4, prose(3)), (None, one)]
    found = group_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    groups = {(r.doc_id, r.n_shingles): r.component_id for r in found.collect()}
    assert len(groups) == len(texts)
    assert groups[2, 57] in (1, 2) and groups[2, 0] == 2 and groups[None, 56] is None


def test_pipeline_keeps_unique_texts_of_repeated_ids(spark):
    one, other = prose(1), prose(2)
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in (
        (1, one), (2, one), (2, other), (3, prose(3)), (3, prose(3)))], DOCS)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, "")
        assert docs.columns == corpus_pipeline.COLUMNS
        assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(1, one), (2, other), (3, prose(3))]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s", 0)], DOCS)
    for table in (docs, docs.where("false")):
        found = identify_languages(table, learn_languages(table))
        assert {(r.lang_pred, r.score) for r in found.collect()} <= {("und", 0.0)} and found.count() == table.count()
        labelled = table.selectExpr("doc_id", "text", "int(null) toxic")
        found = classify_toxicity(table, learn_toxicity(labelled, ["toxic"]))
        assert all(r.p_toxic < 0.01 for r in found.collect()) and found.count() == table.count()


ARTICLE = "<h1>Title {0}</h1><p>First part {0} of it.</p><h2>Ingredients</h2><p>Second part {0} of it.</p>"
TEXT = "Title {0}\nFirst part {0} of it.\nIngredients\nSecond part {0} of it."


@pytest.mark.parametrize("page", [
    "<nav>Menu</nav><div class='content has-sidebar'>" + ARTICLE + "</div><footer>End</footer>",
    "<form action='x'><nav>Menu</nav>" + ARTICLE + "<aside>Ad</aside></form>",
    "<nav>Menu</nav><article>" + ARTICLE + "</article>",
    "<div class='content' data-title='a hidden gem'>" + ARTICLE + "</div><div hidden>no</div>"
    "<div class='box hidden'>no</div><div style='color:red; display: none'>no</div>",
    "<article>" + ARTICLE + "</article><section class='comments'>" + "<p>I say so, {0} times.</p>" * 30 + "</section>",
])
@pytest.mark.parametrize("count", [1, 8])
def test_no_article_is_lost(spark, page, count):
    pages = [(i, f"https://a.example/{i}", f"<html><body>{page.format(i)}</body></html>") for i in range(count)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: TEXT.format(i) for i in range(count)}
