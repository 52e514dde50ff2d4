"""Made-up broken pages, licence expressions and label tables: nothing visible is lost and nothing fails."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from rosterlens.llm.html_text import page_text
from rosterlens.llm.licences import NOTICES, evaluate, scan_licences
from rosterlens.llm.toxicity import drop_toxic


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p title=it's>Hello</p><p>Bob's car</p>end", "Hello\n\nBob's car\n\nend"),
        ("<a title='x>y'>z</a>", "z"),
        ("<a href='x>y</a>k", "yk"),
        ("<p aria-hidden=true>seen", "seen"),
        ("<div style='visibility:hidden'>a<ul><li>x</ul><b style='visibility:visible'>b</b></div>c", "b\nc"),
        ("a<!-- > b --> c <!-- d > e", "a c"),
    ],
)
def test_visible_text_survives_odd_markup(page, text):
    assert page_text(page) == text


def test_tables_of_any_depth_are_aligned():
    page = "<table><tr><td>a<td>b<tr><td>long<td>d</table>"
    for _ in range(60):
        page = f"<table><tr><td>{page}</table>"
    assert page_text(page) == "a    | b long | d"


@pytest.mark.parametrize("page", ["<a " * 300_000, "<div>" * 200_000, "<div>" * 100_000 + "</b>" * 100_000, "<a x='" * 150_000 + ">'"])
def test_large_broken_pages_take_seconds(page):
    start = time.process_time()
    page_text(page)
    assert time.process_time() - start < 30


def test_one_wide_cell_does_not_widen_its_column():
    page = "<table><tr><td>" + "w" * 20_000 + "<td>b" + "<tr><td>a<td>b" * 2_000 + "</table>"
    text = page_text(page)
    assert "w" * 20_000 in text and len(text) < 4 * len(page)


def test_no_licence_expression_fails():
    rng = random.Random(4)
    for _ in range(50_000):
        expression = " ".join(rng.choices(["MIT", "GPL-2.0", "and", "OR", "with", "(", ")", "$"], k=rng.randint(0, 9)))
        labels, freedom = evaluate(expression)
        assert (freedom is None) == (not labels)
    assert evaluate("MIT AND (") == evaluate("MIT")
    assert evaluate("MIT OR (GPL-2.0 AND (")[0] == ["mit", "gpl-2"]


def test_notice_places_equal_a_search_word_by_word(spark):
    rng = random.Random(6)
    pieces = [*NOTICES, "under", "the MIT", "Apache", "license,", "vERSION 2", "cc-by", "nc", "é", "SPDX-License-Identifier: MIT AND (\n", "\n", ""]
    texts = [None, "", *(rng.choice([" ", "-", "  "]).join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(400))]
    got = {r.id: r for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = {
            (at, phrase) for phrase in NOTICES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()
        }
        assert got[n].n_words == len(words)
        assert {(p.word, p.phrase) for p in got[n].notices} == places and len(got[n].notices) == len(places)


def test_without_toxic_labels_every_document_stays(spark):
    documents = spark.createDataFrame([(i, text) for i, text in enumerate(["you idiot", "fine", None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    for known in (labels, labels.where(F.lit(False))):
        assert drop_toxic(documents, known).count() == 4
