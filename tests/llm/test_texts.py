"""Operators on single texts, against plain versions of their rules and against odd rows.

All names, numbers, keys and insults in these texts are made up for the tests.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaarlake.llm import bpe, jobs, main_text, pii, quality, secret_scan, toxicity

FILE = jobs.tokenizer_file()
PROSE = "The keeper of the garden was in a house that stood on the hill, and it is for her as old as the trees are to him. "


@pytest.fixture(scope="module")
def odd_texts(spark):
    """NULL, empty, blank, repeated and very long texts, and a column whose name clashes with results."""
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, PROSE * 3), (4, PROSE * 3), (None, "token = abcdefgh"), (6, PROSE * 4000)]
    return spark.createDataFrame([(i, t, "en", "x") for i, t in rows], "doc_id long, text string, lang string, kept string")


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abcdethin ,.'s\n\t0123ÄßéΣİ中<|endoftext|>") | st.characters(exclude_categories=["Cs", "Cn", "Co"]), max_size=40))
def test_encoding_equals_the_tokenizers_library(text):
    own, library = bpe.encoder(open(FILE, encoding="utf-8").read()), Tokenizer.from_file(FILE)
    ids = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
    assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_every_character_of_the_first_two_planes_is_encoded_as_the_library_does():
    own, library = bpe.encoder(open(FILE, encoding="utf-8").read()), Tokenizer.from_file(FILE)
    points = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = ["a" + "a1".join(points[i : i + 40]) for i in range(0, len(points), 40)]
    found = (np.frombuffer(own.encode(t), "<u4").tolist() for t in texts)
    assert all(f == e.ids for f, e in zip(found, library.encode_batch(texts, add_special_tokens=False), strict=True))


def test_encoding_keeps_every_row(odd_texts):
    rows = bpe.encode_documents(odd_texts, FILE).collect()
    assert len(rows) == 7 and rows[0]["ids"] == b"" and rows[0]["decoded"] == "" and rows[0]["kept"] == "x"


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home, sweet, home</a></nav><div class="ad">Buy, buy, buy</div>
    <article><h1>A &amp; B</h1><p>First,  part<br>of it.<p>Second <b>bold</b> part.</p><form>Name</form>
    <div class="comments"><p>Nice, very nice, indeed</p></div></article><aside>More</aside><footer>&copy; X</footer><script>a="</p>"</script>"""
    assert main_text.main_text(page) == "A & B\nFirst, part of it.\nSecond bold part."
    assert [main_text.main_text(x) for x in (None, "", "<p", "<![if x]>", "plain")] == ["", "", "", "", "plain"]


def test_main_text_follows_paragraphs_without_an_article_element():
    page = "<div><ul><li><a>One</a><li><a>Two</a></ul></div><div><p>Long, full, sound text of the page.</p><p>And more, of it.</p></div>"
    assert main_text.main_text(page) == "Long, full, sound text of the page.\nAnd more, of it."


def test_main_text_keeps_headline_and_short_parts_beside_the_longest():
    long = "Long, full, sound text of the page, with much to say. " * 9
    menu = "<ul><li><a>One</a><li><a>Two</a></ul><p><a>Read more</a></p>"
    for body in (f"<div>{long}</div>", f"<div><div><p>{long}</p></div></div>"):
        page = f"<body>{menu}<h1>Title</h1>{body}<div><h2>Part</h2><p>Short section</p></div><p>Closing <a>p</a>aragraph</p></body>"
        assert main_text.main_text(page) == f"Title\n{long.strip()}\nPart\nShort section\nClosing paragraph"


def test_main_text_stays_in_wrappers_named_for_furniture():
    article = "<article><h1>Title</h1><p>First, part of it.</p></article>"
    for wrapper in ('class="content no-sidebar"', 'id="page" class="has-nav"', 'class="comments-open"'):
        page = f'<body><div class="cookie-notice">We use cookies</div><div {wrapper}>{article}<div class="ad">Buy, buy</div></div></body>'
        assert main_text.main_text(page) == "Title\nFirst, part of it."
    assert main_text.main_text('<div class="no-sidebar"><p>Long, full, sound text.</p><div class="share">Share</div></div>') == "Long, full, sound text."
    assert main_text.main_text('<div class="ad">Buy, buy, buy, buy</div><article><p>Short.</p><p>Text.</p></article>') == "Short.\nText."
    comments = '<div class="comments"><article class="comment"><p>Nice, very, very, very, very nice</p></article></div>'
    assert main_text.main_text(f"<div><p>Long, full text.</p></div>{comments}") == "Long, full text."


def test_main_text_keeps_passages_whose_names_hold_a_furniture_word():
    kept = ['section class="social-history"', 'p class="notice-period"', 'p id="search-results"', 'p class="text-alert"']
    gone = ['div class="cookie-notice"', 'div class="share-bar"', 'div class="user-comments"', 'p class="ad"']
    parts = [f"<{name}>Part {i}, of it.</{name.split()[0]}>" for i, name in enumerate(kept + gone)]
    links = "<b><i><u><s><em>".join(['<div class="related-reading"><a href="/">', "Read this, and that</a></div>"])
    page = f"<body><article><h1>Title</h1><p>First, part of it.</p>{''.join(parts)}{links}</article></body>"
    assert main_text.main_text(page) == "\n".join(["Title", "First, part of it.", *[f"Part {i}, of it." for i in range(4)]])


def test_main_text_of_odd_rows(spark):
    page = "<article><p>Text, of it.</p></article>"
    pages = spark.createDataFrame([(1, page, "x"), (1, page, "x"), (2, None, "x"), (None, "", "x")], "page_id long, html string, text string")
    found = main_text.extract_main_text(pages)
    assert sorted(r["text"] for r in found.collect()) == ["", "", "Text, of it.", "Text, of it."]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_personal_data_needs_valid_checksums_and_context():
    text = "Mail a.b@mail.example.com or 10.0.0.255, not 10.0.0.256. Card 4111 1111 1111 1111 but not 4111 1111 1111 1112, +49 (30) 1234567."
    assert [text[s:e] for _, s, e, _ in pii.personal_data(text)] == ["a.b@mail.example.com", "10.0.0.255", "4111 1111 1111 1111", "+49 (30) 1234567"]
    assert [k for k, *_ in pii.personal_data("bank account DE89 3704 0044 0532 0130 00 and DE88 3704 0044 0532 0130 00")] == ["iban"]
    spanish, german = "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00"
    for text in (f"{spanish} BANK", f"{spanish} MY ACCOUNT", f"{spanish} {german}", f"{german} {spanish} IS IT", f"REF1 AB12 CODE {spanish}"):
        found = [text[s:e] for k, s, e, _ in pii.personal_data(text) if k == "iban"]
        assert found == sorted((i for i in (spanish, german) if i in text), key=text.index)
    assert not pii.personal_data("part 123-45-6789") and pii.personal_data("ssn 123-45-6789")
    assert pii.masked("x a@b.co y", pii.personal_data("x a@b.co y")) == "x [email] y"


def test_personal_data_on_odd_rows(odd_texts):
    assert [len(r["pii"]) for r in pii.find_personal_data(odd_texts).collect()] == [0] * 7
    assert pii.mask_personal_data(odd_texts).where("text is null").count() == 1


def test_trigrams_are_those_that_every_match_holds():
    assert secret_scan.trigram_query("(?:abcd|xyz)[0-9]+") == [["abc", "bcd"], ["xyz"]]
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("ab?c") == []


def test_secrets_lie_where_the_expressions_match(spark, odd_texts):
    texts = ["é Password: 'abc123' token=abc", "secret = token=abcdef", "AKIA" + "A" * 16 + " " + "0f" * 12, "api_key:x api-key:yyyyyyyy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secret_scan.find_secrets(docs).collect()}
    assert found == {0: [("assign", 2, 19)], 1: [("assign", 0, 21)], 2: [("access", 0, 20), ("hex", 21, 45)], 3: []}
    odd = secret_scan.find_secrets(odd_texts).collect()
    assert len(odd) == 7 and sum(len(r["secrets"]) for r in odd) == 1


def test_quality_counts_and_verdicts(spark, odd_texts):
    def repeats(text: str) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})

    texts = ["a b c a b c d", "a a a a", "x\n\nx\n \ny", "one two", PROSE * 2 + "# $5"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    rows = {r["doc_id"]: r for r in quality.measure_quality(docs).collect()}
    assert [rows[i]["n_repeat_words"] for i in range(5)] == [repeats(t) for t in texts]
    assert rows[2]["n_dup_lines"] == 1 and rows[4]["n_symbols"] == 2
    measured = quality.measure_quality(odd_texts)
    judged = quality.judge_quality(measured, quality.language_references(measured)).collect()
    assert len(judged) == 7 and all(r["base_failed"] and r["kept"] is False for r in judged if not (r["text"] or "").strip())
    assert quality.judge_quality(measured.limit(0), quality.language_references(measured.limit(0))).count() == 0


def test_toxicity_tells_held_out_texts_apart(spark):
    rows = [(i, f"{PROSE} you {'idiot' if i % 4 == 0 else 'friend'} {i}", int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.where("doc_id < 200").drop("text"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 200"), model)
    assert scored.where((F.col("score") >= 0.7) != (F.col("toxic") == 1)).count() == 0
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.learn_toxicity(docs.drop("toxic"), docs.limit(0).drop("text")).base == 0


def test_tokenizer_folder_comes_from_the_environment():
    assert FILE.startswith(os.environ["TOKENIZER_DIR"])
