"""Spelling variants, source mixing and fill-in-the-middle, against plain versions of their rules.

All words and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from bazaarlake.llm import fill_middle, jobs, mixing, spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_hand(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(250)}
    words |= {"a" * 40, "a" * 41, "a" * 43, "b" + "a" * 40, "a" * 20 + "b" + "a" * 20}
    counts = {w: 5 ** rng.randrange(6) + rng.randrange(2) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(table).collect()} == variants_by_hand(counts)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    rows = [("Garden garden2GARDEN ärger×x", 1), (None, 2), ("", 3), ("gardens Straße " * 3, 4), ("gardens Straße " * 3, 4)]
    docs = spark.createDataFrame(rows, "text string, n int")
    found = {r["word"]: r["n"] for r in spelling.count_words(docs, least_count=3).collect()}
    assert found == {"garden": 3, "gardens": 6, "straße": 6}


def targets_by_hand(sizes: list[int]) -> list[float]:
    weights, full = [(5, 2, 1)[i % 3] for i in range(len(sizes))], set()
    while True:
        left = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in full)
        free = sum(w for i, w in enumerate(weights) if i not in full)
        shares = [2 * n if i in full else left * w / free for i, (n, w) in enumerate(zip(sizes, weights, strict=True))]
        above = {i for i, n in enumerate(sizes) if i not in full and shares[i] > 2 * n}
        if not above:
            return shares
        full |= above


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["b", "b", "b", "b", "a", "c", "é", None]), "word " * rng.randrange(60), "x") for i in range(600)]
    rows += [(None, "a", "some words"), (7, "a", None), (8, "a", " \t"), (9, "c", "one two\nthree"), (9, "c", "one two\nthree")]
    docs = spark.createDataFrame([(*r, "x")[:4] for r in rows], "doc_id long, source string, text string, size string")
    mixed = mixing.mix_sources(docs)
    found = mixed.collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    names = ["a", "b", "c", "é", None]
    sizes = [sum(len((t or "").split()) for _, s, t, *_ in rows if s == name) for name in names]
    for name, size, target in zip(names, sizes, targets_by_hand(sizes), strict=True):
        own = [r for r in found if r["source"] == name]
        assert len(own) == sum(r[1] == name for r in rows)
        assert {r["source_size"] for r in own} == {size} and own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in own) - target) <= 1
        passes = int(target // size)
        assert all(passes * r["size"] <= r["taken"] <= min(2, passes + 1) * r["size"] for r in own)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert [r["taken"] for r in mixing.mix_sources(docs.where("text is null")).collect()] == [0]


def test_better_texts_are_drawn_sooner(spark):
    rows = [(i, "s", "good words here " * 5 if i % 2 else "00 11 22 " * 5) for i in range(1000)]
    taken = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), budget_share=0.3)
    good, bad = (taken.where(f"doc_id % 2 = {k}").agg({"taken": "sum"}).first()[0] for k in (1, 0))
    assert good > 2 * bad


def middle_out_by_hand(doc_id: int, text: str) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 20
    example = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), example


def test_examples_equal_plain_cutting_and_can_be_undone(spark):
    rng = random.Random(6)
    passage = "".join(rng.choice("abcdef ghi, é中😀\n") for _ in range(3000))
    texts = ["", None, "a", "<P> marked", "z" * 9000, passage, "x" + passage, passage[:700] + "<S" + passage] + [
        "".join(rng.choice("abcdefghijklm <>PSM.é") for _ in range(rng.randrange(400))) for _ in range(150)
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    made = fill_middle.fill_in_middle(docs).withColumn("again", fill_middle.original_text()).collect()
    columns = ("n_units", "form", "prefix_chars", "middle_chars", "example")
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in made} == {i: middle_out_by_hand(i, t or "") for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["again"] for r in made} == {i: t or "" for i, t in enumerate(texts)}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}


def test_middle_out_digests(spark, data_dir):
    found = jobs.middle_out_documents(spark, str(data_dir / "sf0.001"))
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(str(data_dir / "sf0.001/documents.parquet")).collect()}
    for row in found.collect():
        n, form, prefix, middle, example = middle_out_by_hand(row["doc_id"], docs[row["doc_id"]])
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (example, docs[row["doc_id"]])]
        assert tuple(row) == (row["doc_id"], n, form, prefix, middle, *digests)
