"""Operators that compare or combine rows, against brute force over small tables."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from bazaarlake.llm import components, jobs, near_vectors, ngram_join, packing, token_counts


def groups(ids, links) -> dict:
    smallest = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (205, 200)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 130)}, 200: 200, 205: 200}


def test_components_of_a_node_with_most_links(spark, monkeypatch):
    monkeypatch.setattr(components, "FEW_LINKS", 100)
    links = [(5000, i) for i in range(1, 3000)] + [(i, i + 1) for i in range(6000, 6010)] + [(6003, 5000)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 1 for i in [*range(1, 3000), 5000, *range(6000, 6011)]}


@pytest.mark.parametrize("cell_rows", [7, 1000])
def test_near_vectors_equal_brute_force(spark, cell_rows):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 8))
    rows = [(i, (base[i % 12] + rng.normal(size=8) * 0.12).tolist(), i % 2) for i in range(90)]
    rows += [(90, rows[0][1], 0), (91, [x * 3 for x in rows[0][1]], 0)]
    odd = [(92, None, 0), (93, [0.0] * 8, 0), (94, [float("nan")] * 8, 0), (95, rows[0][1], None), (96, [None, 1.0], 0)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(table, cell_rows=cell_rows).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    links = [(a[0], b[0]) for a, b in combinations(rows, 2) if a[2] == b[2] and unit[a[0]] @ unit[b[0]] >= 0.93]
    assert {i: r["n_links"] for i, r in found.items()} == {i: sum(i in pair for pair in links) for i in range(97)}
    assert {i: r["component_id"] for i, r in found.items()} == groups(range(97), links)


@pytest.mark.parametrize("common_from", [3, ngram_join.COMMON_FROM])
def test_similar_documents_equal_brute_force(spark, monkeypatch, common_from):
    monkeypatch.setattr(ngram_join, "COMMON_FROM", common_from)
    rng = random.Random(5)
    licence = [f"licence{i}" for i in range(15)]
    texts = []
    for n in range(12):
        base = licence * (n % 2) + [f"w{rng.randrange(300)}" for _ in range(rng.randrange(6, 90))]
        for _ in range(5):
            words = base.copy()
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), "two words", "Two\nwords", "", None, " "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = {r["doc_id"]: r for r in ngram_join.near_duplicates(docs).collect()}
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert {i: r["n_links"] for i, r in found.items()} == {i: sum(i in pair for pair in links) for i in range(len(texts))}
    expected = groups(range(len(texts)), links)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert {r["doc_id"] for r in ngram_join.without_near_copies(docs).collect()} == set(expected.values())
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_copies_link_whatever_order_they_are_read_in(spark):
    words = [f"w{i}" for i in range(60)]
    text, near = " ".join(words), " ".join([*words[:-1], "changed"])
    for ids in ((900, 5, 7), (5, 900, 7), (7, 900, 5)):
        docs = spark.createDataFrame([(i, near if i == 7 else text) for i in ids], "doc_id long, text string").coalesce(1)
        found = {r["doc_id"]: (r["component_id"], r["n_links"]) for r in ngram_join.near_duplicates(docs).collect()}
        assert found == {5: (5, 2), 7: (5, 2), 900: (5, 2)}


def test_one_of_repeated_rows_stays(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(20)) for w in "ab")
    rows = [(3, one), (3, one), (5, one), (7, one), (7, two), (7, two), (8, None), (8, None), (None, two), (None, two), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [tuple(r) for r in ngram_join.without_near_copies(docs).collect()]
    assert sorted(left, key=str) == sorted([(3, one), (7, one), (7, two), (8, None), (None, one), (None, two)], key=str)


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(2)
    lengths = [rng.randrange(1, 101) for _ in range(300)]
    room, expected = [], {}
    for i in sorted(range(300), key=lambda i: -lengths[i]):
        at = next((k for k, free in enumerate(room) if free >= lengths[i]), len(room))
        room[at:] = room[at:] or [100]
        room[at] -= lengths[i]
        expected[i] = at
    assert packing.first_fit_decreasing(lengths, 100) == [expected[i] for i in range(300)]


def test_packed_pieces_hold_every_id_once(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "the cat " * 3000), (4, "a dog"), (4, "a dog")], "doc_id long, text string")
    rows = packing.pack_pieces(packing.token_pieces(docs, jobs.tokenizer_file()), group_pieces=3).toPandas()
    assert rows["length"].max() <= packing.SEQUENCE_TOKENS and rows.groupby("doc_id")["length"].sum().to_dict() == {1: 1, 2: 1, 3: 6001, 4: 6}
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        ends = pieces["offset"] + pieces["length"]
        assert pieces["offset"].tolist() == [0, *ends[:-1]] and ends.max() <= packing.SEQUENCE_TOKENS


def test_token_totals_follow_changes_and_count_a_batch_once(spark, scratch):
    def counted(*rows):
        return spark.createDataFrame(rows, "source string, lang string, tokenizer string, n_tokens long")

    rollup = token_counts.TokenRollup(spark, f"{scratch}/totals")
    first = counted(("a", "en", "v1", 10), ("a", "en", "v1", 5), (None, None, "v1", None))
    assert rollup.totals().count() == 0
    assert rollup.commit("load", added=first) and not rollup.commit("load", added=first)
    rollup.commit("change", added=counted(("a", "en", "v1", 7)), removed=counted(("a", "en", "v1", 5), (None, None, "v1", None)))
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v1", 2, 17)]
