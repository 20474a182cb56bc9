"""Similarity join against a comparison of all pairs."""

import random

import pytest

from taste_engine.llm import jaccard_join
from taste_engine.llm.components import connected_components


def groups(pairs, nodes):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def brute_force(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[at : at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()
    linked = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    component = groups(linked, sets)
    return {n: (len(s), component[n], sum(n in pair for pair in linked)) for n, s in sets.items()}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, percent):
    """Invented texts: chains of edited copies, so that links lead on from one to the next."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    rng = random.Random(size)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "Two words"), (904, "two  WORDS"), (905, "one"), (906, "one more")]
    for base in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 9, 10, 11, 30, 120, 400]))]
        for copy in range(rng.choice([1, 2, 25])):
            rows.append((rng.randrange(50) * 1000 + base * 30 + copy, " ".join(words)))
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(3000)}"
    rows = list(dict(rows).items())
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.similar_documents(docs, size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == brute_force(rows, size, percent)


def test_copies_are_not_looked_up(spark, monkeypatch):
    """Invented texts, 30 copies of each: only one of them is worth a look."""
    looked_up, find_repeated = [], jaccard_join.find_repeated
    monkeypatch.setattr(jaccard_join, "find_repeated", lambda docs, keys: looked_up.append(docs.count()) or find_repeated(docs, keys))
    rows = [(copy * 100 + n, " ".join(f"w{n * word}" for word in range(1, 40))) for n in range(1, 8) for copy in range(30)]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert looked_up == [7]
    assert all((r.component_id, r.n_links) == (r.doc_id % 100, 29) for r in found)


def test_no_documents_and_no_links(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    one = jaccard_join.similar_documents(spark.createDataFrame([(4, "a b c")], "doc_id long, text string")).first()
    assert (one.component_id, one.n_links) == (4, 0)


def test_components_of_paths_and_stars(spark):
    edges = [(n, n + 1) for n in range(100, 140)] + [(500, n) for n in range(501, 560)] + [(7, 500), (8, 8)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == groups(edges, {n for edge in edges for n in edge})


def test_boundary_follows_the_cost():
    assert jaccard_join.choose_boundary({}, 90) == 0
    assert 10 < jaccard_join.choose_boundary({n: 1 for n in range(1, 2000)}, 90) < 200
