"""Near-duplicate groups equal those that comparing all pairs of shingle sets gives."""

import random

import numpy as np
import pytest

from taste_engine.llm import minhash_groups


def _shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _groups_by_pairs(texts, size, percent):
    sets = {doc_id: _shingles(text, size) for doc_id, text in texts.items()}
    group = {doc_id: doc_id for doc_id in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc_id: low if label == high else label for doc_id, label in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id], group[doc_id] == doc_id) for doc_id in texts}


def _texts(chance):
    """Made-up texts: chains of small changes, so that ends of a chain are only linked through others."""
    texts, vocabulary = {}, [f"word{n}" for n in range(400)]
    for start in range(0, 240, 12):
        words = [chance.choice(vocabulary) for _ in range(chance.choice([1, 2, 5, 8, 40, 90, 150]))]
        for doc_id in range(start, start + 12):
            texts[doc_id] = " ".join(words)
            if chance.random() < 0.7:
                words = [chance.choice(vocabulary) if chance.random() < 0.02 else word for word in words] + [chance.choice(vocabulary)] * chance.randrange(2)
    return texts | {1000: None, 1001: "", 1002: " \n", 1003: "Word1 word2 WORD3", 1004: "word1 word2 word3"}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    texts = _texts(random.Random(size))
    docs = spark.createDataFrame([(doc_id, text, "x") for doc_id, text in texts.items()], "doc_id long, text string, n_shingles string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash_groups.near_duplicates(docs, size, percent).collect()}
    assert found == _groups_by_pairs(texts, size, percent)


def test_arms_of_a_star_are_compared_where_the_centre_differs(spark):
    """One text is the centre for many that differ from it, while these differ little from each other in pairs."""
    chance, vocabulary = random.Random(9), [f"word{n}" for n in range(5000)]
    base = [chance.choice(vocabulary) for _ in range(200)]
    texts = {}
    for pair in range(150):
        words = [chance.choice(vocabulary) if chance.random() < 0.05 else word for word in base]
        texts[2 * pair], texts[2 * pair + 1] = " ".join(words), " ".join([*words, "more"])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash_groups.near_duplicates(docs, 3, 85).collect()}
    assert found == _groups_by_pairs(texts, 3, 85)


def test_null_and_repeated_ids(spark):
    long, other = " ".join(map(str, range(50))), " ".join(map(str, range(100, 150)))
    rows = [(7, long), (7, long), (9, long), (None, long), (None, other), (None, None), (7, other + " x"), (3, None)]
    found = minhash_groups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, ((r.doc_id, r.component_id, r.kept) for r in found))) == sorted(
        map(repr, [(7, 7, True), (7, 7, True), (9, 7, False), (None, 7, False), (None, 7, False), (None, None, True), (7, 7, True), (3, 3, True)])
    )


def test_no_documents_give_no_rows(spark):
    assert minhash_groups.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signatures_agree_as_often_as_the_sets_overlap():
    values = np.random.default_rng(2).integers(0, 2**64, 1150, np.uint64)
    one, other = np.sort(values[:1000]), np.sort(values[150:])
    agree = np.mean(minhash_groups.signature(one, 3000) == minhash_groups.signature(other, 3000))
    assert abs(agree - 850 / 1150) < 0.05
