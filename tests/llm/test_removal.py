"""Removal of repeated passages and bytes against a search of all earlier documents."""

import random

import numpy as np

from taste_engine.llm import repeated_windows, suffix_dedup


def made_up(unit, number, seed):
    """Invented texts that share stretches of many lengths, in a random order of doc_ids."""
    rng = random.Random(seed)
    passages = ["".join(unit(rng) for _ in range(rng.randrange(5, 90))) for _ in range(6)]
    texts = []
    for _ in range(number):
        parts = [rng.choice(passages)[rng.randrange(9) :] if rng.random() < 0.5 else unit(rng) * rng.randrange(1, 4) for _ in range(rng.randrange(6))]
        texts.append("".join(parts))
    texts += [None, "", " \t", texts[0], texts[0], "é" * 200, "é" * 120]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


def removed(units, size, seen):
    gone = np.zeros(len(units), bool)
    own = {tuple(units[at : at + size]) for at in range(len(units) - size + 1)}
    for at in range(len(units) - size + 1):
        if tuple(units[at : at + size]) in seen:
            gone[at : at + size] = True
    seen |= own
    return gone


def test_passages(spark):
    rows = made_up(lambda rng: f"w{rng.randrange(400)}{rng.choice([' ', '  ', chr(10)])}", 60, 3)
    found = repeated_windows.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=12).collect()
    expected, seen = {}, set()
    for doc_id, text in sorted(rows):
        words = [w.decode() for w in (text or "").encode().split()]
        gone = removed(words, 12, seen)
        expected[doc_id] = (len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected


def test_stretches_that_share_one_hash_stay_apart():
    hashes, checks, ids = np.array([[7, 1, 4], [7, 2, 3], [7, 1, 2], [5, 1, 9]], np.uint64).T
    found = repeated_windows._smallest(hashes, checks, ids)
    assert np.array(found).T.tolist() == [[5, 1, 9], [7, 1, 2], [7, 2, 3]]


def test_bytes(spark):
    rows = made_up(lambda rng: rng.choice("abcdefghijklmnopqrstuvwxyz é"), 80, 4)
    found = suffix_dedup.drop_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), length=30).collect()
    expected, seen = {}, set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = removed(data, 30, seen)
        spans = int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1))
        expected[doc_id] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_suffixes_in_order():
    rng = np.random.default_rng(1)
    for _ in range(100):
        size, depth = int(rng.integers(1, 200)), int(rng.integers(1, 12))
        text = rng.integers(0, rng.choice([1, 2, 4, 256]), size).astype(np.uint8)
        wanted = rng.random(size) < 0.6
        wanted[max(0, size - depth + 1) :] = False
        order = suffix_dedup.suffix_order(text, wanted, depth)
        strings = [text[at : at + depth].tobytes() for at in order]
        assert sorted(order) == np.flatnonzero(wanted).tolist() and strings == sorted(strings)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.drop_repeated_bytes(empty).count() == 0
    assert repeated_windows.drop_repeated_passages(empty).count() == 0
