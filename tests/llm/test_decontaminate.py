"""Benchmark decontamination against a search for every window."""

import random
import re

from taste_engine.llm import decontaminate


def brute_force(text, items, window):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, names = set(), set()
    for name, item in items:
        wanted = decontaminate.normal_words((item or "").encode())
        size = min(window, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if tuple(w.encode() for w in words[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                names.add(str(name))
    return len(words), len(hit), sorted(names)


def made_up(number, longest, seed):
    """Invented texts of few different words, so that matches of every length occur."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(["a", "B", "c-c", "é", "7."]) for _ in range(rng.randrange(longest))) for _ in range(number)]
    return [*texts, None, "", "!?", "A b\nC\tc", "a " * 3000]


def test_hits_equal_a_search_for_every_window(spark):
    items = list(enumerate(made_up(12, 12, 1)[:-1]))
    texts = list(enumerate(made_up(60, 60, 2)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = {n: brute_force(text, items, 4) for n, text in texts}
    for automaton_words in (1_000_000, 20):
        found = decontaminate.find_leaks(docs, table, window=4, automaton_words=automaton_words).collect()
        assert {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in found} == expected


def test_passages_go_and_clean_documents_stay(spark):
    item = "one two three four five six seven eight nine ten eleven"
    words = " ".join(f"w{n}" for n in range(30))
    rows = [(1, words), (2, f"{words} -- {item.upper()}, end."), (3, item), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "doc_id AS _id")
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in decontaminate.remove_leaks(docs, table).collect()}
    assert kept == {1: words, 2: f"{words} -- , end.", 4: None, 5: ""}


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).first().spans == []
