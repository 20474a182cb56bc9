"""Runs of words equal those that a search over all periods finds."""

import random

import numpy as np
import pytest

from taste_engine.llm import periodic_runs


def _runs_by_search(words, least_words, least_periods):
    found = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, period))
            if end > start and length >= max(least_words, least_periods * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repetitive(chance, least):
    """A sequence in which short pieces of three symbols follow themselves."""
    words = []
    while len(words) < least:
        words += [chance.randrange(3) for _ in range(chance.randrange(1, 9))] * chance.choice([1, 1, 3, 4, 6])
    return words


def test_lyndon_lengths_equal_their_definition():
    chance = random.Random(3)
    for _ in range(500):
        word = [chance.randrange(chance.choice([2, 3, 6])) for _ in range(chance.randrange(20))]
        # The longest Lyndon word ends where the next smaller suffix starts.
        smaller = [next((j for j in range(i + 1, len(word)) if word[j:] < word[i:]), len(word)) - i for i in range(len(word))]
        assert periodic_runs.lyndon_lengths(word) == smaller


@pytest.mark.parametrize("least_words, least_periods", [(24, 3), (6, 3), (12, 4)])
def test_runs_equal_a_search_over_all_periods(least_words, least_periods):
    chance = random.Random(4)
    for _ in range(300):
        words = _repetitive(chance, chance.randrange(90))
        assert periodic_runs.find_runs(np.array(words, np.int64), least_words, least_periods) == _runs_by_search(words, least_words, least_periods)


def test_collapse_keeps_one_period_of_each_run(spark):
    rows = [
        (1, "start " + "a b c " * 9 + "end", "x"),
        (1, "start " + "a b c " * 9 + "end", "x"),
        (2, "a b c " * 7, None),
        (3, None, "x"),
        (4, "", "x"),
        (None, " one\ttwo\r\n three ", "x"),
        (5, "tick " * 200_000, "x"),
    ]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string")).collect()
    result = sorted(((r.doc_id or 0, [tuple(run) for run in r.runs], r.text) for r in found), key=repr)
    assert result == [
        (0, [], " one two three"),
        (1, [(1, 27, 3)], "start a b c end"),
        (1, [(1, 27, 3)], "start a b c end"),
        (2, [], "a b c " * 6 + "a b c"),
        (3, [], ""),
        (4, [], ""),
        (5, [(0, 200_000, 1)], "tick"),
    ]


def test_no_documents_give_no_rows(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
