"""Gathering hashes takes bounded memory."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest

from taste_engine.llm import repeats


def test_gathering_hashes_takes_little_memory():
    """The part that runs in each task, on five million made-up hashes."""
    tasks = []

    def keep(task, schema):
        tasks.append(task)
        raise InterruptedError

    docs = SimpleNamespace(sparkSession=SimpleNamespace(conf=SimpleNamespace(get=lambda name: "50")), mapInArrow=keep)
    chance = np.random.default_rng(2)
    with pytest.raises(InterruptedError):
        repeats.find_repeated(docs, lambda batch: (chance.integers(0, 2**64, 1000, np.uint64) for _ in range(5000)))
    tracemalloc.start()
    assert sum(len(part) for batch in tasks[0]([None]) for part in batch.column("once").to_pylist()) == 4 * 5_000_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000
