"""Periodic runs of words: stretches that repeat the same few words three times or more.

The first phase of a grouping suffix sorter gives the longest Lyndon word at
each position.  Every run holds such a word as its repeating unit under the
order of words or under the reversed order, so both are computed.  A unit that
follows itself is then extended to both sides as far as the text keeps its
period.

Only stretches in which each few neighbouring words recur can hold a run, so
the phase runs on these and leaves ordinary prose alone.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taste_engine.llm import hashing

# A run has so many words at least, and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3

RUNS = "array<struct<start:long,length:long,period:long>>"


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    Positions are grouped by the Lyndon word known so far, at first a single
    symbol.  The group of the largest word is complete.  Each of its words
    joins the one to its left, which moves to a group just above its old one.
    The end of the text counts as smaller than any symbol.
    """
    size = len(symbols)
    lengths = [0] * size
    # The words known so far cover the text; these are each one's neighbours.  Position -1 stands before the text.
    left, right = list(range(-1, size)), list(range(1, size + 1))
    names = {symbol: name for name, symbol in enumerate(sorted(set(symbols)))}
    group = [names[symbol] for symbol in symbols]
    group.append(-1)
    members: list[list[int]] = [[] for _ in names]
    for position, name in enumerate(group[:-1]):
        members[name].append(position)
    lower, upper = list(range(-1, len(names) - 1)), list(range(1, len(names) + 1))
    current = len(names) - 1
    while current >= 0:
        grown: dict[tuple[int, int], list[int]] = {}
        for position in members[current]:
            before, copies = left[position], 0
            if group[position] != current or group[before] == current:
                continue
            while group[position] == current:
                lengths[position] = right[position] - position
                position = right[position]
                copies += 1
            left[position] = before
            if before >= 0:
                right[before] = position
                grown.setdefault((group[before], copies), []).append(before)
        # More copies of the joined word make a larger one, so the groups with fewer are put below them.
        for old, copies in sorted(grown, reverse=True):
            new, above = len(members), upper[old]
            members.append(grown[old, copies])
            for position in members[new]:
                group[position] = new
            lower.append(old)
            upper.append(above)
            lower[above] = upper[old] = new
        current = lower[current]
    return lengths


def _common(symbols: np.ndarray, first: int, second: int, step: int) -> int:
    """How many symbols from two positions on agree, to the right (step 1) or to the left (step -1)."""
    if step > 0:
        one, other = symbols[first:], symbols[second:]
    else:
        one, other = symbols[: first + 1][::-1], symbols[: second + 1][::-1]
    room, done, width = min(len(one), len(other)), 0, 32
    while done < room:
        end = min(done + width, room)
        same = one[done:end] == other[done:end]
        if not same.all():
            return done + int(same.argmin())
        done, width = end, 2 * width
    return room


def _spans(mask: np.ndarray, least: int) -> np.ndarray:
    """Stretches [start, end) of at least ``least`` neighbours that are all true."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= least]


def _stretches(symbols: np.ndarray, least_words: int, least_periods: int) -> Iterator[tuple[int, int]]:
    """Stretches [start, end) in which each few neighbouring symbols recur; every run lies in one of them."""
    # A run is longer than two periods by this many words, so each of its windows recurs one period on or back.
    size = max(1, least_words * (least_periods - 2) // least_periods)
    if not len(symbols):
        return
    for start, end in _spans(np.bincount(symbols)[symbols] >= least_periods, least_words).tolist():
        windows = hashing.windows(hashing.mix(symbols[start:end].astype(np.uint64)), size)
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        again = np.zeros(len(windows), bool)
        again[order[1:]] = same
        again[order[:-1]] |= same
        for first, last in _spans(again, least_words - size + 1).tolist():
            yield start + first, start + last + size - 1


def find_runs(symbols: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of a sequence of small whole numbers as (start, length, period), by start, then period.

    A run is a stretch with the given smallest period that can't be made
    longer.  It has at least ``least_words`` symbols and ``least_periods``
    periods, three or more.
    """
    runs = set()
    for start, end in _stretches(symbols, least_words, least_periods):
        part = symbols[start:end]
        for order in (part, -part):
            lengths, places = np.array(lyndon_lengths(order.tolist())), np.arange(len(part))
            # The first unit inside a run leaves room for so many more.
            last = places + lengths * np.maximum(1, least_words // lengths - 2)
            units = places[last < len(part)]
            units = units[(part[units] == part[last[units]]) & (lengths[units] == lengths[units + lengths[units]])]
            covered: dict[int, int] = {}
            for first in units.tolist():
                period = int(lengths[first])
                if covered.get(period, 0) > first:
                    continue
                length = _common(part, first, first + period, 1) + period
                covered[period] = first + length - period
                if first:
                    back = _common(part, first - 1, first - 1 + period, -1)
                    first, length = first - back, length + back
                if length >= max(least_words, least_periods * period):
                    runs.add((start + first, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Find the runs of words in each of ``docs`` (doc_id, text) and keep one period of each.

    White space (space, tab to carriage return) parts the words.  Returns
    doc_id, runs (start, length and period in words, by start, then period) and
    text: the words that no run repeats, joined by single spaces.  A null text
    has no words.  Every row is treated alone, so ids may be null or repeated;
    other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").split()
                # Each word goes by the place where it occurs first.
                places: dict[bytes, int] = {}
                symbols = np.fromiter(map(places.setdefault, words, count()), np.int64, len(words))
                runs = find_runs(symbols, least_words, least_periods)
                dropped = np.zeros(len(words) + 1, np.int64)
                for start, length, period in runs:
                    dropped[start + period] += 1
                    dropped[start + length] -= 1
                if runs:
                    words = [word for word, gone in zip(words, np.cumsum(dropped).tolist(), strict=False) if not gone]
                found.append([{"start": start, "length": length, "period": period} for start, length, period in runs])
                texts.append(b" ".join(words))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "runs": pa.array(found, kind), "text": pa.array(texts, pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(collapse, f"doc_id long, runs {RUNS}, text binary").withColumn("text", F.col("text").cast("string"))
