"""Benchmark decontamination with a generalised suffix automaton over words.

The automaton holds every substring of all normalised test items.  Documents
are streamed through it word by word; its state always tells how long a stretch
of the document, ending here, occurs in some item.  Stretches that reach the
window length, or that are a whole shorter item, mark their words.
"""

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taste_engine.sources import tables

WINDOW = 10
# A document goes when more than this share of its words comes from test items.
MAX_COVERAGE = 0.5
# Words of test items in one automaton; more items are spread over several, applied in turn.
AUTOMATON_WORDS = 2_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

_HITS = "spans array<struct<start:int,end:int>>, items array<string>"


def normal_words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text: A-Z lower-cased, runs of letters, digits and non-ASCII characters."""
    return text.translate(_NORMAL).split() if text else []


class SuffixAutomaton:
    """All substrings of a set of word sequences, with the items that hold each window."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next, self.link, self.length = [{}], [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        states = len(self.next)
        # The state that holds just the last ``window`` words of what a longer state holds.
        self.cut = list(range(states))
        # Whole items shorter than the window that end where a state ends: (words, name).
        self.short = [()] * states
        self.holders = {}
        by_length = sorted(range(states), key=self.length.__getitem__)
        for state in by_length[1:]:
            if self.length[self.link[state]] >= window:
                self.cut[state] = self.cut[self.link[state]]
        shorts: dict[int, set] = {}
        for name, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= window:
                    self.holders.setdefault(self.cut[state], set()).add(name)
            if len(words) < window:
                shorts.setdefault(state, set()).add((len(words), name))
        for state in by_length[1:]:
            self.short[state] = (*self.short[self.link[state]], *shorts.get(state, ()))

    def _extend(self, last: int, word: bytes) -> int:
        """Append a word to the sequence that ends in state ``last``; return its new last state."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the shorter substrings of state ``known`` a state of their own."""
        copy = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def match(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Merged spans [start, end) of words that occur in items, and the names of those items."""
        following, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        spans, items = [], set()
        state = matched = 0
        for at, word in enumerate(words, 1):
            step = following[state].get(word)
            while step is None and state:
                state = link[state]
                matched = length[state]
                step = following[state].get(word)
            if step is None:
                continue
            state = step
            matched += 1
            reach = 0
            if matched >= window:
                reach = window
                items |= self.holders[self.cut[state]]
            for size, name in short[state]:
                if size <= matched:
                    reach = max(reach, size)
                    items.add(name)
            if reach:
                start = at - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, at])
        return spans, items


def _automaton_inputs(items: DataFrame, limit: int) -> Iterator[list]:
    """Items in groups of at most ``limit`` words (a longer item is a group of its own)."""
    group, size = [], 0
    for name, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = normal_words(bytes(text) if text is not None else None)
        if group and size + len(words) > limit:
            yield group
            group, size = [], 0
        group.append((name, words))
        size += len(words)
    if group:
        yield group


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """Mark the words of ``docs`` (doc_id, text) that occur in ``items`` (item_id, text).

    Returns doc_id, n_words, spans (word positions, end exclusive, in order
    and apart) and items (the item_ids found, as strings in order).  A document
    word is marked when it lies in any occurrence of ``window`` consecutive
    words of an item, or of a whole item that is shorter.  Null and wordless
    texts have no words; items without words match nothing; an item with a null
    item_id marks words but isn't listed; repeated rows are treated alike.
    """
    return _marked(docs, items, window, automaton_words, keep_text=False)


def _marked(docs: DataFrame, items: DataFrame, window: int, automaton_words: int, keep_text: bool) -> DataFrame:
    """What ``find_leaks`` returns, with the text as bytes on request.  ``doc_id`` may be of any type."""
    spark = docs.sparkSession
    found = docs.select(
        "doc_id", F.col("text").cast("binary").alias("text"), F.lit(0).alias("n_words"),
        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"),
    )
    # The items come one group at a time, so the driver never holds more than two groups.
    groups = _automaton_inputs(items, automaton_words)
    following, number = next(groups, []), 0
    while following is not None:
        group, following = following, next(groups, None)
        last = following is None
        shared = spark.sparkContext.broadcast(group)

        def mark(batches: Iterator[pa.RecordBatch], shared=shared, number=number, last=last) -> Iterator[pa.RecordBatch]:
            automaton = SuffixAutomaton(shared.value, window)
            for batch in batches:
                counts, all_spans, all_items = [], [], []
                before_spans, before_items = batch.column("spans"), batch.column("items")
                for at, text in enumerate(batch.column("text")):
                    words = normal_words(text.as_py())
                    spans, names = automaton.match(words)
                    if number:
                        spans = _merged(spans + [[s["start"], s["end"]] for s in before_spans[at].as_py()])
                        names |= set(before_items[at].as_py())
                    counts.append(len(words))
                    all_spans.append([{"start": s, "end": e} for s, e in spans])
                    all_items.append(sorted(name for name in names if name is not None))
                columns = {
                    "doc_id": batch.column("doc_id"),
                    "text": batch.column("text"),
                    "n_words": pa.array(counts, pa.int32()),
                    "spans": pa.array(all_spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    "items": pa.array(all_items, pa.list_(pa.string())),
                }
                if last and not keep_text:
                    del columns["text"]
                yield pa.RecordBatch.from_pydict(columns)

        columns = found.columns if keep_text or not last else [name for name in found.columns if name != "text"]
        found = found.mapInArrow(mark, StructType([StructField(name, found.schema[name].dataType) for name in columns]))
        if not last:
            # Stored, so that this group can go before the next one comes.
            found = tables.write_table(found, tables.new_location(spark, "leaks"))
            shared.destroy()
            number += 1
    return found


def _merged(spans: list[list[int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Cut the words found in ``items`` out of ``docs``, and drop documents made mostly of them.

    Keeps all columns and every clean document as it is, null texts included.
    A document with more than ``max_coverage`` of its words marked goes as a
    whole; from others the marked passages go, from first to last word.
    Each row carries its own finds, so ids may be null or repeated.
    """
    rows = docs.select(F.struct(*(docs[name] for name in docs.columns if name != "text")).alias("doc_id"), "text")
    found = _marked(rows, items, window, AUTOMATON_WORDS, keep_text=True)
    hit = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    bounds = F.when(F.size("spans") > 0, F.flatten(F.transform("spans", lambda s: F.array(s["start"], s["end"]))))
    kept = found.where((F.size("spans") == 0) | (hit <= max_coverage * F.col("n_words")))
    text = _cut(F.col("text").cast("string"), bounds)
    return kept.select(*((text if name == "text" else F.col("doc_id")[name]).alias(name) for name in docs.columns))


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, bounds: pd.Series) -> pd.Series:
    """Cut the passages out whose first and last words ``bounds`` gives: start, end, start, end, ..."""

    def cut(text, marked):
        if marked is None:
            return text
        places = [found.span() for found in _WORD.finditer(text)]
        kept, at = [], 0
        for start, end in zip(marked[::2], marked[1::2], strict=True):
            kept.append(text[at : places[start][0]])
            at = places[end - 1][1]
        return "".join([*kept, text[at:]])

    return pd.Series([cut(*row) for row in zip(texts, bounds, strict=True)], dtype=object)
