"""Vectorised 64-bit hashes of words and windows of a text, equal for equal content wherever it stands."""

import numpy as np

# Any odd base serves; sums of values times its powers wrap around at 64 bits.
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _power(direction: str, size: int) -> np.ndarray:
    """Powers of the base, or of its inverse, kept and doubled as longer texts come."""
    table = _powers[direction]
    if len(table) < size:
        base = _BASE if direction == "up" else pow(_BASE, -1, 2**64)
        while len(table) < size:
            table = np.concatenate([table, table * np.uint64(pow(base, len(table), 2**64))])
        _powers[direction] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=sums[1:])
    return sums


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` neighbouring values (none if there are fewer)."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    sums = _sums(values)
    return mix((sums[size:] - sums[:-size]) * _power("down", len(values) - size + 1))


def byte_values(text: bytes) -> np.ndarray:
    """A random 64-bit value for each byte."""
    return _VALUES[np.frombuffer(text, np.uint8)]


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end; white space (space, tab to carriage return) parts them."""
    edges = np.diff(np.concatenate([[True], _SPACE[np.frombuffer(text, np.uint8)], [True]]).astype(np.int8))
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word between ``starts`` and ``ends``."""
    return spans(byte_values(text), starts, ends)


def anchors(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Positions that hold the smallest hash of some ``reach`` neighbours, the first of equal ones.

    Which position a run of neighbours selects depends on their content alone,
    so equal stretches of two texts select the same places.
    """
    if len(hashes) < reach:
        return np.empty(0, np.int64)
    return np.unique(selected(hashes, reach))


def selected(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For each run of ``reach`` neighbouring hashes, the position of its smallest, the first of equal ones."""
    # The upper half of a hash decides, and the lower bits carry its position.
    low = np.uint64((1 << 31) - 1)
    least, span = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least & low).astype(np.int64)


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values in each span [start, end)."""
    sums = _sums(values)
    return mix((sums[ends] - sums[starts]) * _power("down", len(values) + 1)[starts] + (ends - starts).astype(np.uint64))
