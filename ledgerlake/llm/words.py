"""Splitting whole batches of texts into hashed words with array operations.

Texts come as Arrow string arrays; their UTF-8 bytes are classified, folded to lower
case (A-Z only) and hashed together, so no Python loop runs over words. Both word
rules in use separate words at ASCII bytes only, hence bytes can stand for characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes handled at once; bounds the memory of the intermediate arrays.
CHUNK_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Words end at a blank or one of the control characters tab to carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

# Words are runs of digits, letters a-z and characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), _BASE if which == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps)
    return _powers[which][:n]


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns ``hashes[first[i]:first[i + 1]]``.

    ``starts`` and ``ends`` are places in the texts' joined bytes, ends exclusive.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (null: empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return every[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, letters: np.ndarray, fold: bool = True) -> Words:
    """Hash every word of ``texts``; ``letters`` says which bytes belong to words. Without
    ``fold``, words that differ in case are different."""
    data, offsets = text_bytes(texts)
    none = np.empty(0, np.int64)
    if not len(data):
        return Words(none.view(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none)
    data = LOWER[data] if fold else data
    inside = letters[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    opens[text_starts] = inside[text_starts]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return Words(none.view(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    values = _BYTE_VALUES[data] * _power("up", len(data))
    values[~inside] = 0
    hashes = np.add.reduceat(values, starts) * _power("down", len(data))[starts]
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, np.flatnonzero(closes) + 1)


def slices(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes each; a longer text is a range of its own."""
    if not len(texts):
        return
    ends = np.cumsum(text_lengths(texts))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield start, stop
        start = stop


def text_lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(text_bytes(texts)[1])


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct sorted hashes of runs of ``size`` words of one text; a shorter text is a
    single run, a text without words has none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = hashes[: len(hashes) - size + 1].copy()
    for i in range(1, size):
        runs *= _BASE
        runs += hashes[i : len(hashes) - size + 1 + i]
    runs = np.sort(mix(runs + np.uint64(size)))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def run_hashes(hashes: np.ndarray, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Hashes of the runs of ``size`` words that begin at ``starts``; equal runs have equal ones."""
    places = len(hashes) + 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _power("up", places)[:-1])))
    runs = (sums[starts + size] - sums[starts]) * _power("down", places)[starts]
    return mix(runs + np.asarray(size, np.uint64))
