"""Word shingles of whole texts as 64-bit hashes, computed over flat byte arrays.

Words are runs of bytes other than blank, tab and line-break characters, with A-Z lower-cased.
Equal words have equal hashes in every task and every run.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_ODD_BASE = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_seeds = np.random.Generator(np.random.PCG64(20250106))
_BYTE_VALUES = _seeds.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z as a-z
_PLACE_VALUES = _seeds.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[32, 9, 10, 11, 12, 13]] = True
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept and grown as needed."""
    table = _powers.get(int(base))
    if table is None or len(table) < length:
        table = np.full(max(length, 1 << 16), base)
        table[0] = 1
        _powers[int(base)] = table = np.multiply.accumulate(table)
    return table[:length]


def word_spans(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words each text has. Words never cross texts."""
    blank = _IS_BLANK[raw]
    opens = ~blank
    opens[1:] &= blank[:-1]
    firsts = starts[:-1][np.diff(starts) > 0]
    opens[firsts] = ~blank[firsts]
    closes = ~blank
    closes[:-1] &= blank[1:]
    lasts = firsts[1:] - 1
    closes[lasts] = ~blank[lasts]
    begin = np.flatnonzero(opens)
    return begin, np.flatnonzero(closes) + 1, np.diff(np.searchsorted(begin, starts))


def word_hashes(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash per word: a polynomial over its bytes, taken from running sums over all bytes."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * _power_table(_ODD_BASE, len(raw)), out=sums[1:])
    return mix((sums[end] - sums[begin]) * _power_table(_ODD_INVERSE, len(raw) + 1)[begin])


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text, the hashes of all runs of ``size`` consecutive words, in text order.

    A text with fewer words has one shingle of all its words; a text without words has none.
    """
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    for place in range(size):
        rolled += padded[place : place + len(words)] * _PLACE_VALUES[place]
    rolled = mix(rolled)
    out, at = [], 0
    for n in counts.tolist():
        if n >= size:
            out.append(rolled[at : at + n - size + 1])
        elif n:
            short = (words[at : at + n] * _PLACE_VALUES[:n]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(short + np.uint64(n)))
        else:
            out.append(rolled[:0])
        at += n
    return out


def text_shingles(raw: np.ndarray, starts: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The shingle hashes of each text, repeats included."""
    begin, end, counts = word_spans(raw, starts)
    return shingle_hashes(word_hashes(raw, begin, end), counts, size)
