"""Hashes of a text's words and word shingles, computed for the whole text at once."""

from __future__ import annotations

import re

import numpy as np

PART = 1 << 20  # bytes handled at a time

# Every byte's folded value: ASCII letters in lower case, digits and bytes of other characters as they are, the rest 0.
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[ord("A") : ord("Z") + 1] += 32
for _b in range(128):
    if not chr(_b).isalnum():
        _FOLD[_b] = 0
_BASE = 0x9E3779B97F4A7C15
_BREAK = re.compile(rb"[\x00-/:-@\[-`{-\x7f]")


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


_POWERS = _powers(_BASE, PART)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), PART)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _part_hashes(part: bytes) -> np.ndarray:
    """A word's hash is the polynomial of its bytes, read off the running sums at its ends."""
    codes = _FOLD[np.frombuffer(part, np.uint8)]
    edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _POWERS[: len(codes)])])
    starts, ends = edges[::2], edges[1::2]
    return mixed((sums[ends] - sums[starts]) * _INVERSES[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words in order. ASCII characters other than letters and digits separate words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    found, at = [], 0
    while at < len(data):
        end = len(data)
        if end - at > PART:  # cut between words; a word longer than a part is cut as well
            gap = _BREAK.search(data, at + PART // 2, at + PART)
            end = gap.start() if gap else at + PART
        found.append(_part_hashes(data[at:end]))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` consecutive words; a shorter text is one shingle, a wordless one none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : len(words) - size + 1 + i]
    return np.unique(mixed(total))
