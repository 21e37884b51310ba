"""Sets of word shingles as numbers, and fast similarity sketches of them.

Both work on whole texts with array operations. Shingles are 64-bit hashes; with them, the
chance that a pair of texts is misjudged is negligible.
"""

from __future__ import annotations

import numpy as np

SKETCH = 128
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, extended as texts need."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            n = 1 << (n - 1).bit_length()
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                row = np.full(n, base, np.uint64)
                row[0] = 1
                setattr(self, name, np.cumprod(row, dtype=np.uint64))


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word, A-Z in lower case, split at ASCII white space."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    _POWERS.reach(len(data) + 1)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _BLANK[data], [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS.up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _POWERS.down[starts])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` consecutive words, sorted. A shorter text is one
    shingle; one without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix(total * np.uint64(_BASE) + words[k : len(words) - width + 1 + k])
    return np.unique(total)


def jaccard_reached(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` per cent of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def similarity_sketches(sets: list[np.ndarray], size: int = SKETCH) -> np.ndarray:
    """A sketch of ``size`` coordinates for each non-empty set; sets agree in a coordinate
    with the probability of their Jaccard similarity.

    In each round every element is hashed into one bin with a value that begins with the
    round's number, and bins keep their smallest value. Sets whose bins are all filled are
    done. After ``size`` rounds, round i puts all elements into bin i - size, which fills
    what is left.
    """
    out = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    flat = out.ravel()
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for k in range(2 * size):
        if not len(items):
            break
        drawn = mix(items + np.uint64((k + 1) * 0xD1B54A32D192ED03 % (1 << 64)))
        place = (drawn % np.uint64(size)).astype(np.int64) if k < size else k - size
        np.minimum.at(flat, of * size + place, (np.uint64(k) << np.uint64(55)) | (drawn >> np.uint64(9)))
        left = (out == np.iinfo(np.uint64).max).any(axis=1)[of]
        of, items = of[left], items[left]
    return out


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One hash for every ``rows`` coordinates of each sketch."""
    parts = sketches.reshape(len(sketches), sketches.shape[1] // rows, rows)
    keys = np.arange(1, parts.shape[1] + 1, dtype=np.uint64)[None, :].repeat(len(sketches), axis=0)
    for k in range(rows):
        keys = mix(keys * np.uint64(_BASE) + parts[:, :, k])
    return keys
