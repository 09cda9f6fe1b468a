"""Word shingles of whole texts as sorted arrays of 64-bit codes, for use inside tasks.

Words are maximal runs of characters other than ASCII white space, with A-Z
lower-cased.  A text of fewer words than a shingle has one shingle: the whole
sequence.

Words are coded with Python's ``hash``, which Spark makes equal in all its
Python workers (it starts them with one PYTHONHASHSEED); codes are compared
only with codes made inside tasks of the same job.
"""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> HALF)) * MIX
    x = (x ^ (x >> HALF)) * STEP
    return x ^ (x >> HALF)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle codes of a text; empty without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    size = min(size, n)
    joined = codes[: n - size + 1].copy()
    for i in range(1, size):
        joined = scramble(joined) + codes[i : n - size + 1 + i]
    joined = np.sort(scramble(joined))
    return joined[np.concatenate(([True], joined[1:] != joined[:-1]))]
