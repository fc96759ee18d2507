"""Word shingle sets of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20240607)
# A random number per byte; A-Z share those of a-z, white space has none.
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _MIX
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


# Characters hashed at once: working arrays take some dozens of bytes for each.
BLOCK_CHARS = 400_000
_tables: dict[str, np.ndarray] = {}


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the number of words of each text.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.
    """
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    if len(_tables.get("up", ())) < len(data) + 1:
        n = max(len(data) + 1, 1 << 19)
        _tables["up"], _tables["down"] = _powers(_STEP, n), _powers(_BACK, n)
    space = _SPACE[data]
    before = np.concatenate([[True], space[:-1]])
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(space & ~before)
    # The hash of a word is a polynomial in its bytes, taken from running sums.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _tables["up"][: len(data)], out=sums[1:])
    words = _scramble((sums[ends] - sums[starts]) * _tables["down"][starts])
    stops = np.cumsum([len(p) + 1 for p in parts])
    return words, np.diff(np.searchsorted(starts, stops), prepend=0)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of ``size`` words for each text.

    A text with fewer words has its whole word sequence as the one element; a
    text without words has the empty set.
    """
    if not texts:
        return []
    words, counts = word_hashes(texts)
    every = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for j in range(size):
        every = (every ^ words[j : j + len(every)]) * _MIX + np.uint64(j + 1)
    every = _scramble(every)
    out, at = [], 0
    for n in counts.tolist():
        if n >= size:
            out.append(np.unique(every[at : at + n - size + 1]))
        elif n:
            short = np.full(1, n * 0x1000193, np.uint64)
            for w in words[at : at + n]:
                short = (short ^ w) * _MIX + np.uint64(n)
            out.append(_scramble(short))
        else:
            out.append(np.empty(0, np.uint64))
        at += n
    return out
