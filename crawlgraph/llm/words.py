"""Words of texts as 64-bit hashes, and rolling hashes over runs of words."""

from __future__ import annotations

import numpy as np
import pandas as pd

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def split_words(texts: list[str | None], lower: bool) -> tuple[list[bytes], np.ndarray]:
    """All words (runs of characters other than ASCII white space) in a row, and the number in each text."""
    encoded = [text.encode("utf-8", "replace") if text else b"" for text in texts]
    split = [(text.lower() if lower else text).split() for text in encoded]    # bytes.lower() changes A-Z only
    return [word for words in split for word in words], np.fromiter(map(len, split), np.int64, len(split))


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, object), categorize=False)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread hashes evenly, so that their order is that of random numbers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of every run of ``size`` word hashes.

    Runs of a doubling length are put together from two halves, so the cost
    grows with the logarithm of ``size``.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, taken = np.zeros(n, np.uint64), 0
    run, length, factor = hashes, 1, _BASE
    with np.errstate(over="ignore"):
        while length <= size:
            if size & length:
                total = total * factor + run[taken:taken + n]
                taken += length
            run = run[:-length] * factor + run[length:]
            length, factor = 2 * length, factor * factor
    return total
