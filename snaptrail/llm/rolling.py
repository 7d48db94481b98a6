"""Vectorized Rabin-Karp rolling hashes over all windows of a sequence."""

from collections.abc import Iterable

import numpy as np
import xxhash

# Fractional bits of the golden ratio and sqrt(3). Both bases are odd, so they are invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xBB67AE8584CAA73B

_powers_cache: dict[int, np.ndarray] = {}


def rolling_hashes(values: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Hash each window of ``width`` values as the sum of ``value * base ** position`` modulo 2**64.

    Positions are 1-based within the window. Each hash is the difference of two prefix sums,
    normalized to the window's start using the modular inverse of the base.
    """
    n_windows = len(values) - width + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values))[1:], out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:n_windows]) * _powers(
        pow(base, -1, 1 << 64), n_windows - 1
    )


def _powers(base: int, max_exponent: int) -> np.ndarray:
    if len(_powers_cache.get(base, ())) <= max_exponent:
        factors = np.full(max_exponent + 1, base, np.uint64)
        factors[0] = 1
        _powers_cache[base] = np.cumprod(factors, out=factors)
    return _powers_cache[base][: max_exponent + 1]


def word_hashes(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit word hashes of all texts, and the word count of each text.

    Words are delimited by ASCII whitespace.
    """
    hashes_per_text = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    return np.concatenate([np.empty(0, np.uint64), *hashes_per_text]), np.fromiter(
        map(len, hashes_per_text), np.int64
    )
