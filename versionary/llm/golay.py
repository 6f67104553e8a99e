"""The perfect binary Golay code of 23 bits, as lookup tables for fuzzy hashing.

Every 23-bit word lies within three bits of exactly one of the 4,096 codewords. Two words one
bit apart therefore meet: the codeword nearest to one of them is always among the codewords
within four bits of the other, of which there are at most six.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, a generator polynomial of the code.
GENERATOR = 0b110001110101


def _codewords() -> np.ndarray:
    """Codewords by index: the index in the upper 12 bits, its remainder in the lower 11."""
    words = np.arange(4096, dtype=np.uint32) << 11
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return words | rest


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, ...]:
    """Codewords by index; index of the nearest codeword by word; three-bit error patterns in
    order, and for each the five index differences to the codewords four bits away."""
    words = _codewords()
    nearest = np.empty(1 << 23, np.uint16)
    triples = []
    for n in range(4):
        for bits in combinations(range(23), n):
            pattern = sum(1 << b for b in bits)
            nearest[words ^ np.uint32(pattern)] = np.arange(4096)
            if n == 3:
                triples.append(pattern)
    triples = np.array(sorted(triples), np.uint32)
    sevens = words[np.bitwise_count(words) == 7]
    steps = np.array([sevens[(sevens & t) == t] >> 11 for t in triples], np.uint16)
    return words, nearest, triples, steps


def nearby(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices near each 23-bit value: ``(indices, several)``.

    ``indices`` has six columns, the nearest codeword first. Where ``several`` is false the
    value is within two bits of its codeword and only the first column counts.
    """
    words, nearest, triples, steps = _tables()
    own = nearest[values]
    error = words[own] ^ values.astype(np.uint32)
    several = np.bitwise_count(error) == 3
    found = np.repeat(own[:, None], 6, axis=1).astype(np.int64)
    at = np.searchsorted(triples, error[several])
    found[several, 1:] ^= steps[at]
    return found, several
