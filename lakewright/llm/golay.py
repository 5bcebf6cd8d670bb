"""Index keys from the binary Golay code for finding 64-bit fingerprints a few bits apart.

The code is perfect: each 23-bit word is within three bits of exactly one of 4,096
codewords. Two words one bit apart therefore decode to the same codeword, or both lie
three bits from theirs and each lies four bits from the other's. Listing for a word its own
codeword and, where that is three bits away, the five codewords at four bits, is enough to
meet any word one bit apart.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of the three parts of a fingerprint
PAIRS = ((0, 1), (0, 2), (1, 2))


def _remainder(words: np.ndarray) -> np.ndarray:
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def _errors(weight: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """By remainder: the error to the own codeword, then those to the codewords at four bits."""
    nearest = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        nearest[_remainder(_errors(weight))] = _errors(weight)
    four = _errors(4)
    order = np.argsort(_remainder(four), kind="stable")
    next_nearest = np.full((2048, 5), -1, np.int64)
    next_nearest[np.unique(_remainder(four))] = four[order].reshape(-1, 5)
    return nearest, next_nearest


_NEAREST, _NEXT = _tables()


def codewords(words: np.ndarray) -> np.ndarray:
    """Six columns: the index of the own codeword, then those at four bits, or -1."""
    rest = _remainder(words)
    own = (words ^ _NEAREST[rest]) >> 11
    more = np.where(_NEXT[rest] >= 0, (words[:, None] ^ _NEXT[rest]) >> 11, -1)
    return np.column_stack([own, more])


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys such that fingerprints up to three bits apart share a key.

    Of three bits of difference dealt to three segments, some two segments get at most one
    each. For each pair of segments, one family of keys lists the neighbours of the first
    segment beside the own codeword of the second, and one the reverse; the first family
    of one fingerprint meets the second family of the other.
    """
    found = [codewords((fingerprints >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1)) for at, width in SEGMENTS]
    rows, out = [], []
    for number, (i, j) in enumerate(PAIRS):
        for first, second in ((found[i], found[j][:, :1]), (found[i][:, :1], found[j][:, 1:])):
            row, column = np.nonzero((first >= 0) & (second >= 0))
            a = first[row, column if first.shape[1] > 1 else 0]
            b = second[row, column if second.shape[1] > 1 else 0]
            rows.append(row)
            out.append(number << 24 | a << 12 | b)
    return np.concatenate(rows), np.concatenate(out)
