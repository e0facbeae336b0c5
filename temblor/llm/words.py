"""Hashes of words and word shingles, computed for whole batches of texts with NumPy.

A word's hash is a polynomial of its bytes modulo 2**64. Running sums over a piece of
the batch give every word's polynomial at once, so no Python code runs per word. Texts
are read in pieces of about ``PIECE`` bytes, which bounds memory for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def _table(separators: Iterable[int]) -> np.ndarray:
    """Code of each byte: 0 for a separator, else one more than the byte, A-Z as a-z."""
    codes = np.arange(1, 257, dtype=np.uint64)
    codes[65:91] += 32
    codes[list(separators)] = 0
    return codes


#: Words are runs of anything but ASCII white space.
SPACED = _table([32, *range(9, 14)])
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _table(b for b in range(128) if not chr(b).isalnum())


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to size-1 of the base and of its inverse modulo 2**64."""
    factors = np.ones((2, size), np.uint64)
    factors[:, 1:] = [[_BASE], [pow(_BASE, -1, 1 << 64)]]
    return tuple(np.multiply.accumulate(factors, axis=1))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(33))) * _MIX[0]
    h = (h ^ (h >> np.uint64(33))) * _MIX[1]
    return h ^ (h >> np.uint64(33))


def hash_words(texts: list[str | None], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the words of text i have hashes[first[i]:first[i + 1]]; null has none."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    begins = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    hashes, places, at = [], [], 0
    while at < len(data):
        size = PIECE
        while at + size < len(data):  # a piece ends with a separator, so no word is cut
            ends = np.flatnonzero(codes[data[at : at + size]] == 0)
            if len(ends):
                size = int(ends[-1]) + 1
                break
            size *= 2
        piece = codes[data[at : at + size]]
        power, inverse = _powers(1 << max(20, (len(piece) - 1).bit_length()))
        edges = np.flatnonzero(np.diff(piece > 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece * power[: len(piece)], dtype=np.uint64)])
        hashes.append(mixed((sums[ends] - sums[starts]) * inverse[starts]))
        places.append(starts + at)
        at += size
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), begins)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring words, by its first word."""
    total = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for j, power in enumerate(_powers(1 << 20)[0][1 : length + 1]):
        total += words[j : j + len(total)] * power
    return mixed(total + np.uint64(length))


def hash_ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash, as a signed integer, of each range values[start[i]:end[i]] of 64-bit values."""
    power, inverse = _powers(1 << max(20, len(values).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values) * power[: len(values)], dtype=np.uint64)])
    return mixed((sums[end] - sums[start]) * inverse[start]).astype(np.int64)


def portions(texts: list[str | None], characters: int = 1 << 20) -> Iterator[slice]:
    """Slices of ``texts`` that hold about so many characters, or one longer text, each."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > characters:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "") + 1
    if start < len(texts):
        yield slice(start, len(texts))


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``size`` words, lower-cased.

    A text of fewer words has its whole sequence as its one shingle; one without words has none.
    """
    for portion in portions(texts):
        words, first = hash_words(texts[portion], SPACED)
        runs = hash_runs(words, size)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(runs[a : b - size + 1] if b - a >= size else hash_runs(words[a:b], max(1, b - a)))
