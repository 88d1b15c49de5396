"""Hashed word shingles of many texts at once, with NumPy."""

from __future__ import annotations

import numpy as np

#: Words in a shingle; a shorter text is one shingle.
WORDS = 5
#: Low bits of a key that hold the shingle's hash; the text's number stands above.
HASH_BITS = 44
#: Bytes of text that are hashed together. The arrays for them take some seventy times as much.
BATCH = 1 << 18

_HASH = np.uint64((1 << HASH_BITS) - 1)
_BASE = 0x9E3779B97F4A7C15
_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``x`` (unsigned 64-bit) over the result."""
    x = (x ^ (x >> np.uint64(31))) * _FACTORS[0]
    x = (x ^ (x >> np.uint64(29))) * _FACTORS[1]
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of the base and of its inverse modulo 2**64, as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            up, down = np.full((2, max(n, BATCH * 2)), 1, np.uint64)
            up[1:], down[1:] = _BASE, pow(_BASE, -1, 1 << 64)
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.up[:n], self.down


def shingle_keys(texts: list[str], powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of all shingles, and how often each occurs in its text.

    A key is the text's place in ``texts`` (fewer than 2**20) and the shingle's
    hash. Words are runs of letters, digits and characters beyond ASCII, in
    lower case. A text without words has no key.
    """
    coded = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join([b"", *coded, b""]), np.uint8)
    begins = np.cumsum([1, *[len(c) + 1 for c in coded]])
    up, down = powers.to(len(data))
    edges = np.diff(_IS_WORD[data].view(np.int8))
    first, end = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_LOWER[data] * up)])
    word = mix((sums[end] - sums[first]) * down[first])
    of_text = np.searchsorted(first, begins)
    n = np.diff(of_text)
    text = np.repeat(np.arange(len(texts)), n)
    left = np.repeat(of_text[1:], n) - np.arange(len(word))  # words from here to the text's end
    hashed = np.zeros(len(word), np.uint64)
    for k in range(WORDS):
        part = word[k:] * _FACTORS[k]
        hashed[:len(part)] += np.where(left[:len(part)] > k, part, np.uint64(0))
    whole = (left >= WORDS) | ((left == n[text]) & (left < WORDS))
    keys = np.sort((mix(hashed[whole]) & _HASH) | (text[whole].astype(np.uint64) << np.uint64(HASH_BITS)))
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[at], np.diff(np.append(at, len(keys)))


def batches(texts: list[str]):
    """Ranges of ``texts`` of about ``BATCH`` characters; a longer text is alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > BATCH:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
