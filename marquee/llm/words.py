"""Words of a UTF-8 text as 64-bit hashes, computed on whole byte arrays.

A word is a maximal run of ASCII letters, ASCII digits and bytes of non-ASCII
characters; ASCII letters count in lower case.
"""

from __future__ import annotations

import functools

import numpy as np

# Bytes hashed at once; a longer text is cut between words.
PIECE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64

# Every byte's value within a word, 0 for bytes between words.
_VALUE = np.zeros(256, dtype=np.uint64)
for _range in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(128, 256)):
    _VALUE[_range.start:_range.stop] = _range
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_IN_WORD = _VALUE > 0


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    steps = np.full((2, n), 1, dtype=np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, inverse
    powers = np.multiply.accumulate(steps, axis=1)
    return powers[0], powers[1]


def _hash_piece(data: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = PIECE_BYTES if len(data) <= PIECE_BYTES else 1 << int(len(data)).bit_length()
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """The hash of every word of ``text``, in order."""
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) <= PIECE_BYTES:
        return _hash_piece(data)
    pieces, start = [], 0
    while start < len(data):
        end = start + PIECE_BYTES
        while end < len(data):
            gap = np.flatnonzero(~_IN_WORD[data[end:end + PIECE_BYTES]])
            if len(gap):
                end += int(gap[0])
                break
            end += PIECE_BYTES
        pieces.append(_hash_piece(data[start:end]))
        start = end
    return np.concatenate(pieces)


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The hash of every run of ``size`` words; of all words where there are fewer, none without words."""
    size = min(size, len(words))
    if size == 0:
        return words
    last = len(words) - size + 1
    out = words[:last].copy()
    for i in range(1, size):
        out = mix(out * np.uint64(0x9FB21C651E98DF25) + words[i:i + last])
    return out
