"""Hashed words and word n-grams of whole texts, computed batch-wise with NumPy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; the letters A-Z are lower-cased first. Hashes
have 64 bits and depend on the word alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes hashed at once; it bounds the working memory, not what is read.
CHUNK = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one, so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int, name: str) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name][:n]


def _hash_piece(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, np.uint8)
    inside = np.empty(len(raw) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(_SPACE[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * _power(_BASE, len(raw), "up"), out=sums[1:])
    value = (sums[end] - sums[start]) * _power(_INVERSE, len(raw) + 1, "down")[start]
    return start, mix(value + (end - start).astype(np.uint64))


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every word; long texts go through in pieces cut at white space."""
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = at + CHUNK
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        start, value = _hash_piece(data[at:end])
        starts.append(start + at)
        hashes.append(value)
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def word_batches(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, word hashes, word offsets per text) for runs of consecutive texts.

    Text ``first + i`` has the hashes ``hashes[offsets[i]:offsets[i + 1]]``. A null text has no words.
    """
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        part = text.encode("utf-8", "surrogatepass") if text else b""
        if parts and size + len(part) > CHUNK:
            yield first, *_hash_texts(parts)
            first, parts, size = i, [], 0
        parts.append(part)
        size += len(part) + 1
    if parts:
        yield first, *_hash_texts(parts)


def _hash_texts(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    start, hashes = hash_words(b"\n".join(parts))
    bounds = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
    return hashes, np.searchsorted(start, bounds)


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    n = len(hashes)
    joined = np.zeros(n, np.uint64)
    for k in range(min(width, n)):
        joined[: n - k] += hashes[k:] * _PLACE[k]
    joined = mix(joined)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if b - a >= width:
            yield np.unique(joined[a : b - width + 1])
        elif b > a:
            short = (hashes[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([short]))
        else:
            yield np.zeros(0, np.uint64)
