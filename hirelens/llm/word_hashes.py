"""Vectorised hashing of the words of many texts at once.

A word's hash is a polynomial over its bytes modulo 2^64, taken from one running sum
over the whole buffer, then mixed. Equal words have equal hashes in every process, and
two different words share a hash with a chance of about 2^-60.
"""

from __future__ import annotations

import re

import numpy as np

PIECE = 1 << 21
#: Bytes hashed at a time; each takes about 40 bytes of memory meanwhile.
HASHED = 1 << 18
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
_GAP = re.compile(rb"[ \t-\r]")
_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(size, HASHED + 4096), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def buffer(texts) -> tuple[bytes, np.ndarray]:
    """The texts as UTF-8 joined by line breaks, and the offset at which each begins.

    The offsets end with one past the last text.
    """
    parts = [t.encode("utf-8", "replace") for t in texts]
    begins = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=begins[1:])
    return b"\n".join(parts), begins


def pieces(data: bytes, size: int = PIECE):
    """Yield (offset, bytes) for pieces of about ``size`` bytes, cut at white space."""
    at = 0
    while at < len(data):
        gap = _GAP.search(data, at + size) if at + size < len(data) else None
        end = gap.end() if gap else len(data)
        yield at, data[at:end]
        at = end


def word_spans(codes: np.ndarray, separators: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of bytes that are no separators."""
    gap = np.ones(len(codes) + 2, np.int8)
    gap[1:-1] = separators[codes]
    edges = np.flatnonzero(np.diff(gap))
    return edges[::2], edges[1::2]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of one piece."""
    up, down = _power_table(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTES[codes] * up[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def hash_words(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all white-space separated words, A-Z in lower case, and where each text's begin.

    Text ``i`` has the words ``hashes[begins[i]:begins[i + 1]]``.
    """
    data, offsets = buffer(texts)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, piece in pieces(data.lower(), HASHED):
        codes = np.frombuffer(piece, np.uint8)
        starts, ends = word_spans(codes)
        hashes.append(span_hashes(codes, starts, ends))
        places.append(starts + at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def sequences(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; the words may cross texts."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    count = len(words) - size + 1
    total = words[:count] * factors[0]
    for j in range(1, size):
        total += words[j:j + count] * factors[j]
    return mix(total + np.uint64(size))
