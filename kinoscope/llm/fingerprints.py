"""Vectorised 64-bit fingerprints of words and of word windows."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_PIECE = 1 << 18  # bytes hashed at a time; keeps the power tables small
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse, modulo 2**64."""
    def table(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text begin and end, in bytes."""
    edge = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    return edge[::2], edge[1::2]


def _piece_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end = word_edges(data)
    power, inverse = _powers(max(_PIECE, 1 << len(data).bit_length()) if len(data) > _PIECE else _PIECE)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=total[1:])
    return start, mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def text_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the white-space separated words of all ``texts``, in order, and where each text's begin.

    The words of text ``i`` are those from ``bounds[i]`` to before ``bounds[i + 1]``.
    """
    data = np.frombuffer(b"\n".join([t or b"" for t in texts]), np.uint8)
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):  # pieces end at white space only
        end = min(at + _PIECE, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        start, words = _piece_hashes(data[at:end])
        starts.append(start + at)
        hashes.append(words)
        at = end
    begin = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begin)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of all windows of ``length`` words, built by doubling shorter windows."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    out, size = words, 1
    while size < length:
        step = min(size, length - size)  # two windows that touch or overlap make the longer one
        out = mix(out[:-step] * np.uint64(_BASE) + mix(out[step:] + np.uint64(size)))
        size += step
    return out


def text_windows(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``length`` words within one text: fingerprint, text and first word."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    hashes = window_hashes(words, length)
    start = np.flatnonzero(owner[: len(hashes)] == owner[len(owner) - len(hashes) :])
    return hashes[start], owner[start], start


def slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    size = 1
    while size < width and len(values):
        step = min(size, width - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values
