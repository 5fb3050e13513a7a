"""Hashes of a text's words, computed over all of its bytes at once."""

from __future__ import annotations

import numpy as np

_ROOT = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_ROOT), -1, 1 << 64))
_BYTES = np.random.default_rng(2).integers(0, 1 << 64, 256, np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """The first `n` or more powers of the hashes' base and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.full((2, 1 << n.bit_length()), [[_ROOT], [_BACK]], np.uint64)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on all."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each run of bytes other than ASCII white space, with the
    runs' starts and ends."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ~_SPACE[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTES[codes] * up[:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts, ends


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every `n` consecutive ones."""
    if len(hashes) < n or n < 1:
        return np.zeros(0, np.uint64)
    up, down = powers(len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)], dtype=np.uint64)])
    return mixed((sums[n:] - sums[:-n]) * down[:len(sums) - n])


def byte_hashes(data: bytes) -> np.ndarray:
    """A 64-bit number for each byte, to make hashes of runs from."""
    return _BYTES[np.frombuffer(data, np.uint8)]


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' words, one after another, and where each text's
    begin and the last one's end."""
    hashes, starts, _ = word_hashes(b"\n".join(texts))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return hashes, np.append(np.searchsorted(starts, np.cumsum(sizes) - sizes), len(hashes))
