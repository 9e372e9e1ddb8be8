"""Vectorised hashes of words and of word sequences, for texts too large to handle word by word."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: ASCII white space, as bytes.split() takes it; all other bytes belong to words.
SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))
#: For bytes.translate: A-Z in lower case; ASCII characters other than letters and digits as spaces.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
BASE, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Bytes hashed at a time.
CHUNK = 500_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: np.uint64, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    return _powers(int(base), 1 << max(10, int(size - 1).bit_length()))[:size]


BYTES = mix(np.arange(1, 257, dtype=np.uint64) * SECOND)


def inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = BASE) -> np.ndarray:
    """A hash of values[start:end] for each pair, the same wherever the sequence stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(inverse(base), len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, the number of words of each text, and each word's last two bytes as a number."""
    hashes, sizes, tails, n = [], [], [], 0
    while n < len(texts):
        part, size = [], 0
        while n < len(texts) and size < CHUNK:
            part.append(texts[n])
            size += len(texts[n]) + 1
            n += 1
        data = np.frombuffer(b" " + b" ".join(part) + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(SPACE[data])) + 1
        starts, ends = edges[::2], edges[1::2]
        hashes.append(sequence_hashes(BYTES[data], starts, ends))
        tails.append(data[ends - 1].astype(np.uint32) << np.uint32(8) | data[ends - 2])
        sizes.append(np.diff(np.searchsorted(starts, 1 + np.cumsum([0, *(len(t) + 1 for t in part)]))))
    return np.concatenate(hashes), np.concatenate(sizes), np.concatenate(tails)
