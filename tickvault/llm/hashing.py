"""Hashes of substrings and words, computed for whole blocks of text at once."""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 19
BASE = 0x9E3779B97F4A7C15
#: Letters and digits of ASCII, and every byte of a longer UTF-8 sequence.
IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


class RollingHash:
    """64-bit hashes of all substrings from running sums: sum of value(byte) * BASE^place, shifted back."""

    def __init__(self, size: int) -> None:
        inverse = pow(BASE, -1, 1 << 64)
        ones = np.ones(size, np.uint64)
        self.up, self.down = ones.copy(), ones.copy()
        with np.errstate(over="ignore"):
            for powers, factor in ((self.up, BASE), (self.down, inverse)):
                powers[1:] = np.uint64(factor)
                np.multiply.accumulate(powers, out=powers)
        self.values = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

    def sums(self, text: np.ndarray) -> np.ndarray:
        out = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.values.take(text) * self.up[: len(text)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mixed((sums[last] - sums[first]) * self.down[first])

    def grams(self, sums: np.ndarray, size: int) -> np.ndarray:
        return mixed((sums[size:] - sums[:-size]) * self.down[: len(sums) - size])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole word (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def word_hashes(hashes: RollingHash, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts that ``offsets`` cuts ``text`` into, and each word's text."""
    found, owners = [], []
    at, stop = int(offsets[0]), int(offsets[-1])
    while at < stop:
        end = min(at + CHUNK, stop)
        if end < stop and len(gap := np.flatnonzero(~IN_WORD[text[at:end]])):
            end = at + int(gap[-1]) + 1
        inside = np.zeros(end - at + 2, bool)
        inside[1:-1] = IN_WORD[text[at:end]]
        borders = offsets[np.searchsorted(offsets, at, side="right") : np.searchsorted(offsets, end)] - at
        first = inside[1:] & ~inside[:-1]
        last = inside[:-1] & ~inside[1:]
        cut = borders[inside[borders] & inside[borders + 1]]
        first[cut] = last[cut] = True
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        found.append(hashes.of(hashes.sums(text[at:end]), first, last))
        owners.append(np.searchsorted(offsets, first + at, side="right") - 1)
        at = end
    none = np.zeros(0, np.int64)
    return np.concatenate([none.astype(np.uint64), *found]), np.concatenate([none, *owners])


def word_grams(words: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row within one text, and where each begins among the words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = words[:n].copy()
    for i in range(1, size):
        grams *= np.uint64(BASE)
        grams += words[i : i + n]
    at = np.flatnonzero(owners[:n] == owners[size - 1 :])
    return mixed(grams[at]), at
