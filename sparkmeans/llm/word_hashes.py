"""Words of many texts as flat arrays of 64-bit hashes and places."""

from __future__ import annotations

import numpy as np

BYTES_AT_ONCE = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word between ASCII white space, in order.

    Works through the data in portions that end between words, so that memory beyond the result is
    bounded unless a single word is longer.
    """
    buffer = np.frombuffer(data, np.uint8)
    found, begin = [], 0
    while begin < len(data):
        end = min(len(data), begin + BYTES_AT_ONCE)
        while end < len(data):
            gaps = np.flatnonzero(SPACES[buffer[end : end + BYTES_AT_ONCE]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(len(data), end + BYTES_AT_ONCE)
        part = buffer[begin:end]
        inside = np.concatenate(([False], ~SPACES[part], [False]))
        change = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = change[::2], change[1::2]
        if len(starts):
            letters = part[inside[1:-1]]
            lengths = ends - starts
            first = np.cumsum(lengths) - lengths
            place = np.arange(len(letters)) - np.repeat(first, lengths)
            powers = np.full(int(lengths.max()), BASE, np.uint64)
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
            found.append((mixed(np.add.reduceat(BYTE_VALUES[letters] * powers[place], first)), starts + begin, ends + begin))
        begin = end
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    return hashes, starts, ends
