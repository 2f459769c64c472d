"""Sorted integers in little more than the space their gaps need, searched where they lie.

P. Elias (1974), R. Fano (1971). The lower bits of every number are packed one after the other; the upper
bits are written in unary, as one bit for each number and one gap for each upper part. A search finds the
run of numbers with its upper part and bisects their lower bits. All of it works on memory-mapped arrays
and for many numbers at once.
"""

from __future__ import annotations

import numpy as np

MOST_LOW_BITS = 56  # so that any of them can be read with one 8-byte load
_PACKED_AT_ONCE = 1 << 16
_ONES, _TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)  # the lowest and the highest bit of every byte
# Place of the k-th set bit of a byte.
_SELECT = np.array([[([i for i in range(8) if byte >> i & 1] + [0] * 8)[k] for k in range(8)] for byte in range(256)], np.uint8)


def encode(values: np.ndarray, bits: int) -> dict[str, np.ndarray]:
    """The arrays that stand for ascending, different numbers below 2 ** bits."""
    n = len(values)
    low_bits = min(MOST_LOW_BITS, max(0, bits - max(n, 1).bit_length() + 1))
    places = np.arange(low_bits, dtype=np.uint64)
    packed = [np.packbits((values[i:i + _PACKED_AT_ONCE, None] >> places & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little") for i in range(0, n, _PACKED_AT_ONCE)]
    upper = (values >> np.uint64(low_bits)).astype(np.int64)
    size = n + (1 << bits - low_bits)
    unary = np.zeros(-(-size // 64) * 64, np.uint8)
    unary[upper + np.arange(n)] = 1
    words = np.packbits(unary, bitorder="little").view(np.uint64)
    gaps = np.arange(len(words) + 1) * 64 - np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
    return {"low_bits": np.array([low_bits]), "low": np.concatenate([*packed, np.zeros(8, np.uint8)]), "upper": words, "gaps": gaps.astype(np.min_scalar_type(gaps[-1]))}


def _gap(part: dict[str, np.ndarray], k: np.ndarray) -> np.ndarray:
    """Position of the k-th unset bit of the unary part."""
    word = np.searchsorted(part["gaps"], k.astype(part["gaps"].dtype), "right") - 1
    left = (k - part["gaps"][word]).astype(np.uint64)
    free = ~part["upper"][word]
    # Each byte of `sums` counts the unset bits up to its end; those not above `left` lie before the one looked for.
    sums = free - (free >> np.uint64(1) & _ONES * np.uint64(0x55))
    sums = (sums & _ONES * np.uint64(0x33)) + (sums >> np.uint64(2) & _ONES * np.uint64(0x33))
    sums = (sums + (sums >> np.uint64(4)) & _ONES * np.uint64(0x0F)) * _ONES
    skipped = np.bitwise_count((left * _ONES | _TOPS) - sums & _TOPS).astype(np.uint64) * np.uint64(8)
    left -= sums << np.uint64(8) >> skipped & np.uint64(255)
    return word * 64 + skipped.astype(np.int64) + _SELECT[free >> skipped & np.uint64(255), left]


def _ones(part: dict[str, np.ndarray], begin: np.ndarray, k: np.ndarray) -> np.ndarray:
    """How many set bits follow from `begin` on up to the k-th unset bit."""
    word, bit = begin >> 6, begin & 63
    rest = part["upper"][word] >> bit.astype(np.uint64)
    ones = np.bitwise_count(rest & ~(rest + np.uint64(1))).astype(np.int64)
    on = np.flatnonzero(bit + ones == 64)  # beyond this word
    ones[on] = _gap(part, k[on]) - begin[on]
    return ones


def find(part: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """The index of each value, -1 where it is missing."""
    low_bits = int(part["low_bits"][0])
    upper = (values >> np.uint64(low_bits)).astype(np.int64)
    wanted = values & np.uint64((1 << low_bits) - 1)
    begin = np.where(upper > 0, _gap(part, np.maximum(upper - 1, 0)) + 1, 0)
    at = begin - upper
    after = at + _ones(part, begin, upper)
    bytewise = np.ndarray(len(part["low"]) - 7, np.uint64, part["low"], strides=(1,))

    def low(i: np.ndarray) -> np.ndarray:
        bit = i * low_bits
        return bytewise[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << low_bits) - 1)

    end, open_ = after.copy(), np.flatnonzero(at < after)
    while len(open_):
        middle = (at[open_] + end[open_]) >> 1
        less = low(middle) < wanted[open_]
        at[open_[less]] = middle[less] + 1
        end[open_[~less]] = middle[~less]
        open_ = open_[at[open_] < end[open_]]
    found = at < after
    found[found] = low(at[found]) == wanted[found]
    return np.where(found, at, -1)
