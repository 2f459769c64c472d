"""Vectorised scanning of the texts of an Arrow batch: words, lines and hashes of any span.

A batch of texts is one run of UTF-8 bytes, so NumPy finds word and line borders for all its
documents at once. Prefix sums of a polynomial hash give the hash of any byte span in constant
time. Batches are cut to a few megabytes first, which bounds a task's memory; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32

_powers = {}


def _power_table(factor: int, n: int) -> np.ndarray:
    """factor ** 0..n modulo 2 ** 64, kept for the next batch while it is of usual size."""
    table = _powers.get(factor)
    if table is None or len(table) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, factor, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _powers[factor] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `limit` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string())
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


class TextBatch:
    """The texts of one batch. A null text counts as empty; `offsets` has one entry more than texts."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        column = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = _TO_LOWER[data] if lower else data
        self.offsets = bounds - bounds[0]
        self.size = len(column)
        self._sums = None

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        sums = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def text_of(self, starts: np.ndarray) -> np.ndarray:
        """The index of the text that holds each of these ascending positions."""
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return np.repeat(np.arange(self.size), counts)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every run of bytes other than ASCII white space."""
        n = len(self.data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~_IS_SPACE[self.data]
        border = np.zeros(n + 1, bool)
        border[self.offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
        return starts, ends, self.text_of(starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every line; a text with k newlines has k + 1 lines."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate((self.offsets[:-1], breaks + 1)))
        ends = np.sort(np.concatenate((self.offsets[1:], breaks)))
        counts = np.diff(np.searchsorted(breaks, self.offsets)) + 1
        return starts, ends, np.repeat(np.arange(self.size), counts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal spans hash alike in any batch."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * _power_table(_MULTIPLIER, n)[:n], out=self._sums[1:])
        spans = (self._sums[ends] - self._sums[starts]) * _power_table(_INVERSE, n)[starts]
        return mix(spans + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `length` values within one owner, and the index of its first value."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(owner[:n] == owner[length - 1:])
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(_MULTIPLIER) + hashes[i:n + i]
    return mix(total[first]), first


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one occurrence of each different key, and for every key the number of its value."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which
