"""Vectorised views of Arrow text columns for use inside Spark tasks.

Texts are handled as UTF-8 bytes.  Words are runs of bytes other than the six
ASCII white-space characters, so no word is ever cut and every text is read to
its end.  A null text is the same as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy pass works on; a single longer text is one pass of its own.
PIECE_BYTES = 2 << 20

_BYTE = np.arange(256)
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
IS_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
#: Odd base of the polynomial word hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows of about ``max_bytes`` of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths.astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and the offsets of its ``len + 1`` text boundaries."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (``len + 1`` values)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    space = IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, bounds)


_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, max(n, PIECE_BYTES + PIECE_BYTES // 4)), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:], steps[1, 1:] = BASE, INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from running polynomial sums over ``data``.

    ``starts`` ascend.  Long data is summed in steps of about ``PIECE_BYTES``, so that
    a text of any length needs little more room than its spans.
    """
    out, low = np.empty(len(starts), np.uint64), 0
    while low < len(starts):
        base = starts[low]
        high = int(np.searchsorted(starts, base + PIECE_BYTES))
        part = data[base: ends[low:high].max()]
        powers = _power_table(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers[0, : len(part)], out=total[1:])
        begin = starts[low:high] - base
        out[low:high] = mixed((total[ends[low:high] - base] - total[begin]) * powers[1, begin])
        low = high
    return out


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that stay within a text, and the
    index of each text's first run.  Texts with fewer words have none."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    if not begin[-1]:
        return np.zeros(0, np.uint64), begin
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], counts)
    h = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        h = h * np.uint64(BASE) + words[i: len(words) - width + 1 + i]
    return mixed(h[at]), begin
