"""Suffix arrays by two-stage sorting.

A suffix is *rising* if it is smaller than the one that starts a byte later, and
*falling* otherwise.  Only the rising ones are sorted directly.  Falling ones
follow from their successors: a scan over the buckets of first bytes, in order,
meets every successor before the suffix itself is due.
"""

from __future__ import annotations

import numpy as np

_WORD = 8


def _words(data: np.ndarray, depth: int) -> np.ndarray:
    """The 8 bytes from each place of ``data`` as one big-endian number, with room to look ``depth`` bytes further."""
    padded = np.concatenate([data, np.zeros(depth + 2 * _WORD, np.uint8)])
    return np.ndarray((len(data) + depth + _WORD,), ">u8", padded, strides=(1,)).astype(np.uint64)


def rising_suffixes(data: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than its successor; runs of equal bytes follow the byte after them."""
    step = np.sign(np.diff(data.astype(np.int16), append=-1))
    changes = np.flatnonzero(step)
    return step[changes[np.searchsorted(changes, np.arange(len(data)))]] > 0


def _sorted_directly(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in order of the ``depth`` bytes that follow them.  Each step looks
    at 8 more bytes, of those only that still tie."""
    starts = np.zeros(len(places), bool)  # where a group of ties begins
    starts[:1] = True
    places = places.copy()
    for at in range(0, depth, _WORD):
        tied = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        if not len(tied):
            break
        group = np.cumsum(starts)[tied]
        key = words[places[tied] + at]
        order = np.lexsort((key, group))
        places[tied] = places[tied][order]
        key = key[order]
        starts[tied[1:]] |= (key[1:] != key[:-1]) & (group[1:] == group[:-1])
    return places


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data``, in order of at least their first ``depth`` bytes."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    rising = rising_suffixes(data)
    direct = _sorted_directly(np.flatnonzero(rising), _words(data, depth), depth)
    sizes = np.bincount(data, minlength=256)
    ends = np.cumsum(sizes)
    free = ends - sizes  # next place for a falling suffix of each bucket
    begin, middle = free.copy(), ends - np.bincount(data[direct], minlength=256)
    out = np.empty(n, np.int64)
    out[np.repeat(middle - np.concatenate([[0], np.cumsum(ends - middle)[:-1]]), ends - middle) + np.arange(len(direct))] = direct

    def induce(scanned: np.ndarray) -> None:
        before = scanned[scanned > 0] - 1
        before = before[~rising[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=256)
        out[np.repeat(free - np.cumsum(counts) + counts, counts) + np.arange(len(before))] = before[order]
        free[:] += counts

    last = data[-1]
    out[free[last]] = n - 1
    free[last] += 1
    for byte in np.flatnonzero(sizes):
        seen = begin[byte]
        while seen < free[byte]:  # equal bytes in a row add to the bucket that is being scanned
            upto = free[byte]
            induce(out[seen:upto])
            seen = upto
        induce(out[middle[byte]: ends[byte]])
    return out


def common_prefixes(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it, up to ``limit``; zero for the first."""
    words = _words(data, limit)
    out = np.zeros(len(suffixes), np.int64)
    alive = np.arange(1, len(suffixes))
    for at in range(0, limit, _WORD):
        differ = words[suffixes[alive] + at] ^ words[suffixes[alive - 1] + at]
        ended = differ != 0
        out[alive[~ended]] += _WORD
        out[alive[ended]] += sum((differ[ended] >> np.uint64(shift) == 0).astype(np.int64) for shift in range(8, 64, 8))
        alive = alive[~ended]
    # Bytes after the end of the data are no part of a prefix.
    out[1:] = np.minimum(out[1:], len(data) - np.maximum(suffixes[1:], suffixes[:-1]))
    return np.minimum(out, limit)
