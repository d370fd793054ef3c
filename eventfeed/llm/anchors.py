"""Content-defined stretches of texts, so that equal strings can be found by grouping.

Every string of ``length`` bytes has an anchor: among the short byte runs in it, the
one with the smallest hash, and the leftmost of those.  Equal strings have equal
anchors wherever they stand, so they meet when strings are grouped by anchor.
Neighbouring strings mostly share theirs, and are kept together as one stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from eventfeed.llm.textbatch import BASE, mixed

#: Bytes of an anchor.
GRAM = 24
_POSITION_BITS = 24
#: Window starts that one pass looks at; texts of any length are walked in such steps.
_STEP = 1 << 21


@dataclass
class Stretches:
    """Runs of string starts with one anchor: the first start in the data, the
    number of starts, the text they are in, and the anchor's hash."""

    start: np.ndarray
    number: np.ndarray
    text: np.ndarray
    anchor: np.ndarray


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from every place of ``data`` that has so many left."""
    n = len(data) - GRAM + 1
    h, width, power = data.astype(np.uint64) + np.uint64(1), 1, BASE
    out, done = np.zeros(n, np.uint64), 0
    while width <= GRAM:  # doubles the width of the hashed runs, and adds those of GRAM's binary digits
        if GRAM & width:
            out = out * np.uint64(power) + h[done: done + n]
            done += width
        h = h[:-width] * np.uint64(power) + h[width:]
        power, width = power * power % (1 << 64), 2 * width
    return mixed(out)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from running minima of blocks."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> Stretches:
    """All strings of ``length`` bytes that lie within one text of ``data``, as stretches."""
    found = []
    for low in range(0, max(len(data) - length + 1, 0), _STEP):
        part = data[low: low + _STEP + length - 1]
        hashes = _gram_hashes(part)
        order = (hashes >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | np.arange(len(hashes), dtype=np.uint64)
        least = _sliding_minimum(order, length - GRAM + 1)
        at = np.arange(len(least)) + low
        text = np.searchsorted(bounds, at, "right") - 1
        within = at + length <= bounds[text + 1]
        place = (least & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
        first = np.concatenate([[True], (np.diff(place) != 0) | (np.diff(text) != 0) | ~within[:-1]]) & within
        start = np.flatnonzero(first)
        run = np.cumsum(first) - 1
        number = np.bincount(run[within], minlength=len(start))
        found.append((at[start], number, text[start], hashes[place[start]]))
    if not found:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none.astype(np.uint64))
    return Stretches(*(np.concatenate(c) for c in zip(*found)))
