"""Words of many texts at once, as 64-bit hashes, by array operations on their bytes.

ASCII letters count as lower case. Words of equal letters have equal hashes in every task and
run; two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b"\x20\t\n\v\f\r"
# Texts are read together up to this many bytes and rows; a longer text is read alone.
SLICE_BYTES = 1 << 21
SLICE_ROWS = 4096
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """One entry per word, in order: its text's number, its piece's number (growing through
    all texts), its hash, and where it lies in ``letters``."""

    text: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    letters: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, one to one."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def lower(letters: np.ndarray) -> np.ndarray:
    return np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts that are read together, each with its first text's number."""
    sizes = np.diff(_layout(texts)[0])
    at = 0
    while at < len(texts):
        total = np.cumsum(sizes[at:at + SLICE_ROWS])
        rows = max(1, int(np.searchsorted(total, SLICE_BYTES, "right")))
        yield at, texts.slice(at, rows)
        at += rows


def _layout(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins and the last one ends, and the bytes of all."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return bounds - bounds[0], np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]


def read_words(texts: pa.Array, breaks: bytes = b"") -> Words:
    """Words of binary ``texts`` without nulls, separated by ASCII white space and by
    ``breaks``, which also end a piece."""
    bounds, letters = _layout(texts)
    letters = lower(letters)
    outside = np.zeros(256, bool)
    outside[list(SPACES + breaks)] = True
    inside = ~outside[letters]
    before, after = np.r_[False, inside[:-1]], np.r_[inside[1:], False]
    before[bounds[:-1][bounds[:-1] < len(letters)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    text = np.searchsorted(bounds, starts, "right") - 1
    is_break = np.zeros(256, bool)
    is_break[list(breaks)] = True
    piece = text + np.cumsum(is_break[letters])[starts]
    if not len(starts):
        return Words(text, piece, np.zeros(0, np.uint64), starts, ends, letters)
    length = ends - starts
    first = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(first, length)
    powers = np.multiply.accumulate(np.full(int(length.max()), FACTOR))
    values = mix(np.arange(1, 257, dtype=np.uint64) * FACTOR)[letters[inside]]
    return Words(text, piece, mix(np.add.reduceat(values * powers[place], first)),
                 starts, ends, letters)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence of words from that of its start and that of its last word."""
    return mix(left * FACTOR + right)
