"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Each word gets a 64-bit hash of its bytes, so later steps compare
and combine words without building Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

#: Options for terms: runs of ASCII letters and digits and of all characters beyond ASCII, A-Z as a-z.
TERMS = {"breaks": np.array([b < 128 and not chr(b).isalnum() for b in range(256)]),
         "fold": np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)}

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that white space beyond ASCII can end in.
_WIDE_ENDS = np.zeros(256, dtype=bool)
_WIDE_ENDS[[chr(c).encode()[-1] for c in range(0x80, 0x3001) if chr(c).isspace()]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b, dtype=np.uint64)]),
                            dtype=np.uint64) for b in (_BASE, inverse))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span stands."""
    size = max(SLICE_BYTES, 1 << max(len(data) - 1, 0).bit_length())
    power, inverse = _powers(size)
    coded = data.astype(np.uint64)
    coded += np.uint64(1)
    coded *= power[:len(data)]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(coded, out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


class Words:
    """The words of consecutive texts: ``start`` and ``end`` byte positions in ``data``, a
    ``hash`` each, and ``offset``, where word ``offset[i]`` is the first of text ``i``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray,
                 breaks: np.ndarray = _SPACE, fold: np.ndarray | None = None) -> None:
        self.data = data
        inside = ~breaks[data]
        first = np.zeros(len(data) + 1, dtype=bool)
        first[bounds] = True
        start = inside & first[:-1]
        start[1:] |= inside[1:] & ~inside[:-1]
        end = inside & first[1:]
        end[:-1] |= inside[:-1] & ~inside[1:]
        self.start, self.end = np.flatnonzero(start), np.flatnonzero(end) + 1
        self.offset = np.searchsorted(self.start, bounds)
        self.hash = hash_spans(data if fold is None else fold[data], self.start, self.end)

    def __len__(self) -> int:
        return len(self.start)

    def grams(self, n: int) -> np.ndarray:
        """A hash of the ``n`` words from each word on, also across the ends of texts:
        callers keep the positions that lie within one text."""
        if len(self.hash) < n:
            return np.empty(0, dtype=np.uint64)
        size = len(self.hash) - n + 1
        total = np.zeros(size, dtype=np.uint64)
        for i in range(n):
            total = total * np.uint64(_BASE) + self.hash[i:i + size]
        return mix(total)


def sliced_words(texts: pa.Array, slice_bytes: int = SLICE_BYTES, **options) -> Iterator[tuple[int, int, Words]]:
    """Slices of the texts in order, as (first, last + 1, their words). A null text is as
    an empty one."""
    offsets, data = _buffers(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + slice_bytes, side="right")) - 1)
        j = min(j, len(texts))
        yield i, j, Words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], **options)
        i = j


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins and ends, and the bytes of all."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(1, dtype=np.int64), np.empty(0, dtype=np.uint8)
    _, offsets, data = texts.buffers()
    return (np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1],
            np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES,
                breaks: np.ndarray = _SPACE) -> Iterator[tuple[int, int, bool, np.ndarray, np.ndarray]]:
    """Slices of the texts in order, as (first, last + 1, done, bytes, bounds of the texts in them).

    A text longer than ``slice_bytes`` comes alone, in several slices that begin where breaks follow
    a word, and is ``done`` with the last of them. Only a single longer word makes a longer slice.
    """
    ends = ~breaks & ~_WIDE_ENDS
    offsets, data = _buffers(texts)
    i = 0
    while i < len(texts):
        j = min(int(np.searchsorted(offsets, offsets[i] + slice_bytes, side="right")) - 1, len(texts))
        if j > i:
            yield i, j, True, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            i = j
            continue
        a, end = int(offsets[i]), int(offsets[i + 1])
        while a < end:
            b = a + slice_bytes
            if b < end:
                near = data[a:b + 1]
                places = np.flatnonzero(breaks[near[1:]] & ends[near[:-1]])
                # Without a break in sight, go on to the next one.
                while not len(places) and b < end:
                    near = data[b - 1:b + slice_bytes]
                    places = np.flatnonzero(breaks[near[1:]] & ends[near[:-1]])[:1] + b - a - 1
                    b += slice_bytes
                b = a + 1 + int(places[-1]) if len(places) else end
            b = min(b, end)
            yield i, i + 1, b == end, data[a:b], np.array([0, b - a])
            a = b
        i += 1
