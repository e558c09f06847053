"""Vectorised word work on batches of texts.

A word is a maximal run of characters other than the ASCII white space (space, tab to carriage
return); upper-case A-Z count as lower case where a function says so. Words are never made into
Python objects: whole runs of texts are hashed as one array of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Texts are worked on in runs of about this many characters, which bounds a task's memory by
# the longest text instead of by the Arrow batch.
RUN_CHARS = 1 << 21

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 64, 256, np.uint64)
_HASH_BYTES = 1 << 18
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def runs(texts: Sequence[str | None], run_chars: int = RUN_CHARS) -> Iterator[tuple[int, int]]:
    """(start, end) of consecutive runs of texts holding about ``run_chars`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) if text else 0
        if size >= run_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: Sequence[str | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the number of words of each text (null: none).

    A word's hash sums a random value of each byte times a power for its place, then mixes the
    sum with the length. It is the same in every process.
    """
    encoded = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    joined = b"\n".join(encoded)
    if lower:
        joined = joined.lower()
    data = np.frombuffer(joined, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)
    counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        # A few megabytes at a time: the place of every byte takes eight times its room.
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + _HASH_BYTES, "right")))
        begin, sizes = starts[at:stop], ends[at:stop] - starts[at:stop]
        first = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
        values = _BYTE_VALUES.take(data[begin[0] : ends[stop - 1]][inside[1 + begin[0] : 1 + ends[stop - 1]] > 0])
        values *= _powers(int(sizes.max())).take(place)
        hashes[at:stop] = np.add.reduceat(values, first) + sizes.astype(np.uint64)
        at = stop
    return mix(hashes), counts


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, _MULTIPLIER))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def shingles(
    hashes: np.ndarray, counts: np.ndarray, width: int, short_texts: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words inside one text, and each window's text number.

    A text with some words, but fewer than ``width``, gives its whole sequence as one window, or
    none if ``short_texts`` is false.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    out, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(hashes) >= width:
        last = len(hashes) - width + 1
        out = hashes[:last].copy()
        for i in range(1, width):
            out *= _MULTIPLIER
            out += hashes[i : last + i]
        inside = text[:last] == text[width - 1 :]
        out, owner = mix(out[inside]), text[:last][inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short) and short_texts:
        starts = np.cumsum(counts) - counts
        whole = np.zeros(len(short), np.uint64)
        for i in range(width - 1):
            more = counts[short] > i
            at = np.minimum(starts[short] + i, len(hashes) - 1)
            whole = np.where(more, whole * _MULTIPLIER + hashes[at] + np.uint64(1), whole)
        out, owner = np.r_[out, mix(whole + counts[short].astype(np.uint64))], np.r_[owner, short]
        order = np.argsort(owner, kind="stable")
        out, owner = out[order], owner[order]
    return out, owner
