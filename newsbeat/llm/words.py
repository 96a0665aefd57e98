"""Word hashing over whole Arrow string arrays.

Several operators compare documents by their words. Splitting text into Python
strings costs far more than the comparison itself, so words are found and hashed
with numpy directly in the array's UTF-8 bytes, for all documents at once.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; long documents are cut between words.
BLOCK = 1 << 18

#: Bytes of text that a column function works on at a time; its temporary arrays are many times larger.
SLICE = 1 << 22

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)
NOT_ALPHANUMERIC[:128] = [not chr(i).isalnum() for i in range(128)]

AS_WRITTEN = np.arange(256, dtype=np.uint8)
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def random_words(name: str, size: int) -> np.ndarray:
    """Fixed pseudo-random 64-bit numbers, the same in every process."""
    return np.frombuffer(hashlib.shake_256(name.encode()).digest(8 * size), dtype=np.uint64).copy()


_BYTE = random_words("byte", 256)
_BASE = random_words("base", 1)[0] | np.uint64(1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, BLOCK + 1), _powers(_INVERSE, BLOCK + 1)


class Words(NamedTuple):
    """All words of an array: document ``i`` has the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and each text's first byte; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def in_slices(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """Call ``function`` on slices of about ``SLICE`` bytes of text, and join what it returns.

    Spark hands over batches of up to 64 MB, whatever the executor's memory.
    """

    @functools.wraps(function)
    def sliced(texts: pa.Array) -> pa.Array:
        _, offsets = utf8(texts)
        parts, at = [], 0
        while at < len(texts) or not parts:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, side="right")) - 1)
            parts.append(function(texts.slice(at, upto - at)))
            at = upto
        return pa.concat_arrays(parts)

    return sliced


def _unicode_punctuation(data: np.ndarray, separator: np.ndarray) -> None:
    """Mark no-break spaces and the general punctuation block as separators."""
    for lead, second, length in ((0xE2, (0x80, 0x81), 3), (0xE3, (0x80,), 3), (0xC2, range(0x80, 0xC0), 2)):
        at = np.flatnonzero(data[:-1] == lead)
        at = at[np.isin(data[at + 1], list(second))]
        for i in range(length):
            separator[np.minimum(at + i, len(data) - 1)] = True


def hash_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, letters: np.ndarray = ASCII_LOWER) -> Words:
    """Hash every maximal run of non-separator bytes, with A-Z in lower case unless ``letters`` says otherwise.

    Equal words have equal 64-bit hashes in every process. With separators other
    than white space, Unicode spaces and general punctuation separate words too.
    """
    data, offsets = utf8(texts)
    separator = separators[data]
    if separators is not WHITE_SPACE and len(data):
        _unicode_punctuation(data, separator)
    inside = ~separator
    begins = inside.copy()
    begins[1:] &= separator[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    ends_here = inside
    ends_here[:-1] &= separator[1:]
    last = edges[1:] - 1
    ends_here[last] = ~separator[last]
    ends = np.flatnonzero(ends_here) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    byte_values = _BYTE[letters]
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + BLOCK, side="right")))
        size = int(ends[upto - 1] - low)
        powers, inverses = ((_POWERS, _INVERSES) if size <= BLOCK
                            else (_powers(_BASE, size), _powers(_INVERSE, size)))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(byte_values[data[low:low + size]] * powers[:size], out=sums[1:])
        a, b = starts[done:upto] - low, ends[done:upto] - low
        hashes[done:upto] = (sums[b] - sums[a]) * inverses[a]
        done = upto
    return Words(mix(hashes), np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> Words:
    """Hashes of all runs of ``size`` words; a shorter document's words form one run."""
    count = np.diff(words.first)
    hashes, n = words.hashes, len(words.hashes)
    runs = np.zeros(max(0, n - size + 1), dtype=np.uint64)
    for i in range(size):
        runs = mix(runs + hashes[i:i + len(runs)])
    whole = np.flatnonzero((count > 0) & (count < size))
    kept = np.maximum(count - size + 1, 0)
    keep = np.repeat(words.first[:-1], kept) + _within(kept)
    out_count = kept.copy()
    out_count[whole] = 1
    first = np.concatenate([[0], np.cumsum(out_count)])
    out = np.empty(first[-1], dtype=np.uint64)
    long_ones = np.ones(first[-1], dtype=bool)
    long_ones[first[whole]] = False
    out[long_ones] = runs[keep]
    for i in whole:
        value = np.zeros(1, dtype=np.uint64)
        for h in hashes[words.first[i]:words.first[i + 1]]:
            value = mix(value + h)
        out[first[i]] = value[0]
    return Words(out, first)


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each group of ``counts``."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)


def distinct(words: Words) -> Words:
    """Each document's distinct hashes in ascending order."""
    parts = [np.unique(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return Words(np.concatenate(parts) if parts else words.hashes[:0], first)
