"""Finding many terms in texts at once: which places of a text may begin which terms.

A Bloom filter holds a hash of every term, and of the terms' beginnings of 4, 8, 16 ...
characters. A text is read once from all its places, and a place is left as soon as no
term begins like that. What the filter lets through by chance is for the caller to drop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: 64-bit words of the largest filter. Larger vocabularies share it and let more through by chance.
MOST_WORDS = 1 << 23

#: Places of a text that are followed together.
_PLACES = 1 << 16

_BASE, _BEGINNING, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xBF58476D1CE4E5B9)


def _codes(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, followed by ``longest`` zeros, and where each text begins and the last one ends."""
    texts = texts.to_pylist()
    codes = np.frombuffer(("".join(texts) + "\0" * longest).encode("utf-32-le"), dtype=np.uint32)
    return codes, np.concatenate([[0], np.cumsum([len(text) for text in texts], dtype=np.int64)])


def _bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter's word for each hash, and the four bits that stand for it there."""
    x = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    x ^= x >> np.uint64(29)
    bits = np.uint64(1) << (x & np.uint64(63))
    for shift in (6, 12, 18):
        bits |= np.uint64(1) << ((x >> np.uint64(shift)) & np.uint64(63))
    return (((x >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64), bits


def _cuts(length: int) -> bool:
    """Whether the filter holds beginnings of this length."""
    return length >= 4 and length & (length - 1) == 0


def term_bits(terms: pa.Array, seeds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What the terms set in a filter of ``size`` words: places of words, and bits there."""
    codes, edges = _codes(terms, 0)
    lengths, hashes, entries = np.diff(edges), seeds.astype(np.uint64), []
    for length in range(1, int(lengths.max(initial=0)) + 1):
        going = np.flatnonzero(lengths >= length)
        hashes[going] = hashes[going] * _BASE + codes[edges[going] + length - 1]
        entries.append(hashes[lengths == length])
        if _cuts(length):
            entries.append(hashes[lengths > length] ^ _BEGINNING)
    return _bits(np.unique(np.concatenate([np.zeros(0, np.uint64), *entries])), size)


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter of any script."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def possible_terms(texts: pa.Array, seeds: np.ndarray, lengths: set[int],
                   words: np.ndarray) -> Iterator[list[tuple[int, str, bool]]]:
    """``(text, term, as_word)`` of every term in each text, and of few other parts of it, in lists.

    ``text`` is the number of the text, and ``as_word`` tells whether no letter stands right
    before or after the term. ``seeds`` are those of the terms to look for, ``lengths`` the terms' lengths.
    """
    longest = max(lengths)
    codes, edges = _codes(texts, longest)
    joined, letters = codes.tobytes(), _letters()
    for start in range(0, int(edges[-1]), _PLACES):
        at = np.arange(start, min(start + _PLACES, edges[-1]))
        text = np.searchsorted(edges, at, side="right") - 1
        hashes, found = seeds[text].astype(np.uint64), set()

        def holds(hashes: np.ndarray) -> np.ndarray:
            place, bits = _bits(hashes, len(words))
            return words[place] & bits == bits

        for length in range(1, longest + 1):
            hashes = hashes * _BASE + codes[at + length - 1]
            if length in lengths:
                hit = np.flatnonzero(holds(hashes))
                first, of = at[hit], text[hit]
                end = first + length
                inside = end <= edges[of + 1]
                first, of, end = first[inside], of[inside], end[inside]
                beside = (first > edges[of]) & letters[codes[first - 1]] | (end < edges[of + 1]) & letters[codes[end]]
                parts = [joined[4 * a:4 * b] for a, b in zip(first.tolist(), end.tolist())]
                found.update(zip(of.tolist(), parts, (~beside).tolist()))
            if _cuts(length):
                going = holds(hashes ^ _BEGINNING) & (at + length < edges[text + 1])
                at, text, hashes = at[going], text[going], hashes[going]
                if not len(at):
                    break
        if found:
            yield [(of, term.decode("utf-32-le"), word) for of, term, word in found]
