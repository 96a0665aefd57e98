"""Benchmark passages in documents, found by edit distance.

A document leaks a benchmark item if some passage of it can be turned into the
item by few word edits. Comparing every passage with every item is out of reach,
so each item-sized window of a document takes a random walk over its words: at
each step the current word is written down and a random bit of the word decides
whether to move on. Two similar windows fall back into step soon after an edit, so
edit distance turns into a small number of differing places (the CGK embedding),
and a few sampled places agree with good chance. Samples are repeated until
edited copies of the items themselves are found at the target rate. Long walks
seldom stay in step to their end, so long items are searched by pieces: one piece
at least has no more than the item's share of edits. Wherever a window agrees with
a piece, the whole item is checked by exact edit distance. Walks over a few words
tell too little, so short items are cut into one run more than they may have edits:
one run at least stands unedited, and all places of all runs are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.words import NOT_ALPHANUMERIC, Words, hash_words, in_slices, mix

#: Items held by one search function; more are searched in further blocks of the same pass.
ITEMS = 5000

#: Shorter items are looked up by unedited runs instead of walks.
WALK_WORDS = 5

#: Longer items are searched by pieces of about this many words.
PIECE_WORDS = 50

#: Windows of a width serve pieces up to this much longer.
WIDTH_STEP = 1.15

#: Sampled places that must agree, and the most repetitions.
SAMPLES, MOST_REPEATS = 3, 512

#: Bits of a word pair's hash by which pairs that no item has are recognised.
KNOWN_BITS = 22

#: Scripts written without spaces between words.
UNSPACED = ("Han", "Hiragana", "Katakana", "Bopomofo", "Yi", "Thai", "Lao", "Khmer", "Myanmar", "Tai_Le", "New_Tai_Lue",
            "Tai_Tham", "Tai_Viet", "Javanese", "Balinese")

# A letter of these scripts with its marks, or punctuation beyond ASCII and full-width symbols.
_APART = (rf"([{''.join(rf'\p{{{script}}}' for script in UNSPACED)}]\p{{M}}*)|[^\P{{P}}\x00-\x7F]"
          r"|[\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}\x{FFE0}-\x{FFEE}]")

# These letters stand among the punctuation that separates words; each is replaced by one of like meaning.
_LIKE = {"〇": "零", "々": "仝"}


class Walk(NamedTuple):
    """Which hash bit moves the walk on at each step, and the sampled steps. Without bits every step moves on."""

    bits: np.ndarray | None
    samples: np.ndarray


class Piece(NamedTuple):
    """A part of an item from its word ``start`` on."""

    item: int
    start: int
    words: np.ndarray
    edits: int


class Group(NamedTuple):
    """Pieces searched with windows of one width: per walk the sorted keys and their pieces."""

    width: int
    edits: int
    walks: list[Walk]
    keys: list[tuple[np.ndarray, np.ndarray]]


class Index(NamedTuple):
    ids: list
    words: list[np.ndarray]
    edits: list[int]
    pieces: list[Piece]
    known: np.ndarray
    groups: list[Group]


def find_words(texts: pa.Array) -> Words:
    """The words of lower-case texts; each letter of a script written without spaces is one."""
    texts = texts.cast(pa.large_string())
    for letter, like in _LIKE.items():
        texts = pc.replace_substring(texts, letter, like)
    return hash_words(pc.replace_substring_regex(texts, _APART, r" \1 "), NOT_ALPHANUMERIC)


def _pairs(words: np.ndarray) -> np.ndarray:
    """A short hash of each word and its successor."""
    return ((words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) * np.uint64(0xC4CEB9FE1A85EC53)) >> np.uint64(64 - KNOWN_BITS)


def sampled_keys(words: np.ndarray, starts: np.ndarray, walk: Walk) -> np.ndarray:
    """The key of each window; ``words`` must have room for the whole walk after the last start."""
    at, key, wanted = starts.copy(), np.zeros(len(starts), dtype=np.uint64), set(walk.samples.tolist())
    for step in range(int(walk.samples.max()) + 1):
        word = words[at]
        if step in wanted:
            key = mix(key + word)
        at += 1 if walk.bits is None else ((word >> walk.bits[step]) & np.uint64(1)).astype(np.int64)
    return key


def _edited(words: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """A copy with ``edits`` random replacements, insertions and deletions."""
    out = words.tolist()
    for kind in rng.integers(0, 3, edits):
        at = int(rng.integers(0, len(out)))
        out[at:at + (kind != 1)] = [int(rng.integers(0, 1 << 63))] if kind != 2 else []
    return np.array(out, dtype=np.uint64)


def _joined(parts: list[np.ndarray], room: int) -> tuple[np.ndarray, np.ndarray]:
    padded = [np.concatenate([p, np.zeros(room, dtype=np.uint64)]) for p in parts]
    return np.concatenate(padded), np.cumsum([0, *map(len, padded[:-1])])


def _pieces(item: int, words: np.ndarray, edit_share: float) -> list[Piece]:
    """The item cut into pieces of nearly equal length."""
    cuts = np.linspace(0, len(words), max(1, round(len(words) / PIECE_WORDS)) + 1).astype(int).tolist()
    return [Piece(item, a, words[a:b], int(edit_share * (b - a))) for a, b in zip(cuts, cuts[1:])]


def _runs(item: int, words: np.ndarray, edit_share: float) -> list[Piece]:
    """A short item cut into one run more than it may have edits."""
    cuts = np.linspace(0, len(words), int(edit_share * len(words)) + 2).astype(int).tolist()
    return [Piece(item, a, words[a:b], 0) for a, b in zip(cuts, cuts[1:])]


def _run_groups(pieces: list[Piece]) -> Iterator[Group]:
    """Look-ups of all runs, by length."""
    for width in range(1, WALK_WORDS):
        own = np.array([i for i, p in enumerate(pieces) if len(p.words) == width], dtype=np.int64)
        if len(own):
            walk = Walk(None, np.arange(width))
            key = sampled_keys(*_joined([pieces[i].words for i in own], 0), walk)
            order = np.argsort(key)
            yield Group(width, 0, [walk], [(key[order], own[order])])


def build_index(ids: list, texts: list[str | None], edit_share: float, recall: float, seed: int = 0,
                least_words: int = 1) -> Index:
    """Prepare items for searching; repetitions are added until edited copies are found at the rate ``recall``.

    Items of fewer than ``least_words`` words are left out. Raises ``ValueError`` if
    ``MOST_REPEATS`` repetitions do not reach that rate.
    """
    rng = np.random.default_rng(seed)
    found = find_words(pa.array([(t or "").lower() for t in texts], pa.string()))
    words = [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
    keep = [i for i, w in enumerate(words) if len(w) >= max(1, least_words)]
    ids, words = [ids[i] for i in keep], [words[i] for i in keep]
    pieces = [piece for i, w in enumerate(words)
              for piece in (_pieces if len(w) >= WALK_WORDS else _runs)(i, w, edit_share)]
    known = np.zeros(1 << KNOWN_BITS, dtype=bool)
    groups, width = list(_run_groups(pieces)), WALK_WORDS
    while any(len(p.words) >= width for p in pieces):
        above = max(width + 1, int(width * WIDTH_STEP))
        own = np.array([i for i, p in enumerate(pieces) if width <= len(p.words) < above], dtype=np.int64)
        if len(own):
            steps = width
            copies = [(n, _edited(pieces[i].words, pieces[i].edits, rng))
                      for n, i in enumerate(own) for _ in range(max(5, 200 // len(own)))]
            copied, missed = np.array([n for n, _ in copies]), np.ones(len(copies), dtype=bool)
            originals, original_starts = _joined([pieces[i].words for i in own], steps)
            changed, changed_starts = _joined([w for _, w in copies], steps)
            walks, keys = [], []
            while missed.mean() > 1 - recall:
                if len(walks) == MOST_REPEATS:
                    raise ValueError(f"passages of {width} words with a share of {edit_share} edited are found at the rate "
                                     f"{1 - missed.mean():.3f} only, not {recall}")
                walk = Walk(rng.integers(0, 64, steps).astype(np.uint64), np.sort(rng.choice(steps, SAMPLES, replace=False)))
                key = sampled_keys(originals, original_starts, walk)
                missed &= sampled_keys(changed, changed_starts, walk) != key[copied]
                order = np.argsort(key)
                walks.append(walk)
                keys.append((key[order], own[order]))
            groups.append(Group(width, max(pieces[i].edits for i in own), walks, keys))
        width = above
    for w in words:
        known[_pairs(w)] = True
    return Index(ids, words, [int(edit_share * len(w)) for w in words], pieces, known, groups)


def edit_distance_within(item: np.ndarray, passage: np.ndarray) -> int:
    """The fewest word edits that turn some part of ``passage`` into ``item``."""
    places = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    for word in item:
        new = row + 1
        np.minimum(new[1:], row[:-1] + (passage != word), out=new[1:])
        row = np.minimum.accumulate(new - places) + places
    return int(row.min())


def _agreements(group: Group, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(window start, piece)`` for each window that agrees with a piece in one of the walks."""
    seen = set()
    for walk, (keys, pieces) in zip(group.walks, group.keys):
        own = sampled_keys(words, starts, walk)
        low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
        for n in np.flatnonzero(high > low):
            for piece in pieces[low[n]:high[n]]:
                if (pair := (int(starts[n]), int(piece))) not in seen:
                    seen.add(pair)
                    yield pair


def search(index: Index, texts: pa.Array) -> list[dict[int, int]]:
    """For each lower-case text the items that it leaks, with their edits."""
    words = find_words(texts)
    out: list[dict[int, int]] = [{} for _ in range(len(texts))]
    n = len(words.hashes)
    room = 2 * max((g.width for g in index.groups), default=1)
    hashes = np.concatenate([words.hashes, np.zeros(room, dtype=np.uint64)])
    known = np.concatenate([[0], np.cumsum(index.known[_pairs(hashes)])])
    for group in index.groups:
        # Each edit brings at most two word pairs that the item lacks, so windows with more cannot match.
        inside = known[group.width - 1:n + group.width - 1] - known[:n]
        starts = np.flatnonzero(inside >= group.width - 1 - 2 * group.edits)
        for start, number in _agreements(group, hashes, starts):
            doc = int(np.searchsorted(words.first, start, side="right")) - 1
            item, before = index.pieces[number].item, index.pieces[number].start
            own, edits = index.words[item], index.edits[item]
            if item in out[doc]:
                continue
            begin = start - before
            low, high = max(words.first[doc], begin - edits), min(words.first[doc + 1], begin + len(own) + 2 * edits)
            passage = words.hashes[low:high]
            # Item words that the passage lacks cost an edit each.
            if np.count_nonzero(~np.isin(own, passage)) > edits:
                continue
            distance = edit_distance_within(own, passage)
            if distance <= edits:
                out[doc][item] = distance
    return out


def _search_column(index: Index, text: Column) -> Column:
    @F.arrow_udf("array<struct<item_id:bigint, edits:int>>")
    @in_slices
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array([[{"item_id": index.ids[i], "edits": e} for i, e in found.items()]
                         for found in search(index, texts)],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))

    return leaks(F.lower(text))


def leaked_items(benchmark: DataFrame, text: Column, edit_share: float = 0.2, recall: float = 0.99, least_words: int = 1,
                 id_column: str = "item_id", text_column: str = "text") -> Column:
    """The items of ``benchmark`` that a text leaks, as an array of ``(item_id, edits)``.

    An item is leaked if some passage equals it after word edits to at most
    ``edit_share`` of its words; case, punctuation and line breaks do not count.
    Unedited passages are always found, and passages with the most edits at the
    rate ``recall`` at least. In scripts written without spaces, such as Chinese and
    Thai, every letter counts as a word. Items of any length are searched, those of
    fewer than ``WALK_WORDS`` words at the rate 1. Very short ones may be ordinary
    phrases; a larger ``least_words`` leaves out items of fewer words. Null items and
    those without words are in no text. Null and empty texts leak nothing, and an
    empty benchmark is never leaked. Repeated rows and items with equal texts are all
    reported. Only the id and text columns of ``benchmark`` are read.

    A benchmark is a small fixed set. It is read in blocks of ``ITEMS`` items, each
    of which becomes one bounded search function.
    """
    parts, ids, texts = [], [], []

    def close() -> None:
        parts.append(_search_column(build_index(ids, texts, edit_share, recall, least_words=least_words), text))

    for row in benchmark.select(id_column, text_column).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == ITEMS:
            close()
            ids, texts = [], []
    if ids or not parts:
        close()
    return F.concat(*parts)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, unchanged."""
    return docs.where(F.size(leaked_items(benchmark, F.col(text_column), **options)) == 0)
