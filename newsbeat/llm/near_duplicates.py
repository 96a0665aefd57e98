"""Near-duplicate documents from an inverted join of MinHash signature coordinates.

A document's shingle set is reduced to a MinHash signature. Each coordinate and
its value form one posting key, so two documents meet under a key for every
coordinate in which their signatures agree, and the number of such collisions
grows with the similarity of their sets. A coordinate combines ``COMBINED`` minimum
hashes, since one alone is often shared by unrelated documents with a few common
phrases, and lists of such documents would grow with the square of the corpus.
Most keys are never joined:

* a key that only one distinct shingle set holds cannot collide, so a document
  with too few shared keys leaves before any pair is formed;
* of the rest, each document posts only its rarest keys (the prefix). Two
  documents with enough collisions must meet there; the frequent keys are
  skipped in the merge and only looked at when a pair's collisions are counted.

Large groups of near copies share their keys, and pairing all members would grow
with the square of the group. Each key's list is therefore first paired with one
leader. Members that this leaves outside the list's largest component are then paired
with all members of other components, in long lists by comparing blocks of texts.
Every link is confirmed on the full shingle sets, which are made anew from compressed
texts, since these are much smaller than the sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.components import connected_components
from newsbeat.llm.frames import free_name
from newsbeat.llm.words import Words, distinct, hash_words, in_slices, mix, random_words, shingles
from newsbeat.operators.partitioning import materialize

#: Shingles hashed at a time, so that the arrays stay in the processor's cache.
BLOCK = 1 << 16


#: Minimum hashes of a set, and how many of them make up one coordinate.
HASHES, COMBINED = 64, 4

#: Compressed bytes of text compared at a time.
COMPARED = 1 << 20

#: The longest list whose texts are compared pair by pair.
PAIRED = 32

#: Texts and shingles in one side of a block of a longer list, on average, and shingles counted at a time.
BLOCK_TEXTS, BLOCK_SHINGLES, COUNTED = 1024, 1 << 18, 2048


def match_threshold(coordinates: int, similarity: float, miss: float) -> int:
    """The most collisions that a pair at ``similarity`` misses with probability ``miss`` at most."""
    def below(threshold: int) -> float:
        total = 0.0
        for equal in range(HASHES + 1):
            meet = math.comb(equal, COMBINED) / math.comb(HASHES, COMBINED)
            fewer = sum(math.comb(coordinates, k) * meet ** k * (1 - meet) ** (coordinates - k) for k in range(threshold))
            total += math.comb(HASHES, equal) * similarity ** equal * (1 - similarity) ** (HASHES - equal) * fewer
        return total

    threshold = 1
    while threshold < coordinates and below(threshold + 1) <= miss:
        threshold += 1
    return threshold


def signatures(sets: Words, coordinates: int) -> np.ndarray:
    """MinHash posting keys, one row of ``coordinates`` for each non-empty set."""
    flips, factors = random_words("minhash flips", HASHES), random_words("minhash factors", HASHES) | np.uint64(1)
    size = np.diff(sets.first)
    full = np.flatnonzero(size)
    starts = sets.first[:-1][full]
    least = np.empty((len(full), HASHES), dtype=np.uint64)
    done = 0
    while done < len(full):
        upto = max(done + 1, int(np.searchsorted(starts, starts[done] + BLOCK)))
        stop = starts[upto] if upto < len(full) else sets.first[-1]
        block, at = sets.hashes[starts[done]:stop], starts[done:upto] - starts[done]
        for j in range(HASHES):
            least[done:upto, j] = np.minimum.reduceat((block ^ flips[j]) * factors[j], at)
        done = upto
    out = np.empty((len(full), coordinates), dtype=np.uint64)
    rng = np.random.default_rng(0)
    for j, place in enumerate(random_words("minhash places", coordinates)):
        out[:, j] = place
        for i in rng.choice(HASHES, COMBINED, replace=False):
            out[:, j] = mix(out[:, j] + least[:, i])
    return out


def _sketch(shingle_words: int, coordinates: int):
    @F.arrow_udf("struct<n:bigint, class:bigint, keys:array<bigint>>")
    @in_slices
    def sketch(texts: pa.Array) -> pa.Array:
        sets = distinct(shingles(hash_words(texts), shingle_words))
        size = np.diff(sets.first)
        full = size > 0
        whole = np.zeros(len(size), dtype=np.uint64)
        if full.any():
            whole[full] = mix(np.add.reduceat(mix(sets.hashes), sets.first[:-1][full]) + size[full].astype(np.uint64))
        keys = signatures(sets, coordinates)
        offsets = np.concatenate([[0], np.cumsum(np.where(full, coordinates, 0))]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(size, pa.int64()), pa.array(whole.view(np.int64), mask=~full),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))],
            ["n", "class", "keys"])

    return sketch


def _packed(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack((text.as_py() or "").encode()) for text in texts], pa.binary())


def _bounded(left: pa.Array, right: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of pairs with about ``COMPARED`` compressed bytes."""
    sizes = [len(a.as_buffer()) + len(b.as_buffer()) for a, b in zip(left, right)]
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > COMPARED:
            yield start, i
            start, total = i, 0
        total += size
    yield start, len(sizes)


def _sets(texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> Words:
    """The shingle sets of compressed texts."""
    unpack = zstandard.ZstdDecompressor().decompress
    whole = pa.array([unpack(text.as_py()) for text in texts], pa.large_binary()).cast(pa.large_string())
    return distinct(shingles(hash_words(whole), shingle_words))


def _similar(shingle_words: int, percent: int):
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for start, end in _bounded(left, right):
            x, y = _sets(left[start:end], shingle_words), _sets(right[start:end], shingle_words)
            for i in range(end - start):
                both = np.concatenate([x.hashes[x.first[i]:x.first[i + 1]], y.hashes[y.first[i]:y.first[i + 1]]])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return similar


def shared_counts(sets: Words, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many hashes each set of ``rows`` shares with each set of ``columns``, both being masks of the sets."""
    _, value = np.unique(sets.hashes, return_inverse=True)
    document = sets.document()
    common = np.bincount(value[rows[document]], minlength=len(value)) * np.bincount(value[columns[document]], minlength=len(value)) > 0
    kept = common[value]
    value, document = (np.cumsum(common) - 1)[value[kept]], document[kept]
    order = np.argsort(value, kind="stable")
    value, document = value[order], document[order]
    out = np.zeros((np.count_nonzero(rows), np.count_nonzero(columns)), dtype=np.float32)
    for low in range(0, int(common.sum()), COUNTED):
        a, b = np.searchsorted(value, [low, low + COUNTED])
        held = np.zeros((len(rows), COUNTED), dtype=np.float32)
        held[document[a:b], value[a:b] - low] = 1
        out += held[rows] @ held[columns].T
    return out.astype(np.int64)


def _block_links(shingle_words: int, percent: int):
    def linked(block: pa.Table) -> pa.Table:
        sets = _sets(block["packed"], shingle_words)
        outside = block["outside"].to_numpy()
        name, part, size = block["class"].to_numpy(), block["component"].to_numpy(), np.diff(sets.first)
        shared = shared_counts(sets, outside, ~outside)
        union = size[outside][:, None] + size[~outside] - shared
        a, b = np.nonzero((100 * shared >= percent * union) & (part[outside][:, None] != part[~outside]))
        return pa.table({"a": name[outside][a], "b": name[~outside][b]})

    return linked


def row_key(id_column: str = "doc_id", text_column: str = "text"):
    """Identifies a row by its id and text, so null and repeated ids do no harm."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def _candidates(classes: DataFrame, threshold: int) -> DataFrame:
    """Classes that can reach the threshold: all their shared keys, and the prefix that they post."""
    posted = classes.select("class", "size", F.explode("keys").alias("key"))
    shared = posted.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keys = F.array_sort(F.collect_list(F.struct("n", "key")))
    return (posted.join(shared, "key").groupBy("class", "size").agg(keys.alias("k")).where(F.size("k") >= threshold)
            .select("class", "size", F.aggregate("k.n", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("met"),
                    F.col("k.key").alias("keys"),
                    F.slice("k.key", F.lit(1), F.size("k") - (threshold - 1)).alias("prefix")))


def _close(pairs: DataFrame, candidates: DataFrame, threshold: int) -> DataFrame:
    """The pairs with enough collisions."""
    left = candidates.select(F.col("class").alias("a"), F.col("keys").alias("keys_a"))
    right = candidates.select(F.col("class").alias("b"), F.col("keys").alias("keys_b"))
    return materialize(pairs.join(left, "a").join(right, "b")
                       .where(F.size(F.array_intersect("keys_a", "keys_b")) >= threshold).select("a", "b"), "close")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    return materialize(pairs.join(texts.select(F.col("class").alias("a"), F.col("packed").alias("text_a")), "a")
                       .join(texts.select(F.col("class").alias("b"), F.col("packed").alias("text_b")), "b")
                       .where(_similar(shingle_words, percent)("text_a", "text_b")).select("a", "b"), "confirmed")


def _unordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _leader_pairs(posted: DataFrame) -> DataFrame:
    """Each member of a key's list with the list's leader, the one that meets most others under all its keys.

    In a group of edited copies that is the text nearest to the original, which links most of them.
    """
    leaders = posted.groupBy("key").agg(F.max(F.struct("met", F.col("class").alias("leader"))).alias("m"))
    return _unordered(posted.join(leaders.select("key", "m.leader"), "key")
                      .select(F.col("class").alias("a"), F.col("leader").alias("b")))


def _blocks(texts: str, size: str):
    """The number of blocks for so many texts with so many shingles."""
    return F.ceil(F.greatest(F.expr(texts) / BLOCK_TEXTS, F.expr(size) / BLOCK_SHINGLES)).cast("int")


def _open_lists(posted: DataFrame, links: DataFrame) -> DataFrame:
    """The lists whose members are in several components, one row for each member.

    ``main`` is the list's largest component, ``members`` the list's length. ``across``
    and ``down`` are the numbers of blocks for all members and for those outside ``main``.
    """
    components = connected_components(links).withColumnRenamed("node", "class")
    member = posted.join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
    parts = member.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    main = (parts.groupBy("key").agg(F.count(F.lit(1)).alias("parts"), F.sum("n").alias("members"),
                                     F.sum("size").alias("size"),
                                     F.max(F.struct("n", "component", "size")).alias("m")).where("parts > 1")
            .select("key", F.col("m.component").alias("main"), "members", _blocks("members", "size").alias("across"),
                    _blocks("members - m.n", "size - m.size").alias("down")))
    return materialize(member.select("key", "class", "component").join(main, "key"), "open")


def _open_pairs(lists: DataFrame) -> DataFrame:
    """In short lists, members outside the largest component, each with all members of other components."""
    lists = lists.where(F.col("members") <= PAIRED)
    outside = lists.where("component <> main").select("key", F.col("class").alias("a"), F.col("component").alias("part"))
    return _unordered(outside.join(lists, "key").where("part <> component").select("a", F.col("class").alias("b")))


def _open_links(lists: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """In long lists, the links between members outside the largest component and all members of other components.

    The members outside are dealt into ``down`` blocks and all members into ``across``
    blocks; each of the former meets each of the latter in a group of its own.
    """
    at = F.xxhash64("class")
    whole = F.transform(F.sequence(F.lit(0), F.col("down") - 1),
                        lambda i: F.struct(i.alias("i"), F.pmod(at, "across").cast("int").alias("j"), F.lit(False).alias("outside")))
    outside = F.transform(F.sequence(F.lit(0), F.col("across") - 1),
                          lambda j: F.struct(F.pmod(at, "down").cast("int").alias("i"), j.alias("j"), F.lit(True).alias("outside")))
    places = F.when(F.col("component") != F.col("main"), F.concat(whole, outside)).otherwise(whole)
    dealt = (lists.where(F.col("members") > PAIRED).join(texts, "class")
             .select("key", "class", "component", "packed", F.explode(places).alias("p"))
             .select("key", "p.*", "class", "component", "packed"))
    found = dealt.groupBy("key", "i", "j").applyInArrow(_block_links(shingle_words, percent), "a bigint, b bigint")
    return materialize(_unordered(found), "confirmed")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, coordinates: int = 48,
                    miss: float = 3e-5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, row key, set size, component and whether it survives.

    Documents are linked when ``100 * shared >= percent * union`` for their sets
    of distinct ``shingle_words``-word shingles; a shorter text's words form one
    shingle. ``component_id`` is the smallest id that links lead to, the
    document's own included, and ``survives`` marks one row key in each component.
    A link at exactly ``percent`` is overlooked with probability ``miss`` at most.

    Null and empty texts have no shingles: they are linked with nothing and all
    survive. Null ids count as larger than all others. Repeated rows share a row
    key. Other columns of ``docs`` are not read.
    """
    threshold = match_threshold(coordinates, percent / 100, miss)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows = materialize(docs.select("doc_id", row_key().alias("row_key"),
                                   _sketch(shingle_words, coordinates)("text").alias("s"))
                       .select("doc_id", "row_key", "s.*"), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    classes = rows.where("n > 0").groupBy("class").agg(F.first("n").alias("size"), F.first("keys").alias("keys"))
    candidates = materialize(_candidates(classes, threshold), "candidates")
    wanted = candidates.select("class").join(rows.where("n > 0").groupBy("class").agg(F.min("row_key").alias("row_key")),
                                             "class")
    packed = docs.select(row_key().alias("row_key"), F.arrow_udf(_packed, "binary")("text").alias("packed"))
    texts = materialize(packed.join(wanted, "row_key").dropDuplicates(["row_key"]).select("class", "packed"), "texts")
    posted = candidates.select("class", "met", "size", F.explode("prefix").alias("key"))
    led = materialize(_leader_pairs(posted), "pairs")
    links = _confirmed(_close(led, candidates, threshold), texts, shingle_words, percent)
    lists = _open_lists(posted, links)
    pairs = materialize(_open_pairs(lists).join(led, ["a", "b"], "left_anti"), "pairs")
    links = (links.unionByName(_confirmed(_close(pairs, candidates, threshold), texts, shingle_words, percent))
             .unionByName(_open_links(lists, texts, shingle_words, percent)))
    components = materialize(connected_components(links), "components")

    firsts = rows.where("n > 0").groupBy("class").agg(first)
    member = (firsts.join(components.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    whole = member.groupBy("component").agg(F.min("first").alias("first"))
    by_class = member.select("class", "component").join(whole, "component").select("class", "first")
    return rows.join(by_class, "class", "left").select(
        "doc_id", "row_key", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n") > 0, F.col("first.row_key") == F.col("row_key")).otherwise(True).alias("survives"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, unchanged, with one document left of each group of near duplicates.

    Repeated rows of one document leave one row, except rows without words, which
    all stay.
    """
    found = near_duplicates(docs, id_column=id_column, text_column=text_column, **options)
    key, alone = free_name(docs, "row_key"), free_name(docs, "alone")
    kept = found.where("survives").select(F.col("row_key").alias(key)).distinct()
    has_word = F.coalesce(F.col(text_column), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return (docs.withColumn(key, row_key(id_column, text_column)).join(kept, key, "left_semi")
            .withColumn(alone, F.when(has_word, 0).otherwise(F.monotonically_increasing_id()))
            .dropDuplicates([key, alone]).select(*docs.columns))
