"""Token files: ids in length-limited canonical Huffman code.

Every text is tokenised once. The ids of all documents are counted, and the counts
give each id a code of 16 bits at most; only the code lengths are stored, since the
codes follow from them in order of length and id. A document's bits start at a byte
of their own, with a checkpoint, the bit offset, every ``BLOCK_IDS`` ids. Blocks
between checkpoints are independent, so a reader decodes all blocks of many
documents side by side with one table look-up for each id.

The files are Parquet tables in ascending order of document id, written and read by
Spark like any table.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from newsbeat.llm.words import in_slices
from newsbeat.session import scratch_dir

VOCABULARY = "byte_bpe_50k.json"

#: Ends every document.
END_ID = 0

#: Ids between two checkpoints, and the longest code.
BLOCK_IDS, LONGEST = 1024, 16

#: Words whose ids a Python worker remembers, or those of its last texts if they have more.
REMEMBERED = 400_000

_NEAR_SPACE = re.compile(r" \s|\s ")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class WordEncoder:
    """Tokenises texts word by word, each distinct word once.

    The vocabulary's split pattern never joins text across a single space between
    two non-space characters: the space starts a new piece. Cutting there gives the
    same ids as the whole text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # A Spark task has one core; the library would start a thread for each of the machine's.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str], needed: set[str]) -> None:
        """Add ``words``; if they are too many, all but the ``needed`` ones are forgotten."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known = {word: self.known[word] for word in needed - words}
        for word, found in zip(words, self.tokenizer.encode_batch_fast(list(words), add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype=np.uint16).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 16-bit numbers, with the end id."""
        end = np.uint16(END_ID).tobytes()
        parts = []
        for text in texts:
            words = text.split(" ") if not _NEAR_SPACE.search(text) else _BETWEEN_WORDS.split(text)
            parts.append([words[0], *[" " + w for w in words[1:]]])
        needed = set().union(*parts)
        if missing := needed - self.known.keys():
            self._learn(missing, needed)
        get = self.known.__getitem__
        return [b"".join(map(get, words)) + end for words in parts]


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths up to ``longest`` bits for the symbols with counts, by package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols have no codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    packages, leaves = np.zeros(0), []
    for _ in range(longest):
        both = np.concatenate([weights, packages])
        rank = np.argsort(both, kind="stable")
        leaves.append(rank < len(weights))
        merged = both[rank]
        packages = merged[0:len(merged) // 2 * 2:2] + merged[1::2]
    take = 2 * len(order) - 2
    for leaf in reversed(leaves):
        chosen = int(np.count_nonzero(leaf[:take]))
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol: consecutive numbers in order of length and symbol."""
    codes, code, last = np.zeros(len(lengths), dtype=np.uint64), 0, 0
    for length in range(1, int(lengths.max(initial=0)) + 1):
        own = np.flatnonzero(lengths == length)
        code <<= length - last
        codes[own] = np.arange(code, code + len(own))
        code, last = code + len(own), length
    return codes


def encode_documents(ids: np.ndarray, first: np.ndarray, codes: np.ndarray, lengths: np.ndarray):
    """``(bytes, first byte of each document, checkpoints, first checkpoint of each document)``.

    Document ``i`` has the ids ``first[i]:first[i + 1]``, at least one.
    """
    size = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(size)])
    n_bytes = -(-np.diff(ends[first]) // 8)
    first_byte = np.concatenate([[0], np.cumsum(n_bytes)])
    at = ends[:-1] + np.repeat(8 * first_byte[:-1] - ends[first[:-1]], np.diff(first))
    word = at >> 5
    window = codes[ids] << (64 - size - (at & 31)).astype(np.uint64)
    # No gap between codes spans a word, so every word up to the last has a code that starts in it.
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    words = np.zeros(int(word[-1]) + 2, dtype=np.uint64)
    words[:-1] = np.add.reduceat(window >> np.uint64(32), starts)
    words[1:] += np.add.reduceat(window & np.uint64(0xFFFFFFFF), starts)
    n_points = -(-np.diff(first) // BLOCK_IDS)
    first_point = np.concatenate([[0], np.cumsum(n_points)])
    within = np.arange(first_point[-1]) - np.repeat(first_point[:-1], n_points)
    points = at[np.repeat(first[:-1], n_points) + within * BLOCK_IDS] - 8 * np.repeat(first_byte[:-1], n_points)
    return words.astype(">u4").tobytes(), first_byte, points, first_point


def decode_blocks(data: bytes, starts: np.ndarray, counts: np.ndarray, table: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of blocks that start at the given bits and have the given numbers of ids, end to end.

    ``table`` and ``sizes`` give the id and code length for every ``LONGEST`` bits.
    """
    words = np.frombuffer(data + b"\0" * (12 - len(data) % 4), dtype=">u4").astype(np.uint64)
    order = np.argsort(-counts, kind="stable")
    at, left = starts[order].astype(np.int64), counts[order]
    first = np.concatenate([[0], np.cumsum(counts)])[:-1][order]
    out = np.empty(int(counts.sum()), dtype=np.uint16)
    for step in range(int(counts.max(initial=0))):
        active = int(np.searchsorted(-left, -step, side="left"))
        at = at[:active]
        word = at >> 5
        window = (words[word] << np.uint64(32) | words[word + 1]) >> (64 - LONGEST - (at & 31)).astype(np.uint64)
        window = (window & np.uint64((1 << LONGEST) - 1)).astype(np.int64)
        out[first[:active] + step] = table[window]
        at = at + sizes[window]
    return out


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every ``LONGEST`` bits the id whose code they start with, and its length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    span = 1 << (LONGEST - lengths[order].astype(np.int64))
    table, sizes = np.zeros(1 << LONGEST, dtype=np.uint16), np.ones(1 << LONGEST, dtype=np.int64)
    table[:span.sum()], sizes[:span.sum()] = np.repeat(order, span), np.repeat(lengths[order], span)
    return table, sizes


def _tokenise(tokenizer_dir: str | None, vocabulary: str):
    @F.arrow_udf("binary")
    @in_slices
    def tokenise(texts: pa.Array) -> pa.Array:
        encoder = _encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary))
        return pa.array(encoder.encode([t or "" for t in texts.to_pylist()]), pa.binary())

    return tokenise


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and their counts in this task's documents."""
    counts = np.zeros(1 << 16, dtype=np.int64)
    for batch in batches:
        for ids in batch.column(0):
            counts += np.bincount(np.frombuffer(ids.as_buffer(), np.uint16), minlength=1 << 16)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["id", "n"])


def _code(lengths: np.ndarray):
    codes = canonical_codes(lengths)

    @F.arrow_udf("struct<n_tokens:bigint, checkpoints:array<bigint>, bits:binary>")
    def code(documents: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(documents), 256):
            part = documents[at:at + 256]
            ids = [np.frombuffer(d.as_buffer(), np.uint16) for d in part]
            first = np.concatenate([[0], np.cumsum([len(d) for d in ids])])
            data, byte, points, point = encode_documents(np.concatenate(ids), first, codes, lengths)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(point, pa.int32()), pa.array(points)),
                 pa.array([data[a:b] for a, b in zip(byte[:-1], byte[1:])], pa.binary())],
                ["n_tokens", "checkpoints", "bits"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("n_tokens", pa.int64()), ("checkpoints", pa.list_(pa.int64())), ("bits", pa.binary())]))

    return code


def _number_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add this partition's number and, for each document, the ids before it in the partition."""
    before, part = 0, TaskContext.get().partitionId()
    for batch in batches:
        sizes = batch.column("n_tokens").to_numpy()
        ends = before + np.cumsum(sizes)
        yield batch.append_column("part", pa.array(np.full(len(batch), part), pa.int32())).append_column(
            "before", pa.array(ends - sizes, pa.int64()))
        before = int(ends[-1]) if len(ends) else before


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of every document of ``docs`` under ``path``, in ascending order of id.

    Null and empty texts have the end id only. Documents without an id come first.
    Documents with the same id follow each other in an order set by their ids.
    """
    spark = docs.sparkSession
    encoder = _encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary))
    if encoder.tokenizer.get_vocab_size() > 1 << 16:
        raise ValueError("ids above 65535 are not supported")
    raw = scratch_dir(spark, "token-ids")
    (docs.select(F.col(id_column).alias("doc_id"), _tokenise(tokenizer_dir, vocabulary)(text_column).alias("ids"))
     .write.option("compression", "zstd").parquet(raw))
    ids = spark.read.parquet(raw)
    # One row for each id of the vocabulary at most.
    totals = ids.select("ids").mapInArrow(_count_ids, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 << 16, dtype=np.int64)
    for row in totals:
        counts[row["id"]] = row["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")
    coded = (ids.select("doc_id", _code(lengths)("ids").alias("c")).select("doc_id", "c.*")
             .repartitionByRange("doc_id", F.xxhash64("bits")).sortWithinPartitions("doc_id", F.xxhash64("bits")))
    (coded.mapInArrow(_number_ids, "doc_id bigint, n_tokens bigint, checkpoints array<bigint>, bits binary, part int, before bigint")
     .write.option("compression", "uncompressed").parquet(f"{path}/documents"))


def _decode(lengths: np.ndarray, finish, returns: str):
    table, sizes = decoding_table(lengths)

    def decode(bits: pa.Array, checkpoints: pa.Array, n_tokens: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(bits), 256):
            data, points = bits[at:at + 256].to_pylist(), checkpoints[at:at + 256]
            count = n_tokens[at:at + 256].to_numpy()
            n_points = points.value_lengths().to_numpy()
            first_byte = np.cumsum([0, *map(len, data)])[:-1]
            starts = points.flatten().to_numpy() + np.repeat(8 * first_byte, n_points)
            sizes_in = np.full(len(starts), BLOCK_IDS, dtype=np.int64)
            sizes_in[np.cumsum(n_points) - 1] = count - (n_points - 1) * BLOCK_IDS
            ids = decode_blocks(b"".join(data), starts, sizes_in, table, sizes)
            ends = np.cumsum(count)
            out += [finish(ids[a:b]) for a, b in zip(ends - count, ends)]
        return pa.array(out)

    return F.arrow_udf(decode, returns)


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _read(spark: SparkSession, path: str, name: str, finish, returns: str) -> DataFrame:
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()["lengths"], dtype=np.uint8)
    docs = spark.read.parquet(f"{path}/documents")
    # One row for each file of the table.
    parts = docs.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = F.broadcast(parts.select("part", F.coalesce(earlier, F.lit(0)).alias("offset")))
    return docs.join(offsets, "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens",
        _decode(lengths, finish, returns)("bits", "checkpoints", "n_tokens").alias(name))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document; ``start`` counts the ids of all documents before it."""
    return _read(spark, path, "ids", lambda ids: ids.astype(np.int32), "array<int>")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_tokens`, with the CRC-32 of the ids as 32-bit numbers in place of the ids."""
    return _read(spark, path, "ids_crc32", _crc32, "bigint")
