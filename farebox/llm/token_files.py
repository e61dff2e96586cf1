"""Write a corpus as token ids in succinct files, and read them back.

Documents are laid out in ascending `doc_id` order and cut into shards of a few million
tokens. A shard's ids are stored as a wavelet matrix: one bit plane per bit of an id,
highest first, each plane ordered by the bits above it. One plane set answers three
questions without being expanded: which token stands at a position, how often a token
occurs before a position, and where its n-th occurrence is.

Each shard is one row in one Parquet file of its own, compressed with zstd, so any
storage that Spark can write to will do and a lost executor's shard is written again.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.words import kept_by_worker, text_blocks, text_buffers, word_hashes, word_places

SHARD_TOKENS = 1 << 22
#: Words, and parts of words, whose ids a task remembers at a time.
REMEMBERED_WORDS, REMEMBERED_PARTS = 3_000_000, 200_000
#: Bytes of text that are encoded at once: each word is looked up once for all of them.
ENCODED_BYTES = 8 << 20
_RANK_BLOCK = 512

SHARD_SCHEMA = (
    "shard long, n_tokens long, bits int, zeros array<long>, planes binary, doc_ids array<long>, doc_ends array<long>"
)


def _narrowest(bits: int) -> type:
    """The smallest type for ids of so many bits; less memory to move makes planes cheaper."""
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    """A sequence of token ids as bit planes with rank and select."""

    def __init__(self, length: int, zeros: list[int], planes: list[np.ndarray]):
        self.length, self.zeros, self.planes = length, zeros, planes
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(int(ids.max(initial=0)).bit_length(), 1)
        current = ids.astype(_narrowest(bits))
        zeros, planes = [], []
        for bit in range(bits - 1, -1, -1):
            ones = current & current.dtype.type(1 << bit) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            low, high = current[~ones], current[ones]
            zeros.append(len(low))
            current = np.concatenate([low, high])
        return cls(len(ids), zeros, planes)

    def to_bytes(self) -> bytes:
        return b"".join(plane.tobytes() for plane in self.planes)

    @classmethod
    def from_bytes(cls, length: int, zeros: list[int], data: bytes) -> WaveletMatrix:
        width = (length + 7) // 8
        planes = [np.frombuffer(data, np.uint8, width, i * width) for i in range(len(zeros))]
        return cls(length, list(zeros), planes)

    def decode(self) -> np.ndarray:
        """All ids in order: the partitions of the planes undone from the lowest up."""
        current = np.zeros(self.length, _narrowest(len(self.planes)))
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            above = np.empty_like(current)
            above[~ones] = current[: self.zeros[level]]
            above[ones] = current[self.zeros[level] :] | current.dtype.type(1 << (len(self.planes) - 1 - level))
            current = above
        return current

    def _ones_before(self, level: int, position: int) -> int:
        if self._ranks is None:
            step = _RANK_BLOCK // 8
            self._ranks = []
            for plane in self.planes:
                counts = np.add.reduceat(np.bitwise_count(plane).astype(np.int64), np.arange(0, len(plane), step))
                self._ranks.append(np.concatenate([[0], np.cumsum(counts)]))
        block = position // _RANK_BLOCK
        tail = self.planes[level][block * _RANK_BLOCK // 8 : (position + 7) // 8]
        bits = np.unpackbits(tail, bitorder="little")[: position - block * _RANK_BLOCK]
        return int(self._ranks[level][block]) + int(bits.sum())

    def _step(self, level: int, position: int, one: bool) -> int:
        ones = self._ones_before(level, position)
        return self.zeros[level] + ones if one else position - ones

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        value = 0
        for level, plane in enumerate(self.planes):
            one = bool(plane[position // 8] >> (position % 8) & 1)
            value = value * 2 + one
            position = self._step(level, position, one)
        return value

    def rank(self, token: int, end: int) -> int:
        """How often a token occurs before a position."""
        if token >> len(self.planes):
            return 0
        begin = 0
        for level in range(len(self.planes)):
            one = bool(token >> (len(self.planes) - 1 - level) & 1)
            begin, end = self._step(level, begin, one), self._step(level, end, one)
        return end - begin

    def select(self, token: int, nth: int) -> int:
        """The position of a token's n-th occurrence, counted from 0."""
        if not 0 <= nth < self.rank(token, self.length):
            raise IndexError(nth)
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.rank(token, middle) <= nth else (low, middle)
        return low


class PartEncoder:
    """Token ids of whole texts, for BPE tokenizers that cut texts by a pattern and mark word ends.

    White space separates tokens. Each distinct word is cut into parts by the file's own
    pattern, and each distinct part is encoded by the tokenizer; both are remembered, as
    natural text repeats its words.
    """

    def __init__(self, tokenizer_json: str):
        import regex
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        suffix = config["model"]["end_of_word_suffix"]
        self.parts_of = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.added = [token["content"].encode() for token in config["added_tokens"]]
        self.ends_part = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_part[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        # Parts are cut and normalized already, so the model alone encodes them.
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.parts: dict[str, bytes] = {}
        self._forget_words()

    def _forget_words(self) -> None:
        #: Hashes of all known words in order, where each word's ids begin in `ids`, and their number.
        self.hashes, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        hashes, begins = word_hashes(texts, lower=False)
        if len(self.hashes) > REMEMBERED_WORDS:
            self._forget_words()
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != distinct)
        if len(new):
            data, starts = text_buffers(texts)[0].tobytes(), word_places(texts)[0]
            ends = np.append(starts[1:], len(data))
            spelled = [data[a:b].split(None, 1)[0] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            learned = self._learn_words(spelled)
            lengths = np.fromiter(map(len, learned), np.int64, len(learned)) // 4
            self.starts = np.insert(self.starts, at[new], len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, at[new], lengths)
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.ids = np.append(self.ids, np.frombuffer(b"".join(learned), "<u4"))
            at = np.searchsorted(self.hashes, distinct)
        # Every word's ids in the order of the texts.
        counts = self.lengths[at][word]
        ends = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(self.starts[at][word] - ends[:-1], counts) + np.arange(ends[-1])]
        cuts = ends[begins].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def _learn_words(self, new: list[bytes]) -> list[bytes]:
        """Ids of each word."""
        if len(self.parts) > REMEMBERED_PARTS:
            self.parts.clear()
        joined = b" ".join(new)
        # The tokenizer lowers letter by letter, so a capital sigma has no final form.
        lowered = unicodedata.normalize("NFC", joined.decode()).replace("\u03a3", "\u03c3").lower().split(" ")
        # A word of letters alone is one part.
        cut = {i: self.parts_of(word) for i, word in enumerate(lowered) if not word.isalpha()}
        self._learn_parts(list(set(lowered).difference(map(lowered.__getitem__, cut)).union(*cut.values()).difference(self.parts)))
        ids = [self.parts[word] if i not in cut else b"".join(map(self.parts.__getitem__, cut[i])) for i, word in enumerate(lowered)]
        found = [token for token in self.added if token in joined]
        for i, word in enumerate(new) if found else ():
            if any(token in word for token in found):
                ids[i] = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    def _learn_parts(self, parts: list[str]) -> None:
        for begin in range(0, len(parts), 20_000):
            some = parts[begin : begin + 20_000]
            ids = np.array(self.model.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.concatenate([[0], np.flatnonzero(self.ends_part[ids]) + 1]) * 4
            if len(ends) != len(some) + 1:
                raise ValueError("this tokenizer doesn't mark the end of each part")
            data = ids.tobytes()
            self.parts.update((part, data[b:e]) for part, b, e in zip(some, ends[:-1].tolist(), ends[1:].tolist()))


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode `text` of every row, append `end_id` to each, and write the shards under `path`.

    A null text counts as empty. Rows are laid out by `doc_id`, nulls first; rows that share
    one are ordered by their text. Other columns are ignored. A table without rows gives no shard.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokenizer_hash = zlib.crc32(tokenizer_json.encode())
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_by_worker(("parts", tokenizer_hash), lambda: PartEncoder(shared.value))
        first = TaskContext.get().partitionId() << 32
        doc_ids, encoded, size, number = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(encoded), "<u4"))
            ends = np.cumsum([len(x) // 4 for x in encoded])
            values = (first + number, matrix.length, len(matrix.planes), matrix.zeros, matrix.to_bytes(), doc_ids, ends)
            types = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), *[pa.list_(pa.int64())] * 2)
            names = [field.split()[0] for field in SHARD_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in text_blocks(batches, most_bytes=ENCODED_BYTES):
            texts = encoder.encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts):
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= shard_tokens:
                    yield shard()
                    doc_ids, encoded, size, number = [], [], 0, number + 1
        if doc_ids:
            yield shard()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange(partitions, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(shards, SHARD_SCHEMA)
        .write.option("maxRecordsPerFile", 1)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per shard, in the columns of SHARD_SCHEMA."""
    return spark.read.schema(SHARD_SCHEMA).parquet(path)


def document_digests(shards: DataFrame) -> DataFrame:
    """Per document of the files: `doc_id`, `start` (ids of all documents before it), `n_tokens` and `ids_crc32`.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard = {name: batch.column(name)[row] for name in batch.schema.names}
                planes = memoryview(shard["planes"].as_buffer())
                ids = WaveletMatrix.from_bytes(shard["n_tokens"].as_py(), shard["zeros"].as_py(), planes).decode()
                ends = shard["doc_ends"].values.to_numpy()
                begins = np.concatenate([[0], ends[:-1]])
                data = memoryview(ids.astype("<u4").tobytes())
                checksums = [zlib.crc32(data[4 * b : 4 * e]) for b, e in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ends), shard["shard"].as_py())),
                        shard["doc_ids"].values.cast(pa.int64()),
                        pa.array(begins.astype(np.int64)),
                        pa.array((ends - begins).astype(np.int64)),
                        pa.array(checksums, pa.int64()),
                    ],
                    ["shard", "doc_id", "offset", "n_tokens", "ids_crc32"],
                )

    # One row per shard, so a running sum in one task stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))
    rows = shards.mapInArrow(digests, "shard long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return rows.join(starts, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
