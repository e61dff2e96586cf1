"""Hashing of the words of whole text columns with numpy.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Texts are read from Arrow's own buffers in chunks of a quarter
of a megabyte, so a very long text needs no more memory than many short ones.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

CHUNK_BYTES = 1 << 18
#: Most bytes of text that one numpy step of an operator handles, a single longer text apart.
BLOCK_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    z = values ^ (values >> np.uint64(30))
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_CODE_LOWER = _BYTE_CODE.copy()
_BYTE_CODE_LOWER[65:91] = _BYTE_CODE[97:123]
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < size."""
    if not _powers or len(_powers["up"]) < size:
        size = max(size, CHUNK_BYTES + 4096)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset where each text begins, with the end appended.

    Nulls count as empty texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(begins) or begins[-1] == begins[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[begins[0] : begins[-1]], begins - begins[0]


def _chunk_ends(data: np.ndarray) -> Iterator[int]:
    """Ends of chunks that split no word."""
    begin = 0
    while len(data) - begin > CHUNK_BYTES:
        end = begin + CHUNK_BYTES
        while end < len(data) and not _IS_SPACE[data[end]]:
            step = np.flatnonzero(_IS_SPACE[data[end : end + 4096]])
            end = end + int(step[0]) if len(step) else min(end + 4096, len(data))
        yield end
        begin = end
    yield len(data)


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of each text begins, counted in bytes from the first text, and each text's first word."""
    data, begins = text_buffers(texts)
    first = ~_IS_SPACE[data]
    first[1:] &= _IS_SPACE[data[:-1]]
    inner = begins[:-1][np.diff(begins) > 0]
    first[inner] = ~_IS_SPACE[data[inner]]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, begins)


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text.

    Returns the 64-bit hashes of all words in order, and the index at which each text's
    words begin, with the end appended. `lower` makes A-Z equal to a-z.
    """
    data, begins = text_buffers(texts)
    code = _BYTE_CODE_LOWER if lower else _BYTE_CODE
    hashes, word_starts = [], []
    chunk_begin = 0
    for chunk_end in _chunk_ends(data):
        chunk = data[chunk_begin:chunk_end]
        up, down = _power_tables(len(chunk) + 1)
        inside = ~_IS_SPACE[chunk]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        # Two texts may meet without a space between them.
        cuts = begins[np.searchsorted(begins, chunk_begin, "right") : np.searchsorted(begins, chunk_end)] - chunk_begin
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(code[chunk] * up[: len(chunk)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        word_starts.append(starts + chunk_begin)
        chunk_begin = chunk_end
    all_starts = np.concatenate(word_starts)
    return np.concatenate(hashes), np.searchsorted(all_starts, begins)


def shingle_hashes(words: np.ndarray, begins: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of k words that lies within one text.

    A text of fewer than k words has its whole sequence as its only run; a text without
    words has none. Returns the hashes and the index at which each text's runs begin,
    with the end appended.
    """
    n_words = np.diff(begins)
    counts = np.where(n_words >= k, n_words - k + 1, (n_words > 0).astype(n_words.dtype))
    out_begins = np.concatenate([[0], np.cumsum(counts)])
    rolled = np.zeros(max(len(words) - k + 1, 0), np.uint64)
    for i in range(k):
        rolled += words[i : i + len(rolled)] * np.uint64(2 * i + 3)
        rolled *= _BASE
    keep = np.ones(len(words), bool)
    full = n_words >= k
    for i in range(1, k):  # the last k - 1 words of a text begin no run
        keep[begins[1:][full] - i] = False
    short = np.flatnonzero((n_words > 0) & ~full)
    keep[np.concatenate([np.arange(begins[t] + 1, begins[t + 1]) for t in short] or [np.zeros(0, np.int64)])] = False
    values = np.zeros(len(words), np.uint64)
    values[: len(rolled)] = rolled
    for t in short:
        whole = np.uint64(0x51ED270B * int(n_words[t]))
        for w in words[begins[t] : begins[t + 1]]:
            whole = np.uint64((int(whole) * int(_BASE) + int(w)) & 0xFFFFFFFFFFFFFFFF)
        values[begins[t]] = whole
    return mix(values[keep]), out_begins


def distinct_per_text(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and where each text's begin."""
    kept, counts = [], np.zeros(len(begins), np.int64)
    for t, (begin, end) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
        own = np.sort(values[begin:end])
        if len(own) > 1:
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        kept.append(own)
        counts[t + 1] = len(own)
    return np.concatenate(kept or [np.zeros(0, np.uint64)]), np.cumsum(counts)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most `most_bytes` of text, or one longer text."""
    _forget_unused()
    for batch in batches:
        begins = text_buffers(batch.column(column))[1]
        row = 0
        while row < len(batch):
            end = int(np.searchsorted(begins, begins[row] + most_bytes, "right")) - 1
            end = min(max(end, row + 1), len(batch))
            yield batch.slice(row, end - row)
            row = end


def _kept() -> dict:
    return sys.modules.setdefault("farebox_kept_by_worker", ModuleType("farebox_kept_by_worker")).__dict__


def _task() -> int | None:
    context = TaskContext.get()
    return context.taskAttemptId() if context else None


def kept_by_worker(key: tuple, build: Callable[[], object]) -> object:
    """What `build` returned for a key, kept from task to task by a reused Python worker.

    Only the last object is kept, and only until a task that didn't ask for it reads texts, so
    a worker's memory doesn't add up over jobs. Ask for it before `text_blocks`.
    """
    kept = _kept()
    if kept.get("key") != key:
        kept["value"] = None
        kept["value"], kept["key"] = build(), key
    kept["task"] = _task()
    return kept["value"]


def _forget_unused() -> None:
    """Drop what an earlier task's `kept_by_worker` left, unless this task asked for it too."""
    kept = _kept()
    if "key" in kept and kept["task"] != _task():
        del kept["value"], kept["key"], kept["task"]


class WordMemo(dict):
    """What `compute` returned for each word; starts afresh when it holds `limit` words."""

    def __init__(self, compute: Callable[[bytes], object], limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value
