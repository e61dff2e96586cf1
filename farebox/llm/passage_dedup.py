"""Find passages that texts repeat from one another, word for word or nearly so.

1. Of every window of runs of K words, the one with the smallest hash is a seed, so two texts
   that share K + WINDOW - 1 words in a row share a seed. Where a text repeats itself at once,
   each stretch of the repetition has seeds of its own. Some long runs are seeds too.
2. Each seed is matched with its first place in the corpus only: matches grow with the
   corpus, not with the square of a seed's frequency. Seeds travel once, packed in blocks; of
   one that very many texts of a block share, only the block's first text takes part, and the
   others are matched with that.
3. Matches that follow each other word by word are one stretch of equal words. Stretches of two
   texts are chained where both texts have them in the same order. A Fenwick tree over places
   in the partner finds the best chain to extend, less a cost for the gap.
4. Chains are aligned word by word, over small edits and out beyond both ends. Only the words
   around stretches are fetched for it. The parts of an alignment that score best, equal words
   less a cost for differing ones, are the passages.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.jaccard_join import _runs, _texts
from farebox.llm.words import mix, shingle_hashes, text_blocks, text_buffers, word_hashes, word_places
from farebox.operators.joins import free_name
from farebox.session import ensure_checkpoint_dir

K = 5
WINDOW = 3
#: Words of a long run, a multiple of K, and the bit that marks its hash.
LONG = 25
_LONG_RUN = np.uint64(1)
#: In text that repeats itself, a seed stands once in so many words.
STRETCH = 12
#: A chain may cross a gap only while its seeds outweigh it: one seed for so many words.
GAP_WORDS_PER_SEED = 32
#: Words that texts are passed on in.
BLOCK_WORDS = 32
#: How far alignment looks for the next common run of _SYNC_WORDS after a difference.
REACH = 24
_SYNC_WORDS = 3
#: Words by which a passage may go on beyond its outermost seeds.
MARGIN = 20
#: Bytes of text whose seeds are chosen at once.
SEEDED_BYTES = 3 << 20
#: Places of a seed in one block of texts from which on it is frequent there.
FREQUENT = 256


def _sliding(combine: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Minimum or maximum of every `window` neighbouring values."""
    span = 1
    while 2 * span <= window:
        values, span = combine(values[:-span], values[span:]), 2 * span
    return combine(values[: span - window], values[window - span :]) if span < window else values


def minima(values: np.ndarray, window: int) -> np.ndarray:
    """Places of the values that are the least of some `window` neighbouring ones."""
    if len(values) < window:
        return np.zeros(0, np.int64)
    least = np.pad(_sliding(np.minimum, values, window), window - 1)
    return np.flatnonzero(_sliding(np.maximum, least, window) == values)


def seeds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of all texts in ascending order: hash, row of the text, and the word at which it begins."""
    words, begins = word_hashes(texts)
    runs, run_begins = shingle_hashes(words, begins, K)
    owner = np.repeat(np.arange(len(texts)), np.diff(run_begins))
    # Windows that reach into the next text choose nothing wrong; texts without a window give all they have.
    chosen = np.union1d(minima(runs, WINDOW), np.flatnonzero((np.diff(run_begins) < WINDOW)[owner]))
    chosen = chosen[(np.diff(begins) >= K)[owner[chosen]]]
    # In text that repeats itself at once, a seed is told apart by how far the repetition has
    # come, and stands once in every STRETCH words: a long repetition then matches another in
    # order, from end to end, instead of each of its places matching the same first one.
    at = chosen[np.argsort(runs[chosen], kind="stable")]
    new = np.ones(len(at), bool)
    new[1:] = (runs[at[1:]] != runs[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]]) | (at[1:] - at[:-1] > MARGIN)
    stretch = (at - at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]) // STRETCH
    new[1:] |= stretch[1:] != stretch[:-1]
    at, stretch = at[new], stretch[new].astype(np.uint64)
    values = runs[at]
    values = np.where(stretch > 0, values ^ mix(stretch), values) & ~_LONG_RUN
    # Long runs find the text that has several phrases in a row, each of which others have before it.
    reach = K * (LONG // K - 1)
    whole = np.zeros(max(len(runs) - reach, 0), np.uint64)
    for begin in range(0, reach + 1, K):
        whole = mix(whole ^ runs[begin : begin + len(whole)])
    whole[owner[: len(whole)] != owner[reach:]] = np.iinfo(np.uint64).max
    long = minima(whole, LONG - 1)
    long = long[owner[long] == owner[long + reach]]
    long = long[np.argsort(whole[long], kind="stable")]
    again = (whole[long[1:]] == whole[long[:-1]]) & (owner[long[1:]] == owner[long[:-1]]) & (long[1:] - long[:-1] <= LONG)
    long = long[np.append(True, ~again)[: len(long)]]
    at, values = np.append(at, long), np.append(values, whole[long] | _LONG_RUN)
    order = np.argsort(values, kind="stable")
    at, values = at[order], values[order]
    return values, owner[at], at - run_begins[owner[at]]


def chain(x: np.ndarray, y: np.ndarray, words: np.ndarray | None = None, seeds: np.ndarray | None = None) -> list[list[int]]:
    """Chain stretches that begin at (x, y), sorted by x, so that both places grow.

    A stretch has its last seed `words` after its first (0 if not given), and `seeds` of them
    (1 if not given). Returns disjoint chains as lists of stretches. Where two are further
    apart than alignment looks, a new chain begins.
    """
    gap = 1 / GAP_WORDS_PER_SEED
    words = np.zeros(len(x), np.int64) if words is None else words
    places, ranks = np.unique(y + words, return_inverse=True)
    below = np.searchsorted(places, y).tolist()
    size = len(places)
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    score, before, waiting = [0.0] * len(x), [-1] * len(x), []
    own = (np.ones(len(x)) if seeds is None else seeds) - gap * words
    xs, ys, ends, ranks, own = x.tolist(), y.tolist(), words.tolist(), (ranks + 1).tolist(), own.tolist()
    for i, (at_x, at_y) in enumerate(zip(xs, ys)):
        # A stretch can be followed only by those that begin after its last seed.
        while waiting and waiting[0][0] < at_x:
            j = heapq.heappop(waiting)[1]
            entry, node = (score[j] + gap * (xs[j] + ys[j] + 2 * ends[j]) / 2, j), ranks[j]
            while node <= size:
                if entry > tree[node]:
                    tree[node] = entry
                node += node & -node
        best, node = (-np.inf, -1), below[i]
        while node:
            best = max(best, tree[node])
            node -= node & -node
        gained = best[0] - gap * (at_x + at_y) / 2
        score[i] = own[i] + max(gained, 0)
        if gained > 0:
            before[i] = best[1]
        heapq.heappush(waiting, (at_x + ends[i], i))
    used, chains = [False] * len(x), []
    for i in sorted(range(len(x)), key=lambda i: (-score[i], i)):
        found: list[int] = []
        while i >= 0 and not used[i]:
            if found and max(xs[found[-1]] - xs[i], ys[found[-1]] - ys[i]) - ends[i] > REACH:
                chains.append(found[::-1])
                found = []
            found.append(i)
            used[i], i = True, before[i]
        if found:
            chains.append(found[::-1])
    return chains


def stretches(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join matches of equal runs of K words that leave no word out between them.

    Returns where each stretch begins in both texts, sorted by x, the words from its first to
    its last match, and their number.
    """
    order = np.lexsort((x, y - x))
    x, y = x[order], y[order]
    new = np.ones(len(x), bool)
    new[1:] = (y[1:] - x[1:] != y[:-1] - x[:-1]) | (x[1:] - x[:-1] > K)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(x)) - 1
    by_x = np.lexsort((y[first], x[first]))
    first, last = first[by_x], last[by_x]
    return x[first], y[first], x[last] - x[first], last - first + 1


def align(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Align two sequences of word hashes from their beginnings.

    After a difference the nearest common run within REACH words is looked for; without one
    the alignment ends. Returns the equal runs as (place in a, place in b, words).
    """
    i = j = 0
    runs = []
    while True:
        step, begin = 64, i
        while i < len(a) and j < len(b):
            n = min(step, len(a) - i, len(b) - j)
            same = a[i : i + n] == b[j : j + n]
            run = n if same.all() else int(same.argmin())
            i, j = i + run, j + run
            if run < n:
                break
            step *= 2
        if i > begin:
            runs.append((begin, j - (i - begin), i - begin))
        near_a, near_b = a[i : i + REACH + _SYNC_WORDS], b[j : j + REACH + _SYNC_WORDS]
        rows, columns = len(near_a) - _SYNC_WORDS + 1, len(near_b) - _SYNC_WORDS + 1
        if rows <= 0 or columns <= 0:
            return runs
        same = near_a[:rows, None] == near_b[None, :columns]
        for k in range(1, _SYNC_WORDS):
            same &= near_a[k : k + rows, None] == near_b[None, k : k + columns]
        p, q = np.nonzero(same)
        if not len(p):
            return runs
        best = int(np.lexsort((np.abs(p - q), np.maximum(p, q)))[0])
        i, j = i + int(p[best]), j + int(q[best])


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two short sequences have in the same order, at most (Hyyrö's bit-parallel method)."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = left = (1 << len(a)) - 1
    for word in b.tolist():
        both = left & places.get(word, 0)
        left = (left + both | left - both) & every
    return len(a) - left.bit_count()


def alike(a: np.ndarray, b: np.ndarray, runs: list[tuple[int, int, int]], least_equal: float) -> list[tuple[int, int, int, int]]:
    """Parts of an alignment in which at least the share `least_equal` of the words is equal.

    An equal word gains 1, a differing one costs 1, and the parts with the highest scores are
    taken (Ruzzo and Tompa, 1999), so none runs on into other text for the sake of a few common
    words. A part with too few equal words is divided again at the cost at which every part
    that gains has enough. Returns (begin in a, end in a, begin in b, end in b).
    """
    gaps = [(0, 0)]
    for (x, y, n), (next_x, next_y, _) in zip(runs, runs[1:]):
        between_a, between_b = a[x + n : next_x], b[y + n : next_y]
        same = common_words(between_a, between_b) if min(len(between_a), len(between_b)) and len(between_a) + len(between_b) > 2 else 0
        gaps.append((same, max(len(between_a), len(between_b)) - same))
    dearest = least_equal / max(1 - least_equal, 1e-9)

    def parts(first: int, last: int, cost: float) -> list[tuple[int, int]]:
        # Each open part: its first and last run, and the total score before and after it.
        total, found = 0.0, []
        for k in range(first, last + 1):
            if k > first:
                total += gaps[k][0] - cost * gaps[k][1]
            part = (k, k, total, total + runs[k][2])
            total = part[3]
            while True:
                at = next((i for i in range(len(found) - 1, -1, -1) if found[i][2] < part[2]), -1)
                if at < 0 or found[at][3] >= part[3]:
                    break
                part = (found[at][0], k, found[at][2], part[3])
                del found[at:]
            found.append(part)
        return [part[:2] for part in found]

    def enough(first: int, last: int) -> bool:
        equal = sum(run[2] for run in runs[first : last + 1]) + sum(gap[0] for gap in gaps[first + 1 : last + 1])
        (x, y, _), (end_x, end_y, n) = runs[first], runs[last]
        return equal >= least_equal * max(end_x + n - x, end_y + n - y)

    chosen = []
    for first, last in parts(0, len(runs) - 1, min(1.0, dearest)):
        chosen += [(first, last)] if enough(first, last) else parts(first, last, dearest)
    return [(runs[i][0], runs[j][0] + runs[j][2], runs[i][1], runs[j][1] + runs[j][2]) for i, j in chosen]


def _packed(key: str, keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each run of equal keys, with the run's part of each column as bytes.

    The first bytes of all its numbers come first, then their second bytes, and so on: sorted
    and small numbers then compress well on their way to other tasks.
    """
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    cuts = np.append(begins, len(keys)).tolist()
    arrays = [pa.array(keys[begins].astype(np.int32))]
    for column in columns.values():
        planes = column.view(np.uint8).reshape(len(column), column.itemsize)
        arrays.append(pa.array([planes[a:b].T.tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, [key, *columns])


def _unpacked(rows: pa.Table, *columns: tuple[str, type]) -> list[np.ndarray]:
    out = []
    for name, kind in columns:
        parts = [np.frombuffer(part, np.uint8).reshape(np.dtype(kind).itemsize, -1).T for part in rows[name].to_pylist()]
        out.append(np.concatenate(parts).reshape(-1).view(kind) if parts else np.zeros(0, kind))
    return out


def _match_groups(docs: np.ndarray, places: np.ndarray, partners: np.ndarray, partner_places: np.ndarray, groups: int) -> pa.RecordBatch:
    """Matches packed by a group that holds all of a pair of texts."""
    pair = mix(docs.view(np.uint64) ^ mix(partners.view(np.uint64))) % np.uint64(groups)
    order = np.argsort(pair, kind="stable")
    columns = {"docs": docs, "places": places, "partners": partners, "partner_places": partner_places}
    return _packed("number", pair[order], **{name: column[order] for name, column in columns.items()})


def _seed_rows(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Seeds packed by groups, and matches with a frequent seed's first text."""
    for batch in text_blocks(batches, most_bytes=SEEDED_BYTES):
        values, rows, places = seeds(batch.column("text"))
        docs, places = batch.column("doc_id").to_numpy()[rows], places.astype(np.int32)
        begins = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
        counts = np.diff(np.append(begins, len(values)))
        passed_on = np.ones(len(values), bool)
        found = []
        for begin, end in zip(begins[counts >= FREQUENT].tolist(), (begins + counts)[counts >= FREQUENT].tolist()):
            first = begin + int(np.lexsort((places[begin:end], docs[begin:end]))[0])
            others = begin + np.flatnonzero(docs[begin:end] != docs[first])
            passed_on[others] = False
            found.append((docs[others], places[others], np.full(len(others), docs[first]), np.full(len(others), places[first])))
        part = mix(values) % np.uint64(groups)
        order = np.argsort(part[passed_on], kind="stable")
        order = np.flatnonzero(passed_on)[order]
        yield _with_columns(_packed("number", part[order], seeds=values[order], docs=docs[order], places=places[order]))
        if found:
            yield _with_columns(_match_groups(*(np.concatenate(column) for column in zip(*found)), groups))


_SEED_COLUMNS = ["number", "seeds", "docs", "places", "partners", "partner_places"]


def _with_columns(rows: pa.RecordBatch) -> pa.RecordBatch:
    """The rows with all of _SEED_COLUMNS, null where they have none."""
    missing = pa.nulls(len(rows), pa.binary())
    return pa.RecordBatch.from_arrays([rows[name] if name in rows.schema.names else missing for name in _SEED_COLUMNS], _SEED_COLUMNS)


def _match_rows(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Matches of each seed's places with its first place in the corpus."""
    columns = ["number", "docs", "places", "partners", "partner_places"]
    for part in _runs(batches, "number"):
        matched = part["seeds"].is_null()
        if part["seeds"].null_count:
            yield from part.filter(matched).select(columns).to_batches()
        values, docs, places = _unpacked(part.filter(part["seeds"].is_valid()), ("seeds", np.uint64), ("docs", np.int64), ("places", np.int32))
        order = np.argsort(values, kind="stable")
        values = values[order]
        new = np.append(True, values[1:] != values[:-1])[: len(values)]
        shared = ~(new & np.append(new[1:], True)[: len(values)])
        order, values = order[shared], values[shared]
        order = order[np.lexsort((places[order], docs[order], values))]
        docs, places = docs[order], places[order]
        new = np.append(True, values[1:] != values[:-1])[: len(values)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
        later = np.flatnonzero(docs != docs[first])
        # A long run counts as its first and its last K words.
        long = later[values[later] & _LONG_RUN > 0]
        further = np.repeat(np.array([0, LONG - K], np.int32), [len(later), len(long)])
        later = np.append(later, long)
        if len(later):
            yield _match_groups(docs[later], places[later] + further, docs[first[later]], places[first[later]] + further, groups)


_CHAIN = {
    **dict.fromkeys(["doc_id", "partner_id"], pa.int64()),
    "stretches": pa.binary(),
    "blocks": pa.list_(pa.int32()),
    "partner_blocks": pa.list_(pa.int32()),
}


def _blocks_around(begins: np.ndarray, ends: np.ndarray) -> list[int]:
    """Blocks of a text's words outside of stretches: between them, and beyond the first and the last."""
    low = np.maximum(np.append(begins[0] - MARGIN - REACH, ends[:-1]), 0)
    high = np.append(begins, ends[-1] + MARGIN + REACH)
    low = np.append(low, ends[-1])
    return sorted({block for a, b in zip(low.tolist(), high.tolist()) if a < b for block in range(a // BLOCK_WORDS, (b - 1) // BLOCK_WORDS + 1)})


def _neighbours(begin: int, end: int, other: tuple[int, int]) -> bool:
    """Whether a chain begins so near to the end of another that both may be of one passage."""
    return abs(begin - other[0]) <= 2 * MARGIN and abs(end - other[1]) <= 2 * MARGIN


def _wide_chains(x: np.ndarray, y: np.ndarray, min_words: int) -> Iterator[np.ndarray]:
    """Chains of a pair's matches, each as its stretches, that with their margins may be part of a passage long enough."""
    x, y, words, n = stretches(x, y)
    groups: list[list[np.ndarray]] = []
    for found in sorted(chain(x, y, words, n), key=lambda found: found[0]) if len(x) > 1 else [[0]]:
        own = np.stack([x[found], y[found], words[found] + K])
        # An insertion can make two stretches share some words; the later one has them.
        own[2, :-1] = np.minimum(own[2, :-1], np.diff(own[:2]).min(0))
        begin = own[:2, 0].tolist()
        group = next((g for g in reversed(groups) if _neighbours(*begin, (g[-1][:2, -1] + g[-1][2, -1]).tolist())), None)
        if group is None:
            groups.append([own])
        else:
            group.append(own)
    for group in groups:
        begins = np.min([own[:2, 0] for own in group], 0)
        ends = np.max([own[:2, -1] + own[2, -1] for own in group], 0)
        if (ends - begins).min() + 2 * MARGIN >= min_words:
            yield from group


def _chain_rows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Chains of each pair of texts with the blocks of words that alignment needs."""
    rows: list[tuple] = []

    def chained() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), _CHAIN.values())], list(_CHAIN))

    near = K + 2 * MARGIN
    for group in _runs(batches, "number"):
        docs, places, partners, partner_places = _unpacked(group, ("docs", np.int64), ("places", np.int32), ("partners", np.int64), ("partner_places", np.int32))
        x, y = places.astype(np.int64), partner_places.astype(np.int64)
        linked = np.zeros(len(docs), bool)
        # Most pairs share but a phrase here and there. A passage has matches near each other in both texts.
        for order in (np.lexsort((x, y - x, partners, docs)), np.lexsort((x, partners, docs))):
            a, b = order[:-1], order[1:]
            linked[a] |= (docs[a] == docs[b]) & (partners[a] == partners[b]) & (np.abs(x[b] - x[a]) <= near) & (np.abs(y[b] - y[a]) <= near)
        docs, partners, x, y, linked = docs[order], partners[order], x[order], y[order], linked[order]
        cuts = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (partners[1:] != partners[:-1])))
        wide = np.logical_or.reduceat(linked, cuts) if min_words > near else np.ones(len(cuts), bool)
        for begin, end in zip(cuts[wide].tolist(), np.append(cuts[1:], len(docs))[wide].tolist()):
            for own in _wide_chains(x[begin:end], y[begin:end], min_words):
                blocks = [_blocks_around(own[side], own[side] + own[2]) for side in (0, 1)]
                rows.append((int(docs[begin]), int(partners[begin]), own.astype(np.int32).T.tobytes(), *blocks))
            if len(rows) >= 10_000:
                yield chained()
                rows.clear()
    if rows:
        yield chained()


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        words, begins = word_hashes(batch.column("text"))
        words = (words >> np.uint64(32)).astype(np.uint32)
        ids, blocks, contents = [], [], []
        for doc, wanted, begin, end in zip(batch.column("doc_id").to_pylist(), batch.column("blocks").to_pylist(), begins[:-1].tolist(), begins[1:].tolist()):
            for block in wanted:
                at = begin + block * BLOCK_WORDS
                if at < end:
                    ids.append(doc)
                    blocks.append(block)
                    contents.append(words[at : min(at + BLOCK_WORDS, end)].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(blocks, pa.int32()), pa.array(contents, pa.binary())], ["text_id", "block", "words"])


def _sequence(blocks: list[tuple[int, bytes]], begins: np.ndarray, words: np.ndarray) -> tuple[int, np.ndarray]:
    """Where a text's part around a chain begins, and its words.

    Words in stretches are known only to be equal, so numbers above all hashes stand for them.
    """
    low = min([begins[0], *(block * BLOCK_WORDS for block, _ in blocks[:1])])
    ends = [block * BLOCK_WORDS + len(content) // 4 for block, content in blocks[-1:]]
    out = np.zeros(max([begins[-1] + words[-1], *ends]) - low, np.uint64)
    for block, content in blocks:
        at = block * BLOCK_WORDS - low
        out[at : at + len(content) // 4] = np.frombuffer(content, np.uint32)
    number = 1 << 32
    for begin, n in zip((begins - low).tolist(), words.tolist()):
        out[begin : begin + n] = np.arange(number, number + n, dtype=np.uint64)
        number += n
    return int(low), out


def _aligned_rows(batches: Iterator[pa.RecordBatch], least_equal: float) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "partner_id", "begin", "end"]
    rows: list[tuple] = []
    for one in _runs(batches, "chain"):
        one = one.to_pylist()
        head = next(row for row in one if row["side"] == 2)
        own = np.frombuffer(head["words"], np.int32).reshape(-1, 3).astype(np.int64)
        texts, starts = [], []
        for side in (0, 1):
            start, text = _sequence(sorted((row["block"], row["words"]) for row in one if row["side"] == side), own[:, side], own[:, 2])
            texts.append(text)
            starts.append(start)
        x, y = int(own[0, 0]) - starts[0], int(own[0, 1]) - starts[1]
        back = [(x - i - n, y - j - n, n) for i, j, n in reversed(align(texts[0][:x][::-1], texts[1][:y][::-1]))]
        ahead = [(x + i, y + j, n) for i, j, n in align(texts[0][x:], texts[1][y:])]
        for begin, end, _, _ in alike(*texts, back + ahead, least_equal):
            rows.append((head["doc_id"], head["partner_id"], starts[0] + begin, starts[0] + end))
        if len(rows) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def _islands(spans: DataFrame, gap: int, *within: str) -> DataFrame:
    """Number the spans of a document, or of a document `within` other columns, so that those at most `gap` words apart share an `island`."""
    order = Window.partitionBy("doc_id", *within).orderBy("begin", "end", "partner_id")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return spans.withColumn("_new", F.coalesce((F.col("begin") > reached + gap).cast("int"), F.lit(1))).withColumn("island", F.sum("_new").over(order)).drop("_new")


def repeated_passages(docs: DataFrame, min_words: int = 50, least_equal: float = 0.75) -> DataFrame:
    """Passages of at least `min_words` words that a text shares with texts of smaller `doc_id`.

    Returns `doc_id`, `begin` and `end` (places of words, from 0, end excluded), and
    `partner_id`, the smallest document that has part of it (of a passage in very many texts
    another early one). Words are runs without ASCII white space, A-Z lowered. Of a passage in
    several texts, the one with the smallest id counts as the original and isn't returned itself.

    Passages may have small edits, as long as the share `least_equal` of their words is equal
    and they share seeds. They surely do if K + WINDOW - 1 = 7 words in a row are equal between
    edits. Where edits stand at random, more than nine in ten passages of 60 words are found if
    four fifths of their words are equal, also if an earlier text has a third of the passage;
    below that the share falls, to 88 % with 76 % equal words. What several texts share in parts,
    but none at a length of `min_words`, is no passage.

    Rows with a null `doc_id`, null and short texts have no passages; rows that share an id don't
    match each other.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = _texts(docs.where("doc_id is not null"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.repartition(tasks, "number").sortWithinPartitions("number")

    found = texts.mapInArrow(partial(_seed_rows, groups=tasks), "number int, seeds binary, docs binary, places binary, partners binary, partner_places binary")
    matches = grouped(found).mapInArrow(partial(_match_rows, groups=tasks), "number int, docs binary, places binary, partners binary, partner_places binary")
    chains = grouped(matches).mapInArrow(partial(_chain_rows, min_words=min_words), "doc_id long, partner_id long, stretches binary, blocks array<int>, partner_blocks array<int>")
    chains = chains.withColumn("chain", F.xxhash64("doc_id", "partner_id", "stretches")).checkpoint()

    wanted = chains.select("chain", F.lit(0).alias("side"), F.col("doc_id").alias("text_id"), F.explode("blocks").alias("block")).union(
        chains.select("chain", F.lit(1), "partner_id", F.explode("partner_blocks"))
    )
    by_text = wanted.groupBy("text_id").agg(F.collect_set("block").alias("blocks"))
    contents = texts.join(by_text, F.col("doc_id") == F.col("text_id")).select("doc_id", "text", "blocks")
    contents = contents.mapInArrow(_block_rows, "text_id long, block int, words binary")
    heads = chains.select("chain", F.lit(2).alias("side"), F.lit(None).cast("int").alias("block"), F.col("stretches").alias("words"), "doc_id", "partner_id")
    parts = heads.unionByName(wanted.join(contents, ["text_id", "block"]).select("chain", "side", "block", "words"), allowMissingColumns=True)
    aligned = (
        parts.repartition(tasks, "chain").sortWithinPartitions("chain")
        .mapInArrow(partial(_aligned_rows, least_equal=least_equal), "doc_id long, partner_id long, begin long, end long")
    )
    # Texts that share less may widen a passage where they overlap with it, but make none together.
    each = _islands(aligned, 1, "partner_id").groupBy("doc_id", "partner_id", "island").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    passages = _islands(each.drop("island"), -K).groupBy("doc_id", "island").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("partner_id").alias("partner_id"), F.max(F.col("end") - F.col("begin")).alias("_words")
    )
    return passages.where(F.col("_words") >= min_words).select("doc_id", "begin", "end", "partner_id")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut passages (`doc_id`, `begin`, `end`) out of `text`; a text that they fill leaves with its row.

    Columns stay as they are, but for `n_chars`, if there is one, which is counted anew. Texts
    that share an id stay whole, as it doesn't say whose passages are meant.
    """
    column = free_name(docs, "spans")
    unique = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n = 1").select("doc_id")
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias(column)).join(unique, "doc_id", "left_semi")
    marked = docs.join(spans, "doc_id", "left").select(*docs.columns, column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            columns = {name: batch.column(name) for name in batch.schema.names}
            wanted = columns.pop(column)
            touched = np.flatnonzero(wanted.is_valid().to_numpy(zero_copy_only=False))
            if len(touched):
                data, begins = text_buffers(batch.column("text"))
                starts, word_begins = word_places(batch.column("text"))
                texts, kept = batch.column("text").to_pylist(), np.ones(len(batch), bool)
                for row in touched.tolist():
                    own = starts[word_begins[row] : word_begins[row + 1]].tolist() + [int(begins[row + 1])]
                    at, parts = int(begins[row]), []
                    for span in wanted[row].as_py():
                        parts.append(data[at : own[span["begin"]]].tobytes())
                        at = max(at, own[min(span["end"], len(own) - 1)])
                    left = b"".join([*parts, data[at : begins[row + 1]].tobytes()])
                    texts[row], kept[row] = left.decode(), bool(left.split())
                columns["text"] = pa.array(texts, batch.column("text").type)
                if "n_chars" in columns:
                    counts = columns["n_chars"].to_pylist()
                    for row in touched.tolist():
                        counts[row] = len(texts[row])
                    columns["n_chars"] = pa.array(counts, columns["n_chars"].type)
                yield pa.RecordBatch.from_pydict(columns).filter(pa.array(kept))
            else:
                yield pa.RecordBatch.from_pydict(columns)

    return marked.mapInArrow(cut, docs.schema)
