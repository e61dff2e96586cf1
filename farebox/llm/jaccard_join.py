"""Link near-duplicate texts: an exact join by the Jaccard distance of their shingle sets.

The distance obeys the triangle inequality, so the space can be cut into regions around
pivots and joined region by region, as long as a set near a border is copied into every
region in which a partner could lie.

1. Whole sets are poor pivots at first: unrelated texts are all at distance 1 from each
   other. Single shingles serve instead. A set belongs to the region of its first shingle in
   a global order, rare ones first. A partner within distance d lacks at most the share d of
   its shingles, so its region is that of one of the first d * n + 1 shingles: the window into
   which the set is copied.
2. Regions that share their first set are merged into one cell, so a set lands in few cells.
   A bitmap of each set bounds distances from below; sets without a possible partner leave.
3. Cells are joined by exact distances. A large cell is cut again, now around sets as pivots:
   each set goes to its nearest pivot, and to any other that is at most 2 * d further away.

Equal sets are one node throughout. Only links that connect something new are emitted, never
all pairs of a group, and the result is the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import distinct_per_text, mix, shingle_hashes, text_blocks, word_hashes
from farebox.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
#: Sets are linked when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Shingles whose frequency steers the order of pivots. The order never changes the result.
FREQUENT_SHINGLES = 200_000
#: Sets joined in one task; larger cells are dealt out in pairs of blocks.
CELL_SETS = 8_192
_LEAF_SETS = 64


def shingle_sets(texts: pa.Array, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of k words, hashed and in ascending order, and where each text's begin."""
    return distinct_per_text(*shingle_hashes(*word_hashes(texts), k))


def identity(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have equal names."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)))])
    return mix(sums[begins[1:]] - sums[begins[:-1]] + np.diff(begins).astype(np.uint64)).view(np.int64)


def bitmap(values: np.ndarray) -> bytes:
    """Parity of the set's members per hash bucket, two or more buckets for each.

    Two sets differ in at least as many members as their bitmaps differ in bits.
    """
    bits = max(64, 1 << max(2 * len(values) - 1, 0).bit_length())
    counts = np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool), bitorder="little").tobytes()


def _may_link(i: int, sizes: np.ndarray) -> int:
    """End of the sets from i on, in ascending size, that aren't too large to link with set i."""
    return int(np.searchsorted(sizes, sizes[i] * 100 / PERCENT + 1e-9, "right"))


def possible_partners(sizes: np.ndarray, bitmaps: list[bytes]) -> np.ndarray:
    """Which of the sets, in ascending size, have another that their bitmaps allow to link."""
    found = np.zeros(len(sizes), bool)
    widths = np.array([len(b) for b in bitmaps])
    for width in np.unique(widths):
        # Those of this width, and those twice as wide, folded; a link never spans more.
        near = np.flatnonzero((widths == width) | (widths == 2 * width))
        if len(near) < 2:
            continue
        rows = np.zeros((len(near), width // 8), np.uint64)
        for row, i in enumerate(near):
            words = np.frombuffer(bitmaps[i], np.uint64)
            rows[row] = words if widths[i] == width else words[: width // 8] ^ words[width // 8 :]
        own = sizes[near]
        for row in range(len(near) - 1):
            end = _may_link(row, own)
            if end > row + 1:
                differ = np.bitwise_count(rows[row + 1 : end] ^ rows[row]).sum(1, dtype=np.int64)
                hit = differ * (100 + PERCENT) <= (100 - PERCENT) * (own[row + 1 : end] + own[row])
                if hit.any():
                    found[near[row]] = True
                    found[near[row + 1 : end][hit]] = True
    return found


class Region:
    """Exact links among sets, in ascending size, as a union-find forest."""

    def __init__(self, values: np.ndarray, begins: np.ndarray):
        known, self.members = np.unique(values, return_inverse=True)
        self.begins, self.sizes = begins, np.diff(begins)
        self.mark = np.zeros(len(known), np.int32)
        self.root = np.arange(len(self.sizes))

    def link(self) -> np.ndarray:
        """The first linked set of each set's component."""
        self._join(np.arange(len(self.sizes)), self.members, self.begins)
        return self.root

    def _unite(self, i: int, others: np.ndarray) -> None:
        roots = np.unique(np.append(self.root[others], self.root[i]))
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]

    def _overlaps(self, i: int, members: np.ndarray, begins: np.ndarray) -> np.ndarray:
        own = self.members[self.begins[i] : self.begins[i + 1]]
        self.mark[own] = 1
        out = np.add.reduceat(self.mark[members], begins)
        self.mark[own] = 0
        return out

    def _linked(self, i: int, rows: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        return rows[100 * overlaps >= PERCENT * (self.sizes[rows] + self.sizes[i] - overlaps)]

    def _join(self, rows: np.ndarray, members: np.ndarray, begins: np.ndarray) -> None:
        """`members` and `begins` hold the sets of `rows`."""
        if len(rows) > _LEAF_SETS and self._divide(rows, members, begins):
            return
        own, roots = self.sizes[rows], self.root
        for at in range(len(rows) - 1):
            end = _may_link(at, own)
            if end == at + 1 or (roots[rows[at + 1 : end]] == roots[rows[at]]).all():
                continue
            overlaps = self._overlaps(rows[at], members[begins[at + 1] : begins[end]], begins[at + 1 : end] - begins[at + 1])
            self._unite(rows[at], self._linked(rows[at], rows[at + 1 : end], overlaps))

    def _divide(self, rows: np.ndarray, members: np.ndarray, begins: np.ndarray) -> bool:
        """Join the Voronoi regions of a few distant pivots; false if they'd hardly be smaller."""
        distances, pivot = [], len(rows) // 2
        for _ in range(6):
            overlaps = self._overlaps(rows[pivot], members, begins[:-1])
            self._unite(rows[pivot], self._linked(rows[pivot], rows, overlaps))
            distances.append(1 - overlaps / (self.sizes[rows] + self.sizes[rows[pivot]] - overlaps))
            pivot = int(np.minimum.reduce(distances).argmax())
        nearest = np.minimum.reduce(distances)
        window = 2 * (1 - PERCENT / 100) + 1e-9
        regions = [np.flatnonzero(distance <= nearest + window) for distance in distances]
        if sum(len(region) ** 2 for region in regions) > 0.7 * len(rows) ** 2:
            return False
        for region in regions:
            sizes = np.diff(begins)[region]
            inside = np.concatenate([members[begins[r] : begins[r + 1]] for r in region])
            self._join(rows[region], inside, np.concatenate([[0], np.cumsum(sizes)]))
        return True


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows that share a key, from batches sorted by it."""
    open_parts: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if open_parts and open_parts[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(open_parts)
            open_parts = []
        for begin, end in zip(cuts, cuts[1:]):
            open_parts.append(batch.slice(begin, end - begin))
            if end < len(keys):
                yield pa.Table.from_batches(open_parts)
                open_parts = []
    if open_parts:
        yield pa.Table.from_batches(open_parts)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def frequent_shingles(docs: DataFrame, most: int = FREQUENT_SHINGLES) -> np.ndarray:
    """Shingles that stand out in some part of the corpus, the rarest first.

    A shingle that is frequent overall is frequent in some part, so each part names its own
    and the counts are added up. `most` bounds what tasks keep in memory.
    """

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            values, counts = np.unique(shingle_sets(batch.column("text"))[0], return_counts=True)
            often = counts >= max(6, len(batch) // 500)
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    rows = _texts(docs).mapInArrow(frequent, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = rows.orderBy(F.desc("n"), "shingle").limit(most).toPandas()
    return found["shingle"].to_numpy(np.int64)[::-1].view(np.uint64)


def _profiles(docs: DataFrame) -> DataFrame:
    """Per document its set's size and name, and its bitmap."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            values, begins = shingle_sets(batch.column("text"))
            bitmaps = [bitmap(values[begin:end]) for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(begins)), pa.array(identity(values, begins)), pa.array(bitmaps, pa.binary())],
                ["doc_id", "n_shingles", "node", "bitmap"],
            )

    return _texts(docs).mapInArrow(profile, "doc_id long, n_shingles long, node long, bitmap binary")


def _windows(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(pivot, node) for every pivot in the window of each document's set.

    Pivots keep their upper 48 bits, as zeros beside each other take little room in a shuffle.
    Two that become equal only add sets to compare.
    """
    order = np.argsort(frequent)
    by_value, place = frequent[order], order

    def window_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            values, begins = shingle_sets(batch.column("text"))
            at = np.minimum(np.searchsorted(by_value, values), max(len(by_value) - 1, 0))
            common = by_value[at] == values if len(by_value) else np.zeros(len(values), bool)
            pivots = []
            for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
                own, often = values[begin:end], common[begin:end]
                window = (end - begin) * (100 - PERCENT) // 100 + 1 if end > begin else 0
                rare = own[~often]
                if len(rare) < window:
                    rare = np.concatenate([rare, own[often][np.argsort(place[at[begin:end][often]], kind="stable")]])
                pivots.append(rare[:window])
            ends = np.cumsum([0] + [len(p) for p in pivots])
            short = np.concatenate(pivots) >> np.uint64(16) << np.uint64(16)
            windows = pa.ListArray.from_arrays(ends.astype(np.int32), short.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(identity(values, begins)), windows], ["node", "pivots"])

    return _texts(docs).mapInArrow(window_of, "node long, pivots array<long>").select(F.explode("pivots").alias("pivot"), "node")


def _cells(windows: DataFrame) -> DataFrame:
    """(cell, node) for every node that shares a pivot with another; a cell is named by the first node of its regions."""
    shared = windows.groupBy("pivot").agg(F.min("node").alias("cell"), F.max("node").alias("last")).where("cell <> last").select("pivot", "cell")
    return windows.join(shared, "pivot").groupBy("cell", "node").agg(F.lit(1).alias("_")).select("cell", "node")


def _dealt_out(cells: DataFrame) -> DataFrame:
    """Split cells of more than CELL_SETS nodes so that any two nodes still meet in some part."""
    large = cells.groupBy("cell").count().where(F.col("count") > CELL_SETS)
    parts = F.coalesce(F.ceil(F.col("count") * 2 / CELL_SETS), F.lit(1)).cast("int")
    block = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (other != F.col("block")) | (F.col("parts") == 1))
    pair = F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other"))
    return (
        cells.join(large, "cell", "left").withColumn("parts", parts).withColumn("block", block)
        .select("cell", "node", "block", "parts", F.explode(others).alias("other"))
        .select(F.when(F.col("parts") == 1, F.col("cell")).otherwise(pair).alias("cell"), "node")
    )


def _keep_possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells, nodes, docs = [], [], []
    for cell in _runs(batches, "cell"):
        cell = cell.sort_by([("n_shingles", "ascending"), ("node", "ascending")]) if len(cell) > 1 else cell
        keep = np.flatnonzero(possible_partners(cell["n_shingles"].to_numpy(), cell["bitmap"].to_pylist()))
        if len(keep):
            cells.append(np.full(len(keep), cell["cell"][0].as_py()))
            nodes.append(cell["node"].to_numpy()[keep])
            docs.append(cell["doc_id"].to_numpy()[keep])
        if len(cells) >= 2_000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (cells, nodes, docs)], ["cell", "node", "doc_id"])
            cells, nodes, docs = [], [], []
    if cells:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (cells, nodes, docs)], ["cell", "node", "doc_id"])


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        values, begins = shingle_sets(batch.column("text"))
        sets = [values[b:e].tobytes() for b, e in zip(begins[:-1].tolist(), begins[1:].tolist())]
        yield pa.RecordBatch.from_arrays([batch.column("cells"), batch.column("node"), pa.array(sets, pa.binary())], ["cells", "node", "members"])


def _links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for cell in _runs(batches, "cell"):
        sets = [np.frombuffer(members, np.uint64) for members in cell["members"].to_pylist()]
        nodes, order = cell["node"].to_numpy(), np.argsort([len(s) for s in sets], kind="stable")
        sets, nodes = [sets[i] for i in order], nodes[order]
        root = Region(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])).link()
        linked = np.flatnonzero(root != np.arange(len(root)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (`a`, `b`); the root is the component's smallest node.

    Every round hangs each node's neighbours on their smallest one, first the larger
    neighbours, then the smaller (Kiveris et al., 2014); the number of rounds grows with the
    logarithm of the largest component.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ordered = lambda edges: edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = ordered(links).checkpoint(), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        joined = hung.join(least, "a")
        edges = ordered(joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document `doc_id`, `n_shingles` and `component_id`, the smallest id reachable by links.

    Words are runs without ASCII white space, A-Z lowered; a text with fewer than five has
    its whole sequence as its only shingle. Null texts and texts without words have none and
    are linked with nothing, not even each other. Other columns are ignored. Repeated ids
    are repeated in the result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    profiles = _profiles(docs).checkpoint()
    filled = profiles.where("n_shingles > 0")
    nodes = filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("bitmap").alias("bitmap"))
    # Windows are worked out from the texts whenever they are read, as keeping them takes much disk.
    cells = _cells(_windows(docs, frequent_shingles(docs))).checkpoint()
    cells = _dealt_out(cells).join(nodes, "node")
    possible = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_keep_possible, "cell long, node long, doc_id long")
    wanted = possible.groupBy("doc_id", "node").agg(F.collect_set("cell").alias("cells")).withColumnRenamed("doc_id", "_id")
    texts = _texts(docs).join(wanted, F.col("doc_id") == F.col("_id")).select("cells", "node", "text")
    sets = texts.mapInArrow(_sets_of, "cells array<long>, node long, members binary")
    sets = sets.select(F.explode("cells").alias("cell"), "node", "members")
    links = sets.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links_of, "a long, b long")
    components = connected_components(links)
    # A document's class: its component, or its node if that has no link, or itself if it's empty.
    rows = profiles.select("doc_id", "n_shingles", "node").join(components, "node", "left")
    rows = rows.withColumn("class", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))).checkpoint()
    first = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    # Dealt out apart from the rows, so that adaptive execution can split a large class in the join.
    first = first.where("n > 1").select("class", "first").repartition("first")
    return rows.join(first, "class", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
