"""Mix overlapping sources to target weights by minimum-cost flow.

Documents that belong to the same set of sources are interchangeable, so they are added up
to one row per set. Each set can supply its words once for nothing, and again at a cost
that rises with every repetition; each source wants its quota. The cheapest flow fills the
quotas with as little repetition as possible. Documents are then taken in a seeded random
order, found from sums over hash ranges, so no task has to hold a whole source.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import ensure_checkpoint_dir

HASH_RANGES = 1 << 16
BLOCK_RANGES = 1 << 8
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: Mapping[str | None, int], weights: Sequence[float] = WEIGHTS, most: float = 3) -> dict[str | None, float]:
    """Share the sum of all sizes by weight, none above `most` times its own size.

    Sources take the weights in turn, by code point, null last. What a source can't take
    is shared again among the others.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {name: 0.0 for name in names}
    rest, free = float(sum(sizes.values())), [name for name in names if sizes[name] > 0]
    while free:
        unit = rest / sum(weight[name] for name in free)
        full = [name for name in free if unit * weight[name] > most * sizes[name]]
        if not full:
            return targets | {name: unit * weight[name] for name in free}
        for name in full:
            targets[name] = float(most * sizes[name])
            rest -= targets[name]
        free = [name for name in free if name not in full]
    return targets


def route(supply: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], most: int = 3) -> list[list[int]]:
    """Fill quotas from groups of documents with as few repetitions as possible.

    Group g holds supply[g] words, may be used up to `most` times, and serves the sources
    in members[g]. Every further use costs more than the one before, the same for all
    groups, so flow is raised to its maximum with one use allowed, then with two, and so
    on; each step keeps the cost minimal. Returns the words that go from each group to each
    of its sources.
    """
    flow = [[0] * len(sources) for sources in members]
    users: dict[int, list[tuple[int, int]]] = {}
    for g, sources in enumerate(members):
        for k, s in enumerate(sources):
            users.setdefault(s, []).append((g, k))
    need = list(quotas)
    for use in range(1, most + 1):
        left = [use * supply[g] - sum(flow[g]) for g in range(len(supply))]
        while True:
            # Breadth first from groups with words left, over sources, back along flow that could move.
            came: dict[tuple[str, int], tuple | None] = {("group", g): None for g, x in enumerate(left) if x > 0}
            queue, goal = deque(came), None
            while queue and goal is None:
                kind, at = node = queue.popleft()
                if kind == "group":
                    steps = [(("source", s), (at, k, 1)) for k, s in enumerate(members[at])]
                else:
                    steps = [(("group", g), (g, k, -1)) for g, k in users[at] if flow[g][k] > 0]
                for after, arc in steps:
                    if after not in came:
                        came[after] = (node, arc)
                        queue.append(after)
                        if after[0] == "source" and need[after[1]] > 0:
                            goal = after
                            break
            if goal is None:
                break
            arcs, node = [], goal
            while came[node] is not None:
                node, arc = came[node]
                arcs.append(arc)
            amount = min([need[goal[1]], left[node[1]]] + [flow[g][k] for g, k, sign in arcs if sign < 0])
            for g, k, sign in arcs:
                flow[g][k] += sign * amount
            need[goal[1]] -= amount
            left[node[1]] -= amount
    return flow


def mix_sources(docs: DataFrame, quotas: Mapping[str | None, float], most: int = 3, seed: int = 0) -> DataFrame:
    """How many words a mix takes from each document.

    `docs` has `doc_id`, `size` (words) and `sources` (array<string>, every source that a
    document belongs to; null and repeated members are allowed). Returns these and `taken`
    (long): whole uses of the document, up to `most`, except for the one document of each
    set of sources at which its share is reached, which counts with the words still missing.
    The same seed gives the same mix however the table is partitioned. Documents of sources
    without a quota and empty documents are taken 0 times. Sets of sources must be few
    enough to list on the driver; documents may be any number.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    order = F.xxhash64(F.lit(seed), "doc_id")
    keyed = docs.select(
        "doc_id", "size", "sources",
        F.to_json(F.array_sort(F.array_distinct("sources"))).alias("_group"),
        order.alias("_order"),
        F.pmod(F.shiftrightunsigned(order, 24), F.lit(HASH_RANGES)).alias("_range"),
    )
    ranges = keyed.groupBy("_group", "_range").agg(F.sum("size").alias("words"), F.first("sources").alias("sources")).checkpoint()
    groups = ranges.groupBy("_group").agg(F.sum("words").alias("words"), F.first("sources").alias("sources")).collect()

    names = list(quotas)
    members = [[names.index(s) for s in dict.fromkeys(g["sources"] or []) if s in quotas] for g in groups]
    flow = route([g["words"] for g in groups], members, [round(quotas[name]) for name in names], most)
    shares = []
    for group, out in zip(groups, flow):
        uses, rest = divmod(sum(out), group["words"]) if group["words"] else (0, 0)
        shares.append((group["_group"], uses, rest))
    share = spark.createDataFrame(shares, "_group string, _uses long, _rest long")

    def reached(sums: DataFrame, place: str) -> DataFrame:
        """Where each set's sums, in order, reach its `_missing` words, and how many of them are missing there."""
        before = F.sum("words").over(Window.partitionBy("_group").orderBy(place)) - F.col("words")
        return sums.withColumn("_missing", F.col("_missing") - before).where("_missing > 0 and _missing <= words").drop("words")

    # First the block of ranges, then the range in it, so that no window is longer than BLOCK_RANGES.
    blocks = ranges.select("_group", "_range", "words", F.floor(F.col("_range") / BLOCK_RANGES).alias("_block"))
    sums = blocks.groupBy("_group", "_block").agg(F.sum("words").alias("words"))
    block = reached(sums.join(F.broadcast(share.select("_group", F.col("_rest").alias("_missing"))), "_group"), "_block")
    cut = reached(blocks.join(F.broadcast(block), ["_group", "_block"]), "_range").select("_group", F.col("_range").alias("_cut"), "_missing")
    # One row per set of sources.
    plan = share.join(cut, "_group", "left").checkpoint()
    rows = keyed.join(F.broadcast(plan), "_group", "left")
    at_cut = F.col("_range") == F.col("_cut")
    in_order = Window.partitionBy("_group").orderBy("_order", "doc_id", "size")
    missing = F.col("_missing") - (F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    split = rows.where(at_cut).withColumn("_more", F.least(F.greatest(missing, F.lit(0)), F.col("size")))
    others = rows.where(~F.coalesce(at_cut, F.lit(False))).withColumn(
        "_more", F.when(F.col("_range") < F.col("_cut"), F.col("size")).otherwise(F.lit(0))
    )
    taken = F.col("_uses") * F.col("size") + F.col("_more")
    return split.unionByName(others).select("doc_id", "size", "sources", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """Mix a table of documents by its `source` column, as `share_out` weighs the sources.

    Returns per row `doc_id`, `size`, `source_size`, `target` (its source's) and `taken`. Null
    texts have size 0. A null source is a source like any other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size")).checkpoint()
    totals = {row["source"]: row["size"] for row in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = share_out(totals, weights)
    mixed = mix_sources(sizes.withColumn("sources", F.array("source")), targets, seed=seed)
    about = docs.sparkSession.createDataFrame(
        [(name, totals[name], target) for name, target in targets.items()], "source string, source_size long, target double"
    )
    mixed = mixed.withColumn("source", F.col("sources")[0])
    return mixed.join(F.broadcast(about), mixed["source"].eqNullSafe(about["source"])).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
