"""Merge conversations that begin with the same turns into a trie, and measure what sharing saves.

1. A turn becomes a record of fixed size, and a conversation the key that its records make in
   order: a node's key is the beginning of all keys below it, and sorted keys keep each
   subtree together. Equal conversations are one key with blocks of ids from then on.
2. Keys are sorted over tasks. Each task peels its part of the trie from the greatest depth up:
   conversations that end at a depth join the nodes that survive there, each node is complete
   and passes its totals on, and its key loses the last turn to become its parent's.
3. Only nodes above a part's first or last key can go on in a neighbouring part. They stay open,
   a few for each part however large it is, and the open nodes of neighbours are peeled again
   together until one group holds the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import ensure_checkpoint_dir

#: Bytes of a turn's record in a key: an MD5 digest, and the number of words.
RECORD, _COUNT = 20, 4
#: Ids of equal conversations that stand in one row.
ID_BLOCK = 256
#: Different conversations that are peeled at once.
PART = 50_000
#: Tasks whose open nodes are peeled together.
NEIGHBOURS = 128
_NO_ENDS = hashlib.sha256().hexdigest()
_TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_COLUMNS = {
    # An open node has the task and its key; a complete one has names if it and its parent were completed apart.
    "task": pa.int32(),
    "key": pa.binary(),
    "node": pa.binary(),
    "parent": pa.binary(),
    "conv_id": pa.int64(),
    "depth": pa.int64(),
    "parent_conv_id": pa.int64(),
    **dict.fromkeys(_TOTALS, pa.int64()),
    "ends_sha256": pa.string(),
}
_SCHEMA = pa.schema(list(_COLUMNS.items()))
_DDL = ", ".join(f"{name} { {pa.int32(): 'int', pa.int64(): 'long', pa.binary(): 'binary', pa.string(): 'string'}[kind]}" for name, kind in _COLUMNS.items())


class Node:
    """What is known so far about a node and the complete nodes below it."""

    __slots__ = ("conv_id", "totals", "ends", "children")

    def __init__(self) -> None:
        self.conv_id: int | None = None
        self.totals = [0, 0, 0, 0]
        self.ends = _NO_ENDS
        #: Rows of the children, which wait for this node's first conversation.
        self.children: list[dict] = []

    def add(self, conv_id: int | None, totals: list[int]) -> None:
        if conv_id is not None:
            self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.totals = [a + b for a, b in zip(self.totals, totals)]


def peel(ended: dict[bytes, Node], task: int | None, again: bool = False) -> Iterator[dict]:
    """Rows of all nodes over some neighbouring keys, from the greatest depth up.

    With a `task`, nodes above the first or last key stay open. `again` says that all nodes of
    `ended` were open before, so that children completed earlier look for them by name.
    """
    first, last = b"", max(ended)
    for key in sorted(ended):
        if not key.startswith(first):
            break
        first = key  # Open nodes sort before what is below them.
    by_size: dict[int, dict[bytes, Node]] = {}
    for key, node in ended.items():
        by_size.setdefault(len(key), {})[key] = node
    level: dict[bytes, Node] = {}
    for size in range(max(by_size), -1, -RECORD):
        for key, node in by_size.pop(size, {}).items():
            if survivor := level.get(key):
                node.add(survivor.conv_id, survivor.totals)
                node.children = survivor.children
            level[key] = node
        above: dict[bytes, Node] = {}
        for key, node in level.items():
            still_open = task is not None and (first.startswith(key) or last.startswith(key))
            name = hashlib.md5(key).digest() if again or still_open else None
            for child in node.children:
                yield child | ({"parent": name} if still_open else {"parent_conv_id": node.conv_id})
            row = {"conv_id": node.conv_id, "depth": size // RECORD, "ends_sha256": node.ends}
            if still_open:
                yield row | {"task": task, "key": key} | dict(zip(_TOTALS, node.totals))
                continue
            n_convs, n_children, n_leaves, saved = node.totals
            totals = [n_convs, n_children, n_leaves or 1, saved + (n_convs - 1) * int.from_bytes(key[-_COUNT:])]
            row |= {"node": name} | dict(zip(_TOTALS, totals))
            if size:
                parent = above.setdefault(key[:-RECORD], Node())
                parent.add(node.conv_id, [n_convs, 1, *totals[2:]])
                parent.children.append(row)
            else:
                yield row
        level = above


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    waiting: list[dict] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == 10_000:
            yield pa.RecordBatch.from_pylist(waiting, schema=_SCHEMA)
            waiting = []
    yield pa.RecordBatch.from_pylist(waiting, schema=_SCHEMA)


def _peel_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel one task's sorted keys in parts."""
    task = TaskContext.get().partitionId()
    blocks = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

    def rows() -> Iterator[dict]:
        part: dict[bytes, Node] = {}
        for key, equal in groupby(blocks, key=lambda row: row[0]):
            node = part[key] = Node()
            digest = hashlib.sha256()
            for _, conv_id, n_convs, ids in equal:
                digest.update(("," if node.totals[0] else "").encode() + ids.encode())
                node.add(conv_id, [n_convs, 0, 0, 0])
            node.ends = digest.hexdigest()
            if len(part) == PART:
                yield from peel(part, task)
                part = {}
        if part:
            yield from peel(part, task)

    return _batches(rows())


def _peel_again(last: bool):
    """Peel the open nodes of neighbouring tasks; nothing stays open in the last group."""

    def run(table: pa.Table) -> pa.Table:
        nodes: dict[bytes, Node] = {}
        for row in table.to_pylist():
            node = nodes.setdefault(row["key"], Node())
            node.add(row["conv_id"], [row[name] for name in _TOTALS])
            if row["ends_sha256"] != _NO_ENDS:
                node.ends = row["ends_sha256"]
        task = None if last else table.column("task")[0].as_py() // NEIGHBOURS
        return pa.Table.from_batches(_batches(peel(nodes, task, again=True)))

    return run


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """`conv_id` and `key`, the records of its turns in order."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    record = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(n_words), 2 * _COUNT, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), record.alias("record"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("turn", "record"))), lambda row: row["record"])
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("key"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: a distinct beginning of `depth` turns that one or more conversations have.

    `turns` has `conv_id`, `turn`, `role` and `text`; `conversations` may list further `conv_id`
    that count even if they have no turns. `conv_id` is the first of the node's `n_convs`
    conversations and `parent_conv_id` that of its parent (null for the root, of depth 0).
    `n_children` are its next nodes, `n_leaves` the childless nodes from it on, `saved_tokens` the
    words that need no second pass if every node from it on is read once. `ends_sha256` digests the
    ids of conversations that end at the node, ascending and joined by commas.

    Null roles and texts are empty. Turns are ordered by number, nulls first, equal numbers by
    content; a repeated row is one more turn. Rows without `conv_id` are left out, other columns
    are ignored, and without conversations there are no nodes.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    blocks = conversation_keys(turns, conversations).groupBy("key", F.floor(F.col("conv_id") / ID_BLOCK)).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ids.alias("ids"))
    by_key = blocks.select("key", "conv_id", "n_convs", "ids").repartitionByRange(tasks, "key").sortWithinPartitions("key", "conv_id")
    rows = by_key.mapInArrow(_peel_sorted, _DDL).checkpoint()
    complete = rows.where("key is null")
    while tasks:
        tasks = -(-tasks // NEIGHBOURS) if tasks > NEIGHBOURS else 0
        group = F.floor(F.col("task") / NEIGHBOURS)
        rows = rows.where("key is not null").groupBy(group).applyInArrow(_peel_again(last=not tasks), _DDL).checkpoint()
        complete = complete.unionByName(rows.where("key is null"))
    result = ["conv_id", "depth", "parent_conv_id", *_TOTALS, "ends_sha256"]
    parents = complete.where("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    apart = complete.where("parent is not null").drop("parent_conv_id").join(parents, "parent")
    return complete.where("parent is null").select(result).unionByName(apart.select(result))
