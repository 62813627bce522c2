"""The tree of conversation beginnings: which turns conversations share before they part.

Conversations become sequences of turn digests and are dealt to shards by range, so every shard holds neighbours.  In a
shard a burst trie puts them in order: a container holds the rest of all conversations under one head; one that is too
large bursts by next turn, the others are sorted.  The ordered conversations are then swept once into nodes, each
finished when the sweep leaves it.

Only nodes on the edge between two shards are seen by several.  A shard knows the conversations just before and after
it, so shared nodes are counted once, and their parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import lookup, stored, words_of

#: A container with more conversations than this bursts.
CONTAINER_SIZE = 256

Path = list[bytes]


def in_order(paths: list[Path], numbers: list[int], container_size: int = CONTAINER_SIZE) -> Iterator[int]:
    """The row numbers of the paths in ascending order of (path, number)."""
    containers = [(list(range(len(paths))), 0)]
    while containers:
        rows, depth = containers.pop()
        if len(rows) <= container_size:
            yield from sorted(rows, key=lambda r: (paths[r][depth:], numbers[r]))
            continue
        heads: dict[bytes, list[int]] = {}
        ended = []
        for row in rows:
            if len(paths[row]) == depth:
                ended.append(row)
            else:
                heads.setdefault(paths[row][depth], []).append(row)
        yield from sorted(ended, key=numbers.__getitem__)
        containers.extend((heads[turn], depth + 1) for turn in sorted(heads, reverse=True))


def _shared(one: Path | None, other: Path | None) -> int:
    """How many turns two conversations share at their start; -1 if there is no other."""
    if one is None or other is None:
        return -1
    return next((k for k, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def _heads(path: Path, depth: int) -> list[bytes]:
    """Digests of the beginnings of a conversation, from none of its turns to ``depth``; none below 0."""
    heads = [b"\0" * 16] if depth >= 0 else []
    for turn in path[:max(depth, 0)]:
        heads.append(hashlib.blake2b(heads[-1] + turn, digest_size=16).digest())
    return heads


class _Node:
    """An open node of the sweep: what is known of the conversations under it so far."""

    __slots__ = ("conv_id", "n_convs", "n_children", "n_leaves", "spoken", "distinct", "ends", "rows")

    def __init__(self, distinct: int):
        self.conv_id, self.n_convs, self.n_children, self.n_leaves = None, 0, 0, 0
        self.spoken, self.distinct, self.ends, self.rows = 0, distinct, [], []


NODE_SCHEMA = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("shard", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends", pa.string())])
NODE_DDL = ("node binary, parent binary, shard int, conv_id long, depth long, parent_conv_id long, n_convs long, "
            "n_children long, n_leaves long, saved_tokens long, ends string")


def sweep(shard: int, paths: list[Path], sizes: list[list[int]], numbers: list[int], before: Path | None,
          after: Path | None, container_size: int = CONTAINER_SIZE) -> list[list]:
    """The nodes of one shard as columns of ``NODE_SCHEMA``.

    ``sizes`` are the words of every turn; ``before`` and ``after`` the neighbours' nearest conversations.  Nodes shared
    with a neighbour have a digest in ``node``, parts of the sums, and in ``ends`` the ids of their ended conversations
    instead of a digest.  Their children have a ``parent`` digest in place of the parent's conversation.
    """
    order = list(in_order(paths, numbers, container_size))
    first, last = paths[order[0]], paths[order[-1]]
    seen, unseen = _heads(first, _shared(first, before)), _heads(last, _shared(last, after))
    columns: list[list] = [[] for _ in NODE_SCHEMA]
    stack: list[_Node] = []
    path: Path = []
    spoken: list[int] = []
    # How many turns the current conversation shares with the first and the last of the shard.
    with_first = with_last = 0

    def was_seen(depth: int) -> bool:
        return depth < len(seen) and depth <= with_first

    def goes_on(depth: int) -> bool:
        return depth < len(unseen) and depth <= with_last

    def head(depth: int) -> bytes | None:
        return seen[depth] if was_seen(depth) else unseen[depth] if goes_on(depth) else None

    def leave() -> None:
        node, depth = stack.pop(), len(stack)
        if not node.rows and not goes_on(depth):
            node.n_leaves = 1
        if depth:
            node.spoken += node.n_convs * spoken[depth - 1]
        ends = ",".join(map(str, node.ends))
        if head(depth) is None:
            ends = hashlib.sha256(ends.encode()).hexdigest()
            for child in node.rows:
                columns[5][child] = node.conv_id
        row = (head(depth), head(depth - 1) if depth else None, shard, node.conv_id, depth, None, node.n_convs,
               node.n_children, node.n_leaves, node.spoken - node.distinct, ends)
        for column, value in zip(columns, row):
            column.append(value)
        if depth:
            above = stack[-1]
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
            above.n_convs += node.n_convs
            above.n_leaves += node.n_leaves
            above.spoken += node.spoken
            above.distinct += node.distinct
            above.n_children += not was_seen(depth)
            above.rows.append(len(columns[0]) - 1)

    for row in order:
        shared = _shared(paths[row], path) if stack else -1
        while len(stack) > shared + 1:
            leave()
        path, spoken = paths[row], sizes[row]
        with_first, with_last = _shared(path, first), _shared(path, last)
        for depth in range(len(stack), len(path) + 1):
            stack.append(_Node(0 if was_seen(depth) or not depth else spoken[depth - 1]))
        node = stack[-1]
        node.n_convs += 1
        node.conv_id = numbers[row] if node.conv_id is None else min(node.conv_id, numbers[row])
        node.ends.append(numbers[row])
    while stack:
        leave()
    return columns


def _sweep_task(container_size: int):
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        before = next((r["path"] for r in rows if r["side"] < 0), None)
        after = next((r["path"] for r in rows if r["side"] > 0), None)
        own = [r for r in rows if r["side"] == 0]
        columns = sweep(own[0]["shard"], [r["path"] for r in own], [r["sizes"] for r in own],
                        [r["conv_id"] for r in own], before, after, container_size)
        return pa.table([pa.array(c, t.type) for c, t in zip(columns, NODE_SCHEMA)], schema=NODE_SCHEMA)
    return run


def _merge_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the parts of every node; they come in the order of their shards."""
    node: dict | None = None
    ends = None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends": ends.hexdigest()}], schema=NODE_SCHEMA)
    for batch in batches:
        for number in range(batch.num_rows):
            part = batch.slice(number, 1).to_pylist()[0]
            if node is None or part["node"] != node["node"]:
                if node is not None:
                    yield finished()
                node, ends, any_end = part, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += part[name]
            if part["ends"]:
                ends.update((("," if any_end else "") + part["ends"]).encode())
                any_end = True
    if node is not None:
        yield finished()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, sizes): the turn digests and numbers of words of every conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), F.size(words_of(text)).alias("size")).alias("turn"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")),
                                allowMissingColumns=True)
    ordered = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None,
                      container_size: int = CONTAINER_SIZE) -> DataFrame:
    """One row per distinct beginning (the first d turns, by role and text) of the conversations; d = 0 is the root.

    ``turns`` are (conv_id, turn, role, text), ordered by turn, null first, then by a digest of role and text.  Null
    roles and texts count as empty, repeated rows as repeated turns.  ``conversations`` may name more ids (conv_id);
    those without a turn end at the root.  Rows without conv_id are left out.  No conversation, no row.

    ``conv_id`` is the smallest conversation with this beginning, ``parent_conv_id`` that of the beginning one turn
    shorter.  ``n_leaves`` counts the beginnings under the node that no conversation continues; ``saved_tokens`` the
    words that need not be repeated if every shared turn under the node is kept once.  ``ends_sha256`` is the SHA-256
    of the ids, ascending and joined by commas, of the conversations that end here.
    """
    dealt = _paths(turns, conversations).repartitionByRange("path", "conv_id")
    shards = stored(dealt.withColumn("shard", F.spark_partition_id()), "tree-shards")
    # One row per shard.
    place, along = F.struct("path", "conv_id"), Window.orderBy("shard")
    ends = shards.groupBy("shard").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    ends = ends.select("shard", F.lag("last.path").over(along).alias("before"), F.lead("first.path").over(along).alias("after"))
    sides = ends.select("shard", F.lit(-1).alias("side"), F.col("before").alias("path")).union(
        ends.select("shard", F.lit(1), "after"))
    rows = shards.withColumn("side", F.lit(0)).unionByName(sides.where("path is not null"), allowMissingColumns=True)
    nodes = stored(rows.groupBy("shard").applyInArrow(_sweep_task(container_size), NODE_DDL), "tree-nodes")
    edges = stored(nodes.where("node is not null").repartition("node").sortWithinPartitions("node", "shard")
                   .mapInArrow(_merge_task, NODE_DDL), "tree-edges")
    parents = stored(edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"),
                                  F.col("n_children").alias("uses")), "tree-parents")
    inner = nodes.where("node is null")
    below = inner.where("parent is not null").union(edges.where("parent is not null"))
    found = (lookup(below, parents, "parent", "uses").drop("uses")
             .unionByName(inner.where("parent is null").union(edges.where("parent is null")), allowMissingColumns=True))
    return found.select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs",
                        "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))
