"""The conversation tree against a brute-force version.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm import common
from tessera.llm.conversation_tree import conversation_tree, in_order

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def brute_force(talks: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id in sorted(talks):
        for depth in range(len(talks[conv_id]) + 1):
            members[talks[conv_id][:depth]].append(conv_id)
            if depth:
                children[talks[conv_id][:depth - 1]].add(talks[conv_id][:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        if path:
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return {(ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), len(children[path]), leaves[path],
             saved[path], hashlib.sha256(",".join(str(c) for c in ids if talks[c] == path).encode()).hexdigest())
            for path, ids in members.items()}


def some_talks() -> dict[int, tuple]:
    draw = random.Random(3)
    turns = [("user", "a b"), ("user", "a"), ("assistant", "a"), ("", ""), ("user", "x  y\nz")]
    talks = {i: tuple(draw.choices(turns, weights=[9, 3, 3, 1, 1], k=draw.randint(0, 5))) for i in range(300)}
    copies = tuple(turns[:4])
    return talks | {i: copies for i in range(1000, 1200)} | {2000: copies + copies * 60, 2001: copies + copies * 60}


@pytest.mark.parametrize("partitions, limit", [("1", common.LOOKUP_BROADCAST_BYTES), ("7", 0), ("40", common.LOOKUP_BROADCAST_BYTES)])
def test_tree_matches_brute_force(spark, monkeypatch, partitions, limit):
    monkeypatch.setattr(common, "LOOKUP_BROADCAST_BYTES", limit)
    talks = some_talks()
    rows = [(c, t if t else None, role or None, text or None, "x") for c, said in talks.items() for t, (role, text) in enumerate(said)]
    random.Random(1).shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for name, value in (("spark.sql.shuffle.partitions", partitions), ("spark.sql.adaptive.coalescePartitions.enabled", "false")):
        spark.conf.set(name, value)
    try:
        ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
        got = [tuple(r) for r in conversation_tree(spark.createDataFrame(rows, SCHEMA), ids, container_size=8).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(got)) and set(got) == brute_force(talks)


def test_containers_give_ascending_order():
    draw = random.Random(9)
    paths = [[bytes([draw.randint(0, 2)]) for _ in range(draw.randint(0, 6))] for _ in range(500)]
    numbers = draw.sample(range(1000), 500)
    assert list(in_order(paths, numbers, 4)) == sorted(range(500), key=lambda r: (paths[r], numbers[r]))


def test_empty_table(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
