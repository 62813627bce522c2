"""Removal of repeated lines against a brute-force version.  All texts are made up for the tests."""

from __future__ import annotations

import random
import string

import pytest

from tessera.llm import repeated_lines


def brute_force(rows: list[tuple]) -> list[tuple]:
    def key(line: str):
        key = line.strip(" \t\n\x0b\f\r").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
        return key if len(key) >= 10 else None
    first = {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    kept = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if key(x) is None or first[key(x)] == doc_id]
        kept.append((doc_id, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return kept


def cases() -> list[tuple]:
    draw = random.Random(5)
    common = ["A line that many share", "  a LINE that many share\t", "ÄÖÜ and more text", "äöü and more text",
              "too short", "é" * 10, "é" * 9, "", "another stock line\r", "another stock line"]
    rows = [(i, "\n".join(draw.choice(common) if draw.random() < 0.8 else f"own line {i} {k}" for k in range(draw.randint(1, 12))))
            for i in range(400)]
    return rows + [(900, None), (901, ""), (902, "\n\n"), (None, "another stock line\nfresh and new"), (None, "fresh and new"),
                   (7, "A line that many share\nfresh and new"), (903, "long line " * 20_000 + "\n" + common[0])]


@pytest.mark.parametrize("partitions", ["1", "4", "60"])
def test_kept_lines_match_brute_force(spark, partitions):
    rows = cases()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for name, value in (("spark.sql.shuffle.partitions", partitions), ("spark.sql.adaptive.coalescePartitions.enabled", "false")):
        spark.conf.set(name, value)
    try:
        table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, line string, _text int")
        got = repeated_lines.remove_repeated_lines(table).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def order(row):
        return row[0] is not None, row[0] or 0, row[3]
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got), key=order) == sorted(brute_force(rows), key=order)
    for r in got:
        assert (~repeated_lines.kept_lines(r.keep, r.n_lines)).sum() == r.n_dropped


def test_empty_table(spark):
    assert repeated_lines.remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
