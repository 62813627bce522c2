"""Small worked cases for lines, tokens, word statistics, numbering and indexes."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import space_tokens, whitespace_tokens
from tessera.operators import indexes
from tessera.operators import text as ops
from tessera.operators.numbering import exclusive_running_totals
from tessera.sources import text as src

CAPRA = "sopra la panca la capra campa\nsotto la panca la capra crepa\n"


def docs(spark, *bodies, paths=None):
    paths = paths or [f"f{i:03d}.txt" for i in range(len(bodies))]
    return spark.createDataFrame(list(zip(paths, bodies)), "doc_id string, body string")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_capra_word_statistics(spark):
    lines = src.read_lines(docs(spark, CAPRA))
    counts = as_dict(ops.word_count(lines), "word", "n")
    assert counts == {"sopra": 1, "la": 4, "panca": 2, "capra": 2, "campa": 1, "sotto": 1, "crepa": 1}
    assert as_dict(ops.word_length_count(lines), "length", "n") == {2: 4, 5: 8}
    avg = as_dict(ops.avg_word_length_by_initial(lines), "initial", "avg_length")
    assert avg == {"s": 5.0, "l": 2.0, "p": 5.0, "c": 5.0}


def test_capra_indexes(spark):
    d = docs(spark, CAPRA)
    offsets = as_dict(indexes.inverted_index_offsets(d), "word", "offsets")
    assert offsets["la"] == [0, 30] and offsets["sopra"] == [0] and offsets["crepa"] == [30]
    positions = as_dict(indexes.inverted_index_positions(d), "word", "positions")
    assert positions["la"] == [1, 3, 7, 9] and positions["capra"] == [4, 10] and positions["crepa"] == [11]
    line_ids = as_dict(indexes.inverted_index_lines(d), "word", "line_ids")
    assert line_ids["la"] == [0, 1] and line_ids["campa"] == [0] and line_ids["sotto"] == [1]


def test_space_and_whitespace_tokens(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("x\ty\fz",)], "line string")
    rows = df.select(space_tokens(F.col("line")).alias("s"), whitespace_tokens(F.col("line")).alias("w")).collect()
    assert [r.s for r in rows] == [["", "a", "", "b"], [""], [], ["x\ty\fz"]]
    assert [r.w for r in rows] == [["a", "b"], [], [], ["x", "y", "z"]]


def test_lengths_in_bytes_and_characters(spark):
    lines = src.read_lines(docs(spark, "più 👍"))
    assert as_dict(ops.word_length_count(lines, unit="bytes"), "length", "n") == {4: 2}
    assert as_dict(ops.word_length_count(lines, unit="chars"), "length", "n") == {3: 1, 1: 1}


def test_integer_and_exact_mean_length(spark):
    lines = src.read_lines(docs(spark, "ab abc"))
    assert as_dict(ops.avg_word_length_by_initial(lines), "initial", "avg_length") == {"a": 2.5}
    assert as_dict(ops.avg_word_length_truncated(lines), "initial", "avg_length") == {"a": 2.0}


def test_lines_and_byte_offsets(spark):
    d = docs(spark, "più a\r\n\nb a", "﻿x\ry\r\n", "", "\n", "last")
    rows = sorted(src.line_offsets(d).collect())
    assert [(r.doc_id, r.offset, r.line) for r in rows] == [
        ("f000.txt", 0, "più a"), ("f000.txt", 8, ""), ("f000.txt", 9, "b a"),
        ("f001.txt", 0, "x"), ("f001.txt", 5, "y"),
        ("f003.txt", 0, ""),
        ("f004.txt", 0, "last")]
    numbered = sorted((r.doc_id, r.line_no, r.line) for r in src.read_lines(d).collect())
    assert numbered[:3] == [("f000.txt", 0, "più a"), ("f000.txt", 1, ""), ("f000.txt", 2, "b a")]


def brute_force_numbering(bodies_by_path):
    lines, tokens = [], []
    for path in sorted(bodies_by_path):
        body = bodies_by_path[path].removeprefix("﻿")
        if body == "":
            continue
        body = body[:-2] if body.endswith("\r\n") else body[:-1] if body.endswith(("\r", "\n")) else body
        for line in body.replace("\r\n", "\n").replace("\r", "\n").split("\n"):
            lines.append((path, line))
            stripped = line.rstrip(" ")
            words = [] if line and not stripped else stripped.split(" ")
            tokens.extend(words)
    return lines, tokens


@pytest.mark.parametrize("blocks", [1, 3, 7])
def test_numbering_is_independent_of_partitioning(spark, blocks, monkeypatch):
    # Invented files: odd spacing, blank lines, CR and CRLF endings, an empty file.
    bodies = {f"p{i:02d}": body for i, body in enumerate(
        ["a b\n\nc  d ", "", "x\r\ny\rz\n", " lead", "   \n\t tab", "é ü\n" * 5, "z"] * 3)}
    bodies = {f"{k}-{n}": v for n, (k, v) in enumerate(bodies.items())}
    d = docs(spark, *bodies.values(), paths=list(bodies)).repartition(5)
    monkeypatch.setattr(indexes, "exclusive_running_totals",
                        lambda df, o, v: exclusive_running_totals(df, o, v, blocks=blocks))
    expected_lines, expected_tokens = brute_force_numbering(bodies)
    got_lines = sorted((r.line_id, r.doc_id, r.line) for r in indexes.number_lines(d).collect())
    assert got_lines == [(i, p, line) for i, (p, line) in enumerate(expected_lines)]
    got_tokens = sorted((r.position, r.word) for r in indexes.number_tokens(d).collect())
    assert got_tokens == list(enumerate(expected_tokens))


def test_running_totals_over_blocks(spark):
    df = spark.createDataFrame([(f"k{i:03d}", i) for i in range(100)], "k string, v bigint")
    got = {r.k: r.v_before for r in exclusive_running_totals(df, ["k"], ["v"], blocks=6).collect()}
    assert got == {f"k{i:03d}": i * (i - 1) // 2 for i in range(100)}


def test_postings_sorted_across_runs(spark):
    pairs = spark.createDataFrame([("w", p) for p in [9, 1, 5, 3, 8, 2]] + [("v", 4)], "word string, position bigint")
    got = as_dict(indexes.sorted_postings(pairs, "word", "position", "positions", run_width=2), "word", "positions")
    assert got == {"w": [1, 2, 3, 5, 8, 9], "v": [4]}


def test_lower_word_count_folds_case(spark):
    lines = src.read_lines(docs(spark, "La la LA lA"))
    assert as_dict(ops.word_count(lines, lower=True), "word", "n") == {"la": 4}


def test_split_folder_reader_numbers_lines_like_whole_files(spark, scratch):
    # Invented files with every kind of line end, a byte-order mark and blank lines.
    folder = os.path.join(scratch, "texts")
    os.makedirs(folder)
    bodies = {"a.txt": "﻿first line\r\nsecond\rthird\n\nfifth " * 40,
              "b.txt": "one\ntwo\n", "c.txt": "", "d.txt": "x y z " * 300}
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)
    whole = src.read_lines(src.read_text_folder(spark, folder))
    expected = sorted(map(tuple, whole.collect()))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        split = src.read_text_folder_lines(spark, folder)
        assert split.select("doc_id").distinct().count() == 3
        got = sorted(map(tuple, split.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expected


def test_distinctive_words_are_counted_in_one_pass(spark):
    files = docs(spark, "a B b the\nThe c", "b the d d", "", None, "the the", "b the d d", paths=["p", "q", "r", "s", None, "q"])
    got = ops.distinctive_words(src.read_lines(files), 6, 2)

    def score(n, n_files):
        return round(n * math.log(6 / n_files), 6)
    # Rows with one path count as one file; of 4 paths "the" is in 3 and "b" in 2.
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        (None, 1, "the", 2, 3, score(2, 3)),
        ("p", 1, "b", 2, 2, score(2, 2)), ("p", 2, "a", 1, 1, score(1, 1)),
        ("q", 1, "d", 4, 1, score(4, 1)), ("q", 2, "b", 2, 2, score(2, 2))], key=str)
    # The join's second side takes the shuffled counts of the first one.
    assert "ReusedExchange" in got._jdf.queryExecution().executedPlan().toString()
