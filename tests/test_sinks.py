"""Sinks: file counts, per-file order, save modes and round trips; the folder-to-folder jobs."""

from __future__ import annotations

import os

import pytest

from tessera import cli
from tessera.sources import sinks


def test_key_value_text_files_are_sorted(spark, scratch):
    df = spark.createDataFrame([(f"w{i % 37:02d}", i) for i in range(200)], "word string, n bigint")
    out = os.path.join(scratch, "kv")
    sinks.write_key_value_text(df, out, "word", "n", files=3)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) == 3
    seen = []
    for p in parts:
        keys = [line.split("\t")[0] for line in open(os.path.join(out, p), encoding="utf-8")]
        assert keys == sorted(keys)
        seen += keys
    assert sorted(seen) == sorted(r.word for r in df.collect())
    back = sinks.read_key_value_text(spark, out, "word", "n", value_type="bigint")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_array_values_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", [0, 30]), ("b", [5])], "word string, offsets array<bigint>")
    out = os.path.join(scratch, "arr")
    sinks.write_key_value_text(df, out, "word", "offsets")
    assert open([os.path.join(out, f) for f in os.listdir(out) if f.startswith("part-")][0]).read() == \
        "a\t[0, 30]\nb\t[5]\n"
    back = sinks.read_key_value_text(spark, out, "word", "offsets", value_type="array<bigint>")
    assert sorted(map(tuple, back.collect())) == [("a", [0, 30]), ("b", [5])]


def test_tuple_text_refuses_existing_output(spark, scratch):
    df = spark.createDataFrame([("01", 1.5), ("02", -2.0)], "month string, avg_temp double")
    out = os.path.join(scratch, "tuples")
    sinks.write_tuple_text(df.orderBy("month"), out, ["month", "avg_temp"])
    lines = spark.read.text(out).collect()
    assert [r.value for r in lines] == ["(01,1.5)", "(02,-2.0)"]
    with pytest.raises(Exception):
        sinks.write_tuple_text(df, out, ["month", "avg_temp"])


def test_csv_keeps_commas_and_quotes(spark, scratch):
    # Made-up titles holding the CSV delimiter and quote characters.
    df = spark.createDataFrame([('X, The "Y"', 3.5, 2), ("plain", 1.0, 1)],
                               "title string, avg_rating double, n_ratings bigint")
    out = os.path.join(scratch, "csv")
    sinks.export_csv(df, out)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1
    back = sinks.read_csv(spark, out, "title string, avg_rating double, n_ratings bigint")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_word_count_job_from_a_folder(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("tea  milk\ntea\tsugar tea\n")
    out = os.path.join(scratch, "out")
    cli.LINE_JOBS["word-count"](cli.read_text_folder_lines(spark, folder), out, 2)
    back = sinks.read_key_value_text(spark, out, "word", "n", value_type="bigint")
    assert sorted(map(tuple, back.collect())) == [("milk", 1), ("sugar", 1), ("tea", 3)]


def test_csv_keeps_padding_nulls_and_line_breaks(spark, scratch):
    # Invented titles with everything a plain CSV could lose.
    rows = [(" padded ", 1.0), ("", 2.0), (None, 3.0), ('say "so", twice', 4.0), ("two\nlines", 5.0), ("N", None)]
    out = os.path.join(scratch, "csv-odd")
    sinks.export_csv(spark.createDataFrame(rows, "title string, mean double"), out)
    back = sinks.read_csv(spark, out, "title string, mean double").collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_every_reducer_leaves_a_file(spark, scratch):
    path = f"{scratch}/counts"
    rows = [(f"k{i}", i) for i in range(8)]
    sinks.write_key_value_text(spark.createDataFrame(rows, "word string, n long"), path, "word", "n", files=16)
    assert len([name for name in os.listdir(path) if name.startswith("part-")]) == 16
    assert sorted(map(tuple, sinks.read_key_value_text(spark, path, "word", "n", value_type="bigint").collect())) == rows


def test_csv_keeps_texts_that_look_like_nulls(spark, scratch):
    rows = [(text, i) for i, text in enumerate(["\\N", "\\\\N", "\\", "", None, "N", "a\\N", " \\N"])]
    sinks.export_csv(spark.createDataFrame(rows, "title string, n int"), f"{scratch}/titles")
    got = sinks.read_csv(spark, f"{scratch}/titles", "title string, n int").orderBy("n").collect()
    assert [tuple(r) for r in got] == rows
