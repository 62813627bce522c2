"""Offsets of files read in splits, and joins of tables stored together."""

from __future__ import annotations

import os

import pytest

from tessera.operators import weather as ops
from tessera.plans import weather
from tessera.sources.text import line_offsets, read_text_folder, read_text_folder_offsets

# Made up for the test: all end marks, empty lines, byte-order marks, and files with and without a last end mark.
BODIES = [b"", b"\n", b"one", b"a b\r\n\r\nc\rd\n\n  e", b"\xef\xbb\xbfmarked\nnext\n", b"\xef\xbb\xbfmarked\r\nlast",
          b"a\r\r\nb\r", "".join(f"line {k} é{'x' * (k % 90)}\n" for k in range(3000)).encode(),
          "\r\n".join("word " * (k % 40) for k in range(900)).encode()]


@pytest.mark.parametrize("split_bytes", ["700", "20000", "128m"])
def test_offsets_of_split_files_equal_those_of_whole_files(spark, scratch, split_bytes):
    for k, body in enumerate(BODIES):
        with open(os.path.join(scratch, f"{k}.txt"), "wb") as out:
            out.write(body)
    whole = sorted(map(tuple, line_offsets(read_text_folder(spark, scratch)).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        split = sorted(map(tuple, read_text_folder_offsets(spark, scratch).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert split == whole


def test_tables_stored_together_join_without_an_exchange(spark, small):
    joined = weather.readings_with_stored_stations(spark, small)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    expected = ops.readings_with_stations(weather.readings(spark, small), weather.stations(spark, small))
    assert sorted(map(str, joined.select(expected.columns).collect())) == sorted(map(str, expected.collect()))
