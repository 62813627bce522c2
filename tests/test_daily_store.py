"""The stored table of daily temperatures, fed in different orders.  All observation lines are made up for the tests."""

from __future__ import annotations

import os
import random
import shutil

import pytest

from tessera.operators.daily_store import DailyTemperatures

STATION = "12345699999"


def observation(day: str, tenths: int, station: str = STATION) -> str:
    line = "0000" + station + day + "1200"
    return line.ljust(87) + f"{tenths:+05d}" + "1" + " " * 12


def arrivals() -> dict[str, list[str]]:
    draw = random.Random(4)
    days = [f"2000{m:02d}{d:02d}" for m in (1, 2, 3) for d in (1, 2, 28)]
    files = {f"obs-2000-{k:02d}-001.txt": [observation(draw.choice(days), draw.randint(-300, 300)) for _ in range(20)]
             for k in range(1, 7)}
    files["obs-2000-07-001.txt"] = ["too short", observation("20000101", 9999)]
    return files


def lines_of(spark, files, names):
    return spark.createDataFrame([(line, name) for name in names for line in files[name]], "line string, source_file string")


def expected(files) -> set[tuple]:
    days: dict[str, list[int]] = {}
    for lines in files.values():
        for line in lines:
            if len(line) > 90 and line[87:92] != "+9999":
                days.setdefault(line[15:23], []).append(int(line[87:92]))
    return {(STATION, day, min(t) / 10, max(t) / 10, round(sum(t) / len(t) / 10, 9), len(t)) for day, t in days.items()}


def content(store) -> set[tuple]:
    return {(r.station_id, r.day, r.min_temp, r.max_temp, round(r.avg_temp, 9), r.n_readings) for r in store.table().collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_grouping_gives_the_result_of_one_run(spark, scratch, seed):
    files, draw = arrivals(), random.Random(seed)
    names = draw.sample(sorted(files), len(files))
    store = DailyTemperatures(spark, os.path.join(scratch, "store"))
    assert store.table().count() == 0
    cut = draw.randint(1, 3)
    for delivery in (names[:cut], names[cut:4], names[2:], names):
        store.take_in(lines_of(spark, files, delivery))
    assert content(store) == expected(files)
    assert sorted(r.source_file for r in store.files().collect()) == sorted(files)


def test_late_readings_need_no_earlier_file(spark, scratch):
    files = {"a": [observation("20000101", 10), observation("20000201", 5)], "b": [observation("20000101", -30)]}
    store = DailyTemperatures(spark, os.path.join(scratch, "store"))
    first = os.path.join(scratch, "first")
    lines_of(spark, files, ["a"]).write.parquet(first)
    store.take_in(spark.read.parquet(first))
    shutil.rmtree(first)
    store.take_in(lines_of(spark, files, ["b"]))
    assert content(store) == expected(files)
