"""Alternative plans of the same job return the same rows; plan shape checks."""

from __future__ import annotations

import contextlib
import io

import pytest

from tessera.operators import ratings as rops
from tessera.operators import weather as wops
from tessera.plans import ratings, weather
from tessera.plans.sql import sql_over_views


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize("plan", wops.HOTTEST_PLANS)
def test_hottest_station_plans_agree(spark, medium, plan):
    r, s = weather.readings(spark, medium), weather.stations(spark, medium)
    expected = [tuple(x) for x in wops.hottest_stations(r, s, "UK").collect()]
    assert [tuple(x) for x in wops.hottest_stations_plan(r, s, "UK", plan).collect()] == expected


@pytest.mark.parametrize("limit", [0, 1 << 30])
def test_broadcast_and_shuffle_station_join_agree(spark, medium, limit):
    r, s = weather.readings(spark, medium), weather.stations(spark, medium)
    expected = sorted(map(tuple, wops.max_temp_by_station(r, s).collect()))
    assert sorted(map(tuple, wops.max_temp_by_station_broadcast(r, s, max_bytes=limit).collect())) == expected


def test_genre_plans_agree(spark, medium):
    r, m = ratings.ratings(spark, medium), ratings.movies(spark, medium)
    a = sorted(map(tuple, rops.avg_rating_by_genre(r, m).collect()))
    b = sorted(map(tuple, rops.avg_rating_by_genre_join_first(r, m).collect()))
    assert [(g, round(x, 9), n) for g, x, n in a] == [(g, round(x, 9), n) for g, x, n in b]


def test_sql_matches_dataframe_title_means(spark, medium):
    r, m = ratings.ratings(spark, medium), ratings.movies(spark, medium)
    via_sql = sql_over_views(spark, {"ratings": r, "movies": m}, ratings.AVG_RATING_BY_TITLE_SQL)
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, rops.avg_rating_by_title(r, m).collect()))


def test_sql_joins_two_named_views(spark):
    # Invented shelves and boxes.
    boxes = spark.createDataFrame([(1, 2.5), (1, 4.0), (3, 1.0)], "shelf int, kilos double")
    shelves = spark.createDataFrame([(1, "north"), (2, "south")], "shelf int, wall string")
    sql = "SELECT wall, max(kilos) AS heaviest FROM shelves LEFT JOIN boxes USING (shelf) GROUP BY wall"
    rows = sql_over_views(spark, {"boxes": boxes, "shelves": shelves}, sql).collect()
    assert sorted(map(tuple, rows)) == [("north", 4.0), ("south", None)]


def test_aggregation_happens_before_the_station_join(spark, medium):
    plan = plan_text(wops.max_temp_by_station(weather.readings(spark, medium), weather.stations(spark, medium)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.count("HashAggregate") >= 4


def test_co_partitioned_join_agrees_and_adds_no_exchange(spark, medium):
    r, s = weather.readings(spark, medium), weather.stations(spark, medium)
    plain = sorted(map(tuple, wops.readings_with_stations(r, s).collect()))
    joined = wops.readings_with_stations(r, s, co_partition=6)
    assert plan_text(joined).count("Exchange hashpartitioning") == 2
    assert sorted(map(tuple, joined.collect())) == plain


def test_sql_leaves_the_views_of_the_session_alone(spark):
    spark.range(3).createOrReplaceTempView("crates")
    assert sql_over_views(spark, {"crates": spark.range(5), "lids": spark.range(2)},
                          "SELECT count(*) FROM crates JOIN lids USING (id)").first()[0] == 2
    assert spark.table("crates").count() == 3
    assert not spark.catalog.tableExists("lids")
    spark.catalog.dropTempView("crates")


def test_measured_size_counts_long_arrays_and_binaries(spark):
    from tessera.operators.joins import measured_bytes
    table = spark.range(100).selectExpr("id", "sequence(1, 10000) a", "cast(repeat('x', 500) as binary) b")
    assert measured_bytes(table) > 100 * (2 * 10_000 + 500)
