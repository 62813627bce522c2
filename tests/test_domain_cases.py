"""Small worked cases for weather, ratings and message parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import ratings as rops
from tessera.operators import weather as wops
from tessera.sources import movielens, tweets
from tessera.sources.weather import ingest_readings, ingest_stations


def weather_line(usaf, date, tenths, quality="1"):
    return f"0000{usaf}99999{date}" + "x" * 64 + f"{tenths:+05d}{quality}" + "rest"


def test_fixed_width_parse():
    line = "0057332130999991958010103004+51317+028783FM-12+017199999V0203201N00721004501CN0100001N9-00211-01391102681"
    assert line[87:92] == "-0021"


def test_whole_degrees_and_missing_values(spark):
    lines = spark.createDataFrame(
        [(weather_line("000001", "20000105", t), "obs") for t in (-29, 15, 9999)], "line string, source_file string")
    r = ingest_readings(lines)
    assert sorted(x.temperature for x in r.collect()) == [-2.0, 1.0, 999.0]
    assert wops.avg_temp_by_year_month(r).first().avg_temp == pytest.approx(-0.7)
    assert wops.max_temp_by_year(r).first().max_temp == 1.5
    assert wops.avg_temp_by_month_unfiltered(r).first().avg_temp == pytest.approx(998 / 3)
    assert wops.avg_temp_by_month(r).first().avg_temp == -0.5
    assert wops.max_temp_by_month(r).first().max_temp == 1.0


def test_unparseable_lines_drop_or_fail(spark):
    lines = spark.createDataFrame([("x" * 40, "obs"), (weather_line("000001", "20000105", 12), "obs"),
                                   ("0" * 87 + "+00x11", "obs")], "line string, source_file string")
    assert ingest_readings(lines).count() == 1
    with pytest.raises(Exception, match="unparseable"):
        ingest_readings(lines, on_error="fail").collect()


def test_station_defaults(spark):
    rows = spark.createDataFrame(
        [("000001", "99999", 'CAPE "X", NORTH', None, "", None, None, 1.5, None, "19500101", None)],
        "usaf string, wban string, name string, country string, state string, call_sign string, "
        "latitude double, longitude double, elevation double, date_begin string, date_end string")
    s = ingest_stations(rows).first()
    assert (s.station_id, s.name, s.country, s.latitude, s.longitude, s.elevation, s.date_end) == \
        ("00000199999", 'CAPE "X", NORTH', "", 0.0, 1.5, 0.0, "")


def test_name_join_takes_both_listings(spark):
    lines = spark.createDataFrame([(weather_line("000001", "20000105", 250), "o"),
                                   (weather_line("000002", "20000105", 300), "o"),
                                   (weather_line("000009", "20000105", 400), "o")], "line string, source_file string")
    st = ingest_stations(spark.createDataFrame(
        [("000001", "99999", "A", "UK"), ("000001", "99999", "B", "UK"), ("000002", "99999", "A", "IT")],
        "usaf string, wban string, name string, country string").select(
            "*", *[F.lit(None).cast(t).alias(c) for c, t in [
                ("state", "string"), ("call_sign", "string"), ("latitude", "double"), ("longitude", "double"),
                ("elevation", "double"), ("date_begin", "string"), ("date_end", "string")]]))
    r = ingest_readings(lines)
    assert sorted(tuple(x) for x in wops.max_temp_by_station(r, st).collect()) == [("A", 30.0), ("B", 25.0)]
    assert [tuple(x) for x in wops.hottest_stations(r, st, "UK").collect()] == [(25.0, "A"), (25.0, "B")]
    per_country = {x.country: (x.name, x.max_temp, x.n_stations)
                   for x in wops.hottest_station_per_country(r, st).collect()}
    assert per_country == {"UK": ("A", 25.0, 2), "IT": ("A", 30.0, 1)}
    assert wops.readings_with_stations(r, st).count() == 3


def test_movie_cleaning_and_genres(spark):
    raw = spark.createDataFrame(
        [(1, ' "A, The" ', "X|Y"), (2, "B (1999) ", None), (3, "C", "  "), (4, 'He said ""hi""', "X||Z||"),
         (5, "D", "(no genres listed)"), (6, "E", "|")], "movie_id bigint, title string, genres string")
    m = movielens.ingest_movies(raw)
    assert {r.movie_id: r.title for r in m.collect()} == {1: "A, The", 4: 'He said ""hi"', 5: "D", 6: "E"}
    genres = sorted((r.movie_id, r.genre) for r in rops.movie_genres(m).collect())
    assert genres == [(1, "X"), (1, "Y"), (4, ""), (4, "X"), (4, "Z"), (5, "(no genres listed)")]


def test_utc_years(spark):
    raw = spark.createDataFrame([(1, 1, 3.0, 946684799), (1, 1, 3.0, 946684800), (1, 1, 3.0, 0),
                                 (1, 1, 3.0, -1), (1, 1, 3.0, 10 ** 15), (1, 1, None, 5)],
                                "user_id bigint, movie_id bigint, rating double, epoch_seconds bigint")
    assert [r.year for r in movielens.ingest_ratings(raw).collect()] == [1999, 2000, 1970, 1969]


@pytest.fixture
def shared_titles(spark):
    movies = spark.createDataFrame([(1, "T", "G"), (2, "T", "G")], "movie_id bigint, title string, genres string")
    ratings = spark.createDataFrame([(1, 1, 4.0, 2000), (1, 1, 5.0, 2000), (2, 2, 3.0, 2001), (3, 9, 1.0, 2001)],
                                    "user_id bigint, movie_id bigint, rating double, year int")
    return ratings, movies


def test_title_movie_and_lookup_joins_differ(shared_titles):
    ratings, movies = shared_titles
    assert [tuple(r) for r in rops.avg_rating_by_title(ratings, movies).collect()] == [("T", 4.0, 3)]
    assert sorted(tuple(r) for r in rops.avg_rating_by_movie(ratings, movies).collect()) == \
        [(1, "T", 4.5, 2), (2, "T", 3.0, 1)]
    assert sorted(tuple(r) for r in rops.avg_rating_by_movie(ratings, movies, keep_unknown=True).collect()) == \
        [(1, "T", 4.5, 2), (2, "T", 3.0, 1), (9, None, 1.0, 1)]


def test_genre_mean_is_weighted_by_rating(shared_titles):
    ratings, movies = shared_titles
    assert [tuple(r) for r in rops.avg_rating_by_genre(ratings, movies).collect()] == [("G", 4.0, 3)]
    by_year = sorted(tuple(r) for r in rops.genre_rating_by_year(ratings, movies).collect())
    assert by_year == [("G", 2000, 4.5, 2), ("G", 2001, 3.0, 1)]


def test_integer_and_exact_quotients(spark, shared_titles):
    ratings, _ = shared_titles
    assert tuple(rops.ratings_per(ratings, "user_id").first()) == (1, 4 / 3)
    empty = ratings.where("false")
    assert tuple(rops.ratings_per(empty, "user_id").first()) == (None, None)


def test_message_fields(spark):
    raw = spark.createDataFrame(
        [("1|t|#a  #B|+1|Rome|u|text|IT|en|3",), ("",), ("2|t|#x|n/a|0|u",), ("3|t||1|Rome|u|te|xt|FR|en",)],
        "line string").withColumn("arrived_at", F.current_timestamp())
    rows = [tuple(r)[1:] for r in tweets.ingest_tweets(raw).collect()]
    assert rows == [("#a  #B", 1, "Rome", "IT"), ("#x", None, "0", None), ("", 1, "Rome", "xt")]
