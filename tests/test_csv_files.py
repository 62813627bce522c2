"""Published CSV files give the same typed tables as typed input; all rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from tessera.sources import csv_files
from tessera.sources.movielens import ingest_movies, ingest_ratings, ingest_tags
from tessera.sources.weather import ingest_stations


def _file(folder: str, name: str, *lines: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    return path


def test_movies_keep_quoted_commas_and_quotes(spark, scratch):
    path = _file(scratch, "movies.csv", "movieId,title,genres", '7,"Lantern, The (1987)",Drama|Crime',
                 '8,"A ""Quiet"" Harbour (1990)",Comedy', "9,Élan (2001),(no genres listed)", "x,No Id (1999),Drama",
                 "10,No Genres (1999),")
    rows = ingest_movies(csv_files.read_movies_csv(spark, path)).orderBy("movie_id").collect()
    assert [tuple(r) for r in rows] == [
        (7, "Lantern, The (1987)", "Drama|Crime"), (8, 'A "Quiet" Harbour (1990)', "Comedy"),
        (9, "Élan (2001)", "(no genres listed)")]


def test_rating_and_tag_rows_that_do_not_parse_are_left_out(spark, scratch):
    path = _file(scratch, "ratings.csv", "userId,movieId,rating,timestamp", "1,7,4.5,978307200", "1,8,good,978307200",
                 "2,7,3.0", "", "2,9,1.0,978307199")
    rows = ingest_ratings(csv_files.read_ratings_csv(spark, path)).orderBy("user_id").collect()
    assert [tuple(r) for r in rows] == [(1, 7, 4.5, 2001), (2, 9, 1.0, 2000)]
    path = _file(scratch, "tags.csv", "userId,movieId,tag,timestamp", '3,7," slow, but good ",1136073600', "3,7,,1136073600",
                 '4,7,"two\nlines",1136073600,more', "x,y", "1,2", "3,,late,1136073600", "3,7,late,soon")
    rows = ingest_tags(csv_files.read_tags_csv(spark, path)).collect()
    assert sorted(tuple(r) for r in rows) == [(3, 7, "", 2006), (3, 7, " slow, but good ", 2006), (4, 7, "two\nlines", 2006)]


def test_stations_keep_codes_and_fill_unknown_values(spark, scratch):
    path = _file(scratch, "stations.csv", "USAF,WBAN,STATION NAME,CTRY,STATE,ICAO,LAT,LON,ELEV(M),BEGIN,END",
                 '"001234","00099","NORTH PIER, OLD","UK","","","+51.500","-000.250","+0012.0","19900101","20001231"',
                 '"001235","00099","SOUTH PIER","","","","","","","19900101",""')
    rows = ingest_stations(csv_files.read_stations_csv(spark, path)).orderBy("station_id").collect()
    assert [(r.station_id, r.name, r.country, r.latitude, r.longitude, r.elevation, r.date_end) for r in rows] == [
        ("00123400099", "NORTH PIER, OLD", "UK", 51.5, -0.25, 12.0, "20001231"),
        ("00123500099", "SOUTH PIER", "", 0.0, 0.0, 0.0, "")]


def test_movie_titles_may_span_lines_or_be_empty(spark, scratch):
    path = _file(scratch, "movies.csv", "movieId,title,genres", '1,"First\r\nSecond ""part""",Drama', '2,"",Comedy', "3,,Drama,extra",
                 "x,y", "1,2", "4.5,Half,Drama")
    rows = csv_files.read_movies_csv(spark, path).orderBy("movie_id").collect()
    assert [tuple(r) for r in rows] == [(1, 'First\r\nSecond "part"', "Drama"), (2, "", "Comedy"), (3, "", "Drama")]


def test_numbers_may_have_white_space_around_them(spark, scratch):
    path = _file(scratch, "ratings.csv", " 1 ,\t7, 4.5 ,978307200 ,extra", "1,7,4.5", "1.5,7,4.5,978307200", "1,7,,978307200")
    assert [tuple(r) for r in csv_files.read_ratings_csv(spark, path).collect()] == [(1, 7, 4.5, 978307200)]


def test_broken_station_records_are_dropped_or_stop_the_job(spark, scratch):
    good = '"001234","00099","PIER\nOLD","UK","","","51.5","","","19900101",'
    more = good + '"x","y"'
    path = _file(scratch, "stations.csv", good, more, "x,y", '"001235","00099","PIER","UK","","","north","","","19900101",""',
                 '"001235","00099","PIER","UK","","","1","2","3","19900101"')
    rows = csv_files.read_stations_csv(spark, path).collect()
    assert [(r.name, r.latitude, r.longitude, r.date_end) for r in rows] == [
        ("PIER\nOLD", 51.5, None, ""), ("PIER\nOLD", 51.5, None, "x")]
    with pytest.raises(Exception, match="bad station record"):
        csv_files.read_stations_csv(spark, path, on_error="fail").collect()
