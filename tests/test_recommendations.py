"""Movie recommendations: better than the mean, unrated movies only, and all that are left for users with few."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import recommendations
from tessera.plans import ratings


def test_model_beats_the_mean_and_good_movies_are_chosen(spark, medium):
    known = recommendations.on_scale(ratings.ratings(spark, medium)).cache()
    of_model, of_mean = recommendations.held_out_errors(known)
    assert of_model < 0.95 * of_mean
    got = ratings.movie_recommendations(spark, medium).cache()
    rated = spark.read.parquet(f"{medium}/ratings.parquet")
    assert got.join(rated, ["user_id", "movie_id"]).isEmpty()
    assert got.select("user_id").distinct().count() == known.select("user_id").distinct().count()
    assert got.select("user_id", "movie_id").distinct().count() == got.count()
    means = known.groupBy("movie_id").agg(F.avg("rating").alias("m"))
    assert got.join(means, "movie_id").agg(F.avg("m")).first()[0] > means.agg(F.avg("m")).first()[0]


def test_users_with_few_movies_left_get_them_all(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "MOVIES_AT_ONCE", 4)
    rows = [(u, m, float(1 + (u * m) % 5), 2000) for u in range(1, 6) for m in range(1, 15) if u == 1 or (u + m) % 3]
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, year int")
    movies = spark.createDataFrame([(m, f"t{m}") for m in range(1, 14)] + [(99, "unrated")], "movie_id long, title string")
    got = recommendations.recommend(recommendations.fit_taste(table), table, movies, k=3).collect()
    for user in range(1, 6):
        own = sorted((r.rank, r.movie_id, r.predicted_rating) for r in got if r.user_id == user)
        left = set(range(1, 14)) - {m for u, m, _, _ in rows if u == user}
        assert len(own) == min(3, len(left)) and {m for _, m, _ in own} <= left
        assert [r for r, _, _ in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (-r[2], r[1]))
