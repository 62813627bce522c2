"""Rating summaries over validated movies, ratings and tags.

Ratings are summed per movie before any join (sum and count, never a mean),
so the join to the movie list sees one row per movie instead of one per
rating, and a movie that holds a large share of all ratings is reduced by the
map-side partial aggregate before it reaches a shuffle.  Ratings are
multiples of 0.5, so their sums are exact and the means do not depend on the
order of summation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per genre entry: genres split at every ``|``, trailing empty pieces dropped."""
    stripped = F.regexp_replace(F.col("genres"), r"\|+\z", "")
    pieces = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"\|", -1))
    return movies.select("movie_id", F.explode(pieces).alias("genre"))


def rating_sums(ratings: DataFrame, *by: str) -> DataFrame:
    """``(movie_id, *by, s, n)``: sum and count of ratings per movie (and extra keys)."""
    return ratings.groupBy("movie_id", *by).agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))


def avg_rating_by_title(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating and count per title; movies sharing a title merge, unknown movies drop."""
    return (rating_sums(ratings).join(movies.select("movie_id", "title"), "movie_id")
            .groupBy("title")
            .agg((F.sum("s") / F.sum("n")).alias("avg_rating"), F.sum("n").alias("n_ratings")))


def avg_rating_by_movie(ratings: DataFrame, movies: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Mean rating and count per movie id with its title.

    ``keep_unknown=False`` keeps only movies of the list (inner join);
    ``True`` keeps every rated movie and gives unknown ones a null title.
    """
    per_movie = rating_sums(ratings)
    joined = per_movie.join(movies.select("movie_id", "title"), "movie_id",
                            "left" if keep_unknown else "inner")
    return joined.select("movie_id", "title", (F.col("s") / F.col("n")).alias("avg_rating"),
                         F.col("n").alias("n_ratings"))


def avg_rating_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per genre, each rating counting once in every genre of its movie."""
    return (rating_sums(ratings).join(movie_genres(movies), "movie_id")
            .groupBy("genre")
            .agg((F.sum("s") / F.sum("n")).alias("avg_rating"), F.sum("n").alias("n_ratings")))


def genre_rating_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating and count per genre and rating year."""
    return (rating_sums(ratings, "year").join(movie_genres(movies), "movie_id")
            .groupBy("genre", "year")
            .agg((F.sum("s") / F.sum("n")).alias("avg_rating"), F.sum("n").alias("n_ratings")))


def most_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with most ratings (ties by id), unknown movies included with a null title."""
    top = rating_sums(ratings).orderBy(F.col("n").desc(), F.col("movie_id").asc()).limit(k)
    return (top.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("movie_id", "title", (F.col("s") / F.col("n")).alias("avg_rating"), F.col("n").alias("n_ratings"))
            .orderBy(F.col("n_ratings").desc(), F.col("movie_id").asc()).limit(k))


def dataset_counts(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Movies, ratings, distinct tag strings and distinct rating users, as one row.

    Each figure is its own aggregate, joined in as a scalar subquery, so no
    plan has to expand rows for several distinct counts at once.
    """
    n_movies = movies.agg(F.count(F.lit(1)))
    n_tags = tags.select("tag").distinct().agg(F.count(F.lit(1)))
    base = ratings.agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"))
    return base.select(n_movies.scalar().alias("n_movies"), "n_ratings",
                       n_tags.scalar().alias("n_tags"), "n_users")


def genre_count(movies: DataFrame) -> DataFrame:
    return movie_genres(movies).agg(F.count_distinct("genre").alias("n_genres"))


def ratings_per(ratings: DataFrame, key: str) -> DataFrame:
    """Mean number of ratings per distinct ``key``: integer quotient and exact value."""
    return ratings.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")).select(
        F.expr("CASE WHEN keys > 0 THEN rows div keys END").alias("mean_int"),
        F.expr("CASE WHEN keys > 0 THEN rows / keys END").alias("mean"))


def genres_per_movie(movies: DataFrame) -> DataFrame:
    """Genre entries divided by distinct movie ids."""
    n_movies = movies.agg(F.count_distinct("movie_id"))
    return movie_genres(movies).agg(F.count(F.lit(1)).alias("entries")).select(
        (F.col("entries") / F.nullif(n_movies.scalar(), F.lit(0))).alias("mean"))


def rating_range(ratings: DataFrame) -> DataFrame:
    return ratings.agg(F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def rating_years(ratings: DataFrame) -> DataFrame:
    return ratings.select("year").distinct().orderBy("year")


def tag_profile(tags: DataFrame) -> DataFrame:
    """Per exact tag string: uses, distinct users and movies, first and last year.

    Repeated rows are collapsed per (tag, user, movie) before the distinct
    counts, so the expanded distinct aggregation works on far fewer rows.
    """
    per_pair = tags.groupBy("tag", "user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("uses"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return per_pair.groupBy("tag").agg(
        F.sum("uses").alias("n_uses"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"))


def avg_rating_by_genre_join_first(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``avg_rating_by_genre`` joining every rating to its genres before aggregating.

    Same rows; kept to compare plans: the join output is one row per rating
    and genre instead of one per movie and genre.
    """
    return (ratings.join(movie_genres(movies), "movie_id")
            .groupBy("genre")
            .agg((F.sum("rating") / F.count(F.lit(1))).alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings")))


def avg_rating_by_tag(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per tag over the taggers' own ratings: ``(tag, avg_rating, n_ratings, n_movies)``.

    Tags are compared without case and outer spaces.  A tag counts once per user and movie, however often it was given;
    every rating of that movie by that user counts.  Both sides are reduced to one row per user, movie (and tag) before
    they meet on both keys, so neither an active user nor a popular movie fills a task.
    """
    given = tags.select("user_id", "movie_id", F.trim(F.lower("tag")).alias("tag")).distinct()
    rated = ratings.groupBy("user_id", "movie_id").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))
    per_movie = given.join(rated, ["user_id", "movie_id"]).groupBy("tag", "movie_id").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))
    return per_movie.groupBy("tag").agg(
        (F.sum("total") / F.sum("n")).alias("avg_rating"), F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"))
