"""Movie-rating jobs: validation, summaries, exports and SQL over Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ratings as ops
from tessera.operators import recommendations
from tessera.plans.sql import sql_over_views
from tessera.session import fresh_dir
from tessera.sources import movielens, sinks
from tessera.sources.tables import read_table

TOP_K = 10
TITLE_AVG_SCHEMA = "title string, avg_rating double, n_ratings bigint"
MOVIE_AVG_SCHEMA = "movie_id bigint, title string, avg_rating double, n_ratings bigint"
GENRE_AVG_SCHEMA = "genre string, avg_rating double, n_ratings bigint"

# Mean rating and rating count per title over the Parquet copies; ratings are
# summed per movie first, so the join sees one row per movie.
AVG_RATING_BY_TITLE_SQL = """
WITH per_movie AS (
  SELECT movie_id, sum(rating) AS s, count(*) AS n
  FROM ratings
  GROUP BY movie_id
)
SELECT m.title, sum(p.s) / sum(p.n) AS avg_rating, sum(p.n) AS n_ratings
FROM per_movie p JOIN movies m ON p.movie_id = m.movie_id
GROUP BY m.title
"""


def movies(spark: SparkSession, folder: str) -> DataFrame:
    return movielens.ingest_movies(read_table(spark, folder, "movies"))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return movielens.ingest_ratings(read_table(spark, folder, "ratings"))


def tags(spark: SparkSession, folder: str) -> DataFrame:
    return movielens.ingest_tags(read_table(spark, folder, "tags"))


def ingest_movies(spark: SparkSession, folder: str) -> DataFrame:
    return movies(spark, folder)


def ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings(spark, folder)


def ingest_tags(spark: SparkSession, folder: str) -> DataFrame:
    return tags(spark, folder)


def movie_genres(spark: SparkSession, folder: str) -> DataFrame:
    return ops.movie_genres(movies(spark, folder))


def most_rated_movies(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    return ops.most_rated_movies(ratings(spark, folder), movies(spark, folder), k)


def genre_rating_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.genre_rating_by_year(ratings(spark, folder), movies(spark, folder))


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.dataset_counts(movies(spark, folder), ratings(spark, folder), tags(spark, folder))


def genre_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.genre_count(movies(spark, folder))


def ratings_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return ops.ratings_per(ratings(spark, folder), "user_id")


def ratings_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return ops.ratings_per(ratings(spark, folder), "movie_id")


def ratings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.ratings_per(ratings(spark, folder), "year")


def genres_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return ops.genres_per_movie(movies(spark, folder))


def rating_range(spark: SparkSession, folder: str) -> DataFrame:
    return ops.rating_range(ratings(spark, folder))


def rating_years(spark: SparkSession, folder: str) -> DataFrame:
    return ops.rating_years(ratings(spark, folder))


def tag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tag_profile(tags(spark, folder))


# --- exports -----------------------------------------------------------------

def _export_and_read(spark: SparkSession, result: DataFrame, name: str, schema: str) -> DataFrame:
    """Write one header-less CSV file (replacing earlier output) and read it back."""
    out = fresh_dir(spark, name)
    sinks.export_csv(result, out, files=1)
    return sinks.read_csv(spark, out, schema)


def avg_rating_by_title_export(spark: SparkSession, folder: str) -> DataFrame:
    result = ops.avg_rating_by_title(ratings(spark, folder), movies(spark, folder))
    return _export_and_read(spark, result, "avg-rating-by-title", TITLE_AVG_SCHEMA)


def avg_rating_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    result = ops.avg_rating_by_movie(ratings(spark, folder), movies(spark, folder))
    return _export_and_read(spark, result, "avg-rating-by-movie", MOVIE_AVG_SCHEMA)


def avg_rating_by_movie_lookup(spark: SparkSession, folder: str) -> DataFrame:
    result = ops.avg_rating_by_movie(ratings(spark, folder), movies(spark, folder), keep_unknown=True)
    return _export_and_read(spark, result, "avg-rating-by-movie-lookup", MOVIE_AVG_SCHEMA)


def avg_rating_by_genre_export(spark: SparkSession, folder: str) -> DataFrame:
    result = ops.avg_rating_by_genre(ratings(spark, folder), movies(spark, folder))
    return _export_and_read(spark, result, "avg-rating-by-genre", GENRE_AVG_SCHEMA)


# --- Parquet copies and SQL --------------------------------------------------

def write_ratings_parquet(spark: SparkSession, folder: str, output: str,
                          names: tuple[str, ...] = ("movies", "ratings", "tags")) -> dict[str, str]:
    """Movies and tags as one file each, ratings as a folder of many files; replaces earlier output."""
    paths = {name: f"{output}/{name}" for name in names}
    if "movies" in paths:
        sinks.convert_to_parquet(movies(spark, folder), paths["movies"], files=1)
    if "tags" in paths:
        sinks.convert_to_parquet(tags(spark, folder), paths["tags"], files=1)
    if "ratings" in paths:
        sinks.convert_to_parquet(ratings(spark, folder), paths["ratings"],
                                 min_files=spark.sparkContext.defaultParallelism)
    return paths


def ratings_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the three tables and report, per table, the rows read back and the files written."""
    paths = write_ratings_parquet(spark, folder, fresh_dir(spark, "ratings-parquet"))
    parts = [
        sinks.scan_parquet(spark, path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(sinks.count_data_files(spark, path)).cast("bigint").alias("n_files"))
        for name, path in paths.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def avg_rating_by_title_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per title, stated in SQL over the Parquet copies of ratings and movies."""
    paths = write_ratings_parquet(spark, folder, fresh_dir(spark, "ratings-sql"), ("movies", "ratings"))
    return sql_over_views(spark, {name: sinks.scan_parquet(spark, path) for name, path in paths.items()},
                          AVG_RATING_BY_TITLE_SQL)


def avg_rating_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """How well people rate the movies they tag, per tag."""
    return ops.avg_rating_by_tag(tags(spark, folder), ratings(spark, folder))


def movie_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For every user the ten unrated movies that they are expected to like most; prints the error on left-out ratings."""
    known = recommendations.on_scale(ratings(spark, folder))
    of_model, of_mean = recommendations.held_out_errors(known)
    if of_model is not None:
        print(f"error on a tenth left out: {of_model:.4f}; of the mean rating: {of_mean:.4f}")
    return recommendations.recommend(recommendations.fit_taste(known), read_table(spark, folder, "ratings"),
                                     movies(spark, folder), TOP_K)
