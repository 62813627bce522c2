"""Movie recommendations: what users are expected to like among the movies they have not rated.

An estimate is the mean rating, plus how far the movie and the user usually lie from it, plus the user's own taste.  The
first parts are shrunken means; the taste comes from alternating least squares on what they leave unexplained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

LOWEST, HIGHEST = 0.5, 5.0
#: A user's or movie's mean counts as if this many average ratings were added to it.
SHRINKAGE = 5
RANK, STEPS, PENALTY = 8, 8, 0.2
#: Users are scored against so many movies at a time; a block of them goes to every task.
MOVIES_AT_ONCE = 50_000


@dataclass
class TasteModel:
    """``users`` and ``movies`` are (id, offset, taste); an estimate adds both offsets and the product of the tastes."""

    mean: float
    users: DataFrame
    movies: DataFrame


def on_scale(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").between(LOWEST, HIGHEST))


def _offsets(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg((F.sum("left") / (F.count(F.lit(1)) + SHRINKAGE)).alias(f"{key}_offset"))


def fit_taste(ratings: DataFrame, seed: int = 7) -> TasteModel:
    """Learns from all ratings (user_id, movie_id, rating); ids must fit into 32 bits."""
    ensure_checkpoint_dir(ratings.sparkSession)
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    left = ratings.select("user_id", "movie_id", (F.col("rating") - mean).alias("left"))
    movies = _offsets(left, "movie_id").checkpoint()
    left = left.join(movies, "movie_id").withColumn("left", F.col("left") - F.col("movie_id_offset"))
    users = _offsets(left, "user_id").checkpoint()
    left = left.join(users, "user_id").select("user_id", "movie_id", (F.col("left") - F.col("user_id_offset")).alias("left"))
    fitted = ALS(rank=RANK, maxIter=STEPS, regParam=PENALTY, userCol="user_id", itemCol="movie_id", ratingCol="left",
                 seed=seed).fit(left)

    def with_taste(offsets: DataFrame, factors: DataFrame, key: str) -> DataFrame:
        taste = factors.select(F.col("id").cast("bigint").alias(key), F.col("features").alias("taste"))
        return offsets.join(taste, key).withColumnRenamed(f"{key}_offset", "offset")
    return TasteModel(mean, with_taste(users, fitted.userFactors, "user_id"), with_taste(movies, fitted.itemFactors, "movie_id"))


def estimates(pairs: DataFrame, model: TasteModel) -> DataFrame:
    """Adds ``estimate`` to (user_id, movie_id) rows; an unknown user or movie adds nothing to the mean."""
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.withColumnsRenamed({"offset": f"{name}_offset", "taste": f"{name}_taste"})

    def known(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0.0))
    product = F.aggregate(F.zip_with("_user_taste", "_movie_taste", lambda a, b: (a * b).cast("double")), F.lit(0.0),
                          lambda total, x: total + x)
    joined = pairs.join(side(model.users, "_user"), "user_id", "left").join(side(model.movies, "_movie"), "movie_id", "left")
    estimate = F.lit(model.mean) + known("_user_offset") + known("_movie_offset") + F.coalesce(product, F.lit(0.0))
    return joined.select(*pairs.columns, estimate.alias("estimate"))


def held_out_errors(ratings: DataFrame) -> tuple[float, float]:
    """Root mean squared errors on a tenth of the ratings, learned from the others: of the model and of their mean."""
    tenth = F.pmod(F.xxhash64("user_id", "movie_id", "rating", "year"), F.lit(10)) == 0
    model = fit_taste(ratings.where(~tenth))
    scored = estimates(ratings.where(tenth), model)
    errors = scored.agg(*[F.sqrt(F.avg((F.col("rating") - guess) ** 2)) for guess in (F.col("estimate"), F.lit(model.mean))])
    return tuple(errors.first())


BEST_SCHEMA = pa.schema([("user_id", pa.int64()), ("movie_id", pa.int64()), ("predicted_rating", pa.float64())])


def _best_task(mean: float, ids: np.ndarray, offsets: np.ndarray, tastes: np.ndarray, k: int):
    """The ``k`` best movies of one block, whose ids ascend, that a user has not rated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for user, offset, taste, seen in zip(*(column.to_pylist() for column in batch.columns)):
                scores = mean + offset + offsets + tastes @ np.array(taste)
                places = np.flatnonzero(~np.isin(ids, np.array(seen)))
                best = places[np.argsort(-scores[places], kind="stable")[:k]]
                rows += zip([user] * len(best), ids[best].tolist(), scores[best].tolist())
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(
                zip(*rows) if rows else ([], [], []), BEST_SCHEMA)], schema=BEST_SCHEMA)
    return run


def recommend(model: TasteModel, ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For every user of the model the ``k`` unrated movies with the highest estimates; fewer if there are no more.

    ``ratings`` are all (user_id, movie_id) to leave out, ``movies`` (movie_id, title) the movies to choose from.
    Ties go by movie id.
    """
    offered = model.movies.join(movies.select("movie_id").distinct(), "movie_id").withColumn(
        "block", F.pmod(F.xxhash64("movie_id"), F.lit(1 + model.movies.count() // MOVIES_AT_ONCE))).checkpoint()
    seen = ratings.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    users = model.users.join(seen, "user_id").select("user_id", "offset", "taste", "seen").checkpoint()
    found = []
    for (block,) in offered.select("block").distinct().collect():
        rows = offered.where(F.col("block") == block).orderBy("movie_id").toPandas()
        task = _best_task(model.mean, rows["movie_id"].to_numpy(), rows["offset"].to_numpy(), np.array(rows["taste"].tolist()), k)
        found.append(users.mapInArrow(task, "user_id long, movie_id long, predicted_rating double"))
    none = users.sparkSession.createDataFrame([], "user_id long, movie_id long, predicted_rating double")
    order = Window.partitionBy("user_id").orderBy(F.desc("predicted_rating"), "movie_id")
    best = reduce(DataFrame.union, found, none).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(movies.select("movie_id", "title"), "movie_id").select(
        "user_id", "rank", "movie_id", "title", "predicted_rating")
