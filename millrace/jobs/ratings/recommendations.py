"""Movie recommendations using collaborative filtering on ratings and content-based filtering on genres."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import split_literal
from millrace.jobs.ratings.store import current_ratings
from millrace.ml.content import recommend_by_content
from millrace.ml.factorization import factorize
from millrace.ml.matching import top_matches
from millrace.ml.metrics import rmse
from millrace.operators.joins import lookup_join, with_totals
from millrace.plans.lineage import checkpoint
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.workspace import Workspace


class RatingModel(NamedTuple):
    """A saved matrix factorisation model: latent factors for `users` and `movies`, and a one-row `fit` with `fit_rmse`."""

    users: DataFrame
    movies: DataFrame
    fit: DataFrame

    @classmethod
    def learn(
        cls, ratings: DataFrame, out: Workspace, rank: int = 20, iterations: int = 20
    ) -> RatingModel:
        """Train on the output of `current_ratings` and save the model, overwriting the workspace's previous one."""
        factors = factorize(
            ratings,
            "user_id",
            "movie_id",
            "rating",
            rank=rank,
            iterations=iterations,
            penalty=0.1,
        )
        fit_metrics = factors.predict(ratings, "prediction").agg(
            rmse("rating", "prediction").alias("fit_rmse")
        )
        for name, df in cls(*factors, fit_metrics)._asdict().items():
            export(df, out.folder(f"models/ratings/{name}"), "parquet")
        return cls.load(out)

    @classmethod
    def load(cls, out: Workspace) -> RatingModel:
        """Load the most recently trained model from a workspace."""
        return cls(
            *(
                out.spark.read.parquet(out.folder(f"models/ratings/{name}"))
                for name in cls._fields
            )
        )

    def recommendations(self, ratings: DataFrame, k: int) -> DataFrame:
        """Return each user's top `k` movies by predicted rating, excluding those they have rated in `ratings`."""
        top_movies = top_matches(self.users, self.movies, k, excluded=ratings)
        return with_totals(
            top_movies.selectExpr(
                "user_id", "rank AS rec_rank", "movie_id", "score AS prediction"
            ),
            self.fit,
        )

    def audiences(self, k: int) -> DataFrame:
        """Return each movie's top `k` users by predicted rating, whether or not they have rated it."""
        top_users = top_matches(self.movies, self.users, k)
        renamed = top_users.selectExpr(
            "movie_id", "rank AS audience_rank", "user_id", "score AS prediction"
        )
        return with_totals(renamed, self.fit)


def movie_genres(rating_log: DataFrame) -> DataFrame:
    """Return each movie in the rating log, with all genres ever listed for it as the sorted array `features`."""
    genre_lists = rating_log.select("movie_id", "genres").distinct()
    genres = genre_lists.select(
        "movie_id", F.explode_outer(split_literal("genres", "|")).alias("genre")
    )
    return genres.groupBy("movie_id").agg(
        F.expr("sort_array(collect_set(nullif(genre, ''))) AS features")
    )


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie with its array of genres, number of raters and mean current rating."""
    rating_log = load_table(spark, data_dir, "ratings")
    rating_stats = current_ratings(rating_log).groupBy("movie_id")
    rating_stats = rating_stats.agg(
        F.count("*").alias("num_raters"), F.avg("rating").alias("mean_rating")
    )
    return lookup_join(
        movie_genres(rating_log).withColumnRenamed("features", "genres"),
        rating_stats,
        ["movie_id"],
        {"num_raters": 0},
    )


def rating_recommendations(
    spark: SparkSession, data_dir: str, out: Workspace | None = None, k: int = 5
) -> DataFrame:
    """Train the rating model, and save each user's top `k` unrated movies and each movie's top `k` users."""
    out = out or Workspace.fresh(spark)
    ratings = checkpoint(current_ratings(load_table(spark, data_dir, "ratings")))
    model = RatingModel.learn(ratings, out)
    replace_table(model.audiences(k), out.table("movie_audiences"))
    return replace_table(
        model.recommendations(ratings, k), out.table("movie_recommendations")
    )


def movie_audiences(
    spark: SparkSession, data_dir: str, out: Workspace | None = None, k: int = 5
) -> DataFrame:
    """Train the rating model, and save each movie's top `k` users by predicted rating."""
    out = out or Workspace.fresh(spark)
    model = RatingModel.learn(
        checkpoint(current_ratings(load_table(spark, data_dir, "ratings"))), out
    )
    return replace_table(model.audiences(k), out.table("movie_audiences"))


def genre_recommendations(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    genre: str = "Comedy",
    k: int = 5,
    refit: bool = True,
) -> DataFrame:
    """Return each user's top `k` unrated movies in `genre`. If `refit` is False, reuse the workspace's saved model."""
    out = out or Workspace.fresh(spark)
    rating_log = load_table(spark, data_dir, "ratings")
    ratings = checkpoint(current_ratings(rating_log))
    model = RatingModel.learn(ratings, out) if refit else RatingModel.load(out)
    movies_in_genre = movie_genres(rating_log).filter(
        F.array_contains("features", genre)
    )
    candidates = checkpoint(model.movies.join(movies_in_genre, "movie_id", "left_semi"))
    return model._replace(movies=candidates).recommendations(ratings, k)


def content_recommendations(
    spark: SparkSession, data_dir: str, k: int = 2
) -> DataFrame:
    """Return the `k` unrated movies per user whose genres best match the genres they have rated highly."""
    rating_log = load_table(spark, data_dir, "ratings")
    top_movies = recommend_by_content(
        checkpoint(current_ratings(rating_log)),
        movie_genres(rating_log),
        "user_id",
        "movie_id",
        k,
    )
    return top_movies.selectExpr("user_id", "rank AS rec_rank", "movie_id", "score")
