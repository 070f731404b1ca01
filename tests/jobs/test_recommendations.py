"""Tests for models trained on ratings and visits."""

import numpy as np
import pandas as pd
import pytest

from millrace.jobs import ratings, visits
from millrace.jobs.ratings.recommendations import RatingModel
from millrace.jobs.ratings.sql import CURRENT_RATINGS_CTE
from millrace.jobs.visits.sql import ARTICLE_DWELL_TIME_SQL, RETURN_VISIT_LABELS_SQL
from tests.support import assert_rows_equal, compute_roc_auc, query_pandas, query_rows


def test_recommends_five_highly_rated_unseen_movies_per_user(spark, sample_dir, out):
    current_ratings = query_pandas(
        sample_dir, f"WITH {CURRENT_RATINGS_CTE} SELECT * FROM kept"
    )
    recs = (
        ratings.rating_recommendations(spark, sample_dir, out)
        .toPandas()
        .sort_values(["user_id", "rec_rank"])
    )
    assert list(recs.rec_rank) == [1, 2, 3, 4, 5] * current_ratings.user_id.nunique()
    assert recs.groupby("user_id").prediction.is_monotonic_decreasing.all()
    assert recs.merge(current_ratings).empty
    assert recs.fit_rmse.max() <= 0.75 * current_ratings.rating.std(ddof=0)
    assert (
        recs.movie_id.map(current_ratings.groupby("movie_id").rating.mean()).mean()
        > current_ratings.rating.mean()
    )
    assert (
        spark.table(out.table("movie_audiences")).count()
        == 5 * current_ratings.movie_id.nunique()
    )


def test_audiences_and_genre_recommendations_use_same_saved_model(
    spark, sample_dir, out
):
    current_ratings = query_pandas(
        sample_dir, f"WITH {CURRENT_RATINGS_CTE} SELECT * FROM kept"
    )
    audiences = (
        ratings.movie_audiences(spark, sample_dir, out)
        .toPandas()
        .sort_values(["movie_id", "audience_rank"])
    )
    users, movies = (
        factors.toPandas().set_index(factors.columns[0]).vector
        for factors in RatingModel.load(out)[:2]
    )
    predicted = (
        pd.DataFrame(np.stack(users) @ np.stack(movies).T, users.index, movies.index)
        .stack()
        .rename("score")
    )
    predicted = predicted.reset_index().sort_values("score", ascending=False)
    top_users = (
        predicted.groupby("movie_id").head(5).sort_values("movie_id", kind="stable")
    )
    user_mean_rating = current_ratings.groupby("user_id").rating.mean()
    assert list(audiences.prediction) == pytest.approx(list(top_users.score))
    assert audiences.user_id.map(user_mean_rating).mean() > user_mean_rating.mean()

    dramas_sql = "SELECT DISTINCT movie_id FROM ratings WHERE list_contains(string_split(genres, '|'), 'Drama')"
    unrated = (
        predicted.merge(query_pandas(sample_dir, dramas_sql))
        .merge(current_ratings, "left")
        .query("rating.isna()")
    )
    recs = ratings.genre_recommendations(
        spark, sample_dir, out, "Drama", refit=False
    ).toPandas()
    assert sorted(recs.merge(unrated).prediction) == pytest.approx(
        sorted(unrated.groupby("user_id").head(5).score)
    )
    movie_mean_rating = current_ratings.groupby("movie_id").rating.mean()
    assert (
        recs.movie_id.map(movie_mean_rating).mean()
        > unrated.movie_id.map(movie_mean_rating).mean()
    )


def test_article_recommendations_beat_popularity_baseline(spark, sample_dir, out):
    interactions_sql = f"SELECT DISTINCT full_visitor_id, content_id FROM ({ARTICLE_DWELL_TIME_SQL}) WHERE time_on_page > 0"
    interactions = query_pandas(sample_dir, interactions_sql)
    recs = visits.article_recommendations(spark, sample_dir, out).toPandas()
    assert len(recs) == 3 * interactions.full_visitor_id.nunique()
    assert (
        len(recs.merge(interactions))
        > interactions.content_id.value_counts().head(3).sum()
    )
    assert set(
        spark.read.parquet(out.folder("models/article_factors")).toPandas().content_id
    ) == set(interactions.content_id)


def test_return_buyer_model_auc_beats_random_baseline(spark, large_dir, out):
    scored = visits.return_buyer_model(spark, large_dir, out)
    eval_sql = f"SELECT * EXCLUDE (visit_date, data_split) FROM ({RETURN_VISIT_LABELS_SQL}) WHERE data_split = 'eval'"
    assert_rows_equal(scored.drop("probability"), query_rows(large_dir, eval_sql))
    predictions = scored.toPandas()
    auc = compute_roc_auc(predictions.will_buy, predictions.probability)
    assert auc >= 0.6 and spark.table(
        out.table("return_buyer_grade")
    ).first().auc == pytest.approx(auc)
