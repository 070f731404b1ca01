"""Movie ratings: a keyed store and recommendations."""

from millrace.jobs.ratings.recommendations import (
    content_recommendations,
    genre_recommendations,
    movie_audiences,
    movie_catalog,
    rating_recommendations,
)
from millrace.jobs.ratings.store import ratings_upsert

__all__ = [
    "content_recommendations",
    "genre_recommendations",
    "movie_audiences",
    "movie_catalog",
    "rating_recommendations",
    "ratings_upsert",
]
