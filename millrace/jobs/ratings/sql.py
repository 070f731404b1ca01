"""DuckDB reference queries for the rating jobs."""

CURRENT_RATINGS_CTE = """
kept AS (
    SELECT user_id, movie_id, first(rating ORDER BY rated_at DESC, rating DESC) AS rating
    FROM ratings WHERE rating IS NOT NULL GROUP BY ALL)"""

RATINGS_UPSERT_SQL = """
SELECT user_id, movie_id, rating, rated_at::TIMESTAMP AS rated_at, genres,
       CASE WHEN max(ratings.rated_at) OVER k < DATE '2023-07-01' THEN 'kept'
            WHEN min(ratings.rated_at) OVER k >= DATE '2023-07-01' THEN 'inserted' ELSE 'replaced' END AS change_kind
FROM ratings WINDOW k AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (k ORDER BY ratings.rated_at DESC, rating DESC NULLS LAST, genres DESC NULLS LAST) = 1"""

CONTENT_RECOMMENDATIONS_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM ratings)
    WHERE genre != ''),
weights AS (SELECT user_id, genre, sum(rating) AS weight FROM kept JOIN genres USING (movie_id) GROUP BY ALL),
offers AS (
    SELECT user_id, sum(weight) AS total, unnest((SELECT list(DISTINCT movie_id) FROM ratings)) AS movie_id
    FROM weights GROUP BY user_id HAVING total > 0),
carried AS (SELECT user_id, movie_id, sum(weight) AS weight FROM weights JOIN genres USING (genre) GROUP BY ALL)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY coalesce(weight, 0) DESC, movie_id))::INT AS rec_rank,
       movie_id, coalesce(weight, 0) / total AS score
FROM offers ANTI JOIN kept USING (user_id, movie_id) LEFT JOIN carried USING (user_id, movie_id)
QUALIFY rec_rank <= 2"""

MOVIE_CATALOG_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
movies AS (
    SELECT movie_id,
           list_sort([g FOR g IN list_distinct(flatten(list(string_split(genres, '|')))) IF g != '']) AS genres
    FROM ratings GROUP BY movie_id)
SELECT movie_id, genres, count(rating) AS num_raters, avg(rating) AS mean_rating
FROM movies LEFT JOIN kept USING (movie_id) GROUP BY ALL"""
