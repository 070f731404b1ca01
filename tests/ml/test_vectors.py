import random

import numpy as np
import pytest

from millrace.ml import matching, spectral
from millrace.ml.content import recommend_by_content
from millrace.ml.factorization import factorize
from millrace.ml.spectral import compute_spectral_embedding
from millrace.plans.lineage import checkpoint
from tests.support import assert_rows_equal, get_physical_plan, rows


def get_top_k_brute_force(scores: dict, k: int) -> list[tuple]:
    """Return the top `k` items per query by ranking every pair in `{(query, item): score}`."""
    ranked = []
    for query in {query for query, _ in scores}:
        ordered = sorted(
            (-score, item)
            for (query_id, item), score in scores.items()
            if query_id == query
        )
        ranked += [
            (query, item, float(-neg_score), rank)
            for rank, (neg_score, item) in enumerate(ordered[:k], 1)
        ]
    return ranked


@pytest.mark.parametrize("block_size", [7, 1000])
def test_top_matches_are_exact_for_any_block_size(frame, monkeypatch, block_size):
    monkeypatch.setattr(matching, "QUERIES_PER_TILE", 10)
    rng = np.random.default_rng(5)
    queries = np.vstack([rng.integers(-2, 3, (24, 3)), np.zeros((1, 3))])
    items = rng.integers(-2, 3, (40, 3)) * rng.choice([1.0, 1.0, 5.0], (40, 1))
    excluded_pairs = {
        (q, i)
        for q in range(25)
        for i in range(40)
        if rng.random() < 0.2 or (q == 3 and i > 0) or q == 4
    }
    actual = matching.top_matches(
        frame("q int, vector array<double>", *enumerate(queries.tolist())),
        frame("i int, vector array<double>", *enumerate(items.tolist())),
        3,
        frame("q int, i int", *excluded_pairs),
        block_size,
    )
    scores = {
        pair: score
        for pair, score in np.ndenumerate(queries @ items.T)
        if pair not in excluded_pairs
    }
    assert_rows_equal(actual, get_top_k_brute_force(scores, 3))


def test_top_matches_prunes_blocks_by_query_direction(frame, monkeypatch):
    angles = np.linspace(0, 2 * np.pi, 240, endpoint=False)
    query_counts = []
    original_search = matching._best_per_block
    monkeypatch.setattr(
        matching,
        "_best_per_block",
        lambda *args: query_counts.append(args[0].count()) or original_search(*args),
    )
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])[
        np.random.default_rng(7).permutation(240)
    ].tolist()
    queries, items = (
        frame(f"{name} int, vector array<double>", *enumerate(unit_vectors))
        for name in "qi"
    )
    assert_rows_equal(
        matching.top_matches(queries, items, 1, block_size=24),
        [(i, i, 1.0, 1) for i in range(240)],
    )
    assert sum(query_counts) < 0.5 * 240 * 10


def test_salting_hot_id_does_not_change_model(frame):
    rng = random.Random(9)
    ratings = [
        (u, item, float(rng.randint(1, 5)))
        for u in range(40)
        for item in (0, *rng.sample(range(1, 12), 3))
    ]
    entries = frame("u int, i int, v double", *ratings)
    params = {"rank": 3, "iterations": 3, "penalty": 0.1}
    unsalted, salted = (
        factorize(entries, "u", "i", "v", most_entries=max_entries, **params)
        for max_entries in (1000, 7)
    )
    assert_rows_equal(
        matching.top_matches(*salted, 5), matching.top_matches(*unsalted, 5)
    )


def test_factorize_accepts_arbitrary_ids_and_fits_low_rank_matrix(frame):
    products = [(f"u{u}", 2**40 + i, 1.0 * u * i) for u in (1, 2, 3) for i in (1, 2)]
    entries = frame("u string, i bigint, v double", *products)
    factors = factorize(entries, "u", "i", "v", rank=2, iterations=6, penalty=1e-4)
    assert all(
        row.guess == pytest.approx(row.v, abs=0.05)
        for row in factors.predict(entries, "guess").collect()
    )


@pytest.mark.parametrize("implicit, truth", [(False, 2.5), (True, 1.0)])
def test_factorize_fits_salted_hot_item(frame, implicit, truth):
    ratings = [
        (u, item, 2.0 + u % 2)
        for u in range(90)
        for item in ("hot", f"a{u % 6}", f"b{u % 10}")
    ]
    entries = frame("u int, i string, v double", *ratings)
    factors = factorize(
        entries,
        "u",
        "i",
        "v",
        rank=2,
        iterations=8,
        penalty=0.01,
        implicit=implicit,
        most_entries=30,
    )
    predictions = factors.predict(entries.where("i = 'hot'"), "guess").toPandas().guess
    assert len(predictions) == 90 and predictions.mean() == pytest.approx(
        truth, rel=0.05
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_salted_sums_solve_the_normal_equations_exactly(frame, many_tasks, implicit):
    values = np.random.default_rng(13).integers(0, 4, (3, 20)).astype(float)
    values[0] = 2
    entries = frame(
        "a int, b int, v double",
        *[(*pair, value) for pair, value in np.ndenumerate(values) if value],
    )
    factors = factorize(
        entries,
        "a",
        "b",
        "v",
        rank=2,
        iterations=1,
        penalty=0.1,
        implicit=implicit,
        most_entries=4,
    )
    solved_factors, fixed_factors = (
        np.array([vector for _, vector in sorted(rows(factor_df))])
        for factor_df in factors
    )
    for vector, ratings in zip(solved_factors, values):
        weights, targets = (
            (1 + ratings, ratings > 0) if implicit else (ratings > 0, ratings)
        )
        normal_matrix = fixed_factors.T * weights @ fixed_factors + 0.1 * (
            ratings > 0
        ).sum() * np.eye(2)
        assert vector == pytest.approx(
            np.linalg.solve(normal_matrix, fixed_factors.T @ (weights * targets))
        )


def test_spectral_embedding_spans_dominant_eigenvectors(frame):
    eigenvectors = np.linalg.qr(np.random.default_rng(12).normal(size=(12, 12)))[0]
    matrix = eigenvectors * [100, -50, *[0.1] * 10] @ eigenvectors.T
    entries = frame(
        "a int, b int, v double",
        *[(*pair, value) for pair, value in np.ndenumerate(matrix)],
    )
    embedding = np.array(
        [
            vector
            for _, vector in sorted(
                rows(compute_spectral_embedding(entries, "a", "b", "v", 2, 2))
            )
        ]
    )
    assert embedding @ embedding.T / 12 == pytest.approx(
        eigenvectors[:, :2] @ eigenvectors[:, :2].T, abs=1e-6
    )


def test_vectors_above_broadcast_limit_still_broadcast_join_cached_entries(
    frame, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cells = [
        (a, b, 1.0 + a * b % 7)
        for a in range(30)
        for b in range(30)
        if min(a, b) < 4 or abs(a - b) == 1
    ]
    entries = frame("a int, b int, v double", *cells)
    expected = np.array(
        [
            vector
            for _, vector in sorted(
                rows(compute_spectral_embedding(entries, "a", "b", "v", 2, 1))
            )
        ]
    )
    plans = []
    monkeypatch.setattr(spectral, "BROADCAST_ROW_LIMIT", 6, raising=False)
    monkeypatch.setattr(
        spectral,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    actual = np.array(
        [
            vector
            for _, vector in sorted(
                rows(compute_spectral_embedding(entries, "a", "b", "v", 2, 1))
            )
        ]
    )
    assert actual == pytest.approx(expected)
    assert "BroadcastHashJoin Inner" in plans[-1] and "InMemoryTableScan" in plans[-1]


def test_content_scores_match_hand_computed_values(frame):
    genres = ["abe", "ab", "cd", "acd", "e", "ae"]
    items = frame(
        "item int, features array<string>",
        *[(i, list(item_genres)) for i, item_genres in enumerate(genres, 1)],
    )
    ratings = frame("person int, item int, rating int", (1, 1, 4), (1, 2, 6), (1, 3, 8))
    expected = [(1, 4, 0.65, 1), (1, 6, 0.35, 2), (1, 5, 0.10, 3)]
    assert_rows_equal(
        recommend_by_content(ratings, items, "person", "item", 3), expected
    )


def test_content_recommendations_are_exact_when_users_have_rated_most_items(
    frame, many_tasks
):
    rng = random.Random(6)
    features = {item: sorted(rng.sample("abc", rng.randrange(3))) for item in range(60)}
    ratings_by_pair = {
        (user, item): rng.randint(1, 5)
        for user in range(21)
        for item in features
        if rng.random() < user / 20
    }
    scores = {}
    for user in range(21):
        weights = {
            f: sum(
                r
                for (u, item), r in ratings_by_pair.items()
                if u == user and f in features[item]
            )
            for f in "abc"
        }
        if total := sum(weights.values()):
            unrated = [item for item in features if (user, item) not in ratings_by_pair]
            scores |= {
                (user, item): sum(weights[f] for f in features[item]) / total
                for item in unrated
            }
    ratings = frame(
        "person int, item int, rating int",
        *[(*pair, rating) for pair, rating in ratings_by_pair.items()],
    )
    items = frame("item int, features array<string>", *features.items())
    assert_rows_equal(
        rows(recommend_by_content(ratings, items, "person", "item", 2)),
        get_top_k_brute_force(scores, 2),
    )
