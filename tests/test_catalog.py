"""Catalogue jobs against oracle SQL, plus ranking edge cases."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from vantage.operators import catalog as cat
from vantage.plans import catalog, catalog_sql as sql

CASES = [
    ("load_movies", sql.LOAD_MOVIES_SQL),
    ("load_ratings", sql.LOAD_RATINGS_SQL),
    ("explode_genres", sql.EXPLODE_GENRES_SQL),
    ("genre_counts", sql.GENRE_COUNTS_SQL),
    ("item_stats", sql.ITEM_STATS_SQL),
    ("item_catalog_stats", sql.ITEM_CATALOG_STATS_SQL),
    ("filter_genre", sql.FILTER_GENRE_SQL),
    ("filter_support", sql.FILTER_SUPPORT_SQL),
    ("most_rated", sql.MOST_RATED_SQL),
    ("least_rated", sql.LEAST_RATED_SQL),
    ("best_rated", sql.BEST_RATED_SQL),
    ("worst_rated", sql.WORST_RATED_SQL),
    ("all_genre_rankings", sql.ALL_GENRE_RANKINGS_SQL),
    ("genre_rankings", sql.GENRE_RANKINGS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, query):
    for folder in (sf001, odd):
        assert_same(getattr(catalog, name)(spark, folder), duck(folder), query)


def test_preview_rows_are_catalogue_rows(spark, odd):
    rows = catalog.preview_rows(spark, odd).collect()
    movies = {tuple(r) for r in spark.read.parquet(f"{odd}/movies.parquet").collect()}
    assert len(rows) == 10 and len({r.movie_id for r in rows}) == 10
    assert all(tuple(r) in movies for r in rows)


def test_support_and_rounding_edges(spark):
    # Made-up ratings: movie 1 has 10 ratings and 2 has 11; movies 3 (mean
    # 3.9992) and 4 (mean 3.999) tie once rounded; movie 6 has the exact half
    # 3.9995, which rounds up to 4.0; movie 5 is never rated.
    rows = [(u, 1, 4.0) for u in range(10)] + [(u, 2, 3.0) for u in range(11)]
    rows += [(u, 3, 4.0) for u in range(2496)] + [(u, 3, 3.5) for u in range(2496, 2500)]
    rows += [(u, 4, 4.0) for u in range(2495)] + [(u, 4, 3.5) for u in range(2495, 2500)]
    rows += [(u, 6, 4.0) for u in range(1999)] + [(1999, 6, 3.0)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    movies = spark.createDataFrame(
        [(1, "A", "X"), (2, "B", "X"), (3, "D", "X|Y"), (4, "C", "X"), (5, "E", "X"),
         (6, "F", "X")],
        "movie_id bigint, title string, genres string")
    stats = cat.item_catalog_stats(ratings, movies)
    assert {r.movie_id for r in stats.collect()} == {1, 2, 3, 4, 6}
    best = [(r.movie_id, r.avg_rating) for r in cat.genre_ranking(stats, "best_rated", "X").collect()]
    assert best == [(6, 4.0), (4, 3.999), (3, 3.999), (2, 3.0)]
    most = [(r.movie_id, r.avg_rating) for r in cat.genre_ranking(stats, "most_rated", "X").collect()]
    assert most == [(3, 3.999), (4, 3.999), (6, 4.0), (2, 3.0), (1, 4.0)]
    least = [r.movie_id for r in cat.genre_ranking(stats, "least_rated", "X").collect()]
    assert least == [2, 6, 4, 3]
