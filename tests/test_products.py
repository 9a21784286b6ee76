"""Blocked products of users and movies against plain loops."""

from __future__ import annotations

import math

import numpy as np
import pytest

RATING = "user_id bigint, movie_id bigint, rating double"


def plain_similarity(rows: list[tuple]) -> dict[tuple[int, int], tuple[int, float]]:
    pairs: dict[tuple[int, int], list[tuple[float, float]]] = {}
    for u, m, x in rows:
        for v, other, y in rows:
            if None not in (u, v, m, x, y) and m == other and u < v:
                pairs.setdefault((u, v), []).append((x, y))
    return {k: (len(p), sum(x * y for x, y in p) / math.sqrt(sum(x * x for x, _ in p)) / math.sqrt(sum(y * y for _, y in p))
                * len(p) / (len(p) + 10)) for k, p in pairs.items() if len(p) >= 2}


def test_recommendations_keep_to_unrated_movies(spark, sf0001, odd):
    from vantage.plans import recommend

    grid = {"ranks": (2,), "regs": (0.1,), "folds": 2, "seed": 42}
    for folder in (sf0001, odd):
        got = recommend.movie_recommendations(spark, folder, grid)
        ratings = spark.read.parquet(f"{folder}/ratings.parquet")
        rated = ratings.where("rating is not null")
        assert got.join(ratings, ["user_id", "movie_id"]).count() == 0
        assert got.join(rated.select("movie_id"), "movie_id", "left_anti").count() == 0
        assert got.select("user_id").distinct().count() == rated.where("user_id is not null").select("user_id").distinct().count()
        assert got.groupBy("user_id", "movie_id").count().where("count > 1").count() == 0
        assert got.where("prediction is null or isnan(prediction) or rank not between 1 and 10").count() == 0
