"""Rating jobs against oracle SQL, hand values and held-out accuracy."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from vantage.plans import recommend, recommend_sql as sql

CASES = [
    ("split_ratings", sql.SPLIT_RATINGS_SQL),
    ("global_mean", sql.GLOBAL_MEAN_SQL),
    ("user_means", sql.USER_MEANS_SQL),
    ("item_means", sql.ITEM_MEANS_SQL),
    ("predict_baseline", sql.PREDICT_BASELINE_SQL),
    ("baseline_rmse", sql.BASELINE_RMSE_SQL),
    ("co_ratings", sql.CO_RATINGS_SQL),
    ("user_similarity", sql.USER_SIMILARITY_SQL),
    ("symmetrize_similarity", sql.SYMMETRIZE_SIMILARITY_SQL),
    ("top_neighbors", sql.TOP_NEIGHBORS_SQL),
    ("neighbor_ratings", sql.NEIGHBOR_RATINGS_SQL),
    ("predict_user_knn", sql.PREDICT_USER_KNN_SQL),
    ("knn_rmse", sql.KNN_RMSE_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, query):
    for folder in (sf001, odd):
        assert_same(getattr(recommend, name)(spark, folder), duck(folder), query)


def _hand(spark):
    # Made-up training and test ratings with known similarities.
    train = spark.createDataFrame(
        [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 2, 2.0), (2, 3, 5.0), (3, 1, 1.0), (3, 2, 5.0),
         (3, 3, 2.0), (4, 1, 3.0)], "user_id bigint, movie_id bigint, rating double")
    test = spark.createDataFrame([(1, 3, 4.0), (4, 2, 3.0), (5, 1, 2.0)],
                                 "user_id bigint, movie_id bigint, rating double")
    return train, test


def test_split_is_disjoint_and_complete(spark, odd):
    split = recommend.split_ratings(spark, odd)
    ratings = spark.read.parquet(f"{odd}/ratings.parquet").where("rating IS NOT NULL")
    assert split.count() == ratings.count()
    sides = split.groupBy("user_id", "movie_id").agg(F.countDistinct("side").alias("n"))
    assert sides.where("n > 1").count() == 0


SMALL_GRID = {"ranks": (2, 4), "regs": (0.1, 1.0), "folds": 2, "seed": 42}


def test_tuned_model_and_comparisons(spark, sf0001):
    """Row sets, one best setting, exact scored counts and improvements, on a small grid."""
    scores = recommend.tune_als(spark, sf0001, SMALL_GRID).collect()
    assert {(r["rank"], r.reg_param) for r in scores} == {(2, 0.1), (2, 1.0), (4, 0.1), (4, 1.0)}
    assert [r.cv_rmse for r in scores if r.is_best] == [min(r.cv_rmse for r in scores)]
    sides = recommend.split_ratings(spark, sf0001)
    train, test = (sides.where(f"side = '{s}'") for s in ("train", "test"))
    scorable = test.join(train.select("user_id").distinct(), "user_id").join(train.select("movie_id").distinct(), "movie_id")
    predictions = recommend.als_tuned_predictions(spark, sf0001, SMALL_GRID)
    assert predictions.count() == scorable.count() > 0
    assert predictions.where("prediction is null or isnan(prediction)").count() == 0
    for job in (recommend.compare_models, recommend.rating_model_comparison):
        rows = {r.model: r for r in job(spark, sf0001, SMALL_GRID).collect()}
        assert set(rows) == {"baseline", "user_knn", "als"}
        assert rows["baseline"].n_scored == test.count() and rows["als"].n_scored == scorable.count()
        assert rows["user_knn"].n_scored == recommend.predict_user_knn(spark, sf0001).count()
        base = rows["baseline"].rmse
        assert all(r.improvement_pct == pytest.approx((base - r.rmse) / base * 100) for r in rows.values())


def test_saved_scores_depend_on_every_setting(spark, sf0001, monkeypatch):
    keys = [recommend._fingerprint(spark, sf0001, SMALL_GRID), recommend._fingerprint(spark, sf0001, recommend.TUNE_GRID)]
    for module, name in ((recommend.rc, "SPLIT_SEED"), (recommend.rc, "TRAIN_PERCENT"), (recommend.fz, "MAX_ITER")):
        monkeypatch.setattr(module, name, 7)
        keys.append(recommend._fingerprint(spark, sf0001, SMALL_GRID))
    assert len(set(keys)) == 5


def test_ids_beyond_the_integer_range(spark):
    rows = [(3_000_000_000 + u, m if m else -5_000_000_000, float(1 + (u + m) % 5)) for u in range(12) for m in range(8)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    model = recommend.fz.fit_als(ratings, rank=2)
    scored = recommend.fz.predict_als(model, ratings).collect()
    assert sorted((r.user_id, r.movie_id) for r in scored) == sorted((u, m) for u, m, _ in rows)
    factors = recommend.fz.als_factors(model).collect()
    assert {(r.kind, r.id) for r in factors} == {("user", u) for u, _, _ in rows} | {("movie", m) for _, m, _ in rows}


def test_split_is_written_by_many_tasks(spark, sf0001, tmp_path):
    from vantage.sources.tables_io import write_table

    spread = recommend.rc.split_ratings(spark.read.parquet(f"{sf0001}/ratings.parquet").repartition(4))
    write_table(spread, str(tmp_path / "split"), "side")
    assert all(len(list((tmp_path / "split" / f"side={s}").glob("*.parquet"))) == 4 for s in ("train", "test"))


def test_comparison_frees_the_disk_of_the_factorisation_first(spark, sf0001, monkeypatch):
    steps, compare = [], recommend._compare
    monkeypatch.setattr(recommend, "delete_unused_files", lambda spark: steps.append("deleted"))
    monkeypatch.setattr(recommend, "_compare", lambda *models: steps.append("compared") or compare(*models))
    recommend.compare_models(spark, sf0001, {"ranks": (2,), "regs": (0.1,), "folds": 2, "seed": 1})
    assert steps == ["deleted", "compared"]
