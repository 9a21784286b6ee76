"""Rating prediction jobs over the ``ratings`` table of a folder.

The split is a hash of the ids, so every job sees the same train and test
sides without sharing state. Grid-search results are saved below the work
folder under a fingerprint of the input files and settings; a later job on the
same input reuses the saved scores instead of searching again.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from vantage.operators import factorization as fz
from vantage.operators import products
from vantage.operators import recommend as rc
from vantage.session import checkpoint_root, delete_unused_files, files_signature, list_dirs, path_exists, work_dir
from vantage.sources.tables_io import write_table
from vantage.tables import read_table, table_path

TUNE_GRID = {"ranks": fz.RANKS, "regs": fz.REG_PARAMS, "folds": 4, "seed": 42}


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    split = rc.split_ratings(read_table(spark, folder, "ratings"))
    return (split.where(F.col("side") == "train").drop("side"),
            split.where(F.col("side") == "test").drop("side"))


def _persisted_sides(spark: SparkSession, out: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the split once, partitioned by side, and read both sides back."""
    split = write_table(rc.split_ratings(read_table(spark, folder, "ratings")), f"{out}/split", "side")
    return (split.where(F.col("side") == "train").drop("side"),
            split.where(F.col("side") == "test").drop("side"))


def split_ratings(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "split_ratings")
    return write_table(rc.split_ratings(read_table(spark, folder, "ratings")), f"{out}/split")


def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    return rc.global_mean(_sides(spark, folder)[0])


def user_means(spark: SparkSession, folder: str) -> DataFrame:
    return rc.user_means(_sides(spark, folder)[0])


def item_means(spark: SparkSession, folder: str) -> DataFrame:
    return rc.item_means(_sides(spark, folder)[0])


def predict_baseline(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _sides(spark, folder)
    return rc.predict_baseline(test, train)


def baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _sides(spark, folder)
    return rc.rmse(rc.predict_baseline(test, train))


def co_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return rc.co_ratings(_sides(spark, folder)[0])


def user_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return rc.user_similarity(_sides(spark, folder)[0])


def _edges(spark: SparkSession, folder: str, out: str, train: DataFrame | None = None) -> DataFrame:
    tr = train if train is not None else _sides(spark, folder)[0]
    return write_table(rc.symmetrize(rc.user_similarity(tr)), f"{out}/edges")


def symmetrize_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Both directions of every similarity edge, written for reuse."""
    return _edges(spark, folder, work_dir(spark, "similarity_edges"))


def top_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _sides(spark, folder)
    return rc.top_neighbors(rc.symmetrize(rc.user_similarity(train, nearest=rc.NEIGHBORS)))


def _neighbor_rows(train: DataFrame, test: DataFrame, neighbors: DataFrame | None = None) -> DataFrame:
    nb = neighbors if neighbors is not None else rc.top_neighbors(
        rc.symmetrize(rc.user_similarity(train, nearest=rc.NEIGHBORS)))
    return rc.neighbor_ratings(test, nb, train)


def neighbor_ratings(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _sides(spark, folder)
    return _neighbor_rows(train, test)


def predict_user_knn(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _persisted_sides(spark, work_dir(spark, "predict_user_knn"), folder)
    return rc.predict_user_knn(_neighbor_rows(train, test))


def knn_rmse(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _persisted_sides(spark, work_dir(spark, "knn_rmse"), folder)
    return rc.rmse(rc.predict_user_knn(_neighbor_rows(train, test)))


def item_knn_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test ratings predicted from the same user's ratings of similar movies.

    The error and the number of scored rows are written beside those of the
    user-neighbour model, to compare the two.
    """
    out = work_dir(spark, "item_knn_predictions")
    train, test = _persisted_sides(spark, out, folder)
    predictions = write_table(rc.predict_item_knn(test, train), f"{out}/predictions")
    users = rc.rmse(rc.predict_user_knn(_neighbor_rows(train, test)))
    write_table(rc.rmse(predictions).select(F.lit("item_knn").alias("model"), "*")
                .unionByName(users.select(F.lit("user_knn").alias("model"), "*")), f"{out}/errors")
    return predictions


def als_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Default factorisation model fitted on train, scored on test."""
    train, test = _sides(spark, folder)
    return fz.predict_als(fz.fit_als(train), test)


def als_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Factors of the default model; the fitted model is saved alongside."""
    out = work_dir(spark, "als_factors")
    model = fz.fit_als(_sides(spark, folder)[0])
    model.save(f"{out}/model")
    return write_table(fz.als_factors(model), f"{out}/factors")


def _fingerprint(spark: SparkSession, folder: str, grid: dict) -> str:
    """Identity of the ratings input files and of every setting that the scores depend on."""
    settings = {**grid, "max_iter": fz.MAX_ITER, "split_seed": rc.SPLIT_SEED, "train_percent": rc.TRAIN_PERCENT}
    text = files_signature(spark, table_path(folder, "ratings")) + json.dumps(settings, sort_keys=True, default=list)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _tuning(spark: SparkSession, folder: str, train: DataFrame, grid: dict) -> DataFrame:
    """The grid-search score table, searched once per input and then reused.

    Each search writes its scores to a fresh folder; a folder counts once its
    write has committed, so concurrent or failed runs never leave a partial
    table behind for others to read.
    """
    saved = f"{checkpoint_root(spark)}/vantage/models/als-tuning-{_fingerprint(spark, folder, grid)}"
    for name in list_dirs(spark, saved):
        if path_exists(spark, f"{saved}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{saved}/{name}")
    _, table = fz.tune_als(train, grid["ranks"], grid["regs"], grid["folds"], grid["seed"], parallelism=8)
    return write_table(table.coalesce(1), f"{saved}/scores-{uuid.uuid4().hex[:12]}")


def tune_als(spark: SparkSession, folder: str, grid: dict = TUNE_GRID) -> DataFrame:
    """Cross-validated rank × regularisation grid; one row per setting.

    The winning rank and regularisation are also written as their own table.
    """
    scores = _tuning(spark, folder, _sides(spark, folder)[0], grid)
    write_table(scores.where("is_best"), f"{work_dir(spark, 'tune_als')}/winning_setting")
    return scores


def _best(scores: DataFrame) -> tuple[int, float]:
    row = scores.where("is_best").first()
    return int(row["rank"]), float(row["reg_param"])


def _tuned_predictions(spark: SparkSession, folder: str, out: str, train: DataFrame,
                       test: DataFrame, grid: dict) -> DataFrame:
    rank, reg = _best(_tuning(spark, folder, train, grid))
    model = fz.fit_als(train, rank=rank, reg=reg)
    model.save(f"{out}/tuned_model")
    return fz.predict_als(model, test)


def als_tuned_predictions(spark: SparkSession, folder: str, grid: dict = TUNE_GRID) -> DataFrame:
    """The best grid setting refitted on all of train, scored on test."""
    out = work_dir(spark, "als_tuned")
    train, test = _sides(spark, folder)
    return write_table(_tuned_predictions(spark, folder, out, train, test, grid), f"{out}/predictions")


def movie_recommendations(spark: SparkSession, folder: str, grid: dict = TUNE_GRID, k: int = 10) -> DataFrame:
    """Ten movies for every user who rated something, by the tuned model fitted on all ratings.

    Recommended are movies of the catalogue that somebody rated and that this user has no row for. The
    winning setting and the model are saved beside the recommendations.
    """
    out = work_dir(spark, "movie_recommendations")
    scores = _tuning(spark, folder, _sides(spark, folder)[0], grid)
    write_table(scores.where("is_best"), f"{out}/winning_setting")
    ratings = read_table(spark, folder, "ratings")
    rank, reg = _best(scores)
    model = fz.fit_als(ratings.where("rating is not null"), rank=rank, reg=reg)
    model.save(f"{out}/model")
    factors = write_table(fz.als_factors(model), f"{out}/factors")
    titles = read_table(spark, folder, "movies").groupBy("movie_id").agg(F.min("title").alias("title"))
    best = products.best_unrated(factors, titles, ratings, k).join(titles, "movie_id")
    return write_table(best.select("user_id", "rank", "movie_id", "title", "prediction"), f"{out}/recommendations")


def _compare(base: DataFrame, knn: DataFrame, als: DataFrame) -> DataFrame:
    rows = (base.select(F.lit("baseline").alias("model"), "rmse", "n_scored")
            .unionByName(knn.select(F.lit("user_knn").alias("model"), "rmse", "n_scored"))
            .unionByName(als.select(F.lit("als").alias("model"), "rmse", "n_scored")))
    b = base.select("rmse").scalar()
    return rows.select("model", "rmse", "n_scored",
                       rc.improvement_pct(b, F.col("rmse")).alias("improvement_pct"))


def compare_models(spark: SparkSession, folder: str, grid: dict = TUNE_GRID) -> DataFrame:
    out = work_dir(spark, "compare_models")
    train, test = _persisted_sides(spark, out, folder)
    base = rc.rmse(rc.predict_baseline(test, train))
    knn = rc.rmse(rc.predict_user_knn(_neighbor_rows(train, test)))
    als = rc.rmse(write_table(_tuned_predictions(spark, folder, out, train, test, grid), f"{out}/als"))
    delete_unused_files(spark)  # of the factorisation, before the neighbours need theirs
    return write_table(_compare(base, knn, als), f"{out}/comparison")


def rating_model_comparison(spark: SparkSession, folder: str, grid: dict = TUNE_GRID) -> DataFrame:
    """End-to-end comparison of the mean, neighbour and tuned factorisation models.

    Persists both sides, writes the similarity edges and top neighbours, runs
    (or reuses) the grid search, saves the refitted model, and writes the
    winning setting next to the comparison.
    """
    out = work_dir(spark, "rating_model_comparison")
    train, test = _persisted_sides(spark, out, folder)
    edges = _edges(spark, folder, out, train)
    neighbors = write_table(rc.top_neighbors(edges), f"{out}/top_neighbors")
    base = rc.rmse(rc.predict_baseline(test, train))
    knn = rc.rmse(rc.predict_user_knn(rc.neighbor_ratings(test, neighbors, train)))
    scores = _tuning(spark, folder, train, grid)
    write_table(scores.where("is_best"), f"{out}/winning_setting")
    als = rc.rmse(write_table(_tuned_predictions(spark, folder, out, train, test, grid), f"{out}/als"))
    delete_unused_files(spark)  # of the factorisation, before the neighbours need theirs
    return write_table(_compare(base, knn, als), f"{out}/comparison")
