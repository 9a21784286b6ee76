"""Genre statistics and per-genre movie rankings.

Item statistics are one aggregate over all ratings, joined to the catalogue
once; every genre ranking filters or explodes that single table. Rankings are
``row_number`` windows limited to the top ``k``, which Spark plans with a
partial group limit before the shuffle, so a large genre never sends more than
``k`` rows per task to its ranking task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from vantage.sources.catalog import NO_GENRES, genre_array

RANKINGS = ("most_rated", "least_rated", "best_rated", "worst_rated")


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows: any rows without ``order_by``, else the first in that order.

    Without an order this reads only as many input splits as it needs.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and listed genre token, with the movie's token count."""
    arr = genre_array(F.col("genres"))
    return (movies.select("movie_id", "title", F.explode(arr).alias("genre"),
                          F.size(arr).cast("int").alias("genre_count"))
            .where(F.col("genre") != NO_GENRES))


def genre_counts(movies: DataFrame) -> DataFrame:
    """Distinct movies per genre (case-sensitive), ordered by genre."""
    return (explode_genres(movies).groupBy("genre")
            .agg(F.countDistinct("movie_id").alias("movie_count")).orderBy("genre"))


def item_stats(ratings: DataFrame) -> DataFrame:
    """Ratings per movie id (every row) and the mean of the non-null ratings."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_cnt"),
                                           F.avg("rating").alias("avg_rating"))


def item_catalog_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Item statistics of rated catalogue movies, with title and genre array.

    The aggregate runs before the join, so the join sees one row per movie.
    """
    cat = movies.select("movie_id", "title", genre_array(F.col("genres")).alias("genres_arr"))
    return (item_stats(ratings).join(cat, "movie_id", "inner")
            .select("movie_id", "title", "genres_arr", "rating_cnt", "avg_rating"))


def filter_genre(stats: DataFrame, genre: str = "Thriller") -> DataFrame:
    """Movies whose genre array holds exactly ``genre``."""
    return stats.where(F.array_contains("genres_arr", genre))


def filter_support(stats: DataFrame, more_than: int = 10) -> DataFrame:
    """Movies with strictly more than ``more_than`` ratings."""
    return stats.where(F.col("rating_cnt") > more_than)


def _rounded() -> Column:
    return F.round("avg_rating", 3)


def _order(kind: str) -> list[Column]:
    title_id = [F.col("title").asc(), F.col("movie_id").asc()]
    if kind == "most_rated":
        return [F.col("rating_cnt").desc(), F.col("avg_rating").desc_nulls_last(), *title_id]
    if kind == "least_rated":
        return [F.col("rating_cnt").asc(), F.col("avg_rating").desc_nulls_last(), *title_id]
    if kind == "best_rated":
        return [F.col("avg_rating").desc_nulls_last(), *title_id]
    if kind == "worst_rated":
        return [F.col("avg_rating").asc_nulls_last(), *title_id]
    raise ValueError(f"unknown ranking {kind!r}")


def _prepare(stats: DataFrame, kind: str, more_than: int) -> DataFrame:
    """Most-rated orders on the exact mean and rounds after choosing; the other
    three rank on the 3-decimal mean, so means equal after rounding tie."""
    if kind == "most_rated":
        return stats
    return filter_support(stats, more_than).withColumn("avg_rating", _rounded())


def ranking(stats: DataFrame, kind: str, k: int = 10, more_than: int = 10,
            partition: list[str] | None = None) -> DataFrame:
    """Top ``k`` rows of one ranking, numbered by ``rank``, per ``partition``."""
    prepared = _prepare(stats, kind, more_than)
    w = Window.partitionBy(*(partition or [])).orderBy(*_order(kind))
    ranked = (prepared.withColumn("rank", F.row_number().over(w).cast("int"))
              .where(F.col("rank") <= k))
    if kind == "most_rated":
        ranked = ranked.withColumn("avg_rating", _rounded())
    return ranked


def genre_ranking(stats: DataFrame, kind: str, genre: str = "Thriller", k: int = 10,
                  more_than: int = 10) -> DataFrame:
    """One ranking for one genre, as (rank, movie_id, title, rating_cnt, genres_arr, avg_rating)."""
    return (ranking(filter_genre(stats, genre), kind, k, more_than)
            .select("rank", "movie_id", "title", "rating_cnt", "genres_arr", "avg_rating"))


def rankings_by_genre(stats: DataFrame, genres: list[str] | None = None, k: int = 10,
                      more_than: int = 10) -> DataFrame:
    """The four rankings for every genre (or the given ones) in one job.

    Each movie is listed once under each distinct genre it names; the four lists
    are ``row_number`` windows partitioned by genre and stacked with a ``list``
    column naming the ranking.
    """
    per_genre = stats.withColumn("genre", F.explode(F.array_distinct("genres_arr"))) \
        .where(F.col("genre") != NO_GENRES)
    if genres is not None:
        per_genre = per_genre.where(F.col("genre").isin(list(genres)))
    parts = [ranking(per_genre, kind, k, more_than, ["genre"]).withColumn("list", F.lit(kind))
             for kind in RANKINGS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("genre", "list", "rank", "movie_id", "title", "rating_cnt", "genres_arr",
                      "avg_rating")
