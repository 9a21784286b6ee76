"""Movie catalogue jobs: loading, genre statistics and genre rankings.

Functions take a session and the folder holding ``movies`` and ``ratings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vantage.operators import catalog as cat
from vantage.session import work_dir
from vantage.sources import catalog as src
from vantage.sources.tables_io import write_table
from vantage.tables import read_table

# The three genres the catalogue report ranks, matched exactly.
REPORT_GENRES = ("Thriller", "Sci-Fi", "Adventure")


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def _stats(spark: SparkSession, folder: str) -> DataFrame:
    return cat.item_catalog_stats(_ratings(spark, folder), _movies(spark, folder))


def load_movies(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "movies")
    return write_table(src.load_movies(_movies(spark, folder)), f"{out}/movies")


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "ratings")
    return write_table(src.load_ratings(_ratings(spark, folder)), f"{out}/ratings")


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    return cat.explode_genres(_movies(spark, folder))


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "genre_counts")
    return write_table(cat.genre_counts(_movies(spark, folder)), f"{out}/genre_counts")


def item_stats(spark: SparkSession, folder: str) -> DataFrame:
    return cat.item_stats(_ratings(spark, folder))


def item_catalog_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _stats(spark, folder)


def filter_genre(spark: SparkSession, folder: str, genre: str = "Thriller") -> DataFrame:
    return cat.filter_genre(_stats(spark, folder), genre)


def filter_support(spark: SparkSession, folder: str, more_than: int = 10) -> DataFrame:
    return cat.filter_support(_stats(spark, folder), more_than)


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """A quick look at ``n`` catalogue rows; which rows is not a ranking."""
    return cat.preview(_movies(spark, folder), n)


def most_rated(spark: SparkSession, folder: str, genre: str = "Thriller", k: int = 10) -> DataFrame:
    return cat.genre_ranking(_stats(spark, folder), "most_rated", genre, k)


def least_rated(spark: SparkSession, folder: str, genre: str = "Thriller", k: int = 10,
                more_than: int = 10) -> DataFrame:
    return cat.genre_ranking(_stats(spark, folder), "least_rated", genre, k, more_than)


def best_rated(spark: SparkSession, folder: str, genre: str = "Thriller", k: int = 10,
               more_than: int = 10) -> DataFrame:
    return cat.genre_ranking(_stats(spark, folder), "best_rated", genre, k, more_than)


def worst_rated(spark: SparkSession, folder: str, genre: str = "Thriller", k: int = 10,
                more_than: int = 10) -> DataFrame:
    return cat.genre_ranking(_stats(spark, folder), "worst_rated", genre, k, more_than)


def all_genre_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The four rankings for every catalogue genre, from one statistics table."""
    out = work_dir(spark, "all_genre_rankings")
    stats = write_table(_stats(spark, folder), f"{out}/item_catalog_stats")
    return cat.rankings_by_genre(stats).drop("genres_arr")


def genre_rankings(spark: SparkSession, folder: str,
                   genres: tuple[str, ...] = REPORT_GENRES) -> DataFrame:
    """Catalogue report: genre counts, then four top-ten lists per chosen genre.

    Item statistics are computed and written once; all twelve lists read them.
    """
    out = work_dir(spark, "genre_rankings")
    write_table(cat.genre_counts(_movies(spark, folder)), f"{out}/genre_counts")
    stats = write_table(_stats(spark, folder), f"{out}/item_catalog_stats")
    return write_table(cat.rankings_by_genre(stats, list(genres)), f"{out}/rankings")
