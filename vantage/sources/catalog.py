"""Movie catalogue and rating event readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Marker the catalogue uses for a movie without genres.
NO_GENRES = "(no genres listed)"


def genre_array(genres: Column) -> Column:
    """Split a pipe-separated genre list on the literal '|', keeping every token."""
    return F.split(genres, r"\|", -1)


def load_movies(movies: DataFrame) -> DataFrame:
    """Catalogue rows with the genre list also split into an array."""
    return movies.select("movie_id", "title", "genres",
                         genre_array(F.col("genres")).alias("genres_arr"))


def load_ratings(ratings: DataFrame) -> DataFrame:
    """Rating events with the epoch-second time as a UTC timestamp."""
    return ratings.select("user_id", "movie_id", "rating",
                          F.timestamp_seconds("rated_at").alias("rated_at"))
