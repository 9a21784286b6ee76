"""Oracle SQL (DuckDB dialect) for the catalogue jobs, over ``movies`` and ``ratings``."""

from __future__ import annotations

_STATS = """
item_stats AS (
  SELECT movie_id, count(*) AS rating_cnt, avg(rating) AS avg_rating
  FROM ratings GROUP BY movie_id),
stats AS (
  SELECT s.movie_id, m.title, string_split(m.genres, '|') AS genres_arr, s.rating_cnt, s.avg_rating
  FROM item_stats s JOIN movies m ON s.movie_id = m.movie_id)"""

LOAD_MOVIES_SQL = """
SELECT movie_id, title, genres, string_split(genres, '|') AS genres_arr FROM movies"""

LOAD_RATINGS_SQL = """
SELECT user_id, movie_id, rating, to_timestamp(rated_at) AS rated_at FROM ratings"""

EXPLODE_GENRES_SQL = """
SELECT movie_id, title, genre, genre_count FROM (
  SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre,
         CAST(len(string_split(genres, '|')) AS INTEGER) AS genre_count
  FROM movies)
WHERE genre != '(no genres listed)'"""

GENRE_COUNTS_SQL = """
SELECT genre, count(DISTINCT movie_id) AS movie_count FROM (""" + EXPLODE_GENRES_SQL + """)
GROUP BY genre ORDER BY genre"""

ITEM_STATS_SQL = """
SELECT movie_id, count(*) AS rating_cnt, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id"""

ITEM_CATALOG_STATS_SQL = "WITH" + _STATS + "\nSELECT * FROM stats"

FILTER_GENRE_SQL = "WITH" + _STATS + "\nSELECT * FROM stats WHERE list_contains(genres_arr, 'Thriller')"

FILTER_SUPPORT_SQL = "WITH" + _STATS + "\nSELECT * FROM stats WHERE rating_cnt > 10"

_ORDERS = {
    "most_rated": "rating_cnt DESC, avg_rating DESC NULLS LAST, title, movie_id",
    "least_rated": "rating_cnt ASC, avg_rating DESC NULLS LAST, title, movie_id",
    "best_rated": "avg_rating DESC NULLS LAST, title, movie_id",
    "worst_rated": "avg_rating ASC NULLS LAST, title, movie_id",
}


def _ranked(kind: str, source: str, partition: str = "") -> str:
    over = f"PARTITION BY {partition} ORDER BY {_ORDERS[kind]}" if partition else f"ORDER BY {_ORDERS[kind]}"
    if kind == "most_rated":
        inner = f"SELECT *, CAST(row_number() OVER ({over}) AS INTEGER) AS rank FROM {source}"
        return (f"SELECT * REPLACE (round(avg_rating, 3) AS avg_rating) FROM ({inner}) "
                f"WHERE rank <= 10")
    rounded = (f"SELECT * REPLACE (round(avg_rating, 3) AS avg_rating) FROM {source} "
               f"WHERE rating_cnt > 10")
    return (f"SELECT * FROM (SELECT *, CAST(row_number() OVER ({over}) AS INTEGER) AS rank "
            f"FROM ({rounded})) WHERE rank <= 10")


def _one_genre(kind: str) -> str:
    return ("WITH" + _STATS + ",\nthriller AS (SELECT * FROM stats WHERE list_contains(genres_arr, 'Thriller'))\n"
            "SELECT rank, movie_id, title, rating_cnt, genres_arr, avg_rating FROM ("
            + _ranked(kind, "thriller") + ")")


MOST_RATED_SQL = _one_genre("most_rated")
LEAST_RATED_SQL = _one_genre("least_rated")
BEST_RATED_SQL = _one_genre("best_rated")
WORST_RATED_SQL = _one_genre("worst_rated")


def _all_lists(genre_filter: str, with_array: bool) -> str:
    cols = "genre, list, rank, movie_id, title, rating_cnt, " + ("genres_arr, " if with_array else "") + "avg_rating"
    per_genre = ("per_genre AS (SELECT * FROM (SELECT *, unnest(list_distinct(genres_arr)) AS genre FROM stats) "
                 f"WHERE genre != '(no genres listed)' {genre_filter})")
    lists = "\nUNION ALL\n".join(
        f"SELECT *, '{kind}' AS list FROM ({_ranked(kind, 'per_genre', 'genre')})" for kind in _ORDERS)
    return "WITH" + _STATS + ",\n" + per_genre + f"\nSELECT {cols} FROM (\n{lists})"


ALL_GENRE_RANKINGS_SQL = _all_lists("", False)

GENRE_RANKINGS_SQL = _all_lists("AND genre IN ('Thriller', 'Sci-Fi', 'Adventure')", True)
