"""Oracle SQL (DuckDB dialect) for the rating jobs with exact answers, over ``ratings``.

The factorisation queries are learned, so they have no SQL; their row sets are
checked against :data:`ALS_SCORED_ROWS_SQL` instead.
"""

from __future__ import annotations

_SPLIT = """
split AS (
  SELECT user_id, movie_id, rating,
         CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':'
                                            || CAST(movie_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80
              THEN 'train' ELSE 'test' END AS side
  FROM ratings WHERE rating IS NOT NULL),
train AS (SELECT user_id, movie_id, rating FROM split WHERE side = 'train'),
test AS (SELECT user_id, movie_id, rating FROM split WHERE side = 'test')"""

_KNN = """,
co AS (
  SELECT a.movie_id, a.user_id AS u1, b.user_id AS u2, a.rating AS u1_rating, b.rating AS u2_rating
  FROM train a JOIN train b ON a.movie_id = b.movie_id AND a.user_id < b.user_id),
sims AS (
  SELECT u1, u2, n_common, dot / (sqrt(n1) * sqrt(n2)) * (n_common / (n_common + 10.0)) AS sim
  FROM (SELECT u1, u2, count(*) AS n_common, sum(u1_rating * u2_rating) AS dot,
               sum(u1_rating * u1_rating) AS n1, sum(u2_rating * u2_rating) AS n2
        FROM co GROUP BY u1, u2)
  WHERE n_common >= 2),
edges AS (SELECT u1, u2, sim FROM sims UNION ALL SELECT u2, u1, sim FROM sims),
top AS (
  SELECT * FROM (SELECT u1, u2, sim, CAST(row_number() OVER (PARTITION BY u1 ORDER BY sim DESC, u2)
                                          AS INTEGER) AS rank
                 FROM edges WHERE sim > 0) WHERE rank <= 50),
nbr AS (
  SELECT t.user_id, t.movie_id, t.rating, n.u2 AS neighbor_id, n.sim, tr.rating AS neighbor_rating
  FROM test t JOIN top n ON t.user_id = n.u1
  JOIN train tr ON tr.user_id = n.u2 AND tr.movie_id = t.movie_id),
knn AS (
  SELECT user_id, movie_id, rating, sum(sim * neighbor_rating) / sum(sim) AS prediction
  FROM nbr GROUP BY user_id, movie_id, rating)"""

SPLIT_RATINGS_SQL = "WITH" + _SPLIT + "\nSELECT * FROM split"

GLOBAL_MEAN_SQL = "WITH" + _SPLIT + "\nSELECT avg(rating) AS mean_rating, count(*) AS n_train FROM train"

USER_MEANS_SQL = "WITH" + _SPLIT + """
SELECT user_id, avg(rating) AS mean_rating, count(*) AS n_ratings FROM train GROUP BY user_id"""

ITEM_MEANS_SQL = "WITH" + _SPLIT + """
SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n_ratings FROM train GROUP BY movie_id"""

PREDICT_BASELINE_SQL = "WITH" + _SPLIT + """
SELECT user_id, movie_id, rating, (SELECT avg(rating) FROM train) AS prediction FROM test"""

BASELINE_RMSE_SQL = "WITH" + _SPLIT + """
SELECT sqrt(avg(pow(rating - (SELECT avg(rating) FROM train), 2))) AS rmse, count(*) AS n_scored
FROM test"""

CO_RATINGS_SQL = "WITH" + _SPLIT + _KNN + "\nSELECT * FROM co"

USER_SIMILARITY_SQL = "WITH" + _SPLIT + _KNN + "\nSELECT * FROM sims"

SYMMETRIZE_SIMILARITY_SQL = "WITH" + _SPLIT + _KNN + "\nSELECT * FROM edges"

TOP_NEIGHBORS_SQL = "WITH" + _SPLIT + _KNN + "\nSELECT * FROM top"

NEIGHBOR_RATINGS_SQL = "WITH" + _SPLIT + _KNN + "\nSELECT * FROM nbr"

PREDICT_USER_KNN_SQL = "WITH" + _SPLIT + _KNN + "\nSELECT * FROM knn"

KNN_RMSE_SQL = "WITH" + _SPLIT + _KNN + """
SELECT sqrt(avg(pow(rating - prediction, 2))) AS rmse, count(*) AS n_scored FROM knn"""

ALS_SCORED_ROWS_SQL = "WITH" + _SPLIT + """
SELECT user_id, movie_id, rating FROM test
WHERE user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)"""
