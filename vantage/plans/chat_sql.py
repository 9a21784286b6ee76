"""Oracle SQL (DuckDB dialect) for the chat jobs, over ``chat_updates``,
``channels`` and ``chat_log``. The streaming jobs' final tables are stated by
the same windows as batch SQL."""

from __future__ import annotations

_NORMALIZED = """
normalized AS (
  SELECT update_id,
         CASE WHEN sender_id IS NULL THEN 'unknown'
              WHEN sender_username IS NOT NULL AND sender_username != '' THEN sender_username
              WHEN sender_first_name IS NOT NULL AND sender_first_name != '' THEN sender_first_name
              ELSE 'user_' || CAST(sender_id AS VARCHAR) END AS username,
         channel_id, message_id, coalesce(text, '') AS text,
         CAST(floor(epoch_us(sent_at) / 1000000) AS BIGINT) AS epoch_s
  FROM chat_updates),
subscribed AS (
  SELECT * FROM normalized
  WHERE channel_id IN (SELECT channel_id FROM channels WHERE subscribed))"""

_DECODED = """
decoded AS (
  SELECT log_offset, payload,
         CASE WHEN NOT coalesce(json_valid(payload), false) THEN 'not_json'
              WHEN json_type(payload) != 'OBJECT' THEN 'not_object'
              WHEN json_type(payload, '$.username') IS NULL OR json_type(payload, '$.channel_id') IS NULL
                OR json_type(payload, '$.message_id') IS NULL OR json_type(payload, '$.timestamp') IS NULL
                THEN 'missing_field'
              WHEN json_type(payload, '$.username') != 'VARCHAR'
                OR json_type(payload, '$.channel_id') NOT IN ('BIGINT', 'UBIGINT')
                OR json_type(payload, '$.message_id') NOT IN ('BIGINT', 'UBIGINT')
                OR json_type(payload, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT')
                OR coalesce(json_type(payload, '$.text'), 'NULL') NOT IN ('VARCHAR', 'NULL')
                THEN 'bad_type'
         END AS reason
  FROM chat_log),
messages AS (
  SELECT log_offset, json_extract_string(payload, '$.username') AS username,
         CAST(json_extract(payload, '$.channel_id') AS BIGINT) AS channel_id,
         CAST(json_extract(payload, '$.message_id') AS BIGINT) AS message_id,
         coalesce(json_extract_string(payload, '$.text'), '') AS text,
         CAST(json_extract(payload, '$.timestamp') AS BIGINT) AS epoch_s
  FROM decoded WHERE reason IS NULL)"""

_TRAILING = """,
trail_counts AS (
  SELECT CAST(w AS INTEGER) AS window_minutes, username, count(*) AS message_count
  FROM messages, (VALUES (1), (10)) AS t(w)
  WHERE epoch_s >= 1741953600 - 60 * w
  GROUP BY w, username)"""

_REPORT = """,
report_counts AS (
  SELECT to_timestamp(t) AS report_time, username,
         count(*) FILTER (WHERE epoch_s >= t - 60) AS count_1m, count(*) AS count_10m
  FROM (SELECT m.*, (CAST(floor(epoch_s / 30) AS BIGINT) + 1 + j) * 30 AS t
        FROM messages m, range(0, 20) AS r(j))
  GROUP BY t, username)"""

NORMALIZE_MESSAGES_SQL = "WITH" + _NORMALIZED + "\nSELECT * FROM normalized"

FILTER_CHANNELS_SQL = "WITH" + _NORMALIZED + "\nSELECT * FROM subscribed"

PUBLISH_MESSAGES_SQL = "WITH" + _NORMALIZED + """
SELECT update_id, '{"username":' || to_json(username) || ',"channel_id":' || channel_id
       || ',"message_id":' || message_id || ',"text":' || to_json(text) || ',"timestamp":'
       || epoch_s || '}' AS value
FROM subscribed"""

CHAT_INGEST_SQL = FILTER_CHANNELS_SQL

READ_MESSAGES_SQL = "WITH" + _DECODED + "\nSELECT * FROM messages"

MALFORMED_MESSAGES_SQL = "WITH" + _DECODED + "\nSELECT log_offset, payload, reason FROM decoded WHERE reason IS NOT NULL"

TRAILING_COUNTS_SQL = "WITH" + _DECODED + _TRAILING + "\nSELECT * FROM trail_counts"

RANK_SENDERS_SQL = "WITH" + _DECODED + _TRAILING + """
SELECT window_minutes,
       CAST(row_number() OVER (PARTITION BY window_minutes ORDER BY message_count DESC, username)
            AS INTEGER) AS rank,
       username, message_count
FROM trail_counts"""

ACTIVITY_REPORT_SQL = "WITH" + _DECODED + _REPORT + """
SELECT report_time, username, count_1m, count_10m,
       CAST(row_number() OVER (PARTITION BY report_time ORDER BY count_10m DESC, username) AS INTEGER)
         AS rank_10m
FROM report_counts"""

CHAT_ACTIVITY_MONITOR_SQL = ACTIVITY_REPORT_SQL

RELAY_ACTIVITY_MONITOR_SQL = "WITH" + _NORMALIZED + ", messages AS (SELECT * FROM subscribed)" + _REPORT + """
SELECT report_time, username, count_1m, count_10m,
       CAST(row_number() OVER (PARTITION BY report_time ORDER BY count_10m DESC, username) AS INTEGER)
         AS rank_10m
FROM report_counts"""

SLIDING_COUNTS_SQL = "WITH" + _DECODED + """
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 600) AS window_end, username,
       count(*) AS message_count
FROM (SELECT m.*, (CAST(floor(epoch_s / 30) AS BIGINT) - j) * 30 AS s
      FROM messages m, range(0, 20) AS r(j))
GROUP BY s, username"""

SENDER_WINDOW_UPSERT_SQL = SLIDING_COUNTS_SQL

CHAT_MONITOR_RESTART_SQL = SLIDING_COUNTS_SQL

LIVE_ACTIVITY_LOG_SQL = "WITH" + _DECODED + """,
arrived AS (
  SELECT username, epoch_s, CAST(floor(epoch_us(log_time) / 30000000) AS BIGINT) * 30 + 30 AS first_t
  FROM messages JOIN chat_log USING (log_offset)),
report_times AS (
  SELECT unnest(range(CAST(floor(epoch_us(min(log_time)) / 30000000) AS BIGINT) * 30 + 30,
                      CAST(floor(epoch_us(max(log_time)) / 30000000) AS BIGINT) * 30 + 31, 30)) AS t
  FROM chat_log),
live_counts AS (
  SELECT t, CAST(w AS INTEGER) AS window_minutes, username, count(*) AS message_count
  FROM report_times, (VALUES (1), (10)) AS v(w), arrived
  WHERE first_t <= t AND epoch_s >= t - 60 * w
  GROUP BY t, w, username)
SELECT to_timestamp(t) AS report_time, window_minutes,
       CAST(row_number() OVER (PARTITION BY t, window_minutes ORDER BY message_count DESC, username) AS INTEGER) AS rank,
       username, message_count, username || ', ' || message_count AS line
FROM live_counts"""

TRENDING_WORDS_SQL = "WITH" + _DECODED + r""",
counts AS (
  SELECT s, word, count(*) AS n
  FROM (SELECT CAST(floor(epoch_s / 600) AS BIGINT) * 600 AS s,
               unnest(list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM messages)
  GROUP BY s, word),
risen AS (
  SELECT c.s, c.word, c.n AS message_count, coalesce(p.n, 0) AS previous_count
  FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.s = c.s - 600 WHERE c.n > coalesce(p.n, 0))
SELECT to_timestamp(s) AS window_start,
       CAST(row_number() OVER (PARTITION BY s ORDER BY message_count - previous_count DESC, message_count DESC, word) AS INTEGER) AS rank,
       word, message_count, previous_count
FROM risen QUALIFY rank <= 10"""
