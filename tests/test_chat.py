"""Chat batch jobs against oracle SQL, Python JSON decoding and hand values."""

from __future__ import annotations

import json

import pytest

from tests.oracle import assert_same, duck
from vantage.plans import chat, chat_sql as sql
from vantage.sources import chat as src

# A record made up for the tests.
GOOD = '{"username": "a", "channel_id": 1, "message_id": 7, "timestamp": 1741932000}'

CASES = [
    ("normalize_messages", sql.NORMALIZE_MESSAGES_SQL),
    ("filter_channels", sql.FILTER_CHANNELS_SQL),
    ("publish_messages", sql.PUBLISH_MESSAGES_SQL),
    ("read_messages", sql.READ_MESSAGES_SQL),
    ("malformed_messages", sql.MALFORMED_MESSAGES_SQL),
    ("trailing_counts", sql.TRAILING_COUNTS_SQL),
    ("rank_senders", sql.RANK_SENDERS_SQL),
    ("activity_report", sql.ACTIVITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, query):
    for folder in (sf001, odd):
        assert_same(getattr(chat, name)(spark, folder), duck(folder), query)


def _python_reason(payload: str):
    """Brute-force decoding with Python's json module and the stated rules."""
    try:
        obj = json.loads(payload)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if any(k not in obj for k in ("username", "channel_id", "message_id", "timestamp")):
        return "missing_field", None

    def is_int(x):
        return isinstance(x, int) and not isinstance(x, bool)
    if not isinstance(obj["username"], str) or not all(
            is_int(obj[k]) for k in ("channel_id", "message_id", "timestamp")):
        return "bad_type", None
    if obj.get("text") is not None and not isinstance(obj["text"], str):
        return "bad_type", None
    return None, (obj["username"], obj["channel_id"], obj["message_id"], obj.get("text") or "",
                  obj["timestamp"])


def test_decoding_equals_python_json(spark, odd):
    log = spark.read.parquet(f"{odd}/chat_log.parquet")
    good = {r.log_offset: (r.username, r.channel_id, r.message_id, r.text, r.epoch_s)
            for r in src.read_messages(log).collect()}
    bad = {r.log_offset: r.reason for r in src.malformed_messages(log).collect()}
    for r in log.collect():
        reason, row = _python_reason(r.payload)
        if reason is None:
            assert good.get(r.log_offset) == row, r.payload
        else:
            assert bad.get(r.log_offset) == reason, r.payload


def test_sender_names(spark):
    # Made-up raw updates covering each name fallback.
    rows = [(1, 7, "a", "B"), (2, 7, "", "B"), (3, 7, None, ""), (4, None, "x", "y"), (5, 8, "  ", "z")]
    updates = spark.createDataFrame(
        [(u, sid, un, fn, -100, u, None, "2025-03-14 06:00:01.9") for u, sid, un, fn in rows],
        "update_id bigint, sender_id bigint, sender_username string, sender_first_name string, "
        "channel_id bigint, message_id bigint, text string, sent_at string")
    updates = updates.withColumn("sent_at", updates.sent_at.cast("timestamp"))
    got = {r.update_id: (r.username, r.text, r.epoch_s) for r in src.normalize_messages(updates).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: "a", 2: "B", 3: "user_7", 4: "unknown", 5: "  "}
    assert got[1][1] == "" and got[1][2] == 1741932001


@pytest.mark.parametrize("payload,reason", [
    (GOOD, None), (f" {GOOD} ", None), (f"{GOOD} trailing", "not_json"), (f"{GOOD} {GOOD}", "not_json"),
    (f"{GOOD},{GOOD}", "not_json"), (f"{GOOD}]", "not_json"), (GOOD[:-1], "not_json"), ("", "not_json"),
    ("null", "not_object"), ("[1]", "not_object"), ("{}", "missing_field"), (GOOD.replace("7", "7.5"), "bad_type")])
def test_payload_must_be_one_whole_object(spark, payload, reason):
    log = spark.createDataFrame([(0, payload)], "log_offset bigint, payload string")
    assert [r.reason for r in src.malformed_messages(log).collect()] == ([reason] if reason else [])
    assert src.read_messages(log).count() == (reason is None)


def test_payload_is_parsed_once(spark):
    log = spark.createDataFrame([(0, GOOD)], "log_offset bigint, payload string")
    plan = src.read_messages(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.lower().count("parsejson") == 1
