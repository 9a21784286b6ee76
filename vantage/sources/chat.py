"""Chat feed records: raw updates to message records, and the topic codec.

The same functions serve batch tables and streaming DataFrames, so the
producer and consumer jobs share one definition of a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from vantage.functions.messages import decoded_fields, encode_message, parsed_payload, sender_name
from vantage.functions.text import once

MESSAGE_COLS = ["username", "channel_id", "message_id", "text", "epoch_s"]


def normalize_messages(updates: DataFrame) -> DataFrame:
    """The five-field message record for every raw update, keyed by update id.

    Text becomes '' when missing and the send time whole epoch seconds.
    """
    return updates.select(
        "update_id",
        sender_name(F.col("sender_id"), F.col("sender_username"), F.col("sender_first_name"))
        .alias("username"),
        "channel_id", "message_id", F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.unix_seconds("sent_at").alias("epoch_s"))


def filter_channels(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Messages from subscribed channels only (a semi-join on the channel id).

    The channel list is set by the listener's configuration and is normally
    tiny, so Spark's size estimate broadcasts it and the message side is never
    shuffled; a list too large to broadcast is joined by shuffle instead.
    """
    subscribed = channels.where(F.col("subscribed")).select("channel_id")
    return messages.join(subscribed, "channel_id", "left_semi") \
        .select("update_id", *MESSAGE_COLS)


def publish_records(messages: DataFrame) -> DataFrame:
    """Topic records: the update id and the message as UTF-8 JSON, with no key."""
    value = encode_message(F.col("username"), F.col("channel_id"), F.col("message_id"),
                           F.col("text"), F.col("epoch_s"))
    return messages.select("update_id", value.alias("value"))


def _decoded(log: DataFrame) -> DataFrame:
    parsed = log.select("*", once(*parsed_payload(F.col("payload"))))
    return parsed.select("*", *[c.alias(n) for n, c in decoded_fields().items()]).drop("_pair", "_mark")


def read_messages(log: DataFrame, observation: Observation | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed messages from the topic log; malformed records are dropped.

    With an ``observation``, the number of dropped records is recorded as the
    metric ``malformed`` when the result is computed. ``keep`` names extra log
    columns (such as ``log_time``) to carry along.
    """
    decoded = _decoded(log)
    if observation is not None:
        decoded = decoded.observe(observation, F.count_if(F.col("reason").isNotNull()).alias("malformed"),
                                  F.count(F.lit(1)).alias("records"))
    return decoded.where(F.col("reason").isNull()).select("log_offset", *MESSAGE_COLS, *keep)


def malformed_messages(log: DataFrame) -> DataFrame:
    """Topic records that cannot be decoded, with the reason."""
    return _decoded(log).where(F.col("reason").isNotNull()).select("log_offset", "payload", "reason")
