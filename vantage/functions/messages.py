"""Message record expressions: sender names, strict JSON decoding and encoding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Keys of one message record on the topic, in the order they are written.
MESSAGE_KEYS = ("username", "channel_id", "message_id", "text", "timestamp")
REQUIRED_KEYS = ("username", "channel_id", "message_id", "timestamp")


def _filled(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def sender_name(sender_id: Column, username: Column, first_name: Column) -> Column:
    """First non-empty of username, first name and 'user_<id>'; 'unknown' without a sender.

    Only the empty string falls through: a name of spaces is kept unchanged.
    """
    return (F.when(sender_id.isNull(), F.lit("unknown"))
            .when(_filled(username), username)
            .when(_filled(first_name), first_name)
            .otherwise(F.concat(F.lit("user_"), sender_id.cast("string"))))


def encode_message(username: Column, channel_id: Column, message_id: Column, text: Column,
                   epoch_s: Column) -> Column:
    """The record's JSON text; ``timestamp`` is epoch seconds as an integer."""
    return F.to_json(F.struct(username.alias("username"), channel_id.alias("channel_id"),
                              message_id.alias("message_id"), text.alias("text"),
                              epoch_s.alias("timestamp")), {"ignoreNullFields": "false"})


def _field(key: str) -> str:
    return f"try_variant_get(_pair, '$[0].{key}', 'variant')"


def parsed_payload(payload: Column) -> tuple[Column, Column]:
    """Columns ``_pair`` and ``_mark``: the payload parsed in an array with a mark, and the mark.

    The parser stops after the first value and ignores what follows. The payload
    is therefore parsed as the first of two array elements, the second being a
    digest of the payload: with anything after the first value, that digest is
    not the second element or the array does not parse.
    """
    mark = F.md5(payload.cast("binary"))
    pair = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), mark, F.lit('"]')))
    return pair.alias("_pair"), mark.alias("_mark")


def decoded_fields() -> dict[str, Column]:
    """Strict decoding of a parsed payload into message fields and a reject reason.

    Reads the columns of :func:`parsed_payload`, which are evaluated once per record.

    Integers must be JSON integer literals (a fraction, a number in a string or
    a boolean is a wrong type); username must be a string; text may be a
    string, null or absent. ``reason`` is null for a good record, else the
    first of 'not_json', 'not_object', 'missing_field' and 'bad_type'.
    """
    v = "try_variant_get(_pair, '$[0]', 'variant')"
    whole = F.coalesce(F.expr("try_variant_get(_pair, '$[1]', 'string')") == F.col("_mark"), F.lit(False))
    is_object = F.coalesce(F.expr(f"schema_of_variant({v})").startswith("OBJECT<"), F.lit(False))
    kinds = {k: F.expr(f"schema_of_variant({_field(k)})") for k in MESSAGE_KEYS}
    missing = F.lit(False)
    for k in REQUIRED_KEYS:
        missing = missing | F.expr(f"{_field(k)} IS NULL")
    bad = ~(kinds["username"] == "STRING")
    for k in ("channel_id", "message_id", "timestamp"):
        bad = bad | ~(kinds[k] == "BIGINT")
    text_present = F.expr(f"{_field('text')} IS NOT NULL")
    bad = bad | (text_present & ~kinds["text"].isin("STRING", "VOID"))
    reason = (F.when(~whole, F.lit("not_json"))
              .when(~is_object, F.lit("not_object"))
              .when(missing, F.lit("missing_field"))
              .when(bad, F.lit("bad_type")))
    return {
        "username": F.expr("try_variant_get(_pair, '$[0].username', 'string')"),
        "channel_id": F.expr("try_variant_get(_pair, '$[0].channel_id', 'bigint')"),
        "message_id": F.expr("try_variant_get(_pair, '$[0].message_id', 'bigint')"),
        "text": F.coalesce(F.expr("try_variant_get(_pair, '$[0].text', 'string')"), F.lit("")),
        "epoch_s": F.expr("try_variant_get(_pair, '$[0].timestamp', 'bigint')"),
        "reason": reason,
    }


def report_line(username: Column, count: Column) -> Column:
    """One line of the activity report: 'name, count'."""
    return F.concat_ws(", ", username, count.cast("string"))


def report_stamp(ts: Column) -> Column:
    """The report heading stamp, HH:mm:ss of the report time."""
    return F.date_format(ts, "HH:mm:ss")
