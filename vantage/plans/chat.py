"""Chat feed batch jobs: message records, the topic codec and trailing counts.

Functions take a session and the folder holding ``chat_updates``,
``channels`` and ``chat_log``. The streaming jobs are in
:mod:`vantage.plans.chat_streams`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from vantage.operators import chat as ops
from vantage.session import work_dir
from vantage.sources import chat as src
from vantage.sources.tables_io import write_table
from vantage.tables import read_table


def _normalized(spark: SparkSession, folder: str) -> DataFrame:
    return src.normalize_messages(read_table(spark, folder, "chat_updates"))


def _subscribed(spark: SparkSession, folder: str) -> DataFrame:
    return src.filter_channels(_normalized(spark, folder), read_table(spark, folder, "channels"))


def _messages(spark: SparkSession, folder: str, observation: Observation | None = None) -> DataFrame:
    return src.read_messages(read_table(spark, folder, "chat_log"), observation)


def normalize_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder)


def filter_channels(spark: SparkSession, folder: str) -> DataFrame:
    return _subscribed(spark, folder)


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribed-channel messages as topic records, written to a record folder."""
    out = work_dir(spark, "publish_messages")
    return write_table(src.publish_records(_subscribed(spark, folder)), f"{out}/records")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded topic records, written as a table.

    The numbers of records read and dropped, counted in the same pass, are written
    next to it as ``metrics`` (records, malformed).
    """
    out = work_dir(spark, "read_messages")
    counts = Observation("read_messages")
    messages = write_table(_messages(spark, folder, counts), f"{out}/messages")
    write_table(spark.createDataFrame([(counts.get["records"], counts.get["malformed"])],
                                      "records bigint, malformed bigint"), f"{out}/metrics")
    return messages


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable topic records with their reason, written as a quarantine table."""
    out = work_dir(spark, "malformed_messages")
    return write_table(src.malformed_messages(read_table(spark, folder, "chat_log")),
                       f"{out}/quarantine")


def trailing_counts(spark: SparkSession, folder: str, as_of: int = ops.AS_OF) -> DataFrame:
    return ops.trailing_counts(_messages(spark, folder), as_of)


def rank_senders(spark: SparkSession, folder: str, as_of: int = ops.AS_OF) -> DataFrame:
    return ops.rank_senders(ops.trailing_counts(_messages(spark, folder), as_of))


def activity_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.activity_report(_messages(spark, folder))
