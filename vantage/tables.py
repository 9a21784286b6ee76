"""Declared schemas of the raw input tables and a reader for a folder of them.

Every table lives at ``{folder}/{name}.parquet``. Reading with a declared schema
keeps types stable when files are appended and lets Spark skip schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    "place_lines": _schema(("line_no", LongType()), ("line", StringType())),
    "bike_trips": _schema(
        ("trip_duration", LongType()), ("start_time", TimestampType()),
        ("stop_time", TimestampType()), ("start_station_id", LongType()),
        ("start_station_name", StringType()), ("start_lat", DoubleType()),
        ("start_lon", DoubleType()), ("end_station_id", LongType()),
        ("end_station_name", StringType()), ("end_lat", DoubleType()),
        ("end_lon", DoubleType()), ("bike_id", LongType()), ("user_type", StringType()),
        ("birth_year", IntegerType()), ("gender", IntegerType())),
    "dock_reports": _schema(
        ("report_id", LongType()), ("reported_at", TimestampType()), ("station_id", LongType()),
        ("station_name", StringType()), ("lat", DoubleType()), ("lon", DoubleType()),
        ("capacity", IntegerType()), ("bikes", IntegerType()), ("free_docks", IntegerType())),
    "zones": _schema(
        ("objectid", LongType()), ("zone", StringType()), ("borough", StringType()),
        ("location_id", LongType()), ("shape_leng", DoubleType()),
        ("shape_area", DoubleType()), ("geometry", StringType())),
    "channels": _schema(
        ("channel_id", LongType()), ("handle", StringType()), ("title", StringType()),
        ("invite_code", StringType()), ("subscribed", BooleanType())),
    "chat_updates": _schema(
        ("update_id", LongType()), ("received_at", TimestampType()),
        ("channel_id", LongType()), ("message_id", LongType()), ("sender_id", LongType()),
        ("sender_username", StringType()), ("sender_first_name", StringType()),
        ("text", StringType()), ("sent_at", TimestampType())),
    "chat_log": _schema(
        ("log_offset", LongType()), ("log_time", TimestampType()), ("payload", StringType())),
    "movies": _schema(("movie_id", LongType()), ("title", StringType()), ("genres", StringType())),
    "ratings": _schema(
        ("user_id", LongType()), ("movie_id", LongType()), ("rating", DoubleType()),
        ("rated_at", LongType())),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
