"""Bike trip ingest: the raw month of rentals as a typed trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def load_trips(bike_trips: DataFrame) -> DataFrame:
    """Keep the columns the station jobs use, with names keyed to station sides.

    A station is its exact (name, lat, lon), so names and coordinates are copied
    unchanged: nulls stay null and trailing spaces are kept. No row is dropped.
    """
    return bike_trips.select(
        "start_time", "stop_time",
        F.col("start_station_name").alias("start_name"), "start_lat", "start_lon",
        F.col("end_station_name").alias("end_name"), "end_lat", "end_lon")
