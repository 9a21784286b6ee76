"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.oracle import _key, rows_of_spark
from vantage.operators import mobility
from vantage.sources.trips import load_trips


def _same(a, b):
    assert sorted(rows_of_spark(a), key=_key) == sorted(rows_of_spark(b), key=_key)


def test_station_activity_survives_repartitioning(spark, odd):
    trips = load_trips(spark.read.parquet(f"{odd}/bike_trips.parquet"))
    _same(mobility.station_activity(trips), mobility.station_activity(trips.repartition(37)))
