"""Bike-share jobs against oracle SQL, plus hand-made shapes."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from vantage.operators import mobility as mob
from vantage.operators import zones as zo
from vantage.plans import mobility, mobility_sql as sql
from vantage.sources.zones import read_zones

CASES = [
    ("load_trips", sql.LOAD_TRIPS_SQL),
    ("departures", sql.DEPARTURES_SQL),
    ("arrivals", sql.ARRIVALS_SQL),
    ("station_activity", sql.STATION_ACTIVITY_SQL),
    ("top_stations", sql.TOP_STATIONS_SQL),
    ("station_features", sql.STATION_FEATURES_SQL),
    ("read_zones", sql.READ_ZONES_SQL),
    ("assign_zones", sql.ASSIGN_ZONES_SQL),
    ("zone_totals", sql.ZONE_TOTALS_SQL),
    ("zone_activity", sql.ZONE_ACTIVITY_SQL),
    ("rank_zones", sql.RANK_ZONES_SQL),
    ("zone_classes", sql.ZONE_CLASSES_SQL),
    ("network_summary", sql.NETWORK_SUMMARY_SQL),
    ("zone_flows", sql.ZONE_FLOWS_SQL),
    ("bike_zone_report", sql.BIKE_ZONE_REPORT_SQL),
    ("zone_features", sql.ZONE_FEATURES_SQL),
    ("station_net_flow", sql.STATION_NET_FLOW_SQL),
    ("zone_hourly_profile", sql.ZONE_HOURLY_PROFILE_SQL),
    ("bike_relocations", sql.BIKE_RELOCATIONS_SQL),
    ("nearest_open_dock", sql.NEAREST_OPEN_DOCK_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, query):
    for folder in (sf001, odd):
        df = getattr(mobility, name)(spark, folder)
        assert_same(df, duck(folder), query)


def test_counts_sum_to_trips(spark, odd):
    stations = mobility.station_activity(spark, odd)
    n = spark.read.parquet(f"{odd}/bike_trips.parquet").count()
    sums = stations.agg(F.sum("start_count"), F.sum("end_count")).first()
    assert sums[0] == n and sums[1] == n


def _square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def test_hand_zones(spark):
    # Made-up shapes: a square with a hole, a two-part zone and a far square.
    zone1 = {"type": "Polygon", "coordinates": [_square(0, 0, 4, 4), _square(1, 1, 2, 2)]}
    zone2 = {"type": "MultiPolygon", "coordinates": [[_square(4, 0, 6, 2)],
                                                     [[[8, 0], [10, 0], [8, 2], [8, 0]]]]}
    zone3 = {"type": "Polygon", "coordinates": [_square(20, 20, 21, 21)]}
    bad = {"type": "LineString", "coordinates": [[0, 0], [1, 1]]}
    zones_raw = spark.createDataFrame(
        [(1, "one", "b", json.dumps(zone1)), (2, "two", "b", json.dumps(zone2)),
         (3, "three", "b", json.dumps(zone3)), (4, "line", "b", json.dumps(bad))],
        "objectid bigint, zone string, borough string, geometry string")
    zones = read_zones(zones_raw)
    assert sorted(r.objectid for r in zones.collect()) == [1, 2, 3]
    pts = [(3.0, 3.0, 1), (3.0, 1.0, 1), (5.0, 1.0, 2), (8.5, 0.5, 2), (1.5, 1.5, None),
           (9.5, 1.5, None), (4.0, 1.0, None), (0.0, 2.0, None), (1.0, 1.5, None),
           (0.0, 0.0, None)]
    points = spark.createDataFrame([(x, y) for x, y, _ in pts], "lon double, lat double")
    got = {(r.lon, r.lat): r.objectid for r in zo.locate_points(points, zones).collect()}
    assert got == {(x, y): z for x, y, z in pts}

    trips = spark.createDataFrame(
        [("A", 3.0, 3.0, "B", 1.0, 5.0), ("A", 3.0, 3.0, "B", 1.0, 5.0),
         ("A", 3.0, 3.0, "A", 3.0, 3.0), ("B", 1.0, 5.0, "C", 1.5, 1.5),
         (None, 1.0, 3.0, None, 1.0, 3.0)],
        "start_name string, start_lat double, start_lon double, end_name string, "
        "end_lat double, end_lon double")
    stations = mob.station_activity(trips)
    st = sorted((r.station_name or "~", r.start_count, r.end_count, r.total)
                for r in stations.collect())
    assert st == [("A", 3, 1, 4), ("B", 1, 2, 3), ("C", 0, 1, 1), ("~", 0, 1, 1), ("~", 1, 0, 1)]
    activity = zo.zone_activity(zones_raw, zo.zone_totals(zo.assign_zones(stations, zones)))
    acts = {r.objectid: (r.start_count, r.end_count, r.total) for r in activity.collect()}
    assert acts == {1: (4, 2, 6), 2: (1, 2, 3), 3: (0, 0, 0), 4: (0, 0, 0)}
    classes = {r.objectid: r.zone_class for r in zo.zone_classes(activity).collect()}
    assert classes[1] == 6 and classes[2] == 3 and classes[3] == 0
    summary = zo.network_summary(zo.rank_zones(activity), stations).first()
    assert tuple(summary) == (2, 5, 5)


def test_feature_layers_parse(spark, sf001):
    feats = mobility.zone_features(spark, sf001).collect()
    raw = {r.objectid: r.geometry for r in spark.read.parquet(f"{sf001}/zones.parquet").collect()}
    for r in feats:
        f = json.loads(r.feature)
        assert f["properties"]["total"] == r.total
        if raw.get(r.objectid) and f["geometry"] is not None:
            assert f["geometry"]["type"] in ("Polygon", "MultiPolygon")
    for r in mobility.station_features(spark, sf001).collect():
        f = json.loads(r.feature)
        assert f["geometry"]["coordinates"] == [r.lon, r.lat]
        assert f["properties"]["station_name"] == r.station_name


def test_net_flow_and_hourly_profile_by_hand(spark):
    # Made-up trips: one crosses UTC midnight, rider types differ only in case and spacing.
    zone = {"type": "Polygon", "coordinates": [_square(0, 0, 4, 4)]}
    zones_raw = spark.createDataFrame([(1, "one", "b", json.dumps(zone))],
                                      "objectid bigint, zone string, borough string, geometry string")
    rows = [("2025-02-01 23:50:00", "2025-02-02 00:10:00", "A", 1.0, 1.0, "B", 9.0, 9.0, "Subscriber"),
            ("2025-02-01 23:55:00", "2025-02-01 23:58:00", "A", 1.0, 1.0, "A", 1.0, 1.0, "subscriber "),
            ("2025-02-02 00:30:00", "2025-02-02 00:40:00", "B", 9.0, 9.0, "A", 1.0, 1.0, "Customer")]
    trips = spark.createDataFrame(rows, "start_time string, stop_time string, start_station_name string, "
                                        "start_lat double, start_lon double, end_station_name string, "
                                        "end_lat double, end_lon double, user_type string")
    trips = trips.withColumn("start_time", trips.start_time.cast("timestamp")) \
        .withColumn("stop_time", trips.stop_time.cast("timestamp"))
    from vantage.sources.trips import load_trips
    flow = {(r.station_name, str(r.day)): (r.departures, r.arrivals, r.net_flow)
            for r in mob.station_net_flow(load_trips(trips)).collect()}
    assert flow == {("A", "2025-02-01"): (2, 1, -1), ("B", "2025-02-02"): (1, 1, 0),
                    ("A", "2025-02-02"): (0, 1, 1)}
    profile = {(r.objectid, r.hour, r.user_type): r.trips
               for r in zo.zone_hourly_profile(trips, read_zones(zones_raw)).collect()}
    assert profile == {(1, 23, "subscriber"): 2}


def test_report_side_outputs_equal_their_queries(spark, sf0001):
    mobility.bike_zone_report(spark, sf0001)
    newest = max(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/vantage/bike_zone_report-*"), key=os.path.getmtime)
    for name in ("station_activity", "zone_activity", "zone_classes", "top_stations", "network_summary"):
        query, table = getattr(mobility, name)(spark, sf0001), spark.read.parquet(f"{newest}/{name}")
        assert table.columns == query.columns
        assert sorted(map(repr, table.collect())) == sorted(map(repr, query.collect())), name
    for name in ("zone_features", "station_features"):
        lines = sorted(r.value for r in spark.read.text(f"{newest}/{name}").collect())
        assert lines == sorted(r.feature for r in getattr(mobility, name)(spark, sf0001).collect()), name


def test_open_docks_are_found_without_a_broadcast(spark, sf001):
    """Seekers look in many cells, so a small table could fill the driver if it were broadcast."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1k")
    try:
        assert mobility.nearest_open_dock(spark, sf001).where("nearest_id is not null").count() > 0
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
