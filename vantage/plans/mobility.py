"""Bike-share month jobs: station counts, zone roll-ups, rankings and map layers.

Each public function takes a session and the folder holding the raw tables
(``bike_trips``, ``zones``) and returns a DataFrame; those named for written
tables write them below the session's work folder and return the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vantage.operators import mobility as mob
from vantage.operators import zones as zo
from vantage.session import work_dir
from vantage.sources import files
from vantage.sources.tables_io import write_lines, write_table
from vantage.sources.trips import load_trips as _load_trips
from vantage.sources.zones import read_zones as _read_zones, rejected_zones
from vantage.tables import read_table


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return _load_trips(read_table(spark, folder, "bike_trips"))


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return mob.station_activity(_trips(spark, folder))


def _zones(spark: SparkSession, folder: str) -> DataFrame:
    return _read_zones(read_table(spark, folder, "zones"))


def load_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The typed trips table, written once and read back."""
    out = work_dir(spark, "trips")
    return write_table(_trips(spark, folder), f"{out}/trips")


def departures(spark: SparkSession, folder: str) -> DataFrame:
    return mob.departures(_trips(spark, folder))


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return mob.arrivals(_trips(spark, folder))


def station_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station departures, arrivals and totals, written as a table."""
    out = work_dir(spark, "station_activity")
    return write_table(_stations(spark, folder), f"{out}/station_activity")


def top_stations(spark: SparkSession, folder: str) -> DataFrame:
    return mob.top_stations(_stations(spark, folder))


def station_features(spark: SparkSession, folder: str) -> DataFrame:
    """Station map layer; the features are also written one per line."""
    out = work_dir(spark, "station_features")
    feats = write_table(mob.station_features(_stations(spark, folder)), f"{out}/table")
    write_lines(feats.select("feature"), f"{out}/features")
    return feats


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone shapes as multipolygon arrays; other geometries are quarantined."""
    out = work_dir(spark, "zones")
    raw = read_table(spark, folder, "zones")
    write_table(rejected_zones(raw), f"{out}/rejected")
    return write_table(_read_zones(raw), f"{out}/zones")


def import_zone_files(spark: SparkSession, path: str) -> DataFrame:
    """Zones of GeoJSON files in WGS84 degrees.

    Files in a reference that cannot be converted, or that are no feature collection, do not stop the
    rest: they are written to a table of their own, with the reference that they declare.
    """
    out = work_dir(spark, "zone_files")
    read = write_table(files.read_zone_files(spark, path), f"{out}/files")
    write_table(files.rejected_zone_files(read), f"{out}/rejected_files")
    return write_table(files.import_zones(read), f"{out}/zones")


def _assigned(spark: SparkSession, folder: str, stations: DataFrame | None = None) -> DataFrame:
    st = stations if stations is not None else _stations(spark, folder)
    return zo.assign_zones(st, _zones(spark, folder))


def assign_zones(spark: SparkSession, folder: str) -> DataFrame:
    return _assigned(spark, folder)


def zone_totals(spark: SparkSession, folder: str) -> DataFrame:
    return zo.zone_totals(_assigned(spark, folder))


def _activity(spark: SparkSession, folder: str, stations: DataFrame | None = None,
              keep_geometry: bool = False) -> DataFrame:
    totals = zo.zone_totals(_assigned(spark, folder, stations))
    return zo.zone_activity(read_table(spark, folder, "zones"), totals, keep_geometry)


def zone_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Every zone row with its counts, written as a table."""
    out = work_dir(spark, "zone_activity")
    return write_table(_activity(spark, folder), f"{out}/zone_activity")


def rank_zones(spark: SparkSession, folder: str) -> DataFrame:
    return zo.rank_zones(_activity(spark, folder))


def zone_classes(spark: SparkSession, folder: str) -> DataFrame:
    return zo.zone_classes(_activity(spark, folder))


def zone_features(spark: SparkSession, folder: str) -> DataFrame:
    """Zone map layer; the features are also written one per line."""
    out = work_dir(spark, "zone_features")
    feats = write_table(zo.zone_features(_activity(spark, folder, keep_geometry=True)),
                        f"{out}/table")
    write_lines(feats.select("feature"), f"{out}/features")
    return feats


def network_summary(spark: SparkSession, folder: str) -> DataFrame:
    stations = _stations(spark, folder)
    return zo.network_summary(zo.rank_zones(_activity(spark, folder, stations)), stations)


def zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    return zo.zone_flows(read_table(spark, folder, "bike_trips"), _zones(spark, folder))


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Where and when bikes were moved by van, to see what rebalancing does."""
    return mob.bike_relocations(read_table(spark, folder, "bike_trips"))


def nearest_open_dock(spark: SparkSession, folder: str) -> DataFrame:
    """Where riders at a full station can leave their bike, hour by hour."""
    states = write_table(mob.dock_states(read_table(spark, folder, "dock_reports")),
                         f"{work_dir(spark, 'nearest_open_dock')}/states")
    return mob.nearest_open_docks(states)


def station_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    return mob.station_net_flow(_trips(spark, folder))


def zone_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return zo.zone_hourly_profile(read_table(spark, folder, "bike_trips"), _zones(spark, folder))


def bike_zone_report(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end month report; returns the zone ranking.

    Station activity is computed once and written; every later step reads that
    table, so the trip month is scanned a single time. Side outputs: station and
    zone activity tables, zone classes, the top stations, the network summary
    and both map layers.
    """
    out = work_dir(spark, "bike_zone_report")
    stations = write_table(_stations(spark, folder), f"{out}/station_activity")
    zones = _zones(spark, folder)
    totals = zo.zone_totals(zo.assign_zones(stations, zones))
    totals = write_table(totals, f"{out}/zone_totals")
    shapes = read_table(spark, folder, "zones")
    activity = write_table(zo.zone_activity(shapes, totals), f"{out}/zone_activity")
    write_table(zo.zone_classes(activity), f"{out}/zone_classes")
    ranked = write_table(zo.rank_zones(activity), f"{out}/rank_zones")
    write_table(mob.top_stations(stations), f"{out}/top_stations")
    write_table(zo.network_summary(ranked, stations), f"{out}/network_summary")
    write_lines(zo.zone_features(zo.zone_activity(shapes, totals, True)).select("feature"), f"{out}/zone_features")
    write_lines(mob.station_features(stations).select("feature"), f"{out}/station_features")
    return ranked
