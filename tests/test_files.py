"""File-format readers: write a table in the format to a fresh folder and read it back."""

from __future__ import annotations

import json
import math
import os
import tempfile

import pytest

from tests.oracle import rows_of_spark
from vantage.operators import catalog as cat
from vantage.sources import files
from vantage.sources.zones import read_zones


def test_csv_round_trip_with_header_names(spark, odd):
    movies = spark.read.parquet(f"{odd}/movies.parquet")
    folder = tempfile.mkdtemp(prefix="vantage-csv-")
    (movies.withColumnRenamed("movie_id", "movieId").write.option("header", True)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, "movies")))
    back = files.rename_columns(
        files.read_table_csv(spark, os.path.join(folder, "movies"), "movieId bigint, title string, genres string"),
        files.MOVIE_CSV_COLUMNS)
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(movies))
    inferred = files.read_table_csv(spark, os.path.join(folder, "movies"))
    assert dict(inferred.dtypes)["movieId"] in ("int", "bigint")
    assert cat.genre_counts(back).count() == cat.genre_counts(movies).count()


def test_trip_csv_columns_with_spaces(spark):
    # Made-up two-line trip month in the operator's CSV layout.
    folder = tempfile.mkdtemp(prefix="vantage-trips-")
    path = os.path.join(folder, "trips.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("starttime,stoptime,start station name,start station latitude,start station longitude,"
                "end station name,end station latitude,end station longitude\n")
        f.write('2019-02-01 00:00:01,2019-02-01 00:10:00,"A ""x"", St",40.7,-74.0,B,40.8,-74.1\n')
        f.write("2019-02-01 00:05:00,2019-02-01 00:20:00,B,40.8,-74.1,B,40.8,-74.1\n")
    trips = files.rename_columns(files.read_table_csv(spark, path), files.TRIP_CSV_COLUMNS)
    rows = trips.orderBy("start_time").collect()
    assert rows[0].start_station_name == 'A "x", St' and rows[0].start_lat == 40.7
    assert trips.columns[:3] == ["start_time", "stop_time", "start_station_name"]


def test_geojson_collection_round_trip(spark, odd):
    zones = spark.read.parquet(f"{odd}/zones.parquet")
    feats = []
    for r in zones.collect():
        props = {"objectid": r.objectid, "zone": r.zone, "borough": r.borough,
                 "location_id": r.location_id, "shape_leng": r.shape_leng, "shape_area": r.shape_area}
        try:
            geometry = json.loads(r.geometry)
        except ValueError:
            continue
        feats.append({"type": "Feature", "properties": props, "geometry": geometry})
    folder = tempfile.mkdtemp(prefix="vantage-geojson-")
    with open(os.path.join(folder, "zones.geojson"), "w", encoding="utf-8") as f:
        json.dump({"type": "FeatureCollection", "features": feats}, f, indent=1)
    back = files.read_geojson_zones(spark, os.path.join(folder, "zones.geojson"))
    assert back.count() == len(feats)
    direct = {(r.objectid, r.zone, json.dumps(r.parts)) for r in read_zones(zones).collect()}
    again = {(r.objectid, r.zone, json.dumps(r.parts)) for r in read_zones(back).collect()}
    assert again == direct


def test_lines_are_numbered_across_splits_of_files(spark, tmp_path):
    lines = [f"{i} café" if i % 3 else "" for i in range(4000)]
    (tmp_path / "a").write_text("\r".join(lines[:10]) + "\r", encoding="utf-8")
    (tmp_path / "b").write_text("\n".join(lines[10:]) + "\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3001")
    try:
        read = files.read_place_lines(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in read.orderBy("line_no").collect()] == list(enumerate(lines))


def test_zone_files_are_converted_or_reported(spark, tmp_path):
    ring = [[-73.9, 40.7], [-73.8, 40.7], [-73.8, 40.8], [-73.9, 40.7]]
    metres = [[6378137 * math.radians(x), 6378137 * math.log(math.tan(math.pi / 4 + math.radians(y) / 2)), 12.5] for x, y in ring]

    def collection(name, ring, crs):
        (tmp_path / f"{name}.geojson").write_text(json.dumps({"type": "FeatureCollection", **crs, "features": [
            {"type": "Feature", "properties": {"objectid": 7, "zone": name},
             "geometry": {"type": "MultiPolygon", "coordinates": [[ring], [ring, ring]]}}] * 2}, indent=1))

    def named(crs):
        return {"crs": {"type": "name", "properties": {"name": crs}}}

    collection("plain", ring, {})
    collection("mercator", metres, named("urn:ogc:def:crs:EPSG::3857"))
    collection("feet", metres, named("urn:ogc:def:crs:EPSG::2263"))
    collection("linked", metres, {"crs": {"type": "link", "properties": {"href": "feet.prj"}}})
    (tmp_path / "broken.geojson").write_text('{"type": "FeatureColl')
    read = files.read_zone_files(spark, str(tmp_path))
    rows = files.import_zones(read).collect()
    assert sorted((r.zone, r.crs, r.objectid) for r in rows) == \
        [("mercator", "urn:ogc:def:crs:EPSG::3857", 7)] * 2 + [("plain", None, 7)] * 2
    for r in rows:
        assert [len(part) for part in r.parts] == [1, 2]
        for got, want in zip(r.parts[1][1], ring, strict=True):
            assert got[:2] == pytest.approx(want, abs=1e-9) and got[2:] == ([12.5] if r.crs else [])
    rejected = {r.file.rsplit("/", 1)[1]: (r.crs, r.reason) for r in files.rejected_zone_files(read).collect()}
    assert rejected["feet.geojson"] == ("urn:ogc:def:crs:EPSG::2263", "unsupported_reference")
    assert rejected["linked.geojson"][1] == "unsupported_reference" and "feet.prj" in rejected["linked.geojson"][0]
    assert rejected["broken.geojson"] == (None, "not_a_collection") and len(rejected) == 3


@pytest.mark.parametrize("name,accepted", [
    (None, True), ("urn:ogc:def:crs:OGC:1.3:CRS84", True), ("EPSG:4326", True), ("urn:ogc:def:crs:EPSG::4326", True),
    ("EPSG:3857", False), ("WGS 84 / UTM zone 18N", False)])
def test_other_coordinate_references_are_refused(spark, tmp_path, name, accepted):
    shape = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}
    crs = {"crs": {"type": "name", "properties": {"name": name}}} if name else {}
    (tmp_path / "z.geojson").write_text(json.dumps({"type": "FeatureCollection", **crs, "features": [
        {"type": "Feature", "properties": {"objectid": 1}, "geometry": shape}]}))
    zones = files.read_geojson_zones(spark, str(tmp_path / "z.geojson"))
    if accepted:
        assert zones.count() == 1
    else:
        with pytest.raises(Exception, match="WGS84 degrees"):
            zones.collect()
