"""Zone shapes: GeoJSON geometry text to multipolygon coordinate arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

MULTIPOLYGON = "array<array<array<array<double>>>>"
POLYGON = "array<array<array<double>>>"


def _parsed(zones: DataFrame) -> DataFrame:
    head = F.from_json("geometry", "struct<type: string, coordinates: string>")
    return zones.withColumn("_g", head)


def _parts() -> F.Column:
    kind = F.col("_g.type")
    coords = F.col("_g.coordinates")
    parts = (F.when(kind == "Polygon", F.array(F.from_json(coords, POLYGON)))
             .when(kind == "MultiPolygon", F.from_json(coords, MULTIPOLYGON)))
    # Every part needs an outer ring and every vertex at least [lon, lat]; a
    # ring of fewer than three vertices cannot enclose anything.
    valid = F.expr(
        "forall(_cand, p -> p IS NOT NULL AND size(p) > 0 AND forall(p, r -> r IS NOT NULL "
        "AND size(r) >= 3 AND forall(r, v -> v IS NOT NULL AND size(v) >= 2 "
        "AND v[0] IS NOT NULL AND v[1] IS NOT NULL)))")
    return parts, valid


def with_parts(zones: DataFrame) -> DataFrame:
    """``zones`` with ``parts``, the multipolygon of the geometry text; null where it has none."""
    parts, valid = _parts()
    cand = _parsed(zones).withColumn("_cand", parts)
    return cand.withColumn("parts", F.when((F.size("_cand") > 0) & valid, F.col("_cand")))


def read_zones(zones: DataFrame) -> DataFrame:
    """One row per zone shape with Polygon or MultiPolygon geometry.

    ``parts`` is always multipolygon-shaped (part, ring, vertex, [lon, lat]); a
    Polygon becomes a single part. Coordinates are copied exactly. Rows with any
    other geometry type or unreadable text are left out (see
    :func:`rejected_zones`). Zone tables are small, but the multi-line layout of
    a GeoJSON file puts them in one task, so callers repartition if needed.
    """
    return (with_parts(zones)
            .where(F.col("parts").isNotNull())
            .select("objectid", "zone", "borough", "parts"))


def rejected_zones(zones: DataFrame) -> DataFrame:
    """Zone rows :func:`read_zones` leaves out, with the geometry text kept."""
    parsed = with_parts(zones)
    reason = (F.when(F.col("_g").isNull() | F.col("_g.type").isNull(), F.lit("unreadable"))
              .when(~F.col("_g.type").isin("Polygon", "MultiPolygon"), F.lit("unsupported_type"))
              .otherwise(F.lit("bad_coordinates")))
    return (parsed.where(F.col("parts").isNull())
            .select("objectid", "zone", "borough", "geometry", reason.alias("reason")))
