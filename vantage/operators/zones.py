"""Zone roll-ups: which zone holds each station, and traffic per zone.

Points are matched to zones with a grid-cell equi-join: every zone is listed
under the grid cells its parts' bounding boxes touch, each point looks up its
own cell, and only those candidates run the exact point-in-polygon test. The
cell size is picked from the zones' own extents so that the cell list stays a
small multiple of the number of parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from vantage.functions.geo import point_within

# Candidate grid cell sizes in degrees, finest first.
CELL_SIZES_DEG = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0, 2.0, 5.0,
                  10.0, 20.0, 45.0, 90.0, 180.0, 360.0)

_ZONE_COLS = ["objectid", "zone", "borough"]


def _part_boxes(zones: DataFrame) -> DataFrame:
    xs = "transform(p[0], v -> v[0])"
    ys = "transform(p[0], v -> v[1])"
    boxes = F.expr(f"transform(parts, p -> named_struct('x0', array_min({xs}), 'x1', array_max({xs}), "
                   f"'y0', array_min({ys}), 'y1', array_max({ys})))")
    return zones.withColumn("_boxes", boxes)


def choose_cell_size(zones: DataFrame, per_part: int = 64) -> float:
    """The finest grid whose cell list stays within ``per_part`` cells per part.

    One small aggregate over the zone parts; only one number per candidate size
    reaches the driver.
    """
    boxes = _part_boxes(zones).select(F.explode("_boxes").alias("b"))
    aggs = [F.count(F.lit(1)).alias("n_parts")]
    for i, g in enumerate(CELL_SIZES_DEG):
        cells = ((F.floor(F.col("b.x1") / g) - F.floor(F.col("b.x0") / g) + 1)
                 * (F.floor(F.col("b.y1") / g) - F.floor(F.col("b.y0") / g) + 1))
        aggs.append(F.sum(cells).alias(f"c{i}"))
    row = boxes.agg(*aggs).first()
    if not row or not row["n_parts"]:
        return CELL_SIZES_DEG[-1]
    budget = max(per_part * row["n_parts"], 10_000)
    for i, g in enumerate(CELL_SIZES_DEG):
        if row[f"c{i}"] is not None and row[f"c{i}"] <= budget:
            return g
    return CELL_SIZES_DEG[-1]


def zone_cells(zones: DataFrame, cell: float) -> DataFrame:
    """Each zone row once per grid cell its parts' bounding boxes touch."""
    cells = F.expr(
        f"array_distinct(flatten(transform(_boxes, b -> flatten(transform("
        f"sequence(CAST(floor(b.x0 / {cell}) AS BIGINT), CAST(floor(b.x1 / {cell}) AS BIGINT)), "
        f"cx -> transform(sequence(CAST(floor(b.y0 / {cell}) AS BIGINT), CAST(floor(b.y1 / {cell}) AS BIGINT)), "
        f"cy -> named_struct('cx', cx, 'cy', cy)))))))")
    return (_part_boxes(zones).select(*_ZONE_COLS, "parts", F.explode(cells).alias("_c"))
            .select(*_ZONE_COLS, "parts", F.col("_c.cx").alias("_cx"), F.col("_c.cy").alias("_cy")))


def locate_points(points: DataFrame, zones: DataFrame, lon: str = "lon", lat: str = "lat",
                  cell: float | None = None) -> DataFrame:
    """Left join of points to every zone row that strictly contains them.

    A point inside overlapping zones gets one row per zone row; a point in no
    zone, or with a null coordinate, keeps one row with null zone columns. The
    exact test is the join's residual condition, so it only runs for points and
    zones sharing a grid cell, and unmatched points survive the left join.
    """
    g = cell if cell is not None else choose_cell_size(zones)
    zc = zone_cells(zones, g).alias("z")
    p = points.withColumn("_pcx", F.floor(F.col(lon) / g).cast("bigint")) \
              .withColumn("_pcy", F.floor(F.col(lat) / g).cast("bigint")).alias("pt")
    within = point_within("parts", lon, lat)
    cond = (F.col("pt._pcx") == F.col("z._cx")) & (F.col("pt._pcy") == F.col("z._cy")) & within
    joined = p.join(zc, cond, "left")
    point_cols = [F.col(f"pt.{c}") for c in points.columns]
    return joined.select(*point_cols, *[F.col(f"z.{c}") for c in _ZONE_COLS])


def assign_zones(stations: DataFrame, zones: DataFrame, cell: float | None = None) -> DataFrame:
    """Each station row with every zone row that strictly contains its point."""
    return locate_points(stations, zones, "lon", "lat", cell)


def zone_totals(assigned: DataFrame) -> DataFrame:
    """Station counts summed per zone id; stations in no zone are left out."""
    return (assigned.where(F.col("objectid").isNotNull()).groupBy("objectid")
            .agg(F.sum("start_count").alias("start_count"), F.sum("end_count").alias("end_count"),
                 F.sum("total").alias("total")))


def zone_activity(zones_raw: DataFrame, totals: DataFrame, keep_geometry: bool = False) -> DataFrame:
    """Every zone row with its id's counts; zeros where no station lies in it.

    Two zone rows sharing an id each carry the whole id's sums. With
    ``keep_geometry`` the zone's GeoJSON text is carried along for map layers.
    """
    t = totals.alias("t")
    extra = ["geometry"] if keep_geometry else []
    z = zones_raw.select(*_ZONE_COLS, *extra).alias("zr")
    joined = z.join(t, F.col("zr.objectid") == F.col("t.objectid"), "left")
    return joined.select(
        F.col("zr.objectid").alias("objectid"), F.col("zr.zone").alias("zone"),
        F.col("zr.borough").alias("borough"),
        *[F.coalesce(F.col(f"t.{c}"), F.lit(0)).cast("bigint").alias(c)
          for c in ("start_count", "end_count", "total")],
        *[F.col(f"zr.{c}") for c in extra])


def rank_zones(activity: DataFrame) -> DataFrame:
    """Zones with any trips, by total descending then id, numbered 1, 2, 3.

    Rows sharing an id are ordered by zone name and borough so that reruns agree.

    Zone tables are bounded by the map, not by the trip data, so the single
    ordered window runs over at most a few thousand rows.
    """
    w = Window.orderBy(F.col("total").desc(), F.col("objectid").asc(),
                       F.col("zone").asc_nulls_last(), F.col("borough").asc_nulls_last())
    return (activity.where(F.col("total") > 0)
            .select(F.row_number().over(w).cast("int").alias("rank"), *_ZONE_COLS,
                    "start_count", "end_count", "total"))


def zone_classes(activity: DataFrame, bins: int = 7) -> DataFrame:
    """Equal-width classes 0..bins-1 of each zone's total between min and max.

    The minimum and maximum come from one aggregate used as a scalar subquery.
    """
    bounds = activity.agg(F.struct(F.min("total").alias("lo"), F.max("total").alias("hi"))).scalar()
    cls = F.when(F.col("_hi") == F.col("_lo"), F.lit(bins // 2)).otherwise(
        F.least(F.expr(f"(total - _lo) * {bins} div (_hi - _lo)"), F.lit(bins - 1)))
    return (activity.withColumn("_lo", bounds.getField("lo")).withColumn("_hi", bounds.getField("hi"))
            .select("objectid", "zone", "total", cls.cast("int").alias("zone_class")))


def zone_features(activity: DataFrame) -> DataFrame:
    """The zone map layer: one GeoJSON Feature per zone row with its counts.

    ``activity`` is :func:`zone_activity` with ``keep_geometry``. The geometry is
    the zone's own GeoJSON text, embedded unchanged so that its coordinates stay
    exactly as read.
    """
    props = F.to_json(F.struct("objectid", "zone", "start_count", "end_count", "total"),
                      {"ignoreNullFields": "false"})
    geometry = F.when(F.expr("try_parse_json(geometry)").isNotNull(), F.col("geometry")) \
        .otherwise(F.lit("null"))
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), geometry,
                       F.lit(',"properties":'), props, F.lit("}"))
    return activity.select("objectid", "zone", "start_count", "end_count", "total",
                           feature.alias("feature"))


def network_summary(ranked_zones: DataFrame, stations: DataFrame) -> DataFrame:
    """One row: zones with trips, station rows, and trips as half the total."""
    s = stations.agg(F.struct(F.count(F.lit(1)).alias("n"),
                              F.expr("coalesce(sum(total), 0) div 2").alias("trips"))).scalar()
    return ranked_zones.agg(F.count(F.lit(1)).alias("active_zones")).select(
        F.col("active_zones").cast("bigint"), s.getField("n").cast("bigint").alias("station_rows"),
        s.getField("trips").cast("bigint").alias("trips"))


def zone_flows(trips: DataFrame, zones: DataFrame, cell: float | None = None) -> DataFrame:
    """Trips from each start zone id to each end zone id.

    Trips are first counted per distinct coordinate pair (map-side combined), and
    zones are looked up once per distinct point rather than once per trip. Each
    combination of a start zone row and an end zone row adds the trip count.
    """
    g = cell if cell is not None else choose_cell_size(zones)
    legs = (trips.where(F.col("start_lon").isNotNull() & F.col("start_lat").isNotNull()
                        & F.col("end_lon").isNotNull() & F.col("end_lat").isNotNull())
            .groupBy("start_lon", "start_lat", "end_lon", "end_lat")
            .agg(F.count(F.lit(1)).alias("n")))
    points = (legs.select(F.col("start_lon").alias("lon"), F.col("start_lat").alias("lat"))
              .union(legs.select(F.col("end_lon").alias("lon"), F.col("end_lat").alias("lat")))
              .distinct())
    located = locate_points(points, zones, "lon", "lat", g).where(F.col("objectid").isNotNull()) \
        .select("lon", "lat", "objectid")
    s = located.select(F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"),
                       F.col("objectid").alias("start_objectid"))
    e = located.select(F.col("lon").alias("e_lon"), F.col("lat").alias("e_lat"),
                       F.col("objectid").alias("end_objectid"))
    flows = (legs.join(s, (legs.start_lon == s.s_lon) & (legs.start_lat == s.s_lat))
             .join(e, (legs.end_lon == e.e_lon) & (legs.end_lat == e.e_lat)))
    return (flows.groupBy("start_objectid", "end_objectid").agg(F.sum("n").alias("trips"))
            .select("start_objectid", "end_objectid", F.col("trips").cast("bigint")))


def zone_hourly_profile(trips: DataFrame, zones: DataFrame, cell: float | None = None) -> DataFrame:
    """Trips starting in each zone id per UTC hour of day and rider type.

    Rider types are compared lower-cased and trimmed, so 'Subscriber' and
    'subscriber' are one type. Trips are counted per distinct start point, hour
    and type first, so zones are looked up once per point; a start inside two
    zone rows counts for each.
    """
    g = cell if cell is not None else choose_cell_size(zones)
    hour = F.pmod(F.floor(F.unix_seconds("start_time") / 3600), F.lit(24)).cast("int")
    per_point = (trips.where(F.col("start_lon").isNotNull() & F.col("start_lat").isNotNull())
                 .groupBy(F.col("start_lon").alias("lon"), F.col("start_lat").alias("lat"),
                          hour.alias("hour"), F.lower(F.trim("user_type")).alias("user_type"))
                 .agg(F.count(F.lit(1)).alias("n")))
    points = per_point.select("lon", "lat").distinct()
    located = locate_points(points, zones, "lon", "lat", g).where(F.col("objectid").isNotNull()) \
        .select("lon", "lat", "objectid")
    return (per_point.join(located, ["lon", "lat"]).groupBy("objectid", "hour", "user_type")
            .agg(F.sum("n").cast("bigint").alias("trips")))
