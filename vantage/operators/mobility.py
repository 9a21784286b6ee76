"""Station traffic: departures, arrivals, per-station totals and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from vantage.operators.geo import nearest_targets

DOCK_LEVELS = 7  # grids in the search for an open dock; the finest has cells of some 800 metres


def departures(trips: DataFrame) -> DataFrame:
    """Trips starting at each exact (name, lat, lon); nulls group together."""
    return (trips.groupBy(F.col("start_name").alias("station_name"),
                          F.col("start_lat").alias("lat"), F.col("start_lon").alias("lon"))
            .agg(F.count(F.lit(1)).alias("start_count")))


def arrivals(trips: DataFrame) -> DataFrame:
    """Trips ending at each exact (name, lat, lon); nulls group together."""
    return (trips.groupBy(F.col("end_name").alias("station_name"),
                          F.col("end_lat").alias("lat"), F.col("end_lon").alias("lon"))
            .agg(F.count(F.lit(1)).alias("end_count")))


def station_activity(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and total per station, as a full outer match of the
    two sides by plain equality: a null never equals anything.

    Computed in one scan and one aggregate: every trip gives a start row and an
    end row, grouped by (name, lat, lon). A key holding a null is also grouped
    by its side, so it yields separate start-only and end-only rows, exactly as
    the outer match would; other keys merge both sides. Counts combine
    map-side, so a hub station costs one row per task in the shuffle.
    """
    sides = F.explode(F.array(
        F.struct(F.col("start_name").alias("n"), F.col("start_lat").alias("y"),
                 F.col("start_lon").alias("x"), F.lit(True).alias("s")),
        F.struct(F.col("end_name").alias("n"), F.col("end_lat").alias("y"),
                 F.col("end_lon").alias("x"), F.lit(False).alias("s"))))
    rows = trips.select(sides.alias("r")).select("r.*")
    has_null = F.col("n").isNull() | F.col("y").isNull() | F.col("x").isNull()
    keyed = rows.withColumn("_side", F.when(has_null, F.col("s")))
    counts = keyed.groupBy("n", "y", "x", "_side").agg(
        F.count_if(F.col("s")).alias("start_count"), F.count_if(~F.col("s")).alias("end_count"))
    return counts.select(F.col("n").alias("station_name"), F.col("y").alias("lat"),
                         F.col("x").alias("lon"), F.col("start_count").cast("bigint"),
                         F.col("end_count").cast("bigint"),
                         (F.col("start_count") + F.col("end_count")).cast("bigint").alias("total"))


def top_stations(stations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the largest total, ranked 1..k.

    ``orderBy().limit()`` plans as a map-side top-k, so only ``k`` rows per task
    are shuffled; the final numbering runs over those ``k`` rows.
    """
    order = [F.col("total").desc(), F.col("station_name").asc_nulls_last(),
             F.col("lat").asc_nulls_last(), F.col("lon").asc_nulls_last(),
             F.col("start_count").desc()]
    top = stations.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "station_name", "lat", "lon", "start_count", "end_count", "total")


def station_features(stations: DataFrame) -> DataFrame:
    """The station map layer: one GeoJSON point Feature per located station."""
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.col("lon"), F.col("lat")).alias("coordinates")).alias("geometry"),
        F.struct("station_name", "start_count", "end_count", "total").alias("properties")),
        {"ignoreNullFields": "false"})
    return (stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("station_name", "lat", "lon", "start_count", "end_count", "total",
                    feature.alias("feature")))


def _utc_day(ts: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Per station and UTC day: departures, arrivals and arrivals minus departures.

    A station is its exact (name, lat, lon) with nulls grouping together, as in
    the departure and arrival counts; a trip departs on its start day and
    arrives on its stop day. One scan, one aggregate.
    """
    sides = F.explode(F.array(
        F.struct(F.col("start_name").alias("n"), F.col("start_lat").alias("y"),
                 F.col("start_lon").alias("x"), _utc_day("start_time").alias("d"), F.lit(True).alias("s")),
        F.struct(F.col("end_name").alias("n"), F.col("end_lat").alias("y"),
                 F.col("end_lon").alias("x"), _utc_day("stop_time").alias("d"), F.lit(False).alias("s"))))
    counts = (trips.select(sides.alias("r")).select("r.*").groupBy("n", "y", "x", "d")
              .agg(F.count_if(F.col("s")).alias("departures"), F.count_if(~F.col("s")).alias("arrivals")))
    return counts.select(F.col("n").alias("station_name"), F.col("y").alias("lat"),
                         F.col("x").alias("lon"), F.col("d").alias("day"),
                         F.col("departures").cast("bigint"), F.col("arrivals").cast("bigint"),
                         (F.col("arrivals") - F.col("departures")).cast("bigint").alias("net_flow"))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Bikes moved without a rental: the next trip starts at another station than the last one ended.

    ``trips`` are raw trip rows; repeated ones are one trip. A trip without a station still stands between
    its neighbours, and a trip that starts before the last one ended shows no move. A bike can
    only make one trip at a time, so no bike's trips outgrow a task.
    """
    order = ["start_time", "stop_time", "start_station_id", "end_station_id"]
    by_bike = Window.partitionBy("bike_id").orderBy(*order)
    last = [F.lag(c).over(by_bike).alias(name) for c, name in (("end_station_id", "from_station_id"), ("stop_time", "left_at"))]
    return trips.select("bike_id", *order).distinct().select("*", *last) \
        .where("from_station_id <> start_station_id AND start_time >= left_at") \
        .select("bike_id", "from_station_id", "left_at", F.col("start_station_id").alias("to_station_id"),
                F.col("start_time").alias("found_at"))


def dock_states(reports: DataFrame) -> DataFrame:
    """Each station's last report of every hour: (station_id, hour, lat, lon, free_docks)."""
    last = F.max_by(F.struct("lat", "lon", "free_docks"), F.struct("reported_at", "report_id")).alias("state")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("reported_at") / 3600) * 3600)
    return reports.groupBy("station_id", hour.alias("hour")).agg(last) \
        .select("station_id", "hour", "state.*")


def nearest_open_docks(states: DataFrame) -> DataFrame:
    """For every station and hour, the nearest other station that has a free dock then.

    Ties go to the smallest station id. Without such a station, or without a position of its own, a
    station gets nulls. ``states`` is read several times, so pass a written table.
    """
    placed = states.where("lat IS NOT NULL AND lon IS NOT NULL")
    targets = placed.where("free_docks > 0").select(
        "hour", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), F.col("station_id").alias("to_id"))
    near = nearest_targets(placed.select("hour", "lat", "lon", F.col("station_id").alias("id")), targets, ("hour",), DOCK_LEVELS)
    return states.join(near.select("hour", F.col("id").alias("station_id"), "near").hint("merge"), ["station_id", "hour"], "left") \
        .select("station_id", "hour", "free_docks", F.col("near.to_id").alias("nearest_id"), F.col("near.km").alias("distance_km"))
