"""Readers for the raw file formats the source data usually ships in.

* CSV with a header (trip months, movie catalogues, rating dumps): quoted
  fields use doubled quotes, and column names may contain spaces.
* GeoJSON FeatureCollection files of zone shapes: one row per feature, with
  its properties as columns and its geometry kept as GeoJSON text, the layout
  :func:`vantage.sources.zones.read_zones` reads.
* Plain text of the place registry, one place a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from vantage.functions.geo import mercator_to_degrees
from vantage.session import work_dir
from vantage.sources.zones import with_parts

# Upper-case names of a WGS84 reference in a GeoJSON file, as a pattern.
WGS84 = r"CRS84$|(^|:)4326$|^WGS ?84$"

# A name of the Web Mercator reference, as a pattern.
MERCATOR = r"(^|:)3857$"

# Column names of a bike-share month CSV and the trip columns they become.
TRIP_CSV_COLUMNS = {
    "starttime": "start_time", "stoptime": "stop_time",
    "start station name": "start_station_name", "start station latitude": "start_lat",
    "start station longitude": "start_lon", "end station name": "end_station_name",
    "end station latitude": "end_lat", "end station longitude": "end_lon",
}

# Column names of a movie-catalogue CSV and of a rating CSV, and their table names.
MOVIE_CSV_COLUMNS = {"movieId": "movie_id", "title": "title", "genres": "genres"}
RATING_CSV_COLUMNS = {"userId": "user_id", "movieId": "movie_id", "rating": "rating",
                      "timestamp": "rated_at"}


def read_table_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A CSV file or folder with a header; types inferred unless ``schema`` is given.

    Doubled quotes inside quoted fields are read as one quote, and spaces around
    values are kept (names may end in a space). Inference costs
    an extra pass over the data, so production jobs pass a schema.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns named in ``mapping`` and keep only those."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items() if src in df.columns])


def read_place_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of place-registry text files as (line_no, line), numbered from 0 in file order.

    Files follow each other by name. A line's number is its place within its split of a
    file, plus the lines of all splits before that one, so the text is never sorted and
    no file goes through one task. Lines end at LF, CR or CRLF; the text is UTF-8.
    """
    folder = work_dir(spark, "place-lines")
    spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")).write.parquet(f"{folder}/lines")
    lines = spark.read.schema("file string, block long, at long, line string").parquet(f"{folder}/lines")
    splits = lines.groupBy("file", "block").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(starts, ["file", "block"]).select((F.col("at") + F.col("shift")).alias("line_no"), "line")


def read_geojson_zones(spark: SparkSession, path: str, id_property: str = "objectid") -> DataFrame:
    """Zone features of GeoJSON FeatureCollection files as zone rows.

    Each feature becomes one row: its properties as string columns (the id
    property cast to bigint) and ``geometry`` as GeoJSON text. A multi-line
    collection file is parsed by one task per file, so the features are spread
    over the cluster afterwards. Coordinates must be WGS84 degrees, as they are
    without a declared reference; reading a file that declares another one fails.
    """
    raw = spark.read.option("multiLine", True).schema(
        "type string, crs struct<properties: struct<name: string>>, "
        "features array<struct<type: string, properties: map<string, string>, geometry: string>>").json(path)
    reference = F.col("crs.properties.name")
    refused = F.raise_error(F.concat(F.lit("zone shapes must be in WGS84 degrees, not in "), reference))
    features = raw.select(F.explode(F.when(reference.isNotNull() & ~F.upper(reference).rlike(WGS84), refused)
                                    .otherwise(F.col("features"))).alias("f"))
    return features.select(
        F.col("f.properties").getItem(id_property).cast("bigint").alias("objectid"),
        F.col("f.properties").getItem("zone").alias("zone"),
        F.col("f.properties").getItem("borough").alias("borough"),
        F.col("f.properties").getItem("location_id").cast("bigint").alias("location_id"),
        F.col("f.properties").getItem("shape_leng").cast("double").alias("shape_leng"),
        F.col("f.properties").getItem("shape_area").cast("double").alias("shape_area"),
        F.col("f.geometry").alias("geometry")).repartition("objectid")


def read_zone_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per GeoJSON file below ``path``: (file, crs, reason, features).

    ``crs`` is the declared coordinate reference, null if there is none. ``reason`` says why a
    file cannot be imported: ``not_a_collection`` or ``unsupported_reference``; null if it can.
    A reference given by a link instead of a name is unsupported, and ``crs`` then shows its text.
    """
    raw = spark.read.option("multiLine", True).option("recursiveFileLookup", True).schema(
        "type string, crs string, features array<struct<properties: map<string, string>, geometry: string>>") \
        .json(path).select("*", F.col("_metadata.file_path").alias("file"))
    name = F.coalesce(F.get_json_object("crs", "$.properties.name"), F.col("crs"))
    known = F.col("crs").isNull() | F.upper("crs").rlike(WGS84) | F.col("crs").rlike(MERCATOR)
    reason = F.when(~F.col("type").eqNullSafe("FeatureCollection"), "not_a_collection").when(~known, "unsupported_reference")
    return raw.withColumn("crs", name).select("file", "crs", reason.alias("reason"), "features")


def import_zones(zone_files: DataFrame) -> DataFrame:
    """(crs, objectid, zone, borough, parts) of every feature in the files that can be imported.

    ``parts`` is as in :func:`vantage.sources.zones.read_zones`, in WGS84 degrees whatever the file's
    reference; it is null for a feature without a readable polygon. Names of properties are in lower case.
    """
    features = zone_files.where("reason IS NULL").select("crs", F.explode("features").alias("f")).select(
        "crs", F.col("f.properties")["objectid"].cast("bigint").alias("objectid"), F.col("f.properties")["zone"].alias("zone"),
        F.col("f.properties")["borough"].alias("borough"), F.col("f.geometry").alias("geometry"))
    degrees = F.transform("parts", lambda part: F.transform(part, lambda ring: F.transform(ring, mercator_to_degrees)))
    parts = F.when(F.col("crs").rlike(MERCATOR), degrees).otherwise(F.col("parts"))
    return with_parts(features).select("crs", "objectid", "zone", "borough", parts.alias("parts"))


def rejected_zone_files(zone_files: DataFrame) -> DataFrame:
    """(file, crs, reason) of the files that :func:`import_zones` leaves out."""
    return zone_files.where("reason IS NOT NULL").select("file", "crs", "reason")
