"""Map layers: coordinates and party icons joined to per-place results, marker
sizes and colours, map centres and stage counts.

Coordinates and icons are reference tables bounded by the number of places
and parties, so they are broadcast to the per-place results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.functions.columns import int_array, strip
from tallyspark.sources.files import list_files, read_files


def read_coordinates(coordinates: DataFrame) -> DataFrame:
    """Coordinate rows by position as (district, subdistrict, area, lat, lon), place keys trimmed."""
    c = coordinates.columns
    return coordinates.select(
        strip(F.col(c[0])).alias("district"),
        strip(F.col(c[1])).alias("subdistrict"),
        F.col(c[2]).cast("string").alias("area"),
        F.col(c[3]).cast("double").alias("lat"),
        F.col(c[4]).cast("double").alias("lon"),
    )


def read_coordinate_csv(spark: SparkSession, path: str) -> DataFrame:
    """Coordinates from a UTF-8 CSV file with a header line, whose five columns count by position.

    Empty fields are null. Quoted fields may hold commas, quotes and line breaks.
    """
    names = ("district", "subdistrict", "area", "lat", "lon")
    rows = spark.read.csv(path, ", ".join(f"{n} string" for n in names), header=True, multiLine=True, escape='"')
    return read_coordinates(rows.select(*[F.nullif(n, F.lit("")).alias(n) for n in names]))


def read_party_logos(spark: SparkSession, folder: str, parties: DataFrame) -> DataFrame:
    """Each party's logo `<party>.jpg` in `folder` as an inline JPEG data URI; null where there is none."""
    files = list_files(spark, folder).where(F.col("path").endswith(".jpg") & ~F.col("path").contains("/"))
    named = read_files(files, folder).select(F.regexp_replace("path", r"\.jpg$", "").alias("party"), "content")
    return parties.select("pid", F.col("name").alias("party")).join(read_party_icons(named), "party", "left").select("pid", "party", "icon_data")


def read_party_icons(icons: DataFrame) -> DataFrame:
    """Party name as stored and its logo as an inline JPEG data URI."""
    # Spark may wrap base64 output in lines; a data URI must be one line.
    b64 = F.regexp_replace(F.base64("content"), r"[\r\n]", "")
    return icons.select("party", F.when(F.col("content").isNotNull(), F.concat(F.lit(labels.JPEG_DATA_URI_PREFIX), b64)).alias("icon_data"))


def join_coordinates(per_place: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Inner join on equal trimmed district and subdistrict; NULL keys match nothing. NULL positions are kept."""
    coords = F.broadcast(
        read_coordinates(coordinates).select(
            F.col("district").alias("__d"), F.col("subdistrict").alias("__s"), "area", "lat", "lon"
        )
    )
    cond = (strip("district") == coords["__d"]) & (strip("subdistrict") == coords["__s"])
    return per_place.join(coords, cond, "inner").drop("__d", "__s")


def drop_unplaced(df: DataFrame) -> DataFrame:
    return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def attach_coordinates(per_place: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Area and position for each per-place row; places without a usable position drop out."""
    return drop_unplaced(join_coordinates(per_place, coordinates))


def join_icons(winners_placed: DataFrame, icons: DataFrame) -> DataFrame:
    """Left join each winner to its party's icon by exact party name."""
    ic = F.broadcast(read_party_icons(icons).select(F.col("party").alias("__p"), "icon_data"))
    return winners_placed.join(ic, winners_placed["party"] == ic["__p"], "left").drop("__p")


def icon_descriptor():
    return F.struct(
        F.col("icon_data").alias("url"),
        F.lit(labels.ICON_SIZE).alias("width"),
        F.lit(labels.ICON_SIZE).alias("height"),
        F.lit(labels.ICON_SIZE).alias("anchorY"),
    )


def attach_party_icons(winners: DataFrame, coordinates: DataFrame, icons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Winner map rows with an icon descriptor, and the winning parties that have no icon."""
    with_icons = join_icons(join_coordinates(winners, coordinates), icons)
    kept = with_icons.where(F.col("icon_data").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "district", "subdistrict", "party", "votes", "area", "lat", "lon", icon_descriptor().alias("icon")
    )
    missing = with_icons.where(F.col("icon_data").isNull()).select("party").distinct()
    return kept, missing


def stage_counts(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row count of each stage frame as (stage, n_rows)."""
    out = None
    for name, df in stages:
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
        out = c if out is None else out.unionByName(c)
    return out


def surplus_markers(placed: DataFrame, scale: float = 20.0) -> DataFrame:
    """Radius scaled by abs_diff against the layer's largest abs_diff, and a colour by sign of diff."""
    # The layer has one row per mapped place, a bounded set.
    m = F.max("abs_diff").over(Window.partitionBy())
    radius = F.when(m > 0, F.sqrt(F.col("abs_diff").cast("double") / m) * F.lit(float(scale) * 120.0)).otherwise(
        F.lit(float(scale) * 20.0)
    )
    color = (
        F.when(F.col("diff") > 0, int_array(labels.COLOR_OVER))
        .when(F.col("diff") < 0, int_array(labels.COLOR_SHORT))
        .otherwise(int_array(labels.COLOR_EXACT))
    )
    return placed.withColumn("radius", radius).withColumn("color", color)


def rate_markers(placed: DataFrame, measure: str, scale: float = 20.0, kind: str = "rate", mode: str = "all") -> DataFrame:
    """Radius and colour for rate (value in percent) or count layers."""
    value = F.col("value").cast("double")
    if kind == "rate":
        radius = value / F.lit(10.0) * F.lit(float(scale)) * F.lit(50.0)
    elif kind == "count":
        radius = value * F.lit(float(scale)) / F.lit(20.0 if mode == labels.DOMESTIC else 10.0)
    else:
        raise ValueError(f"unknown marker kind: {kind}")
    color = int_array(labels.COLOR_INVALID_RATE if measure == "invalid" else labels.COLOR_RATE)
    return placed.withColumn("value", value).withColumn("radius", radius).withColumn("color", color)


def map_center(points: DataFrame) -> DataFrame:
    """Plain mean latitude and longitude; one row, NULL when there are no points."""
    return points.agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


def with_center(points: DataFrame) -> DataFrame:
    """Adds the layer's centre to every row."""
    w = Window.partitionBy()
    return points.withColumn("center_lat", F.avg("lat").over(w)).withColumn("center_lon", F.avg("lon").over(w))
