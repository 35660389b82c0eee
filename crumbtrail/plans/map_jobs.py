"""Jobs that draw the map: where buses stand, and the lines that they drive."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.functions.clock import from_wall_micros, wall_micros
from crumbtrail.operators.components import label_groups
from crumbtrail.plans.archive_jobs import judged_of
from crumbtrail.plans.cleaning import kept
from crumbtrail.session import saved
from crumbtrail.sources.tables import read_table

#: A reading stands below this speed, in metres per second.
STANDING_SPEED = 1.0
#: A cell is one to stand in with this many standing readings, and this share of them.
STANDING_READINGS = 2
STANDING_SHARE = 0.25
#: No recorded position lies further from a drawn line, in metres.
LINE_TOLERANCE = 20.0
#: Metres in a degree, on the plane that the area is drawn on.
LATITUDE_METRES = 111_000.0
LONGITUDE_METRES = 78_000.0


def map_cell(degrees: Column) -> Column:
    """Number of the map cell of a thousandth of a degree that holds a coordinate."""
    return F.floor(F.round(degrees * 1e6) / 1000).cast("int")


def _cell_id(lat_cell: Column, lon_cell: Column) -> Column:
    """One number for a cell, which sorts by latitude and then by longitude."""
    return lat_cell.cast("bigint") * F.lit(1 << 20) + lon_cell + F.lit(1 << 19)


def standing_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected areas of the map where buses stand, with their standing readings and trips.

    Cells touch at sides and corners.  An area is named by its cell with the
    smallest latitude, then longitude.  Negative and missing speeds do not count.
    """
    lat_cell, lon_cell = map_cell(F.col("latitude")), map_cell(F.col("longitude"))
    moves = kept(judged_of(spark, tables_dir)).filter("speed >= 0").select(
        _cell_id(lat_cell, lon_cell).alias("id"), lat_cell.alias("lat_cell"), lon_cell.alias("lon_cell"),
        "vehicle_id", "trip_id", "latitude", "longitude", (F.col("speed") < STANDING_SPEED).alias("stands"),
    )
    moves = saved(moves, "moves")
    standing = F.count_if("stands")
    cells = moves.groupBy("id", "lat_cell", "lon_cell").agg(
        standing.alias("standing"), (standing / F.count(F.lit(1))).alias("share")
    ).filter((F.col("standing") >= STANDING_READINGS) & (F.col("share") >= STANDING_SHARE))
    around = F.array(*[
        _cell_id(F.col("lat_cell") + north, F.col("lon_cell") + east)
        for north in (-1, 0, 1) for east in (-1, 0, 1) if north or east
    ])
    near = cells.select(F.col("id").alias("a"), F.explode(around).alias("b"))
    links = near.join(cells.select(F.col("id").alias("b")), "b")
    spots = label_groups(cells, links)
    first = cells.select(F.col("id").alias("label"), "lat_cell", "lon_cell")
    return (
        moves.filter("stands").select("id", "vehicle_id", "trip_id", "latitude", "longitude").join(spots, "id")
        .groupBy("label")
        .agg(
            F.count_distinct("id").alias("cells"), F.count(F.lit(1)).alias("readings"),
            F.count_distinct("vehicle_id", "trip_id").alias("trips"),
            F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
        )
        .join(first, "label")
        .select("lat_cell", "lon_cell", "cells", "readings", "trips", "latitude", "longitude")
    )


def kept_points(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Marks the points of a line that a line of few points needs to pass all others within ``tolerance``."""
    needed = np.zeros(len(x), bool)
    needed[[0, -1]] = True
    parts = [(0, len(x) - 1)]
    while parts:
        first, last = parts.pop()
        if last - first < 2:
            continue
        px, py = x[first + 1 : last] - x[first], y[first + 1 : last] - y[first]
        dx, dy = x[last] - x[first], y[last] - y[first]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length else np.zeros(len(px))
        away = np.hypot(px - along * dx, py - along * dy)
        farthest = int(away.argmax())
        if away[farthest] > tolerance:
            middle = first + 1 + farthest
            needed[middle] = True
            parts += [(first, middle), (middle, last)]
    return needed


def _trip_line(points: pd.DataFrame) -> pd.DataFrame:
    points = points.sort_values(["at", "latitude", "longitude"])
    needed = kept_points(
        points["longitude"].to_numpy() * LONGITUDE_METRES, points["latitude"].to_numpy() * LATITUDE_METRES, LINE_TOLERANCE
    )
    return points[needed].assign(point_no=np.arange(1, needed.sum() + 1))


def route_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded trip as a line of few points, with no recorded position more than 20 metres off it.

    The points of one trip are drawn in one task; a trip has at most a service
    day of them.  Repeated points count once, infinite and NaN ones not at all.
    """
    def finite(name: str) -> Column:
        return ~F.isnan(name) & (F.abs(name) < float("inf"))

    points = read_table(spark, tables_dir, "breadcrumb").filter(finite("latitude") & finite("longitude"))
    points = points.select("trip_id", wall_micros(F.col("tstamp")).alias("at"), "latitude", "longitude").distinct()
    lines = points.groupBy("trip_id").applyInPandas(
        _trip_line, "trip_id bigint, at bigint, latitude double, longitude double, point_no bigint"
    )
    return lines.select("trip_id", "point_no", from_wall_micros(F.col("at")).alias("tstamp"), "latitude", "longitude")
