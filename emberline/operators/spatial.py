"""Spatial matching of readings and fires to cities, for any number of cities.

Both joins avoid comparing every row with every city. Each city is expanded to
the grid cells its search area covers (a bounded, small number per city), the
other side is keyed by the single cell that holds its reference point, and an
equi-join on the cell is followed by the exact test. Each (row, city) pair
meets in exactly one cell, so no de-duplication is needed. Coordinates outside
the usual ranges are wrapped onto the globe first, and large extents are keyed on
coarser grids, so results equal a comparison of every row with every city.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.features import haversine_km
from emberline.functions.numeric import clip
from emberline.settings import AQI_RADIUS_KM, EARTH_RADIUS_KM, FIRE_BOX_DEGREES


def _cell(value: Column, size: float | Column) -> Column:
    return F.floor(value / size).cast("long")


def _cell_range(lo: Column, hi: Column, size: float | Column) -> Column:
    return F.sequence(_cell(lo, size), _cell(hi, size))


def _on_globe(lat: Column, lon: Column) -> tuple[Column, Column]:
    """The same place with latitude in -90..90 and longitude in -180..180.

    A latitude beyond a pole goes on down the opposite meridian.
    """
    in_range = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    turned = F.radians(lon + F.when(F.cos(F.radians(lat)) < 0, F.lit(180.0)).otherwise(F.lit(0.0)))
    return (F.when(in_range, lat).otherwise(F.degrees(F.asin(F.sin(F.radians(lat))))),
            F.when(in_range, lon).otherwise(F.degrees(F.atan2(F.sin(turned), F.cos(turned)))))


# ------------------------------------------------------------------ radius


def radius_match(points: DataFrame, locations: DataFrame, km: float = AQI_RADIUS_KM,
                 lat: str = "latitude", lon: str = "longitude",
                 radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Pair each point with every city within ``km``; adds ``city`` and ``distance_km``.

    ``locations`` has ``city, lat, lon``. A point near two cities gives two rows.
    """
    # Angular radius in degrees, widened slightly so rounding never loses a
    # candidate; the exact distance test follows the join.
    ang = math.degrees(km / radius_km) * 1.001 + 1e-9
    size = max(ang, 0.05)                       # grid cell edge in degrees
    locs = locations.select("city", F.col("lat").alias("_clat"), F.col("lon").alias("_clon"))

    # Latitude band of the circle; beyond a pole every longitude is in reach.
    lat_lo = F.col("_clat") - F.lit(ang)
    lat_hi = F.col("_clat") + F.lit(ang)
    polar = (lat_hi >= 90) | (lat_lo <= -90)
    cos_lat = F.cos(F.radians(F.col("_clat")))
    half_lon = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(km / radius_km)) / cos_lat)))
    half_lon = half_lon * 1.001 + 1e-9
    lon_lo = F.col("_clon") - half_lon
    lon_hi = F.col("_clon") + half_lon
    # Longitude intervals on [-180, 180], split where the circle crosses the antimeridian.
    intervals = F.when(polar, F.array(F.array(F.lit(-180.0), F.lit(180.0)))).otherwise(
        F.filter(
            F.array(
                F.array(F.greatest(lon_lo, F.lit(-180.0)), F.least(lon_hi, F.lit(180.0))),
                F.array(F.lit(-180.0), lon_hi - 360),
                F.array(lon_lo + 360, F.lit(180.0)),
            ),
            lambda iv: iv[0] <= iv[1],
        )
    )
    lon_cells = F.array_distinct(F.flatten(F.transform(
        intervals, lambda iv: _cell_range(iv[0], iv[1], size))))
    lat_cells = _cell_range(F.greatest(lat_lo, F.lit(-90.0)), F.least(lat_hi, F.lit(90.0)), size)
    city_cells = (locs.withColumn("_cy", F.explode(lat_cells))
                  .withColumn("_cx", F.explode(lon_cells)))

    at_lat, at_lon = _on_globe(F.col(lat), F.col(lon))
    keyed = points.withColumns({"_cy": _cell(at_lat, size), "_cx": _cell(at_lon, size)})
    dist = haversine_km(F.col(lat), F.col(lon), F.col("_clat"), F.col("_clon"), radius_km)
    matched = (keyed.join(city_cells, ["_cy", "_cx"], "inner")
               .withColumn("distance_km", dist)
               .where(F.col("distance_km") <= km))
    return matched.drop("_cy", "_cx", "_clat", "_clon")


# --------------------------------------------------------------------- box


#: Level of extents up to ``2**-3`` degrees across; the next level is 0.
SMALL_EXTENT = -3


def _box_grid(degrees: float) -> tuple[Column, Column]:
    """How far extents of ``_level`` reach, and the edge of that level's cells."""
    # Slightly wider than an extent of the level, so rounding never loses a match.
    reach = F.pow(F.lit(2.0), F.col("_level")) * 1.000001
    return reach, (reach + 2 * degrees) / F.when(F.col("_level") == SMALL_EXTENT, F.lit(4.0)).otherwise(F.lit(1.0))


def city_box_cells(locations: DataFrame, degrees: float) -> DataFrame:
    """Each city once for every cell, of any level, that may hold an extent touching its box."""
    levels = math.ceil(math.log2(360 + 2 * degrees)) + 1
    reach, size = _box_grid(degrees)
    return (locations.select("city", F.col("lat").alias("_clat"), F.col("lon").alias("_clon"))
            .withColumn("_level", F.explode(F.array(*map(F.lit, (SMALL_EXTENT, *range(levels + 1))))))
            .withColumn("_cy", F.explode(_cell_range(
                F.col("_clat") - degrees - reach, F.col("_clat") + degrees, size)))
            .withColumn("_cx", F.explode(_cell_range(
                F.col("_clon") - degrees - reach, F.col("_clon") + degrees, size))))


def extent_cells(features: DataFrame, degrees: float) -> DataFrame:
    """Features that have an extent, with the level and cell that it belongs to."""
    _, size = _box_grid(degrees)
    left, right = (clip(F.col(c), -180.0 - degrees, 180.0 + degrees) for c in ("xmin", "xmax"))
    low, high = (clip(F.col(c), -90.0 - degrees, 90.0 + degrees) for c in ("ymin", "ymax"))
    across = F.greatest(right - left, high - low)
    level = F.when(across <= 2.0 ** SMALL_EXTENT, F.lit(SMALL_EXTENT)).otherwise(
        F.ceil(F.log2(F.greatest(across, F.lit(1.0)))).cast("int"))
    return (features.where(F.col("xmin").isNotNull() & F.col("ymin").isNotNull()
                           & F.col("xmax").isNotNull() & F.col("ymax").isNotNull())
            .withColumn("_level", level)
            .withColumns({"_cy": _cell(low, size), "_cx": _cell(left, size)}))


def box_match(features: DataFrame, locations: DataFrame,
              degrees: float = FIRE_BOX_DEGREES) -> DataFrame:
    """Pair each feature extent with every city whose ``±degrees`` box it touches.

    Boundaries count (``ymin <= lat+d``, ``ymax >= lat-d``, ``xmin <= lon+d``,
    ``xmax >= lon-d``); a NULL extent matches nothing. Adds ``city``.

    An extent is keyed by the cell of its lower-left corner, on the grid of the
    first level that it fits: at level ``n`` extents are up to ``2**n`` degrees
    across. Each city covers, at every level, the cells of its box widened that
    far down and to the left. Most extents are small, so their level has finer
    cells: few cities that share a cell with a fire are then out of its reach. What
    of an extent lies beyond all cities' boxes doesn't count for its level.
    """
    touches = ((F.col("ymin") <= F.col("_clat") + degrees)
               & (F.col("ymax") >= F.col("_clat") - degrees)
               & (F.col("xmin") <= F.col("_clon") + degrees)
               & (F.col("xmax") >= F.col("_clon") - degrees))
    matched = extent_cells(features, degrees).join(
        city_box_cells(locations, degrees), ["_level", "_cy", "_cx"], "inner").where(touches)
    return matched.drop("_level", "_cy", "_cx", "_clat", "_clon")
