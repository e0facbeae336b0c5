"""Where independent earthquakes are to be expected: mainshocks smoothed over a grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, great_circle_km
from ..sources import tables
from .seismology import aftershock_declustering


def smoothed_density(sources: DataFrame, width_km: float, reach_km: float) -> DataFrame:
    """Per one-degree cell with a source (lat, lon) at most ``reach_km`` from its centre: how many such sources
    there are, and their number per 1000 km² under a Gaussian kernel of ``width_km``.

    Each source is dealt to the few cells it can reach and summed there before the shuffle; there are at most
    64,800 cells, however many sources share one.
    """
    finite = lambda c: F.abs(c) < float("inf")
    reach = reach_km / EARTH_RADIUS_KM
    # Latitude from -90 to 90, whatever the given value.
    north = F.degrees(F.asin(F.sin(F.radians("lat"))))
    points = sources.where(finite(F.col("lat")) & finite(F.col("lon"))).withColumn("_north", north)
    rows = F.sequence(
        F.greatest(F.lit(-90), F.floor(F.col("_north") - math.degrees(reach)).cast("int") - 1),
        F.least(F.lit(89), F.floor(F.col("_north") + math.degrees(reach)).cast("int") + 1),
    )
    # How far east and west a circle of that reach goes; around a pole, all the way.
    sine = F.lit(math.sin(min(reach, math.pi / 2))) / F.cos(F.radians("_north"))
    half = F.when((F.abs("_north") + math.degrees(reach) < 89) & (sine < 1), F.ceil(F.degrees(F.asin(sine))).cast("int") + 1).otherwise(180)
    home = F.floor(F.pmod(F.col("lon") + 180, F.lit(360.0))).cast("int")
    columns = F.sequence(home - F.least(half, F.lit(180)), home + F.least(half, F.lit(179)))
    cells = points.withColumn("cell_lat", F.explode(rows)).withColumn("_column", F.explode(columns))
    cells = cells.withColumn("cell_lon", F.pmod("_column", F.lit(360)) - 180)
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("cell_lat") + 0.5, F.col("cell_lon") + 0.5)
    near = cells.select("cell_lat", "cell_lon", distance.alias("d")).where(F.col("d") <= reach_km)
    kernel = 1000 * F.exp(-F.col("d") * F.col("d") / (2 * width_km**2)) / (2 * math.pi * width_km**2)
    return near.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("sources"), F.sum(kernel).alias("density"))


def smoothed_seismicity(
    spark: SparkSession, base_dir: str, min_magnitude: float = 2.5, width_km: float = 100.0, reach_km: float = 300.0
) -> DataFrame:
    """Density of mainshocks of ``min_magnitude`` or more on a one-degree grid, the usual start of a hazard study.

    Aftershocks are left out, so that one sequence doesn't count as many independent quakes.
    """
    mainshocks = aftershock_declustering(spark, base_dir).where("is_mainshock").select("id")
    strong = tables.events(spark, base_dir).where((F.col("magnitude") >= min_magnitude) & ~F.isnan("magnitude"))
    sources = strong.select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).join(mainshocks, "id", "left_semi")
    return smoothed_density(sources, width_km, reach_km)
