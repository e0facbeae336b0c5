"""Proximity joins on the sphere without comparing all pairs.

Points are hashed into cubes of a 3D grid over Earth-centred coordinates. A chord
is never longer than the great-circle distance, so all points within D km of a point
lie in the cubes that reach into the box of D km around it. Cubes are wider than D, so
these are few: each point probes them (and, with a time bound, the time buckets it
reaches) through an equi-join, and the exact haversine distance filters the candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, great_circle_km

#: Room for rounding at the edge of a cube, in km.
EDGE_KM = 1e-6


def _xyz(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [
        EARTH_RADIUS_KM * F.cos(la) * F.cos(lo),
        EARTH_RADIUS_KM * F.cos(la) * F.sin(lo),
        EARTH_RADIUS_KM * F.sin(la),
    ]


def grid_cell(lat: Column, lon: Column, cell_km: float | Column) -> list[Column]:
    """Integer cube coordinates of a point for cubes of side ``cell_km``."""
    return [F.floor(c / cell_km).cast("bigint") for c in _xyz(lat, lon)]


def reached_cells(df: DataFrame, lat: str, lon: str, cell_km: float | Column, reach_km: float | Column, names: list[str]) -> DataFrame:
    """Each row of ``df`` once for every cube of side ``cell_km`` with a place at most ``reach_km`` away; ``names`` take its coordinates."""
    for name, c in zip(names, _xyz(F.col(lat), F.col(lon))):
        first, last = (F.floor((c + side * (reach_km + EDGE_KM)) / cell_km).cast("bigint") for side in (-1, 1))
        df = df.select("*", F.explode(F.sequence(first, last)).alias(name))
    return df


def pairs_within(
    points: DataFrame,
    max_km: float,
    time_col: str | None = None,
    max_seconds: float | None = None,
    payload: list[str] | None = None,
) -> DataFrame:
    """Unordered pairs of distinct points (``id``, ``lat``, ``lon`` [, ``time_col``]) at most
    ``max_km`` apart (and at most ``max_seconds`` apart in time), each pair once with
    ``a_id < b_id``. Returns a_id, b_id, dist_km and ``a_``/``b_`` copies of ``payload``."""
    payload = payload or []
    width_us = int(max_seconds * 1_000_000) if time_col else 0
    side_km, bucket_us = (4.0 * max_km, max(1, 4 * width_us)) if time_col else (2.0 * max_km, 1)
    keyed = points.select(
        "id", "lat", "lon", *payload, (F.unix_micros(time_col) if time_col else F.lit(0).cast("bigint")).alias("_t")
    )
    bucket = lambda t: F.floor(t / F.lit(bucket_us)).cast("bigint")
    cell = grid_cell(F.col("lat"), F.col("lon"), side_km)
    home = keyed.select(
        *[F.col(c).alias(f"b_{c}") for c in keyed.columns],
        cell[0].alias("kx"), cell[1].alias("ky"), cell[2].alias("kz"), bucket(F.col("_t")).alias("kt"),
    )
    # A point looks ahead in time only, so each pair is found once, from its earlier point.
    probes = reached_cells(keyed, "lat", "lon", side_km, float(max_km), ["kx", "ky", "kz"])
    probes = probes.select("*", F.explode(F.sequence(bucket(F.col("_t")), bucket(F.col("_t") + width_us))).alias("kt"))
    probes = probes.select(*[F.col(c).alias(f"a_{c}") for c in keyed.columns], "kx", "ky", "kz", "kt")
    # Never broadcast: the planner takes exploded rows for as few as the points.
    joined = probes.hint("merge").join(home, ["kx", "ky", "kz", "kt"]).where(
        ((F.col("b__t") > F.col("a__t")) & (F.col("a_id") != F.col("b_id")) | (F.col("b__t") == F.col("a__t")) & (F.col("a_id") < F.col("b_id")))
        & (F.col("b__t") - F.col("a__t") <= width_us)
    )
    dist = great_circle_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    out = joined.withColumn("dist_km", dist).where(F.col("dist_km") <= max_km)
    swap = F.col("a_id") > F.col("b_id")

    def side(first: str, second: str, name: str) -> Column:
        return F.when(swap, F.col(f"{second}_{name}")).otherwise(F.col(f"{first}_{name}"))

    return out.select(
        side("a", "b", "id").alias("a_id"),
        side("b", "a", "id").alias("b_id"),
        "dist_km",
        *[side("a", "b", c).alias(f"a_{c}") for c in payload],
        *[side("b", "a", c).alias(f"b_{c}") for c in payload],
    )
