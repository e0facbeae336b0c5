"""Seismology jobs over the stored events: duplicate reports across networks,
aftershock declustering and density clustering of recent epicentres."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import configure, resolve_as_of, run_dir, shared_root
from ..functions.geo import EARTH_RADIUS_KM, great_circle_km
from ..functions.numbers import finite_or_nan
from ..operators.components import connected_components
from ..operators.spatial import grid_cell, pairs_within, reached_cells
from ..operators.survivors import first_per_key
from ..sources import tables
from ..sources.storage import written
from .log import latest_version_table

DUPLICATE_SECONDS = 16
DUPLICATE_KM = 100.0


def cross_network_duplicates(
    spark: SparkSession, base_dir: str, max_seconds: float = DUPLICATE_SECONDS, max_km: float = DUPLICATE_KM
) -> DataFrame:
    """One quake reported under several ids: events linked when at most ``max_seconds``
    and ``max_km`` apart, grouped transitively. One row per event in a group of two or
    more, with the group's smallest id and size."""
    configure(spark)
    points = tables.events(spark, base_dir).where(
        F.col("event_time").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "event_time")
    links = pairs_within(points, max_km, "event_time", max_seconds)
    groups = connected_components(links, "a_id", "b_id")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select("id", F.col("component").alias("group_id"), "group_size")


def quake_catalogue(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_seconds: float = DUPLICATE_SECONDS, max_km: float = DUPLICATE_KM
) -> DataFrame:
    """Write the catalogue: one row per physical quake, with all ids under which it was reported.

    Each id counts with its latest version across lake and log. Reports at most ``max_seconds`` and
    ``max_km`` apart are the same quake, transitively; the one delivered last gives the quake's values.
    """
    configure(spark)
    reports = written(latest_version_table(spark, base_dir), "reports")
    points = reports.select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "event_time").dropna()
    groups = connected_components(pairs_within(points, max_km, "event_time", max_seconds), "a_id", "b_id")
    # The report delivered last comes first: a null time of delivery after all others, then the smallest id.
    order = F.struct(F.col("last_arrival_ms").isNull(), -F.col("last_arrival_ms"), F.col("id"))
    values = ["magnitude", "place", "event_time", "longitude", "latitude", "depth"]
    quakes = reports.join(groups, "id", "left").groupBy(F.coalesce("component", "id").alias("quake_id")).agg(
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.min_by(F.struct(F.col("id").alias("preferred_id"), *values), order).alias("preferred"),
    )
    path = out_dir or run_dir(spark, "quake_catalogue")
    quakes.select("quake_id", "ids", "preferred.*").write.parquet(path)
    return spark.read.parquet(path)


# -- aftershock declustering (windows growing with magnitude) -------------------------

DAY_MS = 86_400_000
#: At most about this many events of the largest magnitudes are settled first; each later band reaches four times as many.
FIRST_BAND = 20_000


def window_km(m: float) -> float:
    """Space window L(M) = 10^(0.1238 M + 0.983) km."""
    return 10 ** (0.1238 * m + 0.983)


def window_days(m: float) -> float:
    """Time window T(M) in days: 10^(0.032 M + 2.7389) from M 6.5, else 10^(0.5409 M - 0.547)."""
    return 10 ** (0.032 * m + 2.7389) if m >= 6.5 else 10 ** (0.5409 * m - 0.547)


def _window_km_col(m: Column) -> Column:
    return F.pow(F.lit(10.0), F.lit(0.1238) * m + F.lit(0.983))


def _window_ms_col(m: Column) -> Column:
    days = F.when(m >= 6.5, F.pow(F.lit(10.0), F.lit(0.032) * m + F.lit(2.7389))).otherwise(
        F.pow(F.lit(10.0), F.lit(0.5409) * m - F.lit(0.547))
    )
    return days * F.lit(float(DAY_MS))


def _in_windows(others: DataFrame, first: DataFrame, km: float, ms: float, how: str = "inner") -> DataFrame:
    """Events of ``others`` joined with those events of ``first``, no smaller, in whose space-time window they lie.

    An inner join adds ``order_i``, by which the event of ``first`` is visited; ``left_semi`` keeps the events that are in a
    window and ``left_anti`` those in none. No window of ``first`` is wider than ``km`` or longer than ``ms``. Both sides meet
    on cubes and time buckets of about these sizes.
    """
    side_km, bucket_ms = 2 * km, max(1.0, ms)
    bucket = lambda t: F.floor(t / F.lit(bucket_ms)).cast("bigint")
    cell = grid_cell(F.col("lat"), F.col("lon"), side_km)
    home = others.select("*", cell[0].alias("kx"), cell[1].alias("ky"), cell[2].alias("kz"), bucket(F.col("t")).alias("kt"))
    probes = first.select(
        F.struct((-F.col("m")).alias("neg_m"), "t_us", "id").alias("order_i"),
        F.col("m").alias("m_i"), F.col("t").alias("t_i"), F.col("lat").alias("lat_i"), F.col("lon").alias("lon_i"),
    )
    probes = reached_cells(probes, "lat_i", "lon_i", side_km, F.least(_window_km_col(F.col("m_i")), F.lit(km)), ["kx_i", "ky_i", "kz_i"])
    last = bucket(F.col("t_i") + F.least(_window_ms_col(F.col("m_i")), F.lit(ms)))
    probes = probes.select("*", F.explode(F.sequence(bucket(F.col("t_i")), last)).alias("kt_i"))
    if how != "inner":
        probes = probes.drop("order_i")
    dt = F.col("t") - F.col("t_i")
    within = (
        (F.col("m") <= F.col("m_i"))
        & (dt > 0)
        & (dt <= _window_ms_col(F.col("m_i")))
        & (great_circle_km(F.col("lat_i"), F.col("lon_i"), F.col("lat"), F.col("lon")) <= _window_km_col(F.col("m_i")))
    )
    met = reduce(Column.__and__, [F.col(k) == F.col(f"{k}_i") for k in ("kx", "ky", "kz", "kt")])
    # Never broadcast: the planner takes exploded rows for as few as the events.
    return home.join(probes.hint("merge"), met & within, how).drop("kx", "ky", "kz", "kt")


def _mainshocks(band: DataFrame, km: float, ms: float) -> DataFrame:
    """The mainshocks among events that no larger mainshock has taken.

    An event in no other's window is a mainshock, and what lies in its window is not. Without those, further
    events are in no window, until none is left. Pairs are never listed: in a dense zone they are far more than the events.
    """
    found = []
    while True:
        covered = written(_in_windows(band, band, km, ms, "left_semi"), "declustering")
        free = written(band.join(covered.select("id"), "id", "left_anti"), "declustering")
        found.append(free)
        if covered.isEmpty():
            return reduce(DataFrame.unionByName, found)
        band = written(_in_windows(covered, free, km, ms, "left_anti"), "declustering")


def aftershock_declustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gardner-Knopoff style declustering. Events are visited by magnitude descending,
    then time, then id; an unassigned event becomes a mainshock and takes every
    unassigned later event of no larger magnitude inside its space-time window.

    The visit goes by bands of magnitude, the largest first. The mainshocks of a band take their
    aftershocks of all magnitudes before the next band starts, so most events are never compared with
    each other: in a dense zone there are few mainshocks, however many events.
    """
    configure(spark)
    shared_root(spark)
    events = tables.events(spark, base_dir).where(
        F.col("event_time").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & finite_or_nan(F.col("magnitude"))
    )
    left = written(events.select(
        "id",
        F.col("magnitude").alias("m"),
        F.unix_millis("event_time").alias("t"),
        F.unix_micros("event_time").alias("t_us"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    ), "declustering")
    n, span = left.agg(F.count(F.lit(1)), F.max("t") - F.min("t")).first()
    shares = [1 - 0.25**k for k in range(1, 64) if n * 0.25**k >= FIRST_BAND / 4]
    lowest = left.agg(F.percentile_approx("m", shares, 10_000)).first()[0] if shares else []
    settled = []
    for bound in [*sorted(set(lowest), reverse=True), None]:
        band = left if bound is None else left.where(F.col("m") >= bound)
        km, ms = band.agg(F.max(_window_km_col(F.col("m"))), F.max(_window_ms_col(F.col("m")))).first()
        if km is None:
            continue
        km, ms = min(km, 2 * EARTH_RADIUS_KM), min(ms, float(span))
        mainshocks = written(_mainshocks(band, km, ms), "declustering")
        others = left.join(mainshocks.select("id"), "id", "left_anti")
        first = _in_windows(others, mainshocks, km, ms).groupBy("id").agg(F.min("order_i").alias("first"))
        aftershocks = written(first.select("id", F.col("first.id").alias("mainshock_id")), "declustering")
        settled += [mainshocks.select("id", F.col("id").alias("mainshock_id"), F.lit(True).alias("is_mainshock")), aftershocks.withColumn("is_mainshock", F.lit(False))]
        if bound is not None:
            left = written(others.join(aftershocks, "id", "left_anti"), "declustering")
    if not settled:
        return spark.createDataFrame([], "id string, mainshock_id string, is_mainshock boolean")
    return reduce(DataFrame.unionByName, settled)


# -- density clustering of recent epicentres -------------------------------------------

EPS_KM = 10.0
MIN_POINTS = 8
LOOKBACK_DAYS = 30


def epicenter_clusters(
    spark: SparkSession,
    base_dir: str,
    as_of: str | datetime | None = None,
    eps_km: float = EPS_KM,
    min_points: int = MIN_POINTS,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """DBSCAN over the epicentres of the ``days`` before ``as_of`` (inclusive): core
    points have ``min_points`` points (themselves included) within ``eps_km``; cores
    within eps share a cluster transitively; a border point joins its nearest core's
    cluster (ties: smallest id); the rest is noise. cluster_id is the smallest core id."""
    configure(spark)
    end = resolve_as_of(as_of)
    start = end - timedelta(days=days)
    points = tables.events(spark, base_dir).where(
        F.col("event_time").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).checkpoint(eager=True)
    pairs = pairs_within(points, eps_km).checkpoint(eager=True)
    both = pairs.select(F.col("a_id").alias("p"), F.col("b_id").alias("q"), "dist_km").unionByName(
        pairs.select(F.col("b_id").alias("p"), F.col("a_id").alias("q"), "dist_km")
    )
    degree = both.groupBy("p").agg(F.count(F.lit(1)).alias("n"))
    flagged = points.join(degree, points["id"] == degree["p"], "left").select(
        "id", ((F.coalesce("n", F.lit(0)) + 1) >= min_points).alias("is_core")
    ).checkpoint(eager=True)
    cores = flagged.where("is_core").select(F.col("id").alias("c"))
    core_links = both.join(cores.withColumnRenamed("c", "p"), "p").join(cores.withColumnRenamed("c", "q"), "q")
    linked = connected_components(core_links.select("p", "q"), "p", "q")
    core_cluster = cores.join(linked, cores["c"] == linked["id"], "left").select(
        "c", F.coalesce("component", "c").alias("cluster_id")
    )
    border = (
        both.join(flagged.where(~F.col("is_core")).select(F.col("id").alias("p")), "p")
        .join(core_cluster.withColumnRenamed("c", "q"), "q")
    )
    nearest = first_per_key(border, ["p"], [F.col("dist_km").asc(), F.col("q").asc()]).select(
        F.col("p").alias("id"), F.col("cluster_id").alias("border_cluster")
    )
    return (
        flagged.join(core_cluster, flagged["id"] == core_cluster["c"], "left")
        .join(nearest, "id", "left")
        .select("id", F.coalesce("cluster_id", "border_cluster").alias("cluster_id"), "is_core")
    )

