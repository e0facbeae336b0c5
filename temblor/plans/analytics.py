"""Seismology summaries of the stored events: regions, magnitude distributions,
completeness, b-values, grids, depth classes and daily figures."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import finite_or_nan
from ..functions.text import place_tail
from ..operators.regions import regrouped_by_region, with_region
from ..operators.survivors import first_per_key
from ..schemas import EVENT_COLUMNS
from ..sources import tables

SHALLOW_KM = 70.0
DEEP_KM = 300.0
#: Hours before and after an hour that say what is usual for it, and the fewest events of a burst's hour.
USUAL_HOURS = 168
LEAST_SURGE = 5

GRID_CELL_COUNTS_SQL = """
SELECT CAST(floor(latitude) AS INT) AS cell_lat, CAST(floor(longitude) AS INT) AS cell_lon,
       count(*) AS events,
       CASE WHEN bool_or(isnan(magnitude)) THEN 'NaN'::DOUBLE ELSE max(magnitude) END AS max_magnitude,
       max(depth) AS max_depth
FROM quake_events
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
"""

DEPTH_CLASS_COUNTS_SQL = """
SELECT CASE WHEN depth IS NULL THEN 'unknown' WHEN depth < 70 THEN 'shallow'
            WHEN depth < 300 THEN 'intermediate' ELSE 'deep' END AS depth_class,
       count(*) AS events,
       avg(magnitude) FILTER (WHERE magnitude IS NOT NULL AND NOT isnan(magnitude)) AS mean_magnitude
FROM quake_events
GROUP BY 1
"""

DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE magnitude >= 2.5 OR isnan(magnitude)) AS at_or_above,
       CASE WHEN bool_or(isnan(magnitude)) THEN 'NaN'::DOUBLE ELSE max(magnitude) END AS max_magnitude
FROM quake_events
WHERE event_time IS NOT NULL
GROUP BY 1
"""

STRONGEST_PER_DAY_SQL = """
SELECT event_date, id, magnitude, place, event_time, longitude, latitude, depth, created_at
FROM (
  SELECT CAST(event_time AS DATE) AS event_date, *,
         row_number() OVER (PARTITION BY CAST(event_time AS DATE) ORDER BY magnitude DESC, id) AS rn
  FROM quake_events
  WHERE event_time IS NOT NULL AND magnitude IS NOT NULL AND NOT isnan(magnitude))
WHERE rn = 1
"""

MAGNITUDE_HISTOGRAM_SQL = """
WITH binned AS (
  SELECT floor(CAST(round(magnitude * 100) AS BIGINT) / 10.0) / 10.0 AS bin
  FROM quake_events WHERE magnitude IS NOT NULL AND NOT isnan(magnitude)),
counts AS (SELECT bin, count(*) AS events FROM binned GROUP BY bin)
SELECT bin, events, CAST(sum(events) OVER (ORDER BY bin DESC) AS BIGINT) AS at_or_above FROM counts
"""


def _magnitude_bin():
    """0.1-wide bin (its lower edge) of a magnitude taken to hundredths, halves away
    from zero: 1.29 -> 1.2, -0.05 -> -0.1."""
    hundredths = F.round(F.round(F.col("magnitude"), 2) * 100).cast("bigint")
    return (F.floor(hundredths / F.lit(10.0)) / F.lit(10.0)).alias("bin")


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.events(spark, base_dir)


def region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored events and their largest magnitude per region (text after the last comma
    of the place). Counts are pre-aggregated per place tail before the Python
    normalisation, which then sees one row per tail."""
    per_tail = _events(spark, base_dir).groupBy(place_tail(F.col("place")).alias("_tail")).agg(
        F.count(F.lit(1)).alias("events"), F.max("magnitude").alias("max_magnitude")
    )
    return regrouped_by_region(per_tail).groupBy("region").agg(
        F.sum("events").cast("bigint").alias("events"), F.max("max_magnitude").alias("max_magnitude")
    )


def magnitude_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency-magnitude distribution in 0.1 bins with cumulative counts from the top."""
    rows = _events(spark, base_dir).where(finite_or_nan(F.col("magnitude")))
    counts = rows.groupBy(_magnitude_bin()).agg(F.count(F.lit(1)).alias("events"))
    # One row per bin (a few hundred at most), so a single ordered window is cheap.
    cumulative = F.sum("events").over(Window.orderBy(F.col("bin").desc()))
    return counts.withColumn("at_or_above", cumulative.cast("bigint"))


def _region_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _events(spark, base_dir).where(finite_or_nan(F.col("magnitude")))
    per_tail = rows.groupBy(place_tail(F.col("place")).alias("_tail"), _magnitude_bin()).agg(
        F.count(F.lit(1)).alias("n")
    )
    return regrouped_by_region(per_tail).groupBy("region", "bin").agg(F.sum("n").cast("bigint").alias("n"))


def completeness_magnitude(spark: SparkSession, base_dir: str) -> DataFrame:
    """Magnitude of completeness per region by maximum curvature: the most populated
    0.1 bin (ties to the lower bin)."""
    bins = _region_bins(spark, base_dir)
    top = first_per_key(bins, ["region"], [F.col("n").desc(), F.col("bin").asc()])
    totals = bins.groupBy(F.col("region").alias("_region")).agg(F.sum("n").cast("bigint").alias("events"))
    # The null region is a group of its own, so the join matches null to null.
    joined = top.join(totals, top["region"].eqNullSafe(totals["_region"]))
    return joined.select("region", F.col("bin").alias("mc"), F.col("n").alias("mc_events"), "events")


def b_value_by_region(
    spark: SparkSession, base_dir: str, mc: float = 1.0, dm: float = 0.01, min_events: int = 50
) -> DataFrame:
    """Gutenberg-Richter b-value per region by the Aki-Utsu maximum-likelihood estimate
    over magnitudes at or above ``mc``, for regions with at least ``min_events``."""
    rows = _events(spark, base_dir).where(finite_or_nan(F.col("magnitude")) & (F.col("magnitude") >= mc))
    per_tail = rows.groupBy(place_tail(F.col("place")).alias("_tail")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("magnitude").alias("total")
    )
    per_region = regrouped_by_region(per_tail).groupBy("region").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("total").alias("total")
    ).where(F.col("n") >= min_events)
    mean = F.col("total") / F.col("n")
    b = F.lit(math.log10(math.e)) / (F.col("mean_magnitude") - F.lit(mc - dm / 2))
    return per_region.withColumn("mean_magnitude", mean).withColumn("b_value", b).select(
        "region", "n", "mean_magnitude", "b_value", (F.col("b_value") / F.sqrt("n")).alias("b_error")
    )


def approx_magnitude_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate magnitude quartiles and 99th percentile per region."""
    rows = with_region(_events(spark, base_dir).where(finite_or_nan(F.col("magnitude"))))
    q = F.percentile_approx("magnitude", [0.25, 0.5, 0.75, 0.99], accuracy)
    per_region = rows.groupBy("region").agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
    return per_region.select(
        "region", "events", *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])]
    )


def grid_cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored events per one-degree cell, with largest magnitude and depth."""
    rows = _events(spark, base_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("events"), F.max("magnitude").alias("max_magnitude"), F.max("depth").alias("max_depth"))


def depth_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored events per depth class with their mean magnitude."""
    depth = F.col("depth")
    depth_class = (
        F.when(depth.isNull(), "unknown")
        .when(depth < SHALLOW_KM, "shallow")
        .when(depth < DEEP_KM, "intermediate")
        .otherwise("deep")
    )
    finite = F.when(finite_or_nan(F.col("magnitude")), F.col("magnitude"))
    return _events(spark, base_dir).groupBy(depth_class.alias("depth_class")).agg(
        F.count(F.lit(1)).alias("events"), F.avg(finite).alias("mean_magnitude")
    )


def daily_event_counts(spark: SparkSession, base_dir: str, threshold: float = 2.5) -> DataFrame:
    """Stored events per UTC day, how many reach ``threshold`` and the largest magnitude."""
    rows = _events(spark, base_dir).where(F.col("event_time").isNotNull())
    return rows.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("magnitude") >= F.lit(threshold), True)).alias("at_or_above"),
        F.max("magnitude").alias("max_magnitude"),
    )


def strongest_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single strongest stored event of each UTC day (ties by id)."""
    rows = _events(spark, base_dir).where(F.col("event_time").isNotNull() & finite_or_nan(F.col("magnitude")))
    dated = rows.withColumn("event_date", F.to_date("event_time"))
    top = first_per_key(dated, ["event_date"], [F.col("magnitude").desc(), F.col("id").asc()])
    return top.select("event_date", *EVENT_COLUMNS)


ACTIVITY_BURSTS_SQL = r"""
WITH hourly AS (
  SELECT nullif(nullif(trim(nfc_normalize(split_part(place, ',', -1))), ''), 'None') AS region,
         date_trunc('hour', event_time) AS h, count(*) AS n, max(magnitude) AS m
  FROM quake_events WHERE event_time IS NOT NULL GROUP BY 1, 2),
usual AS (
  SELECT a.region, a.h, a.n, a.m,
         greatest(coalesce(sum(b.n) FILTER (WHERE b.h < a.h), 0), coalesce(sum(b.n) FILTER (WHERE b.h > a.h), 0)) / 168.0 AS b
  FROM hourly a LEFT JOIN hourly b ON a.region IS NOT DISTINCT FROM b.region
       AND b.h BETWEEN a.h - INTERVAL 168 HOUR AND a.h + INTERVAL 168 HOUR AND b.h <> a.h
  GROUP BY 1, 2, 3, 4),
surges AS (
  SELECT *, h - row_number() OVER (PARTITION BY region ORDER BY h) * INTERVAL 1 HOUR AS burst
  FROM usual WHERE n >= 5 AND n >= b + 4 * sqrt(b))
SELECT region, min(h) AS start_hour, CAST(count(*) AS INT) AS hours, CAST(sum(n) AS BIGINT) AS events,
       CAST(sum(b) AS DOUBLE) AS expected, max(m) AS max_magnitude
FROM surges GROUP BY region, burst
"""


def activity_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of hours in which a region has far more events than in the week before and the
    week after: at least ``LEAST_SURGE``, and four standard deviations above the busier week's mean."""
    rows = _events(spark, base_dir).where(F.col("event_time").isNotNull())
    hour = F.floor(F.unix_seconds("event_time") / 3600).alias("hour")
    per_tail = rows.groupBy(place_tail(F.col("place")).alias("_tail"), hour).agg(
        F.count(F.lit(1)).alias("n"), F.max("magnitude").alias("m")
    )
    hourly = regrouped_by_region(per_tail).groupBy("region", "hour").agg(F.sum("n").alias("n"), F.max("m").alias("m"))
    # One row per region and hour, so a region's window is bounded by the hours of its history.
    along = Window.partitionBy("region").orderBy("hour")
    week = lambda first, last: F.coalesce(F.sum("n").over(along.rangeBetween(first, last)), F.lit(0))
    usual = F.greatest(week(-USUAL_HOURS, -1), week(1, USUAL_HOURS)) / USUAL_HOURS
    surges = hourly.withColumn("b", usual).where((F.col("n") >= LEAST_SURGE) & (F.col("n") >= F.col("b") + 4 * F.sqrt("b")))
    runs = surges.withColumn("run", F.col("hour") - F.row_number().over(along))
    return runs.groupBy("region", "run").agg(
        F.timestamp_seconds(F.min("hour") * 3600).alias("start_hour"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.sum("n").cast("bigint").alias("events"),
        F.sum("b").alias("expected"),
        F.max("m").alias("max_magnitude"),
    ).drop("run")
