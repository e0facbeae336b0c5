"""Forecasts from stored history: hourly event rates per region, and the chance that
a first delivery is later revised in magnitude."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import configure, resolve_as_of
from ..functions.text import place_tail
from ..operators.regions import regrouped_by_region
from ..operators.survivors import earliest_delivery_order, first_per_key
from ..sources import tables
from .log import accepted_log

#: An event this many days old counts half.
HALF_LIFE_DAYS = 14.0
HORIZON_HOURS = 24
PRIOR_WEIGHT = 20.0


def event_rate_forecast(
    spark: SparkSession,
    base_dir: str,
    as_of: str | datetime | None = None,
    half_life_days: float = HALF_LIFE_DAYS,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Expected new events per region for each of the ``horizon_hours`` hours after
    ``as_of`` (default: the latest time at which an event was stored).

    The whole history counts, older events less. The mean count in the same hour of day is averaged
    with the region's flat hourly mean, so that a quiet hour of day does not forecast zero from a few samples.
    """
    configure(spark)
    events = tables.events(spark, base_dir).where(F.col("event_time").isNotNull())
    end = as_of if as_of is not None else events.agg(F.max("created_at")).first()[0]
    if end is None:
        return spark.createDataFrame([], "region string, hour_start timestamp, expected_events double")
    end = resolve_as_of(end)
    age = (F.unix_micros(F.lit(end).cast("timestamp")) - F.unix_micros("event_time")) / 86_400_000_000
    history = events.withColumn("age", age).where("age >= 0")
    span = max(history.agg(F.max("age")).first()[0] or 0.0, 1.0)
    # Days of history, weighted like the events in them.
    days = half_life_days / math.log(2) * (1 - 0.5 ** (span / half_life_days))
    per_tail = history.groupBy(place_tail(F.col("place")).alias("_tail"), F.hour("event_time").alias("hod")).agg(
        F.sum(F.pow(F.lit(0.5), F.col("age") / half_life_days)).alias("n")
    )
    profile = regrouped_by_region(per_tail).groupBy("region", "hod").agg(F.sum("n").alias("n"))
    totals = profile.groupBy("region").agg(F.sum("n").alias("total"))
    first_hour = F.date_trunc("hour", F.lit(end).cast("timestamp"))
    horizon = totals.select(
        "region", "total", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("k")
    ).withColumn("hour_start", first_hour + F.make_dt_interval(hours=F.col("k"))).withColumn(
        "hod", F.hour("hour_start")
    )
    # The null region is a group of its own, so region keys match null to null.
    joined = horizon.join(
        profile.withColumnRenamed("region", "_region").withColumnRenamed("hod", "_hod"),
        horizon["region"].eqNullSafe(F.col("_region")) & (horizon["hod"] == F.col("_hod")),
        "left",
    )
    hod_mean = F.coalesce(F.col("n"), F.lit(0.0)) / F.lit(days)
    flat_mean = F.col("total") / F.lit(days * 24)
    return joined.select("region", "hour_start", ((hod_mean + flat_mean) / 2).alias("expected_events"))


def first_lake_deliveries(lake: DataFrame) -> DataFrame:
    """Each id's first stored delivery and whether a later one changed the magnitude."""
    first = first_per_key(lake, ["id"], earliest_delivery_order())
    revised = lake.groupBy("id").agg((F.count_distinct("magnitude") > 1).alias("revised"))
    return first.join(revised, "id")


def _features(df: DataFrame) -> DataFrame:
    band = F.when(F.isnan("magnitude") | F.col("magnitude").isNull(), F.lit(None)).otherwise(
        F.least(F.greatest(F.floor("magnitude"), F.lit(-1)), F.lit(7))
    )
    return df.withColumn("network", F.lower(F.substring("id", 1, 2))).withColumn("band", band.cast("int"))


def revision_rates(training: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """The model: revision rate per (network, magnitude band), shrunk toward the
    network's rate, which is shrunk toward the overall rate (empirical Bayes)."""
    rows = _features(training).select("network", "band", F.col("revised").cast("double").alias("y"))
    cells = rows.groupBy("network", "band").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("r")).checkpoint(
        eager=True
    )
    totals = cells.agg(F.sum("r"), F.sum("n")).first()
    p0 = float(totals[0]) / float(totals[1]) if totals[1] else 0.0
    k = F.lit(prior_weight)
    nets = cells.groupBy("network").agg(F.sum("n").alias("n_net"), F.sum("r").alias("r_net"))
    nets = nets.withColumn("p_net", (F.col("r_net") + k * F.lit(p0)) / (F.col("n_net") + k))
    model = cells.join(nets.select("network", "p_net"), "network")
    return model.select(
        "network", "band", "n", ((F.col("r") + k * F.col("p_net")) / (F.col("n") + k)).alias("p"), "p_net",
        F.lit(p0).alias("p0"),
    )


def score_deliveries(model: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Revision probability of each delivery from the model, falling back to the
    network's and then the overall rate for unseen cells. The model has one row per
    (network, band) cell, a set bounded by the networks times nine bands."""
    feats = _features(deliveries)
    p0 = model.select("p0").first()
    overall = F.lit(p0[0] if p0 else None).cast("double")
    cell = F.broadcast(model.select(F.col("network").alias("_n"), F.col("band").alias("_b"), "p"))
    net = F.broadcast(model.select(F.col("network").alias("_nn"), "p_net").distinct())
    scored = feats.join(cell, (feats["network"] == F.col("_n")) & feats["band"].eqNullSafe(F.col("_b")), "left").join(
        net, feats["network"] == F.col("_nn"), "left"
    )
    return scored.withColumn("revision_probability", F.coalesce("p", "p_net", overall)).drop(
        "_n", "_b", "p", "_nn", "p_net"
    )


def magnitude_revision_model(spark: SparkSession, base_dir: str, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Learn from the lake which first deliveries are later revised, then score the first
    delivery of every event that reaches the log but not the lake."""
    configure(spark)
    lake = tables.lake(spark, base_dir)
    model = revision_rates(first_lake_deliveries(lake), prior_weight)
    fresh = accepted_log(spark, base_dir).join(lake.select("id"), "id", "left_anti")
    first = first_per_key(fresh, ["id"], [F.col("arrival_ms").asc(), F.col("message_id").asc()])
    scored = score_deliveries(model, first)
    return scored.select(
        "id", "network", "magnitude", F.col("arrival_ms").alias("first_arrival_ms"), "revision_probability"
    )
