"""The service's listings and summary over the events table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import round_like_numeric
from .ranking import globally_ranked, top_ranked

WINDOW_HOURS = 24


def latest(events: DataFrame, n: int = 100) -> DataFrame:
    """The n events with the latest event_time, a null time first, ties by id."""
    return top_ranked(events, [F.col("event_time").desc_nulls_first(), F.col("id").asc()], n)


def recent(events: DataFrame, as_of: Column, hours: int = WINDOW_HOURS) -> DataFrame:
    """All events at or after ``as_of - hours`` (no upper bound), newest first, ties by id."""
    cutoff = as_of - F.make_dt_interval(hours=F.lit(hours))
    in_window = events.where(F.col("event_time") >= cutoff)
    return globally_ranked(in_window, [F.col("event_time").desc(), F.col("id").asc()])


def strongest(events: DataFrame, threshold: float = 4.0, n: int = 100) -> DataFrame:
    """The n largest events at or above ``threshold``; NaN ranks above every number and
    passes the threshold; null magnitudes are out; ties by id."""
    strong = events.where(F.col("magnitude") >= F.lit(threshold))
    return top_ranked(strong, [F.col("magnitude").desc(), F.col("id").asc()], n)


def summary(events: DataFrame) -> DataFrame:
    """One row: count of all rows, rounded mean, max and min magnitude, latest event_time.

    A NaN magnitude makes the mean and the max NaN; an empty table gives 0 and nulls.
    """
    return events.agg(
        F.count(F.lit(1)).alias("total_earthquakes"),
        round_like_numeric(F.avg("magnitude")).alias("avg_magnitude"),
        F.max("magnitude").alias("max_magnitude"),
        F.min("magnitude").alias("min_magnitude"),
        F.max("event_time").alias("latest_event"),
    )
