"""Pick one row per key by an explicit order: the deterministic form of "drop duplicates".

Written as ``row_number() == 1`` over a window so that Spark plans a
``WindowGroupLimit`` before the shuffle: each task keeps only its best row per
key, so a key repeated millions of times (a hot event) ships one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_TAIL = ["magnitude", "place", "time", "longitude", "latitude", "depth"]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order`` (which must break all ties
    that matter; equal rows are interchangeable)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def ascending_nulls_last(columns: list[str]) -> list[Column]:
    """Ascending order, nulls last; Spark already ranks NaN above every number and
    compares strings by their UTF-8 bytes (binary order)."""
    return [F.col(c).asc_nulls_last() for c in columns]


def descending_nulls_last(columns: list[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in columns]


def earliest_delivery_order(arrival: str = "arrival_ms") -> list[Column]:
    """Earliest arrival first, a null arrival (older rows) before every value; then the
    value columns ascending, nulls last."""
    return [F.col(arrival).asc_nulls_first()] + ascending_nulls_last(ORDER_TAIL)


def latest_delivery_order(arrival: str = "arrival_ms") -> list[Column]:
    """Latest arrival first, a null arrival ranking below every value; then the value
    columns descending, nulls last."""
    return [F.col(arrival).desc_nulls_last()] + descending_nulls_last(ORDER_TAIL)
