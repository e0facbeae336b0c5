"""From lake rows to serving rows: limits, survivors, projection and the insert-only merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import code_points
from ..schemas import EVENT_COLUMNS, MAX_ID_CHARS, MAX_PLACE_CHARS, STAGING_COLUMNS
from .survivors import earliest_delivery_order, first_per_key
from .sizing import small_enough_to_broadcast

NULL_ID = "null_id"
ID_TOO_LONG = "id_too_long"
PLACE_TOO_LONG = "place_too_long"


def limit_violation(id_col: Column, place_col: Column) -> Column:
    """Why a row breaks the serving table's limits (null when it fits): a null id, an id
    over 50 code points or a place over 255, the first that applies."""
    return (
        F.when(id_col.isNull(), F.lit(NULL_ID))
        .when(code_points(id_col) > MAX_ID_CHARS, F.lit(ID_TOO_LONG))
        .when(code_points(place_col) > MAX_PLACE_CHARS, F.lit(PLACE_TOO_LONG))
    )


def within_limits(rows: DataFrame) -> DataFrame:
    return rows.where(limit_violation(F.col("id"), F.col("place")).isNull())


def earliest_deliveries(lake_rows: DataFrame) -> DataFrame:
    """One lake row per event id.

    Over-long rows are dropped first (they would fail the table write), then the
    earliest delivery of each id survives: a null arrival_ms first (older rows), then
    the values ascending, nulls last. Ids match exactly; the text None is an ordinary id.
    Together with later lake rows, the result stages as all rows would.
    """
    return first_per_key(within_limits(lake_rows), ["id"], earliest_delivery_order())


def stage(lake_rows: DataFrame) -> DataFrame:
    """One staging row per event id from lake rows: its earliest delivery that fits the table."""
    return earliest_deliveries(lake_rows).select(*STAGING_COLUMNS)


def absent_from(batch: DataFrame, ids: DataFrame, batch_limit: int | None = None, key: str = "id") -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not among ``ids`` (a one-column frame).

    When ``batch`` is proven small (a count under ``batch_limit``), the large id set is
    only semi-joined with the broadcast batch keys, so it is scanned but never
    shuffled; the few matches are then broadcast into the anti join. Otherwise both
    sides shuffle on the key.
    """
    ids = ids.select(F.col(ids.columns[0]).alias(key))
    if batch_limit is not None and small_enough_to_broadcast(batch, batch_limit):
        present = ids.join(F.broadcast(batch.select(key).distinct()), key, "left_semi")
        return batch.join(F.broadcast(present.distinct()), key, "left_anti")
    return batch.join(ids, key, "left_anti")


def new_events(staging: DataFrame, target: DataFrame, as_of: Column, batch_limit: int | None = None) -> DataFrame:
    """Staged rows whose id the target lacks, stamped ``created_at = as_of``.

    Staging must hold one row per id; ``batch_limit`` enables the broadcast path of
    :func:`absent_from` for small batches.
    """
    fresh = absent_from(staging, target.select("id"), batch_limit)
    return fresh.select(*STAGING_COLUMNS, as_of.alias("created_at")).select(*EVENT_COLUMNS)
