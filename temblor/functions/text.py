"""Place text: region names and length limits."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def place_tail(place: Column) -> Column:
    """Text after the last comma of a place, or the whole place without a comma."""
    return F.substring_index(place, ",", -1)


def clean_region(text: str | None) -> str | None:
    """Trim and NFC-normalise a place tail; empty text and the text ``None`` give None."""
    if text is None:
        return None
    region = unicodedata.normalize("NFC", text).strip()
    return None if region in ("", "None") else region


@F.pandas_udf(StringType())
def region_from_tail(tails: pd.Series) -> pd.Series:
    """Vectorised :func:`clean_region`. Spark has no Unicode normalisation, so this is the
    one Python step; callers apply it to distinct tails, never to every event row."""
    return tails.map(clean_region)


def code_points(text: Column) -> Column:
    """Length in Unicode code points (Spark counts characters, not bytes)."""
    return F.length(text)
