"""Forecast against a pandas recomputation; revision model on held-out events."""

import math
import unicodedata
from datetime import timedelta

from pyspark.sql import functions as F

from temblor.plans import forecasting
from temblor.sources import tables


def region_of(place):
    if place is None:
        return None
    r = unicodedata.normalize("NFC", place.rsplit(",", 1)[-1]).strip()
    return None if r in ("", "None") else r


def test_rate_forecast_beats_each_regions_flat_mean_on_the_last_day(spark, data_root):
    base = f"{data_root}/sf0.1"
    ev = tables.events(spark, base).where("event_time is not null").select("place", "event_time", "created_at").toPandas()
    as_of = (ev["created_at"].max() - timedelta(days=1)).floor("h")
    got = forecasting.event_rate_forecast(spark, base, as_of=as_of.to_pydatetime()).toPandas()
    ev["region"], ev["hour"] = ev["place"].map(region_of).fillna(""), ev["event_time"].dt.floor("h")
    before = ev[ev["event_time"] <= as_of]
    assert len(got) == before["region"].nunique() * 24
    assert set(got["hour_start"]) == {as_of + timedelta(hours=k) for k in range(1, 25)}

    seen = ev.groupby(["region", "hour"]).size()
    keys = list(zip(got["region"].fillna(""), got["hour_start"]))
    counts = [int(seen.get(k, 0)) for k in keys]
    flat = before.groupby("region").size() / ((as_of - before["event_time"].min()) / timedelta(hours=1))

    def loss(rates):  # of a Poisson forecast
        return sum(r - n * math.log(r) for n, r in zip(counts, rates))

    assert loss(got["expected_events"]) < loss([flat[region] for region, _ in keys])


def log_loss(y, p):
    return -sum(math.log(pi if yi else 1 - pi) for yi, pi in zip(y, p)) / len(y)


def test_revision_model_held_out(spark, data_root):
    lake = tables.lake(spark, f"{data_root}/sf0.1")
    firsts = forecasting.first_lake_deliveries(lake)
    split = F.abs(F.xxhash64("id")) % 5
    train, test = firsts.where(split != 0), firsts.where(split == 0)
    model = forecasting.revision_rates(train)
    scored = forecasting.score_deliveries(model, test).select("revised", "revision_probability").toPandas()
    y = scored["revised"].tolist()
    p = scored["revision_probability"].tolist()
    base = train.agg(F.avg(F.col("revised").cast("double"))).first()[0]
    assert all(0 < pi < 1 for pi in p)
    # Calibrated: the mean prediction is close to the held-out rate.
    assert abs(sum(p) / len(p) - sum(y) / len(y)) < 0.03
    # No worse than always predicting the training base rate.
    assert log_loss(y, p) <= log_loss(y, [base] * len(y)) + 0.005


def test_revision_scores_cover_new_log_events(spark, sf001):
    from temblor.plans import log

    scored = forecasting.magnitude_revision_model(spark, sf001)
    new_ids = log.accepted_log(spark, sf001).select("id").distinct().join(
        tables.lake(spark, sf001).select("id"), "id", "left_anti"
    )
    assert scored.count() == new_ids.count() == scored.select("id").distinct().count()
    bad = scored.where(~F.col("revision_probability").between(0.0, 1.0) | F.col("revision_probability").isNull())
    assert bad.count() == 0
