"""Physical plans: pushdown, top-k, pre-shuffle limits, no Python in the hot path."""

from pyspark.sql import functions as F

from temblor.operators.serving import stage
from temblor.plans import log, serving
from temblor.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_strong_events_pushes_filter_and_uses_top_k(spark, sf001):
    text = plan(serving.strong_events(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "PushedFilters: [IsNotNull(magnitude), GreaterThanOrEqual(magnitude,4.0)]" in text


def test_scans_read_only_needed_columns(spark, sf001):
    df = tables.events(spark, sf001).where(F.col("magnitude") > 5).select("id")
    text = plan(df)
    assert "ReadSchema: struct<id:string,magnitude:double>" in text


def test_staging_limits_rows_before_the_shuffle(spark, sf001):
    text = plan(stage(tables.lake(spark, sf001)))
    assert text.count("WindowGroupLimit") >= 2


def test_validation_stays_in_the_jvm(spark, sf001):
    text = plan(log.message_validate(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_merge_anti_join_on_id(spark, sf001):
    from temblor.operators.serving import new_events

    staged = stage(tables.lake(spark, sf001))
    target = tables.events(spark, sf001)
    text = plan(new_events(staged, target, F.current_timestamp()))
    assert "LeftAnti" in text
