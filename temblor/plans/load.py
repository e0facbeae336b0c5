"""Load jobs: set up the stores, stage the lake, merge new ids into the events table,
and the scheduled load that chains them."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import as_of_column, configure, resolve_as_of, run_dir, table_path
from ..operators import messages as msg
from ..operators.serving import stage
from ..sources import tables
from ..sources.merging import insert_new
from ..sources.stores import Stores, read_staging, replace_staging, setup, truncate_staging
from .feed import feed_messages_of, parsed_snapshots
from ..streaming.load import consume_log
from .log import judged_log

def deployment(spark: SparkSession, base_dir: str, stores_root: str | None, job: str) -> Stores:
    """Stores for a run over ``base_dir``: its lake and events tables are the read-only
    history of the new stores, which then hold only what the run adds."""
    return Stores(
        stores_root or run_dir(spark, job),
        lake_base=table_path(base_dir, tables.LAKE),
        events_base=table_path(base_dir, tables.EVENTS),
    )


def events_table_setup(spark: SparkSession, base_dir: str, stores_root: str | None = None) -> DataFrame:
    """Create the lake location, staging and the keyed events table when absent, with
    ``quake_events`` as the deployment's existing events table. Setup runs twice to show
    that a second run changes nothing. Returns the events table after setup."""
    configure(spark)
    root = stores_root or run_dir(spark, "events_table_setup")
    stores = Stores(root, events_base=table_path(base_dir, tables.EVENTS))
    setup(spark, stores)
    again = setup(spark, stores)
    if any(again.values()):
        raise RuntimeError(f"second setup created {again}")
    return stores.events.read(spark)


def merge_staging(spark: SparkSession, stores: Stores, as_of, tag: str, among: DataFrame | None = None) -> int:
    """Insert staged rows whose id the events table lacks (created_at = ``as_of``) as
    slice ``tag``, then empty staging. Never updates a row; rerunning the same tag
    replaces its own slice, so nothing is inserted twice. Returns the inserted count.

    ``among`` (a column id) names all ids that can be new, where the caller knows that the
    table holds the others: then only those are looked up."""
    staged = read_staging(spark, stores.staging)
    if among is not None:
        staged = staged.join(among, "id", "left_semi")
    inserted = insert_new(spark, stores, staged, as_of, tag)
    truncate_staging(spark, stores.staging)
    return inserted


def _seeded(spark: SparkSession, base_dir: str, stores_root: str | None, job: str, with_lake: bool) -> Stores:
    stores = deployment(spark, base_dir, stores_root, job)
    if not with_lake:
        stores = Stores(stores.root, events_base=stores.events_base)
    setup(spark, stores)
    return stores


def staging_merge_events(
    spark: SparkSession, base_dir: str, as_of: str | datetime | None = None, stores_root: str | None = None
) -> DataFrame:
    """Stage the lake (one row per id) and insert the staged ids that the events table
    lacks, stamped ``as_of``; existing rows keep their values. Returns the table; the stores'
    ``counts`` tell how many rows were staged and inserted."""
    configure(spark)
    stores = _seeded(spark, base_dir, stores_root, "staging_merge", with_lake=False)
    tag, as_of = f"merge-{uuid.uuid4().hex[:8]}", resolve_as_of(as_of)
    counts = {"staged": replace_staging(stage(tables.lake(spark, base_dir)), stores.staging)}
    counts["inserted"] = merge_staging(spark, stores, as_of_column(as_of), tag)
    stores.record(spark, tag, as_of, counts)
    return stores.events.read(spark)


def staging_truncate(
    spark: SparkSession, base_dir: str, as_of: str | datetime | None = None, stores_root: str | None = None
) -> DataFrame:
    """Stage the lake, merge it, and return staging afterwards: emptied, schema kept."""
    configure(spark)
    stores = _seeded(spark, base_dir, stores_root, "staging_truncate", with_lake=False)
    replace_staging(stage(tables.lake(spark, base_dir)), stores.staging)
    merge_staging(spark, stores, as_of_column(as_of), f"merge-{uuid.uuid4().hex[:8]}")
    return read_staging(spark, stores.staging)


def load_run(
    spark: SparkSession, base_dir: str, as_of: str | datetime | None = None, stores_root: str | None = None
) -> DataFrame:
    """One scheduled load: consume the message log into the lake (rejects quarantined,
    log progress checkpointed only after the lake write), rebuild staging from the whole
    lake and merge new ids into the events table. Reruns change nothing. The run's row
    counts are kept in the stores' ``counts``."""
    configure(spark)
    stores = _seeded(spark, base_dir, stores_root, "load_run", with_lake=True)
    as_of = resolve_as_of(as_of)
    tag = f"load-{uuid.uuid4().hex[:8]}"
    counts = consume_log(spark, table_path(base_dir, tables.MESSAGES), stores, "load_run")
    counts["staged"] = replace_staging(stage(stores.lake.read(spark)), stores.staging)
    counts["inserted"] = merge_staging(spark, stores, as_of_column(as_of), tag)
    stores.record(spark, tag, as_of, counts)
    return stores.events.read(spark)


def run_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each stage of one full run would publish, pull, save, reject, stage and
    insert over the given tables (computed, nothing written)."""
    published = feed_messages_of(parsed_snapshots(spark, base_dir))
    judged = judged_log(spark, base_dir)
    saved = msg.lake_rows(judged)
    staged = stage(tables.lake(spark, base_dir).unionByName(saved))
    inserted = staged.join(tables.events(spark, base_dir).select("id"), "id", "left_anti")
    ok = F.col("reject_reason").isNull()
    log_counts = judged.agg(F.count(F.lit(1)).alias("pulled"), F.count(F.when(ok, True)).alias("saved")).selectExpr(
        "stack(3, 'pulled', pulled, 'saved', saved, 'rejected', pulled - saved) AS (stage, n_rows)"
    )

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")

    return (
        counted(published, "published")
        .unionByName(log_counts)
        .unionByName(counted(staged, "staged"))
        .unionByName(counted(inserted, "inserted"))
    )
