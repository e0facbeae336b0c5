"""Prepares a text corpus for training: from raw documents to tokens.

Each stage takes the documents that the one before it kept, written as Parquet in between, so a
failed run can go on from the last folder and no stage repeats another's work.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temblor.config import configure, run_dir, table_path
from temblor.llm import bpe, decontamination, jaccard_join, pseudonyms, quality
from temblor.sources.storage import written

#: Secret key of the pseudonyms. Without one, each run makes its own and forgets it: values stay linked within the run only.
PSEUDONYM_KEY = os.environ.get("CORPUS_PSEUDONYM_KEY")


def _kept_whole(docs: DataFrame) -> DataFrame:
    """doc_id, text, and the whole given row as ``row``, so that no column of a stage can replace a given one."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    configure(spark)
    model = quality.train(docs, spark.read.parquet(table_path(base_dir, "labels")))
    return quality.scored(_kept_whole(docs), model).where("score >= 0.5").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, nulls last.

    Rows are told apart by id and text, so an id may stand for several texts. Of rows that repeat
    both, one stays. Texts without words are no duplicates.
    """
    configure(spark)
    rows = jaccard_join.link_rows(docs).where("n > 0").groupBy("label", "row_key").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("n"))
    rows = written(rows, "one-of-each")
    firsts = rows.groupBy("label").agg(F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    changed = rows.join(firsts, "label").select("row_key", (F.col("row_key") == F.col("first")).alias("kept"), "n").where("not kept or n > 1")
    changed = written(changed, "one-of-each")
    keyed = _kept_whole(docs).select("row", jaccard_join.row_key().alias("row_key"))
    single = keyed.join(changed, "row_key", "left_anti").select("row.*")
    repeated = changed.where("kept")
    if repeated.isEmpty():
        return single
    return single.unionByName(keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*"))


def keep_clean(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    configure(spark)
    found = decontamination.with_passages(_kept_whole(docs), spark.read.parquet(table_path(base_dir, "benchmark")))
    return found.where(F.size("passages.spans") == 0).select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    configure(spark)
    return pseudonyms.without_personal_data(docs, PSEUDONYM_KEY or secrets.token_hex(16))


def tokenise(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, with their number."""
    configure(spark)
    tokens = docs.select("doc_id", "lang", "source", bpe.encoded(spark, "text", bpe.read_ranks()).alias("token_ids"))
    return tokens.withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_clean),
    ("personal data", hide_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``base_dir``."""
    docs, folder = spark.read.parquet(table_path(base_dir, "documents")), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage={number}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
