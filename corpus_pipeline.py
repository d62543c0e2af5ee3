"""From raw documents to tokens: filter, remove near-duplicates and benchmark passages, encode.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of the documents, whatever they are called.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docspread.llm import bpe, decontamination, quality, simhash, toxicity
from docspread.session import fresh_location
from docspread.sources.tables import read_table


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """A stored copy of ``docs`` with a number of its own for every row, and that column's name.

    Ids may be missing or shared by different texts, so rows are told apart by these numbers.
    """
    key, path = unused(docs, "row_key"), fresh_location(docs.sparkSession, "keyed_rows")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), key


def without_rows(docs: DataFrame, key: str, removed: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in the only column of ``removed``, and without the key.

    The list is written first, so Spark knows its size when it chooses
    between broadcasting it and shuffling.
    """
    path = fresh_location(docs.sparkSession, "removed_rows")
    removed.toDF(key).write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), key, "left_anti").drop(key)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    trees, verdict = quality.fit_quality(docs, read_table(spark, folder, "labels")), unused(docs, "quality")
    return quality.verdicts(docs, trees, verdict).where(F.col(verdict).kept).select(docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents scored below 0.5 for toxicity."""
    model, result = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels")), unused(docs, "toxicity")
    scored = docs.withColumn(result, toxicity.toxicity(spark, "text", model))
    return scored.where(F.col(result).score < 0.5).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, or any if none has one."""
    rows, key = with_row_keys(docs)
    texts = rows.select(F.col(key).alias("doc_id"), "text")
    groups = simhash.near_duplicate_groups(texts, shingle=4, distance=4).select(F.col("doc_id").alias(key), "component_id")
    members = groups.join(rows.select(key, "doc_id"), key).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key]
    kept = members.groupBy("component_id").agg(first.alias(key))
    return without_rows(rows, key, members.select(key).join(kept, key, "left_anti"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that contain no passage of the benchmark."""
    rows, key = with_row_keys(docs)
    found = decontamination.contamination(rows.select(F.col(key).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return without_rows(rows, key, found.where("contaminated").select("doc_id"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, with their count and digests of the ids and the decoded text."""
    return bpe.token_digests(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", "ids")


STAGES = [("quality rules", good_quality), ("toxicity", not_toxic), ("near-duplicates", one_of_each_group),
          ("benchmark passages", without_benchmarks), ("tokens", tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, target = read_table(spark, folder, "documents"), fresh_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
