"""Append-only tables made of committed batches, for incremental jobs.

Every attempt to write a batch has a folder of its own, ``root/attempt=<id>``. It
counts only once a record in ``root/_commits`` names it, so what a
stopped or killed job leaves behind is never read, and the next run just
writes that batch again. Each record holds the highest source position (``mark``) that the table
has fully absorbed, so a restarted job resumes right after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"
RECORD = "batch long, mark long, attempt string, notes string"


def commits(spark: SparkSession, root: str) -> list[Row]:
    """Records ``batch, mark, attempt, notes`` of all committed batches, in batch order."""
    try:
        return sorted(spark.read.schema(RECORD).json(f"{root}/{COMMITS}").collect())
    except AnalysisException:
        return []


def committed(spark: SparkSession, root: str) -> list[tuple[int, int]]:
    """``(batch, mark)`` of every committed batch, in batch order."""
    return [(r.batch, r.mark) for r in commits(spark, root)]


def last_mark(spark: SparkSession, root: str) -> int | None:
    """The mark of the latest committed batch, or None for an empty table."""
    done = committed(spark, root)
    return done[-1][1] if done else None


def append_with(spark: SparkSession, root: str, write: Callable[[str], None], mark: int, notes: str = "") -> int:
    """Let ``write`` fill a new folder, then commit it as the next batch with ``mark``; returns its number."""
    done, attempt = committed(spark, root), uuid.uuid4().hex
    number = done[-1][0] + 1 if done else 0
    write(f"{root}/attempt={attempt}")
    record = spark.createDataFrame([(number, mark, attempt, notes)], RECORD)
    # One file, which appears whole or not at all.
    record.coalesce(1).write.mode("append").json(f"{root}/{COMMITS}")
    return number


def append(spark: SparkSession, root: str, batch: DataFrame, mark: int) -> int:
    """Write ``batch`` as the next batch and commit it with ``mark``; returns its number."""
    return append_with(spark, root, batch.write.parquet, mark)


def read(spark: SparkSession, root: str, merge_schema: bool = True, with_batch: bool = False) -> DataFrame:
    """Rows of every committed batch in one scan; columns added by later batches are merged in.

    Attempts are partitions of ``root``, so those without a commit
    record are pruned by a filter rather than listed one by one.
    """
    numbers = {r.attempt: r.batch for r in commits(spark, root)}
    if not numbers:
        raise ValueError(f"no committed batch under {root}")
    rows = (spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(root)
            .where(F.col("attempt").isin(list(numbers))))
    if with_batch:
        known = spark.createDataFrame(list(numbers.items()), "attempt string, batch long")
        rows = rows.join(F.broadcast(known), "attempt")
    return rows.drop("attempt")


def batch_bounds(df: DataFrame, column: str, batches: int) -> list[int]:
    """Upper bounds splitting ``column`` into about ``batches`` ranges of similar size.

    Each bound is a value of the column, so rows sharing a value fall in one
    batch. The last bound is the maximum.
    """
    probs = [i / batches for i in range(1, batches)]
    cuts = df.approxQuantile(column, probs, 0.001) if probs else []
    top = df.agg(F.max(column)).first()[0]
    if top is None:
        return []
    bounds = sorted({int(c) for c in cuts} | {int(top)})
    return bounds
