"""Bounded samples of labelled documents, to fit classifiers where the job starts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(text, label)`` of at most ``per_class`` labelled documents for each of the labels 0 and 1.

    Documents are taken in the order of a hash of their id, so a run can be
    repeated. The sample's ids are at most ``2 * per_class`` rows, which is
    why they may be broadcast; texts are read whole.
    """
    wanted = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    classes = [wanted.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
               for c in (0, 1)]
    chosen = reduce(DataFrame.unionAll, classes)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
