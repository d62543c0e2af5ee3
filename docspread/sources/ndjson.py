"""Resources as newline-delimited JSON files, in a folder per resource type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_resources(resources: DataFrame, folder: str) -> None:
    """Write ``(resource_type, document)`` rows, one document a line, below ``folder/resource_type=<type>``.

    Documents are compact JSON, which has no line breaks. NULL documents are left out.
    Common types get several files of similar size.
    """
    lines = resources.where("document IS NOT NULL").select("resource_type", F.col("document").alias("value"))
    lines.hint("rebalance", "resource_type").write.partitionBy("resource_type").text(folder)


def read_resources(spark: SparkSession, folder: str) -> DataFrame:
    """``resource_type, document, file`` of all lines; ``file`` is the file's address below ``folder``."""
    lines = spark.read.schema("value string, resource_type string").text(folder)
    file = F.concat(F.lit("resource_type="), F.substring_index("_metadata.file_path", "/resource_type=", -1))
    return lines.select("resource_type", F.col("value").alias("document"), file.alias("file"))
