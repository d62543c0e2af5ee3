"""Table layouts that make lookups on JSON keys cheap.

Filters on a key inside a JSON document cannot reach the Parquet scan, so
every row is parsed. Promoting the key to a real column and laying the table
out on it lets partition pruning (``partition_by``) and bucket pruning
(``bucket_by``) skip files and buckets instead, and Bloom filters skip row
groups that lack a looked-up value.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ..functions.json import get_text, parse, quote_ident
from ..session import configure

# Column that marks rows whose partition value is the empty string.
EMPTY = "_partition_is_empty"


def with_promoted_keys(rows: DataFrame, doc: str, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add one text column per key path, parsing each document once."""
    parsed = rows.selectExpr("*", f"{parse(quote_ident(doc))} AS _promote_doc")
    return parsed.selectExpr(*[quote_ident(c) for c in rows.columns],
                             *[f"{get_text('_promote_doc', list(path))} AS {quote_ident(name)}"
                               for name, path in keys.items()])


def with_bloom_filters(writer: DataFrameWriter, columns: Iterable[str]) -> DataFrameWriter:
    """Have each row group store which values these columns may hold; a filter is made no larger than its values need."""
    writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    for column in columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    return writer


def promote_json_keys(spark: SparkSession, rows: DataFrame, doc: str, keys: Mapping[str, Sequence[str]],
                      table: str | None = None, partition_by: str | None = None, bucket_by: str | None = None,
                      buckets: int = 16, lookups: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` with promoted key columns as a catalog table; return the table.

    ``partition_by`` gives one folder per value; ``bucket_by`` hashes rows
    into ``buckets`` files per partition, sorted on the key. Rows of one
    folder and bucket are brought together first, so each gets one file, or
    several where Spark splits a large one. The columns ``lookups``, and that of
    ``bucket_by``, get Bloom filters. The table must not exist yet;
    without a name a new one is made for this run.
    """
    configure(spark)
    name = table or f"docspread_layout_{uuid.uuid4().hex[:12]}"
    df = with_promoted_keys(rows, doc, keys)
    together = []
    if partition_by:
        df = df.withColumn(EMPTY, F.col(partition_by) == "")
        together.append(partition_by)
    if bucket_by:
        df = df.withColumn("_bucket", F.pmod(F.hash(bucket_by), F.lit(buckets)))
        together.append("_bucket")
    if together:
        df = df.hint("rebalance", *together).drop("_bucket")
    writer = with_bloom_filters(df.write.mode("errorifexists").format("parquet"), {*lookups, bucket_by} - {None})
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(name)
    return read_layout(spark, name, partition_by)


def read_layout(spark: SparkSession, name: str, partition_by: str | None = None) -> DataFrame:
    """A table written by ``promote_json_keys``, with empty partition values told from missing ones.

    Both share the folder for missing values. It is read apart, so filters
    on the partition column still skip folders.
    """
    rows = spark.table(name)
    if not partition_by:
        return rows
    folder = F.col(partition_by)
    nameless = rows.where(folder.isNull()).withColumn(partition_by, F.when(F.col(EMPTY), ""))
    return rows.where(folder.isNotNull()).select(nameless.columns).unionAll(nameless).drop(EMPTY)
