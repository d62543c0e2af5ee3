"""Resource versions stored beside their client-assigned ids, for deep views that read without a shuffle.

Both tables are bucketed by resource, with the same number of buckets. A view then looks up the
reference strings bucket by bucket, where the files lie. The versions also have a folder per resource
type, so the view of a type reads only that type.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import quote_ident
from ..operators.skew import salted
from ..session import configure
from ..sources.layout import with_bloom_filters
from ..sources.tables import RESOURCE_REGULAR, DocumentSource, forced_id_frame, read_table
from .fhir import REFERENCE, TEXT, deep_views, publish_deep_views

KEY = ("res_id", "_salt")


def store_resources(versions: DataFrame, forced_ids: DataFrame, name: str, buckets: int = 16) -> None:
    """Write the catalog tables ``<name>_versions`` and ``<name>_ids``, which must not exist yet.

    A resource that holds a large share of all versions is split over several buckets, and
    its ids are copied into each. A version can be looked up by ``pid`` too: Bloom filters skip row groups without it.
    """
    ids = forced_ids.groupBy(F.col("resource_pid").alias("res_id")).agg(
        F.count(F.lit(1)).alias("_n"), F.first("forced_id").alias("_forced"))
    versions, ids = salted(versions.select(*RESOURCE_REGULAR, TEXT), ids, "res_id", ["pid"])
    # Dealt out as the buckets are, so each task writes one file per type.
    with_bloom_filters(versions.repartition(buckets, *KEY).write.partitionBy("res_type"), ["pid"]).bucketBy(
        buckets, *KEY).saveAsTable(f"{name}_versions")
    ids.repartition(buckets, *KEY).write.bucketBy(buckets, *KEY).saveAsTable(f"{name}_ids")


def stored_source(name: str) -> DocumentSource:
    return DocumentSource(quote_ident(f"{name}_versions"), (*RESOURCE_REGULAR, "_salt"), TEXT)


def stored_relation(name: str) -> str:
    """Parsed versions with their reference string, as SQL over stored tables. Only the ids of a bucket are held in memory."""
    return (f"SELECT /*+ SHUFFLE_HASH(l) */ p.*, {REFERENCE} AS _reference FROM ({stored_source(name).parsed_sql()}) p "
            f"LEFT JOIN {quote_ident(f'{name}_ids')} l ON p.res_id = l.res_id AND p._salt = l._salt")


def fhir_table_layout(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """Store the versions and ids, publish a deep view per type over them, and return all versions with their reference strings."""
    configure(spark)
    name = name or f"docspread_resources_{uuid.uuid4().hex[:12]}"
    store_resources(read_table(spark, base_dir, "hfj_res_ver"), forced_id_frame(spark, base_dir), name)
    publish_deep_views(spark, deep_views(spark, base_dir, stored_source(name), stored_relation(name)), "stored_")
    return spark.sql(stored_relation(name)).select(*RESOURCE_REGULAR, TEXT, F.col("_reference").alias("reference_string"))
