"""How the details of clients changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import as_object, canonical, get, quote_str
from ..sources.tables import PARSED, DocumentSource, raw_client_source
from .community import CLIENT_PARENTS

DOC = PARSED


def client_fields() -> str:
    """Fields of a client document: its top-level keys, and the keys of ``identifiers`` and ``attributes`` in their place."""
    parents = ", ".join(map(quote_str, CLIENT_PARENTS))
    parts = [f"transform(filter(map_entries({as_object(DOC)}), kv -> kv.key NOT IN ({parents})), "
             f"kv -> named_struct('path', array(kv.key), 'value', kv.value))"]
    parts += [f"coalesce(transform(map_entries({as_object(get(DOC, [p]))}), "
              f"kv -> named_struct('path', array({quote_str(p)}, kv.key), 'value', kv.value)), array())" for p in CLIENT_PARENTS]
    return (f"transform(filter(concat({', '.join(parts)}), f -> schema_of_variant(f.value) != 'VOID'), f -> named_struct("
            f"'path', f.path, 'value', CAST(f.value AS STRING), 'same', {canonical('f.value')}))")


def field_history(spark: SparkSession, source: DocumentSource) -> DataFrame:
    """Periods in which a field of a client kept its value: ``id, path, valid_from, valid_to, value``.

    A period runs from the ``server_version`` that brought the value to the one that
    changed or dropped it (NULL while it lasts). Values are compared as JSON; JSON null counts as
    absent, and versions that are not one JSON object are left out. Versions are
    moved once, by client; all later steps keep that partitioning.
    """
    versions = (source.parsed_frame(spark).where(f"{as_object(DOC)} IS NOT NULL")
                .selectExpr("id", "server_version", f"{client_fields()} AS fields")
                .repartition("id").dropDuplicates(["id", "server_version"]))
    following = F.lead("server_version").over(Window.partitionBy("id").orderBy("server_version"))
    values = versions.withColumn("next", following).selectExpr("id", "server_version", "next", "inline(fields)")
    field = Window.partitionBy("id", "path").orderBy("server_version")
    goes_on = (F.lag("next").over(field) == F.col("server_version")) & (F.lag("same").over(field) == F.col("same"))
    periods = values.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(field))
    return periods.groupBy("id", "path", "period").agg(
        F.min("server_version").alias("valid_from"), F.max_by("next", "server_version").alias("valid_to"),
        F.min_by("value", "server_version").alias("value")).drop("period")


def client_field_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value that a field of a client record held, with the versions between which it was valid."""
    return field_history(spark, raw_client_source(base_dir))
