"""Cross-source listings: the record groups views are built for, and one
combined key catalogue of every source, group and section."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import client_source, event_source, read_table
from . import community as C
from . import events as E
from . import fhir as R
from . import forms as K

def list_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event types, resource types that have documents, and survey forms."""
    ev = (E.events(spark, base_dir).where("_type IS NOT NULL")
          .select(F.lit("event").alias("source"), F.col("_type").alias("group_value")).distinct())
    res = R.resource_types(spark, base_dir).select(F.lit("resource").alias("source"),
                                                   F.col("res_type").alias("group_value"))
    forms = (read_table(spark, base_dir, "logger_instance").where("xform_id IS NOT NULL")
             .select(F.lit("form").alias("source"), F.col("xform_id").cast("string").alias("group_value")).distinct())
    return ev.unionByName(res).unionByName(forms)


def document_key_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key every view builder needs, one discovery pass per source table."""
    clients = C.client_catalogue(spark, client_source(base_dir)).select(
        F.lit("client").alias("source"), F.lit(None).cast("string").alias("group_value"), "section", "key")
    ev = C.event_catalogue(spark, event_source(base_dir)).where("event_type IS NOT NULL")
    typed = ev.where("section IN ('top', 'obs')").select(
        F.lit("event").alias("source"), F.col("event_type").alias("group_value"), "section", "key")
    visit = E._visit_keys(ev).select(F.lit("event").alias("source"), F.lit(C.CONTACT_VISIT).alias("group_value"),
                                     "section", "key")
    paths = R.discover_resource_paths(spark, base_dir).select(
        F.lit("resource").alias("source"), F.col("res_type").alias("group_value"), F.lit("leaf").alias("section"),
        F.col("path").alias("key"))
    forms = K.form_key_catalogue(spark, base_dir).select(
        F.lit("form").alias("source"), F.col("xform_id").cast("string").alias("group_value"),
        F.lit("top").alias("section"), "key")
    return clients.unionByName(typed).unionByName(visit).unionByName(paths).unionByName(forms)


QUANTILES = (0.5, 0.9, 0.99)


def approx_document_size_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of document length, per resource type and event type."""
    def summary(df: DataFrame, source: str, group: str, text: str, measured: bool = False) -> DataFrame:
        size = F.col(text) if measured else F.length(text)
        q = F.percentile_approx(size, list(QUANTILES), accuracy)
        return (df.groupBy(F.col(group).alias("group_value"))
                .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                .select(F.lit(source).alias("source"), "group_value", "n",
                        *[F.col("q")[i].cast("double").alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)]))

    res = read_table(spark, base_dir, "hfj_res_ver").where("res_text_vc IS NOT NULL AND res_type IS NOT NULL")
    ev = (E.events(spark, base_dir).where("_type IS NOT NULL")
          .select("id", "_type", F.length("json").alias("json_length")).distinct())
    return summary(res, "resource", "res_type", "res_text_vc").unionByName(
        summary(ev, "event", "_type", "json_length", measured=True))


def all_views(spark: SparkSession, base_dir: str) -> list:
    """Every generated view of every source, built from one discovery pass per table."""
    built = C.build_views(spark, client_source(base_dir), event_source(base_dir))
    return (built.views + R.json_views(spark, base_dir) + R.leaf_map_views(spark, base_dir)
            + [_renamed(v, "deep_") for v in R.deep_views(spark, base_dir)] + K.form_views_built(spark, base_dir))


def _renamed(view, prefix: str):
    view.registered = None
    view.catalog_prefix = prefix
    return view


def publish_persistent_views(spark: SparkSession, base_dir: str, schema: str = "generated_views") -> DataFrame:
    """Register every generated view as a persistent catalog view defined by SQL text.

    The view text reads the source tables by path, never a temporary view,
    so any later session on the same catalog can query it. Returns one row
    per view: its name, the catalog name used and its column count.
    """
    from ..operators.views import catalog_name, publish_view
    views = all_views(spark, base_dir)
    rows = []
    taken: set[str] = set()
    for v in views:
        name = getattr(v, "catalog_prefix", "") + catalog_name(v.view)
        while name in taken:
            name += "_"
        taken.add(name)
        qualified = publish_view(spark, v, name=name, schema=schema, persistent=True)
        rows.append((v.view, qualified, len(v.columns)))
    listed = spark.createDataFrame(rows, "view string, catalog_name string, column_count int")
    names = spark.sql(f"SHOW VIEWS IN {schema}").select(F.concat(F.lit(schema + "."), F.col("viewName")).alias("catalog_name"))
    return listed.join(names, "catalog_name").select("view", "catalog_name", "column_count")
