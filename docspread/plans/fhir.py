"""Views and jobs over clinical resource versions.

Every version of every resource is kept, deleted ones included. Two view
families exist per resource type:

* ``<type>_all_versions_view`` (registered ``<type>_all_versions_view``):
  regular columns plus the whole parsed document in a column named after the
  type;
* the deep view (registered ``deep_<type>_all_versions_view``): regular
  columns, ``<type>.referenceString`` and one text column per leaf path
  found in that type's documents, read from each row's own document; plus
  the leaf-map view ``z_flattened_<type>_all_versions_view``.

Paths are carried as arrays of keys, so keys holding dots are looked up
literally. Path discovery covers all types in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import structure as S
from ..functions.json import as_object, as_text, canonical, get_text, parse, quote_ident, quote_str, string_value
from ..operators import graph, naming as N, skew
from ..operators.views import (BROADCAST_ROWS, ViewColumn, WideView, manifest_frame, publish_view, publish_views,
                               unique_catalog_names)
from ..session import configure, ensure_checkpoint_dir, fresh_location
from ..sources.tables import (PARSED, RESOURCE_REGULAR, DocumentSource, forced_id_frame, parquet_relation, read_table,
                             resource_source, table_path)

DOC = PARSED
TEXT = "res_text_vc"
REFERENCE_KEY = "referenceString"
DELETED = "(res_deleted_at IS NOT NULL OR coalesce(res_encoding, '') = 'DEL')"


def resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every resource version with its parsed document ``_doc``."""
    return resource_source(base_dir).parsed_frame(spark)


def json_view_name(res_type: str) -> str:
    return f"{res_type}_all_versions_view"


def leaf_map_view_name(res_type: str) -> str:
    return f"z_flattened_{res_type}_all_versions_view"


# ---------------------------------------------------------------- selections

# Plain SQL (over the ``hfj_res_ver`` and ``hfj_forced_id`` tables) stating
# what the selection jobs below return; the tests run it in
# DuckDB and compare.
RESOURCE_VERSIONS_OF_TYPE_SQL = """
SELECT pid, res_id, res_ver, res_deleted_at, res_text_vc
FROM hfj_res_ver
WHERE res_type = 'Patient'
"""

CURRENT_VERSIONS_SQL = """
SELECT res_id, res_type, res_ver, pid, res_updated
FROM (SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY res_ver DESC) AS rn FROM hfj_res_ver) v
WHERE rn = 1 AND res_deleted_at IS NULL AND coalesce(res_encoding, '') <> 'DEL'
"""

STATE_AS_OF_SQL = """
SELECT res_id, res_type, res_ver, pid, res_text_vc
FROM (SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY res_ver DESC) AS rn
      FROM hfj_res_ver WHERE res_updated <= TIMESTAMP '2023-01-01 00:00:00') v
WHERE rn = 1 AND res_deleted_at IS NULL AND coalesce(res_encoding, '') <> 'DEL'
"""

REFERENCE_STRINGS_SQL = """
SELECT v.pid,
       CASE WHEN f.n = 1 THEN v.res_type || '/' || coalesce(f.forced_id, '')
            ELSE v.res_type || '/' || CAST(v.res_id AS VARCHAR) END AS reference_string
FROM hfj_res_ver v
LEFT JOIN (SELECT resource_pid, count(*) AS n, min(forced_id) AS forced_id
           FROM hfj_forced_id GROUP BY resource_pid) f ON f.resource_pid = v.res_id
"""

def resource_versions_of_type(spark: SparkSession, base_dir: str, res_type: str = "Patient") -> DataFrame:
    """All stored versions of one resource type, deleted versions included."""
    return read_table(spark, base_dir, "hfj_res_ver").where(F.col("res_type") == F.lit(res_type)).select(
        "pid", "res_id", "res_ver", "res_deleted_at", TEXT)


def _latest(df: DataFrame, columns: list[str]) -> DataFrame:
    picked = F.max_by(F.struct(*columns, "res_encoding", "res_deleted_at"), "res_ver").alias("r")
    return df.groupBy("res_id").agg(picked).select("r.*")


def fhir_current_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest version of every resource, unless that version is a deletion."""
    df = read_table(spark, base_dir, "hfj_res_ver")
    latest = _latest(df, ["res_id", "res_type", "res_ver", "pid", "res_updated"])
    return latest.where(f"NOT {DELETED}").select("res_id", "res_type", "res_ver", "pid", "res_updated")


def fhir_state_as_of(spark: SparkSession, base_dir: str, as_of: str = "2023-01-01 00:00:00") -> DataFrame:
    """Every resource as it stood at ``as_of``: its latest version by then, unless deleted."""
    df = read_table(spark, base_dir, "hfj_res_ver").where(
        F.col("res_updated") <= F.lit(as_of).cast("timestamp_ntz"))
    latest = _latest(df, ["res_id", "res_type", "res_ver", "pid", TEXT])
    return latest.where(f"NOT {DELETED}").select("res_id", "res_type", "res_ver", "pid", TEXT)


# ---------------------------------------------------------------- groups and plain views

def resource_types(spark: SparkSession, base_dir: str, with_documents: bool = True,
                   source: DocumentSource | None = None) -> DataFrame:
    """Distinct non-NULL resource types, optionally only those with a stored document."""
    df = (source or resource_source(base_dir)).rows_frame(spark)
    if with_documents:
        df = df.where(F.col(TEXT).isNotNull())
    return df.select("res_type").where("res_type IS NOT NULL").distinct()


def json_views(spark: SparkSession, base_dir: str) -> list[WideView]:
    """One view per resource type: regular columns and the parsed document named after the type."""
    configure(spark)
    src = resource_source(base_dir)
    types = sorted(r[0] for r in resource_types(spark, base_dir, with_documents=False).collect())
    out = []
    for t in types:
        cols = [ViewColumn(c, None, quote_ident(c)) for c in RESOURCE_REGULAR] + [ViewColumn(t, t, DOC)]
        out.append(WideView(json_view_name(t), src.parsed_sql(), cols, "pid",
                            where=f"res_type = {quote_str(t)}", group=t))
    return out


def fhir_json_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish one parsed-document view per resource type; return ``(view, pid, document)`` per version."""
    publish_views(spark, json_views(spark, base_dir))
    return resources(spark, base_dir).where("res_type IS NOT NULL").selectExpr(
        f"concat(res_type, '_all_versions_view') AS view", "pid", f"{as_text(DOC)} AS document")


# ---------------------------------------------------------------- leaves

def _leaves(df: DataFrame) -> DataFrame:
    return df.selectExpr("pid", "res_id", "res_ver", "res_type",
                         f"explode_outer({S.leaves(DOC, TEXT)}) AS leaf").where("leaf IS NOT NULL")


def flatten_resource_leaves(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per leaf of every resource document: ``(pid, path, depth, value)``."""
    return _leaves(resources(spark, base_dir)).selectExpr(
        "pid", "leaf.path AS path", "CAST(size(leaf.path) AS INT) AS depth", "CAST(leaf.value AS STRING) AS value")


def path_catalogue(spark: SparkSession, source: DocumentSource) -> DataFrame:
    """Leaf paths per resource type, one pass: ``(res_type, path, label, versions)``."""
    rows = source.parsed_frame(spark).where("res_type IS NOT NULL")
    by_path = (rows.selectExpr("res_type", f"explode_outer({S.leaves(DOC, TEXT)}) AS leaf").where("leaf IS NOT NULL")
               .groupBy("res_type", F.col("leaf.path").alias("path")).agg(F.count(F.lit(1)).alias("versions")))
    return by_path.select("res_type", "path", F.array_join("path", ".").alias("label"), "versions")


def discover_resource_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaf paths per resource type with the number of versions holding each."""
    labels = f"array_distinct(transform({S.leaves(DOC, TEXT)}, l -> array_join(l.path, '.')))"
    return (resources(spark, base_dir).where("res_type IS NOT NULL")
            .selectExpr("res_type", f"explode_outer({labels}) AS path").where("path IS NOT NULL")
            .groupBy("res_type", "path").agg(F.count(F.lit(1)).alias("versions")))


def _sorted_leaf_map(leaves_sql: str) -> str:
    """Leaves as a map from dotted label to value; of two paths with one label the greater path wins."""
    ordered = (f"array_sort({leaves_sql}, (a, b) -> CASE WHEN a.path < b.path THEN -1 "
               f"WHEN a.path > b.path THEN 1 ELSE 0 END)")
    return f"map_from_entries(transform({ordered}, l -> named_struct('key', array_join(l.path, '.'), 'value', l.value)))"


def leaf_map_views(spark: SparkSession, base_dir: str) -> list[WideView]:
    """Per type with documents: ``pid`` and the map of its leaf labels to values."""
    configure(spark)
    src = resource_source(base_dir)
    types = sorted(r[0] for r in resource_types(spark, base_dir).collect())
    leaf_map = _sorted_leaf_map(S.leaves(DOC, TEXT))
    relation = f"SELECT pid, res_type, {leaf_map} AS leaf_map FROM ({src.parsed_sql()}) p"
    out = []
    for t in types:
        cols = [ViewColumn("pid", None, "pid"), ViewColumn(t, t, "leaf_map")]
        out.append(WideView(leaf_map_view_name(t), relation, cols, "pid",
                            where=f"res_type = {quote_str(t)} AND cardinality(leaf_map) > 0", group=t))
    return out


def fhir_leaf_map_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the leaf-map views; return one ``(view, pid, path, value)`` row per leaf."""
    views = leaf_map_views(spark, base_dir)
    publish_views(spark, views)
    types = [v.group for v in views]
    return (resources(spark, base_dir).where(F.col("res_type").isin(*types))
            .selectExpr("res_type", "pid", f"explode_outer({_sorted_leaf_map(S.leaves(DOC, TEXT))}) AS (path, v)")
            .where("path IS NOT NULL")
            .selectExpr("concat('z_flattened_', res_type, '_all_versions_view') AS view", "pid", "path",
                        "CAST(v AS STRING) AS value"))


def collect_leaf_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold leaf rows back into one JSON object per version, keyed by dotted path."""
    leaves = _leaves(resources(spark, base_dir)).selectExpr("pid", "leaf")
    folded = leaves.groupBy("pid").agg(F.collect_list("leaf").alias("leaves"))
    return folded.selectExpr("pid", f"CAST(to_variant_object({_sorted_leaf_map('leaves')}) AS STRING) AS leaf_map")


# ---------------------------------------------------------------- references

def reference_strings(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """``(pid, reference_string)``: ``Type/<forced id>`` when a client-assigned id exists, else ``Type/<res_id>``.

    The lookup is reduced to one row per resource first; a resource with two
    lookup rows raises an error rather than picking one.
    """
    rows = rows if rows is not None else read_table(spark, base_dir, "hfj_res_ver")
    lookup = forced_id_frame(spark, base_dir).groupBy(F.col("resource_pid").alias("res_id")).agg(
        F.count(F.lit(1)).alias("_n"), F.first("forced_id").alias("_forced"))
    joined = rows.select("pid", "res_id", "res_type").join(lookup, "res_id", "left")
    ref = (F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("two client-assigned ids for resource "),
                                                             F.col("res_id").cast("string"))).cast("string"))
           .when(F.col("_n") == 1, F.concat(F.col("res_type"), F.lit("/"), F.coalesce(F.col("_forced"), F.lit(""))))
           .otherwise(F.concat(F.col("res_type"), F.lit("/"), F.col("res_id").cast("string"))))
    return joined.select("pid", ref.alias("reference_string"))


def resolve_resource_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every resource version's reference string."""
    return reference_strings(spark, base_dir)


def reference_edges(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    """References held under key ``reference`` anywhere in ``rows``' documents, resolved to resource ids.

    Shared targets (organisations, locations) are referenced by a large share
    of all documents, so both lookups salt those targets.
    """
    found = rows.selectExpr("pid", "res_id AS src_res_id",
                            f"explode_outer({S.keyed_values(DOC, TEXT)}) AS kv").where("kv.key = 'reference'")
    refs = (found.selectExpr("pid", "src_res_id", f"{string_value('kv.value')} AS ref")
            .where(F.col("ref").rlike(r"^[^/]+/[^/]+$"))
            .select("pid", "src_res_id", F.split("ref", "/").getItem(0).alias("target_type"),
                    F.split("ref", "/").getItem(1).alias("target_id"))
            .distinct())
    # The walk over every document is the costly part; its small result is
    # written once and read by the hot-key count and both lookups.
    ensure_checkpoint_dir(spark)
    refs = refs.checkpoint()
    versions = read_table(spark, base_dir, "hfj_res_ver").select("res_id", "res_type").distinct()
    forced = forced_id_frame(spark, base_dir).select(F.col("resource_pid").alias("res_id"), "forced_id")
    by_forced = (forced.join(versions, "res_id")
                 .select(F.col("res_type").alias("target_type"), F.col("forced_id").alias("target_id"),
                         F.col("res_id").alias("forced_res_id")))
    by_number = versions.select(F.col("res_type").alias("target_type"),
                                F.col("res_id").cast("string").alias("target_id"),
                                F.col("res_id").alias("number_res_id"))
    keys = ["target_type", "target_id"]
    out = skew.salted_left_join(refs, by_forced, keys, salt_of=["pid"])
    out = skew.salted_left_join(out, by_number, keys, salt_of=["pid"])
    return out.select("pid", "src_res_id", "target_type", "target_id",
                      F.coalesce("forced_res_id", "number_res_id").alias("target_res_id"))


def fhir_reference_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reference from a resource version to another resource, with its resolved resource id."""
    rows = resources(spark, base_dir).where(f"{DOC} IS NOT NULL")
    return reference_edges(spark, base_dir, rows).select("pid", "target_type", "target_id", "target_res_id")


def fhir_patient_compartment(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each Patient, every resource reaching it through references, with the shortest chain length."""
    current = fhir_current_versions(spark, base_dir).select("pid")
    docs = resources(spark, base_dir).join(current, "pid").where(f"{DOC} IS NOT NULL")
    nodes = docs.select("res_id", "res_type")
    edges = (reference_edges(spark, base_dir, docs)
             .where("target_res_id IS NOT NULL")
             .select(F.col("src_res_id").alias("src"), F.col("target_res_id").alias("dst"))
             .join(nodes.select(F.col("res_id").alias("dst")), "dst")
             .where("src != dst").distinct())
    patients = nodes.where("res_type = 'Patient'").select(F.col("res_id").alias("target"))
    reach = graph.shortest_reach(spark, patients, edges)
    return reach.join(nodes.select(F.col("res_id").alias("node"), F.col("res_type").alias("member_type")), "node").select(
        F.col("target").alias("patient_res_id"), F.col("node").alias("member_res_id"), "member_type",
        F.col("depth").cast("int").alias("depth"))


# ---------------------------------------------------------------- deep views

def deep_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered columns of every deep view: ``(view, position, column, key, section, path)``."""
    views, entries = deep_entries(spark, base_dir)
    manifest = N.column_manifest(views, entries, RESOURCE_REGULAR, [F.col("rank"), F.col("key"), F.col("path")])
    with_paths = entries.select("view", "key", "section", "path", "rank")
    return manifest.join(with_paths, ["view", "key", "section"], "left")


def deep_entries(spark: SparkSession, base_dir: str, source: DocumentSource | None = None) -> tuple[DataFrame, DataFrame]:
    """``(views, entries)``: one deep view per type with documents, its reference and leaf path columns."""
    paths = path_catalogue(spark, source or resource_source(base_dir))
    types = resource_types(spark, base_dir, source=source)
    views = types.select(F.concat("res_type", F.lit("_all_versions_view")).alias("view"), "res_type")
    ref = types.select("res_type", F.lit("ref").alias("section"),
                       F.concat("res_type", F.lit("." + REFERENCE_KEY)).alias("key"),
                       F.lit(None).cast("array<string>").alias("path"), F.lit(0).alias("rank"))
    leaf = paths.select("res_type", F.lit("path").alias("section"),
                        F.concat("res_type", F.lit("."), F.col("label")).alias("key"), "path", F.lit(1).alias("rank"))
    entries = (ref.unionByName(leaf)
               .withColumn("view", F.concat("res_type", F.lit("_all_versions_view")))
               .withColumn("name", F.col("key")))
    return views.select("view"), entries


def fhir_deep_view_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered column list of every deep resource view."""
    return manifest_frame(spark, deep_views(spark, base_dir))


def deep_views(spark: SparkSession, base_dir: str, source: DocumentSource | None = None,
               relation: str | None = None) -> list[WideView]:
    """Build (without publishing) one deep view per resource type that has documents.

    ``source`` gives the versions, by default all of ``hfj_res_ver``, and ``relation`` those
    that the views show, by default all of the source.
    """
    configure(spark)
    by_view = N.collect_columns(*deep_entries(spark, base_dir, source), RESOURCE_REGULAR, ["rank", "key", "path"],
                                extra=["path"])
    relation = relation or deep_relation(spark, base_dir, source)
    out = []
    for view, cols in by_view.items():
        t = view[: -len("_all_versions_view")]
        columns = []
        for name, key, section, path in cols:
            if key is None:
                columns.append(ViewColumn(name, None, quote_ident(name)))
            elif section == "ref":
                columns.append(ViewColumn(name, key, "_reference", "ref", ()))
            else:
                columns.append(ViewColumn(name, key, get_text(DOC, list(path)), "path", tuple(path)))
        out.append(WideView(view, relation, columns, "pid", where=f"res_type = {quote_str(t)}", group=t))
    return out


# The reference string of version ``p``, given the number ``_n`` of its client-assigned ids and the first, ``_forced``.
REFERENCE = (
    "CASE WHEN l._n > 1 THEN CAST(raise_error(concat('two client-assigned ids for resource ', "
    "CAST(p.res_id AS STRING))) AS STRING) "
    "WHEN l._n = 1 THEN concat(p.res_type, '/', coalesce(l._forced, '')) "
    "ELSE concat(p.res_type, '/', CAST(p.res_id AS STRING)) END"
)


def deep_relation(spark: SparkSession, base_dir: str, source: DocumentSource | None = None) -> str:
    """Parsed versions with their reference string ``_reference``, as self-contained SQL.

    The lookup is reduced to one row per resource before the join; a
    resource with two lookup rows fails the query instead of picking one.
    """
    src = source or resource_source(base_dir)
    lookup = parquet_relation(table_path(base_dir, "hfj_forced_id"))
    return (f"SELECT p.*, {REFERENCE} AS _reference FROM ({src.parsed_sql()}) p LEFT JOIN "
            f"(SELECT resource_pid, count(1) AS _n, first(forced_id) AS _forced FROM {lookup} GROUP BY resource_pid) l "
            f"ON p.res_id = l.resource_pid")


def publish_deep_views(spark: SparkSession, views: list[WideView], prefix: str) -> None:
    """Register the views under ``prefix`` and their own names, made unique."""
    names = unique_catalog_names(v.view for v in views)
    for v in views:
        publish_view(spark, v, name=prefix + names[v.view])


def deep_cells(spark: SparkSession, views: list[WideView], relation: str) -> DataFrame:
    """Cells ``res_type, view, pid, path, key, value`` of deep views from one pass over their common ``relation``.

    Cells are matched to columns by path, as two paths can share a dotted
    key. The reference string has an empty path.
    """
    columns = [(v.group, v.view, list(c.path)) for v in views for c in v.key_columns]
    manifest = spark.createDataFrame(columns, "res_type string, view string, path array<string>")
    if len(columns) <= BROADCAST_ROWS:
        manifest = F.broadcast(manifest)
    entries = (f"concat(array(named_struct('path', CAST(array() AS ARRAY<STRING>), 'value', _reference)), "
               f"transform({S.nodes(DOC, TEXT)}, n -> named_struct('path', n.path, 'value', CAST(n.value AS STRING))))")
    cells = spark.sql(f"SELECT res_type, pid, explode_outer({entries}) AS e FROM ({relation}) r").where(
        "e.value IS NOT NULL").select("res_type", "pid", "e.path", "e.value")
    label = F.when(F.size("path") == 0, F.lit(REFERENCE_KEY)).otherwise(F.array_join("path", "."))
    return cells.join(manifest, ["res_type", "path"]).select(
        "res_type", "view", "pid", "path", F.concat("res_type", F.lit("."), label).alias("key"), "value")


def fhir_deep_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the deep views; return their cells ``(view, pid, path, key, value)`` from one pass."""
    views = deep_views(spark, base_dir)
    publish_deep_views(spark, views, "deep_")
    return deep_cells(spark, views, deep_relation(spark, base_dir)).drop("res_type")


# Every save rewrites these paths, so they say nothing about the content.
REWRITTEN = (("meta", "versionId"), ("meta", "lastUpdated"), ("meta", "source"))


def changed_versions(spark: SparkSession, source: DocumentSource) -> DataFrame:
    """``pid`` of the versions whose content differs from the version before, and of first versions.

    Only versions that hold one JSON object count. Each is reduced to a digest of its leaves, so
    the comparison moves small rows, and the join on consecutive numbers stays
    balanced for a resource with very many versions.
    """
    ignored = ", ".join(f"array({', '.join(map(quote_str, path))})" for path in REWRITTEN)
    leaves = (f"array_sort(transform(filter({S.leaves(DOC, TEXT)}, l -> NOT array_contains(array({ignored}), l.path)), "
              f"l -> named_struct('path', l.path, 'value', {canonical('l.value')})))")
    docs = source.parsed_frame(spark).where(f"{as_object(DOC)} IS NOT NULL").selectExpr(
        "pid", "res_id", "res_ver", f"sha2(to_json({leaves}), 256) AS content")
    ranked = skew.rank_within_groups(docs, ["res_id"], ["res_ver", "pid"], name="seq")
    before = ranked.select("res_id", (F.col("seq") + 1).alias("seq"), F.col("content").alias("earlier"))
    return ranked.join(before, ["res_id", "seq"], "left").where("earlier IS NULL OR earlier != content").select("pid")


def fhir_deep_view_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish slim history views of stored and re-synchronised versions: deep views of those whose content changed.

    Field devices save a record again at every synchronisation, so most versions repeat the one before.
    """
    columns = ", ".join(map(quote_ident, (*RESOURCE_REGULAR, TEXT)))
    tables = " UNION ALL ".join(f"SELECT {columns} FROM {parquet_relation(table_path(base_dir, name))}"
                                for name in ("hfj_res_ver", "hfj_res_ver_resync"))
    source, kept = resource_source(base_dir).with_relation(f"({tables})"), fresh_location(spark, "changed_versions")
    changed_versions(spark, source).write.parquet(kept)
    relation = (f"SELECT r.* FROM ({deep_relation(spark, base_dir, source)}) r "
                f"LEFT SEMI JOIN {parquet_relation(kept)} k ON r.pid = k.pid")
    views = deep_views(spark, base_dir, source, relation)
    publish_deep_views(spark, views, "changes_")
    return deep_cells(spark, views, relation).drop("view")


# ---------------------------------------------------------------- ingest and history

def classify_versions(rows: DataFrame) -> DataFrame:
    """Add ``document``, the parsed text, and ``status``: deleted, external (no text), malformed, or valid."""
    rows = rows.withColumn("document", F.expr(parse(TEXT)))
    status = (F.when(F.col(TEXT).isNull() & F.col("res_deleted_at").isNotNull(), "deleted")
              .when(F.col(TEXT).isNull(), "external")
              .when(F.expr(f"{as_object('document')} IS NULL"), "malformed")
              .otherwise("valid"))
    return rows.withColumn("status", status)


def ingest_versions(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Classify and write every version once; returns the written table.

    ``path/versions`` has a folder per status: ``status=valid`` holds parsed
    documents, ``status=malformed`` the raw texts. ``path/counts`` has the
    number of versions per status.
    """
    configure(spark)
    raw = F.when(F.col("status") == "malformed", F.col(TEXT))
    classify_versions(rows).withColumn(TEXT, raw).write.partitionBy("status").parquet(f"{path}/versions")
    written = spark.read.parquet(f"{path}/versions")
    written.groupBy("status").agg(F.count(F.lit(1)).alias("versions")).write.parquet(f"{path}/counts")
    return written


def fhir_ingest_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every version, writing valid and malformed ones to their tables; ``(pid, ..., status)``."""
    root = fresh_location(spark, "fhir_ingest")
    rows = read_table(spark, base_dir, "hfj_res_ver")
    return ingest_versions(spark, rows, root).select("pid", "res_id", "res_type", "res_ver", "status")


def fhir_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaf paths added, removed or changed since each resource's previous version with a document.

    Versions with a document are numbered per resource by a range-partitioned
    ranking, so version ``n`` meets version ``n - 1`` through an equi-join on
    ``(res_id, n)`` that stays balanced even for a resource with very many
    versions.
    """
    docs = resources(spark, base_dir).where(f"{DOC} IS NOT NULL")
    ranked = skew.rank_within_groups(docs.select("pid", "res_id", "res_ver"), ["res_id"], ["res_ver"], name="seq")
    leaves = (docs.selectExpr("pid", f"explode_outer({S.leaves(DOC, TEXT)}) AS leaf").where("leaf IS NOT NULL")
              .join(ranked, "pid")
              .selectExpr("res_id", "seq", "leaf.path AS path", f"{canonical('leaf.value')} AS value"))
    cur = leaves.select("res_id", "seq", "path", F.col("value").alias("new"), F.lit(True).alias("in_new"))
    prev = leaves.select("res_id", (F.col("seq") + 1).alias("seq"), "path", F.col("value").alias("old"),
                         F.lit(True).alias("in_old"))
    versions = ranked.where("seq > 1").select("res_id", "seq", "res_ver")
    both = cur.join(prev, ["res_id", "seq", "path"], "full_outer").join(versions, ["res_id", "seq"])
    change = (F.when(F.col("in_new").isNull(), F.lit("removed"))
              .when(F.col("in_old").isNull(), F.lit("added"))
              .when(~F.col("new").eqNullSafe(F.col("old")), F.lit("changed")))
    return (both.select("res_id", "res_ver", F.array_join("path", ".").alias("path"), change.alias("change"))
            .where("change IS NOT NULL"))


# Paths pulled by ``extract_resource_paths`` from Observation documents, with their column names.
OBSERVATION_PATHS = (
    (("status",), "status"), (("subject", "reference"), "subject_reference"),
    (("encounter", "reference"), "encounter_reference"), (("valueQuantity", "value"), "quantity_value"),
    (("valueQuantity", "unit"), "quantity_unit"), (("code", "text"), "code_text"),
)


def extract_resource_paths(spark: SparkSession, base_dir: str, res_type: str = "Observation") -> DataFrame:
    """Given nested paths of one resource type's documents as text columns, one row per version."""
    return resources(spark, base_dir).where(F.col("res_type") == F.lit(res_type)).selectExpr(
        "pid", *[f"{get_text(DOC, list(path))} AS {name}" for path, name in OBSERVATION_PATHS])
