"""Views and jobs over survey form submissions.

Each form (``xform_id``) gets one view, ``logger_instance_xform_id_<x>_view``:
the 15 submission columns, then one text column per answer key the form's
documents use. Long group paths are shortened (first 9 characters, ``~``,
last 49) and keys equal to a submission column are prefixed ``json.``;
columns are ordered by that new name. Key discovery covers every form in
one pass; repeat groups stay whole as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import as_array, as_object, get_string, get_text, key_set, parse, quote_ident, quote_str
from ..operators import discover as D
from ..operators import naming as N
from ..operators.views import (BROADCAST_ROWS, ViewColumn, WideView, catalog_name, keyed_cells, manifest_frame, publish_view,
                               publish_views)
from ..session import configure, fresh_location
from ..sources.tables import PARSED, SUBMISSION_REGULAR, read_table, submission_source

DOC = PARSED



def submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every submission with its parsed answers ``_doc``."""
    return submission_source(base_dir).parsed_frame(spark)


def form_key_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer keys each form uses, with the number of submissions holding each key."""
    cat = D.catalogue(submissions(spark, base_dir), "xform_id", [D.section_keys("top", key_set(DOC))],
                      where="xform_id IS NOT NULL")
    return cat.select(F.col("group_value").alias("xform_id"), "key", F.col("rows").alias("submissions"))


def form_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column name each distinct answer key of each form receives."""
    keys = form_key_catalogue(spark, base_dir).select("xform_id", "key")
    named = N.prefix_reserved_keys(N.shorten_keys(keys), SUBMISSION_REGULAR)
    return named.select("xform_id", "key", F.col("name").alias("column_name"))


def form_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered columns of every form view: ``(view, position, column, key, section)``."""
    forms, entries = form_entries(spark, base_dir)
    return N.column_manifest(forms, entries, SUBMISSION_REGULAR, [F.col("name"), F.col("key")])


def form_entries(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(views, entries)``: every form view, and each answer key with its new name."""
    keys = form_key_catalogue(spark, base_dir).select("xform_id", "key")
    named = N.prefix_reserved_keys(N.shorten_keys(keys), SUBMISSION_REGULAR)
    view = F.concat(F.lit("logger_instance_xform_id_"), F.col("xform_id").cast("string"), F.lit("_view"))
    entries = named.select(view.alias("view"), "key", "name", F.lit("top").alias("section"))
    forms = (read_table(spark, base_dir, "logger_instance").where("xform_id IS NOT NULL")
             .select(view.alias("view")).distinct())
    return forms, entries


def form_view_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered column list, with renamed columns, of every survey form view."""
    return manifest_frame(spark, form_views_built(spark, base_dir))


def form_views_built(spark: SparkSession, base_dir: str) -> list[WideView]:
    """Build (without publishing) one view per form."""
    configure(spark)
    src = submission_source(base_dir)
    rows = N.collect_columns(*form_entries(spark, base_dir), SUBMISSION_REGULAR, ["name", "key"])
    out = []
    for view, cols in rows.items():
        xform_id = int(view[len("logger_instance_xform_id_"):-len("_view")])
        columns = [ViewColumn(name, key, quote_ident(name) if key is None else get_text(DOC, [key]), section)
                   for name, key, section in cols]
        out.append(WideView(view, src.parsed_sql(), columns, "id", where=f"xform_id = {xform_id}", group=xform_id))
    return out


def form_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish one view per form; return their cells ``(view, id, key, value)`` from one pass."""
    views = form_views_built(spark, base_dir)
    publish_views(spark, views)
    entries = (f"transform(map_entries({as_object(DOC)}), kv -> named_struct('section', 'top', 'key', kv.key, "
               f"'value', CAST(kv.value AS STRING)))")
    return keyed_cells(spark, views, submission_source(base_dir).parsed_sql(), "id", "xform_id", entries,
                       group_type="bigint")


def version_views(spark: SparkSession, base_dir: str) -> list[WideView]:
    """Build (without publishing) one view per form and version; ``group`` is that pair, with None for no version.

    Columns are named from the version's own keys, by the rules of the form views.
    """
    src, version = submission_source(base_dir), get_string(DOC, ["__version__"])
    rows = submissions(spark, base_dir).where("xform_id IS NOT NULL")
    # Submissions with the same keys are reduced to one before keys are listed; a document without keys gives one NULL.
    keys = (rows.selectExpr("xform_id", f"{version} AS version", f"{key_set(DOC)} AS keys").distinct()
            .selectExpr("xform_id", "version", "explode_outer(keys) AS key").distinct())
    named = N.prefix_reserved_keys(N.shorten_keys(keys), SUBMISSION_REGULAR)
    by_version: dict[tuple[int, str | None], list[dict]] = {}
    for r in named.collect():
        entries = by_version.setdefault((r.xform_id, r.version), [])
        if r.key is not None:
            entries.append({"key": r.key, "name": r.name, "section": "top"})
    out = []
    for (form, number), entries in sorted(by_version.items(), key=lambda item: (item[0][0], item[0][1] or "")):
        view = f"logger_instance_xform_id_{form}_{'no_version' if number is None else f'version_{number}'}_view"
        columns = N.assign_columns({view: entries}, SUBMISSION_REGULAR, ["name", "key"])[view]
        same = f"xform_id = {form} AND {version} <=> {'NULL' if number is None else quote_str(number)}"
        out.append(WideView(view, src.parsed_sql(), [ViewColumn(name, key, quote_ident(name) if key is None else get_text(DOC, [key]), section)
                                                     for name, key, section in columns], "id", where=same, group=(form, number)))
    return out


def form_views_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish one view per form version; return ``(xform_id, version, id, column, key, value)`` from one pass."""
    views = version_views(spark, base_dir)
    # Two versions can differ only in characters that view names cannot hold, so names are numbered where they clash.
    for view, name in zip(views, N.dedupe_names([catalog_name(v.view) for v in views])):
        publish_view(spark, view, name=name)
    columns = [(*v.group, c.key, c.name) for v in views for c in v.key_columns]
    manifest = spark.createDataFrame(columns, "form long, number string, name string, column string")
    if len(columns) <= BROADCAST_ROWS:
        manifest = F.broadcast(manifest)
    cells = (submissions(spark, base_dir)
             .selectExpr("xform_id", f"{get_string(DOC, ['__version__'])} AS version", "id", f"explode_outer({as_object(DOC)}) AS (key, v)")
             .selectExpr("xform_id", "version", "id", "key", "CAST(v AS STRING) AS value").where("value IS NOT NULL"))
    same = (F.col("xform_id") == F.col("form")) & F.col("version").eqNullSafe(F.col("number")) & (F.col("key") == F.col("name"))
    return cells.join(manifest, same).select("xform_id", "version", "id", "column", "key", "value")


def form_answer_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each form's submissions answering each question (not null, not blank)."""
    subs = submissions(spark, base_dir).where("xform_id IS NOT NULL")
    totals = subs.groupBy("xform_id").agg(F.count(F.lit(1)).alias("total"))
    entries = subs.selectExpr("xform_id", f"explode_outer({as_object(DOC)}) AS (key, v)").where("key IS NOT NULL")
    blank = "(schema_of_variant(v) = 'VOID' OR (schema_of_variant(v) = 'STRING' AND trim(CAST(v AS STRING)) = ''))"
    answered = entries.groupBy("xform_id", "key").agg(F.count(F.when(~F.expr(blank), F.lit(1))).alias("answered"))
    return (answered.join(totals, "xform_id")
            .select("xform_id", "key", "total", "answered", (F.col("answered") / F.col("total")).alias("fill_rate")))


def form_repeat_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per answer inside each repeated entry of every repeat group."""
    groups = (submissions(spark, base_dir)
              .selectExpr("id", f"explode_outer({as_object(DOC)}) AS (group, v)").where("group IS NOT NULL")
              .selectExpr("id", "group", f"posexplode_outer({as_array('v')}) AS (pos, el)").where("pos IS NOT NULL"))
    return (groups.selectExpr("id", "group", "CAST(pos + 1 AS INT) AS position",
                              f"explode_outer({as_object('el')}) AS (key, v)").where("key IS NOT NULL")
            .selectExpr("id", "group", "position", "key", "CAST(v AS STRING) AS value")
            .where("value IS NOT NULL"))


def form_version_key_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which answer keys each form version uses, with first and last submission time."""
    rows = submissions(spark, base_dir).where("xform_id IS NOT NULL").selectExpr(
        "xform_id", f"{get_string(DOC, ['__version__'])} AS version", "date_created",
        f"explode_outer({key_set(DOC)}) AS key").where("key IS NOT NULL")
    return rows.groupBy("xform_id", "version", "key").agg(
        F.min("date_created").alias("first_seen"), F.max("date_created").alias("last_seen"),
        F.count(F.lit(1)).alias("submissions"))


# Plain SQL stating what ``form_validation_summary`` returns over ``logger_instance``,
# using DuckDB's JSON functions; the tests run it and compare.
VALIDATION_SUMMARY_SQL = """
SELECT xform_id, label, count(*) AS submissions
FROM (SELECT xform_id,
             CASE WHEN json_valid(validation_status)
                   AND json_type(validation_status) = 'OBJECT'
                   AND json_type(validation_status, '$.uid') = 'VARCHAR'
                  THEN json_extract_string(validation_status, '$.uid')
                  ELSE 'unreviewed' END AS label
      FROM logger_instance
      WHERE xform_id IS NOT NULL) s
GROUP BY xform_id, label
"""


def form_validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per form, submissions by review outcome (the validation ``uid``), or ``unreviewed``."""
    uid = get_string(parse("validation_status"), ["uid"])
    rows = read_table(spark, base_dir, "logger_instance").where("xform_id IS NOT NULL").selectExpr(
        "xform_id", f"coalesce({uid}, 'unreviewed') AS label")
    return rows.groupBy("xform_id", "label").agg(F.count(F.lit(1)).alias("submissions"))


def classify_submissions(rows: DataFrame) -> DataFrame:
    """Add ``answers``, the parsed document, and ``outcome``: malformed, redelivered (a later copy of a uuid), or valid.

    Text that is not one JSON object is malformed.
    """
    tagged = (rows.withColumn("answers", F.expr(parse("json")))
              .withColumn("_valid", F.expr(f"{as_object('answers')} IS NOT NULL")))
    first = (tagged.where("_valid AND uuid IS NOT NULL").groupBy("uuid")
             .agg(F.min(F.struct("date_created", "id")).alias("_first")))
    joined = tagged.join(first, "uuid", "left")
    later = (F.col("_first").isNotNull() & (F.struct("date_created", "id") != F.col("_first")))
    status = F.when(~F.col("_valid"), "malformed").when(later, "redelivered").otherwise("valid")
    return joined.withColumn("outcome", status).drop("_valid", "_first")


def ingest_submissions(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Classify and write every submission once, in a folder per ``outcome``; returns the written table.

    ``outcome=valid`` holds the parsed answers, ``outcome=malformed`` is the quarantine.
    """
    configure(spark)
    classify_submissions(rows).write.partitionBy("outcome").parquet(path)
    return spark.read.parquet(path)


def form_submission_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every submission and write the valid ones; ``(id, xform_id, uuid, status)``."""
    root = fresh_location(spark, "form_ingest")
    rows = read_table(spark, base_dir, "logger_instance")
    return ingest_submissions(spark, rows, f"{root}/submissions").select(
        "id", "xform_id", "uuid", F.col("outcome").alias("status"))

