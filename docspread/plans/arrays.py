"""Child tables of the arrays inside resource documents.

Codings, names, contacts and questionnaire items sit in arrays, which wide
views show as text. Here every array, at any depth, becomes a table of its own
with a record per element. A record has its version's ``pid`` and the positions of
the elements around it, so it joins to its parent record by all but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import structure as S
from ..functions.json import as_array, as_object, quote_ident, quote_str
from ..operators.naming import assign_columns
from ..operators.views import ViewColumn, WideView, publish_views
from ..session import fresh_location
from ..sources.tables import PARSED, DocumentSource, frame_relation, resource_source

REGULAR = ("pid", "positions")
# Column of records that are plain values rather than objects.
PLAIN = "value"


def array_records(spark: SparkSession, source: DocumentSource) -> DataFrame:
    """One row per array element: ``res_type, pid, array_path, positions, cells``.

    ``cells`` are the values inside the element that are neither objects nor
    arrays, with their key paths; the path is empty if the element is such a value itself. JSON
    nulls give no cell. All of it happens within the document's row.
    """
    elements = source.parsed_frame(spark).where(f"{as_object(PARSED)} IS NOT NULL").selectExpr(
        "res_type", "pid", f"inline_outer({S.array_elements(PARSED, quote_ident(source.doc))})").where("positions IS NOT NULL")
    own = "array(named_struct('path', CAST(array() AS ARRAY<STRING>), 'value', value))"
    leaves = f"IF({as_object('value')} IS NULL, {own}, {S.leaves('value', 'CAST(value AS STRING)')})"
    cells = (f"transform(filter({leaves}, l -> {as_array('l.value')} IS NULL AND CAST(l.value AS STRING) IS NOT NULL), "
             f"l -> named_struct('path', l.path, 'value', CAST(l.value AS STRING)))")
    return elements.selectExpr("res_type", "pid", "array_path", "positions", f"{cells} AS cells")


def write_array_tables(records: DataFrame, folder: str) -> DataFrame:
    """Write one table per resource type and array path, each in a folder ``child_table=<digest>``; read them back."""
    table = F.sha1(F.to_json(F.struct("res_type", "array_path")))
    records.withColumn("child_table", table).hint("rebalance", "child_table").write.partitionBy("child_table").parquet(folder)
    return records.sparkSession.read.schema(records.schema.add("child_table", "string")).parquet(folder)


def array_views(tables: DataFrame) -> list[WideView]:
    """A view per child table, named ``<type>.<array path>``, with a text column for each path its cells have."""
    columns = (tables.select("child_table", "res_type", "array_path", F.explode_outer("cells.path").alias("path"))
               .distinct().orderBy("res_type", "array_path", "path").collect())
    relation, names, entries = frame_relation(tables, "array_tables"), {}, {}
    for r in columns:
        names[r.child_table] = ".".join([r.res_type, *r.array_path])
        listed = entries.setdefault(r.child_table, [])
        if r.path is not None:
            key = ".".join(r.path) or PLAIN
            listed.append({"key": key, "name": key, "section": "cell", "path": tuple(r.path)})
    views = []
    for table, found in assign_columns(entries, REGULAR, ["key", "path"], ["path"]).items():
        shown = []
        for name, key, section, path in found:
            wanted = f"CAST(array({', '.join(map(quote_str, path or ()))}) AS ARRAY<STRING>)"
            value = f"get(filter(cells, c -> c.path = {wanted}), 0).value"
            shown.append(ViewColumn(name, key, quote_ident(name) if key is None else value, section, path))
        views.append(WideView(names[table], relation, shown, "pid", where=f"child_table = {quote_str(table)}",
                              group=table))
    return views


def fhir_array_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and publish a child table for every array of resource documents; return the cells of all of them."""
    folder = fresh_location(spark, "array_tables")
    tables = write_array_tables(array_records(spark, resource_source(base_dir)), folder)
    publish_views(spark, array_views(tables))
    return tables.selectExpr("res_type", "pid", "array_path", "positions", "inline(cells)")
