"""Wide views over a document relation, their publication and their long form.

A ``WideView`` is a list of named SQL expressions over a parsed relation plus
an optional row predicate. It renders to one ``SELECT``, which backs the lazy
DataFrame, the temporary view and the persistent view alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import quote_ident, quote_str
from ..session import configure
from .naming import dedupe_names

LONG_SCHEMA = "view string, {id} {id_type}, key string, value string"


@dataclass(frozen=True)
class ViewColumn:
    """One output column: its name, the key label it shows (None for regular columns), its SQL and, if nested, its path."""

    name: str
    key: str | None
    expr: str
    section: str | None = None
    path: tuple[str, ...] | None = None


@dataclass
class WideView:
    """A view named ``view`` selecting ``columns`` from ``relation`` where ``where`` holds."""

    view: str
    relation: str
    columns: list[ViewColumn]
    id_column: str
    where: str | None = None
    group: object = None
    registered: str | None = field(default=None)
    one_row_per_id: bool = False

    def select_sql(self) -> str:
        """The view's SELECT.

        With ``one_row_per_id`` the relation may hold identical copies of a
        row; the view groups by the id column and reads every other column
        with ``any_value``. A query reading a few columns then aggregates and
        shuffles only those, because unused aggregates are pruned.
        """
        if self.one_row_per_id:
            select = ", ".join(
                f"{c.expr} AS {quote_ident(c.name)}" if c.name == self.id_column
                else f"any_value({c.expr}) AS {quote_ident(c.name)}" for c in self.columns)
        else:
            select = ", ".join(f"{c.expr} AS {quote_ident(c.name)}" for c in self.columns)
        sql = f"SELECT {select} FROM ({self.relation}) src"
        if self.where:
            sql += f" WHERE {self.where}"
        if self.one_row_per_id:
            sql += f" GROUP BY {quote_ident(self.id_column)}"
        return sql

    def frame(self, spark: SparkSession) -> DataFrame:
        configure(spark)
        if self.registered:
            return spark.table(quote_ident(self.registered))
        return spark.sql(self.select_sql())

    def manifest(self) -> list[tuple[str, int, str, str | None]]:
        return [(self.view, i + 1, c.name, c.key) for i, c in enumerate(self.columns)]

    @property
    def key_columns(self) -> list[ViewColumn]:
        return [c for c in self.columns if c.key is not None]


# Manifests of at most this many rows, some 10 MB, are broadcast.
BROADCAST_ROWS = 100_000


def catalog_name(view: str) -> str:
    """A session-catalog name for a view: lower case ``[a-z0-9_]``."""
    return re.sub(r"[^a-z0-9_]", "_", view.lower())


def unique_catalog_names(views: Iterable[str]) -> dict[str, str]:
    """Catalog names for several views, suffixed where two would collide."""
    views = list(views)
    return dict(zip(views, dedupe_names([catalog_name(view) for view in views])))


def publish_view(spark: SparkSession, view: WideView, name: str | None = None,
                 schema: str | None = None, persistent: bool = False) -> str:
    """Create or replace a view for ``view``; returns the qualified name used.

    Temporary views live in the session. Persistent views are stored in the
    catalog as SQL text, so they can only read catalog tables or paths, never
    temporary views, and need ``schema`` to exist.
    """
    configure(spark)
    name = name or catalog_name(view.view)
    if persistent:
        target_schema = schema or "generated_views"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_ident(target_schema)}")
        qualified = f"{quote_ident(target_schema)}.{quote_ident(name)}"
        spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {view.select_sql()}")
        return f"{target_schema}.{name}"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote_ident(name)} AS {view.select_sql()}")
    view.registered = name
    return name


def publish_views(spark: SparkSession, views: Sequence[WideView], **kwargs) -> dict[str, str]:
    """Publish several views under unique catalog names; ``{view: name}``.

    Spark checks the statements of all views before the first view is replaced,
    so if one of them is refused, every old view stays in place.
    """
    configure(spark)
    names = unique_catalog_names(v.view for v in views)
    for view in views:
        spark.sql(view.select_sql())
    return {v.view: publish_view(spark, v, name=names[v.view], **kwargs) for v in views}


def _cells(columns: Sequence[ViewColumn]) -> str:
    parts = ", ".join(f"named_struct('key', {quote_str(c.key)}, 'value', CAST({quote_ident(c.name)} AS STRING))"
                      for c in columns)
    return f"array({parts})"


def long_form(spark: SparkSession, view: WideView) -> DataFrame:
    """Cells of a view as ``(view, id, key, value)`` rows; NULL cells are left out."""
    df = view.frame(spark)
    id_type = df.schema[view.id_column].dataType.simpleString()
    if not view.key_columns:
        return spark.createDataFrame([], LONG_SCHEMA.format(id=view.id_column, id_type=id_type))
    return (
        df.selectExpr(f"{quote_str(view.view)} AS view", quote_ident(view.id_column),
                      f"inline({_cells(view.key_columns)})")
        .where(F.col("value").isNotNull())
    )


def keyed_cells(spark: SparkSession, views: Sequence[WideView], relation: str, id_column: str,
                group_expr: str, entries_sql: str, group_type: str = "string",
                id_type: str = "bigint") -> DataFrame:
    """Cells of many views over one relation in a single pass, without a wide projection.

    Each row emits its ``(section, key, value)`` entries (``entries_sql`` is
    an ``array<struct<section, key, value>>``); an inner join with the
    column manifest of the row's group keeps those that are view columns.
    The manifest holds one row per view column. Up to ``BROADCAST_ROWS`` it is
    broadcast, so the cells do not shuffle; a larger one is joined by shuffle.
    Every view must have ``group`` set to the value ``group_expr`` yields
    for its rows.
    """
    configure(spark)
    schema = f"group_value {group_type}, section string, key string, view string"
    rows = [(v.group, c.section, c.key, v.view) for v in views for c in v.key_columns]
    if not rows:
        return spark.createDataFrame([], LONG_SCHEMA.format(id=id_column, id_type=id_type))
    manifest = spark.createDataFrame(rows, schema)
    if len(rows) <= BROADCAST_ROWS:
        manifest = F.broadcast(manifest)
    cells = spark.sql(
        f"SELECT {group_expr} AS group_value, {quote_ident(id_column)}, explode_outer({entries_sql}) AS e "
        f"FROM ({relation}) src"
    ).where("e IS NOT NULL").selectExpr("group_value", quote_ident(id_column), "e.section AS section", "e.key AS key",
                 "e.value AS value").where("value IS NOT NULL AND group_value IS NOT NULL")
    return (cells.join(manifest, ["group_value", "section", "key"])
            .select("view", id_column, "key", "value"))



def manifest_frame(spark: SparkSession, views: Sequence[WideView]) -> DataFrame:
    """Manifest rows ``(view, position, column, key)`` of already built views."""
    schema = T.StructType([
        T.StructField("view", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("column", T.StringType()), T.StructField("key", T.StringType()),
    ])
    rows = [r for v in views for r in v.manifest()]
    return spark.createDataFrame(rows, schema)
