"""Table-valued reshaping of parsed documents: entries, elements, keyed
arrays, leaves, and folding entries back into objects. All are row-local
except ``collect_object``, which groups the entries of one id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import structure as S
from ..functions.json import as_array, as_object, get, quote_ident, quote_str


def explode_object(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """One ``(key, value)`` row per entry of an object; a NULL, empty or non-object value gives none."""
    return (df.selectExpr(*map(quote_ident, keep), f"explode_outer({as_object(quote_ident(column))}) AS (key, value)")
            .where("key IS NOT NULL"))


def explode_array(df: DataFrame, doc: str, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """One ``(position, element)`` row per element of the array at top-level ``key`` (positions from 1)."""
    arr = as_array(get(quote_ident(doc), [key]))
    return (df.selectExpr(*map(quote_ident, keep), f"posexplode_outer({arr}) AS (pos, element)")
            .where("pos IS NOT NULL").withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos"))


def flatten_keyed_array(df: DataFrame, doc: str, title: str, item: str, name: str | None = None) -> DataFrame:
    """Add a map ``title.<item value>.<attribute>`` -> value from an array of objects; later elements win."""
    return df.withColumn(name or title, F.expr(S.keyed_map(get(quote_ident(doc), [title]), title, item)))


def attach_keyed_array(df: DataFrame, doc: str, title: str, item: str, keys: Sequence[str]) -> DataFrame:
    """One text column per flattened key; rows without the array keep NULLs."""
    with_map = flatten_keyed_array(df, doc, title, item, "_keyed")
    cols = [F.expr(f"CAST(try_element_at(_keyed, {quote_str(k)}) AS STRING)").alias(k) for k in keys]
    return with_map.select(*[c for c in df.columns], *cols)


def flatten_leaves(df: DataFrame, id_column: str, doc: str, text: str) -> DataFrame:
    """``(id, path, value)`` for every non-object value below the root, at any depth."""
    return (df.selectExpr(quote_ident(id_column), f"explode_outer({S.leaves(quote_ident(doc), quote_ident(text))}) AS leaf")
            .where("leaf IS NOT NULL")
            .selectExpr(quote_ident(id_column), "leaf.path AS path", "leaf.value AS value"))


def collect_object(df: DataFrame, id_column: str, key: str, value: str, order: str) -> DataFrame:
    """Fold ``(id, key, value)`` rows into one map per id; of repeated keys the greatest ``order`` wins.

    A group holds the entries of one id (one document's worth), never a
    whole table.
    """
    entries = F.struct(F.col(order).alias("o"), F.col(key).alias("k"), F.col(value).alias("v"))
    folded = df.groupBy(id_column).agg(F.array_sort(F.collect_list(entries)).alias("_e"))
    return folded.select(id_column, F.map_from_entries(F.transform("_e", lambda e: F.struct(e["k"], e["v"]))).alias("object"))
