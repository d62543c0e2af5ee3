"""Schema discovery: which keys occur in the data, per group, in one pass.

Each function takes a parsed relation (a DataFrame with the VARIANT column
``_doc``) and returns a key catalogue DataFrame. The catalogue covers every
group at once, so discovery costs one scan and one small shuffle of
``(group, section, key)`` tuples whatever the number of groups; map-side
partial aggregation collapses the tuples before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import structure as S
from ..functions.json import as_object, get, key_set, quote_str
from ..sources.tables import PARSED

DOC = PARSED


def section_keys(section: str, keys_sql: str) -> str:
    """``array<struct<section, key>>`` naming every key of ``keys_sql`` (an array of strings)."""
    return (
        f"transform(coalesce({keys_sql}, CAST(array() AS ARRAY<STRING>)), "
        f"k -> named_struct('section', {quote_str(section)}, 'key', k))"
    )


def catalogue(parsed: DataFrame, group_sql: str | None, sections: Sequence[str],
              where: str | None = None) -> DataFrame:
    """Count rows holding each ``(group, section, key)``.

    ``sections`` are SQL arrays built with ``section_keys``; each row's keys
    within one section must be distinct, as map keys are, so the count is the
    number of rows holding the key.
    """
    group = group_sql if group_sql is not None else "CAST(NULL AS STRING)"
    entries = f"explode_outer(concat({', '.join(sections)}))" if len(sections) > 1 else f"explode_outer({sections[0]})"
    df = parsed if where is None else parsed.where(where)
    return (
        df.selectExpr(f"{group} AS group_value", f"{entries} AS e").where("e IS NOT NULL")
        .groupBy("group_value", F.col("e.section").alias("section"), F.col("e.key").alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def list_groups(parsed: DataFrame, group_sql: str, where: str | None = None) -> DataFrame:
    """Distinct non-NULL values of a discriminator, sorted."""
    df = parsed if where is None else parsed.where(where)
    return (df.selectExpr(f"{group_sql} AS group_value").where("group_value IS NOT NULL")
            .distinct().orderBy("group_value"))


def discover_keys(parsed: DataFrame, group_sql: str | None = None) -> DataFrame:
    """Top-level keys of every object document: ``(group_value, section='top', key, rows)``."""
    return catalogue(parsed, group_sql, [section_keys("top", key_set(DOC))])


def discover_nested_keys(parsed: DataFrame, parents: Sequence[str], group_sql: str | None = None,
                         embedded: bool = False) -> DataFrame:
    """Keys of named sub-objects; section is the parent name.

    With ``embedded`` the parent is a JSON string that holds the object.
    """
    sections = []
    for parent in parents:
        node = get(DOC, [parent])
        obj = S.embedded_object(node) if embedded else as_object(node)
        sections.append(section_keys(parent, f"map_keys({obj})"))
    return catalogue(parsed, group_sql, sections)


def discover_array_keys(parsed: DataFrame, title: str, item: str, group_sql: str | None = None) -> DataFrame:
    """Keys that flattening the keyed array ``title`` produces (``title.<item>.<attr>``)."""
    keyed = S.keyed_map(get(DOC, [title]), title, item)
    return catalogue(parsed, group_sql, [section_keys(title, f"map_keys({keyed})")])


def discover_leaf_paths(parsed: DataFrame, text_col: str, group_sql: str | None = None) -> DataFrame:
    """Distinct leaf paths with the number of rows holding each: ``(group_value, path, label, rows)``.

    A row holds each path at most once, because object keys are unique.
    """
    group = group_sql if group_sql is not None else "CAST(NULL AS STRING)"
    return (
        parsed.selectExpr(f"{group} AS group_value", f"explode_outer({S.leaves(DOC, text_col)}) AS leaf")
        .where("leaf IS NOT NULL")
        .groupBy("group_value", F.col("leaf.path").alias("path"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("label", F.array_join("path", "."))
    )
