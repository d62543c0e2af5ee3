"""Column naming: from a key catalogue to the ordered column manifest of each view.

All steps are DataFrame transformations of the catalogue, which holds one row
per discovered key and so grows with the schema, not with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Long group paths are cut to this many characters: the first ``HEAD``, a
# tilde, and the last ``TAIL``.
SHORTEN_OVER = 59
SHORTEN_HEAD = 9
SHORTEN_TAIL = 49
# Unique names of the entries in ``entry``, in order; ignores case.
FREE_NAMES = """aggregate(entry, CAST(array() AS array<string>), (taken, e) -> concat(taken, array(
    IF(exists(taken, t -> lower(t) = lower(e.name)),
       filter(transform(sequence(2, size(taken) + 2), n -> concat(e.name, '_', n)),
              c -> NOT exists(taken, t -> lower(t) = lower(c)))[0],
       e.name))))"""


def shorten_keys(catalogue: DataFrame, key: str = "key", name: str = "name") -> DataFrame:
    """Add ``name``: the shortened form of ``key``."""
    return catalogue.withColumn(name, shorten_key(F.col(key)))


def shorten_key(key: Column) -> Column:
    """A key holding ``/`` and longer than 59 characters becomes head ``~`` tail."""
    long_path = key.contains("/") & (F.length(key) > SHORTEN_OVER)
    short = F.concat(F.substring(key, 1, SHORTEN_HEAD), F.lit("~"), F.right(key, F.lit(SHORTEN_TAIL)))
    return F.when(long_path, short).otherwise(key)


def prefix_reserved(name: Column, key: Column, reserved: Sequence[str]) -> Column:
    """A name equal to a regular column name becomes ``json.<key>``; comparison is exact."""
    return F.when(name.isin(list(reserved)), F.concat(F.lit("json."), key)).otherwise(name)


def prefix_reserved_keys(catalogue: DataFrame, reserved: Sequence[str], key: str = "key",
                         name: str = "name") -> DataFrame:
    """Replace ``name`` by its reserved-prefixed form."""
    return catalogue.withColumn(name, prefix_reserved(F.col(name), F.col(key), reserved))


def column_manifest(views: DataFrame, entries: DataFrame, regular: Sequence[str],
                    order: Sequence[Column]) -> DataFrame:
    """Ordered columns of every view: ``(view, position, column, key)``.

    ``views`` lists the views (column ``view``); ``entries`` holds
    ``view, key, name`` plus whatever ``order`` sorts on within a view.
    Positions start at 1 with the regular columns (key NULL). A name equal,
    ignoring case, to an earlier name of the view gets the first free of
    ``_2``, ``_3`` ... in position order.
    """
    by_view = Window.partitionBy("view").orderBy(*order)
    section = F.col("section") if "section" in entries.columns else F.lit(None).cast("string")
    keyed = entries.select(
        "view",
        (F.row_number().over(by_view) + F.lit(len(regular))).alias("position"),
        F.col("name"),
        F.col("key"),
        section.alias("section"),
    )
    fixed = views.select(
        "view", F.posexplode(F.array(*[F.lit(c) for c in regular])).alias("p", "name")
    ).select(
        "view", (F.col("p") + 1).alias("position"), "name", F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("string").alias("section"),
    )
    named = fixed.unionByName(keyed)
    # Names can only collide with names that are equal but for trailing numbers.
    stem = F.regexp_replace(F.lower("name"), r"(_\d+)+$", "")
    alike = named.groupBy("view", stem.alias("stem")).agg(
        F.array_sort(F.collect_list(F.struct("position", "name", "key", "section"))).alias("entry"))
    return (alike.withColumn("column", F.expr(FREE_NAMES))
            .select("view", F.expr("inline(arrays_zip(entry, column))"))
            .select("view", F.col("entry.position").cast("int").alias("position"), "column", "entry.key", "entry.section"))


MANIFEST_COLUMNS = ("view", "position", "column", "key")


def collect_columns(views: DataFrame, entries: DataFrame, regular: Sequence[str], order: Sequence[str],
                    extra: Sequence[str] = ()) -> dict[str, list[tuple]]:
    """The same manifest as ``column_manifest``, named on the driver from one collect.

    ``entries`` holds ``view, key, name, section`` and the ``order`` columns.
    View and entry rows grow with the number of distinct keys, which the
    statements of the views have to name anyway; naming them in
    Python spares the window shuffles that tiny inputs do not need.
    Returns ``{view: [(column, key, section, *extra), ...]}`` in position order.
    """
    fields = list(dict.fromkeys(["key", "name", "section", *order, *extra]))
    marks = views.select("view", F.lit(True).alias("_view_only"))
    rows_df = entries.select("view", *fields, F.lit(False).alias("_view_only"))
    rows = marks.unionByName(rows_df, allowMissingColumns=True).collect()
    by_view: dict[str, list] = {}
    for r in rows:
        items = by_view.setdefault(r["view"], [])
        if not r["_view_only"]:
            items.append(r)
    return assign_columns(by_view, regular, order, extra)


def assign_columns(by_view: dict[str, list], regular: Sequence[str], order: Sequence[str],
                   extra: Sequence[str] = ()) -> dict[str, list[tuple]]:
    """Order each view's entries (mappings with ``key``, ``name``, ``section``) and name its columns."""
    out = {}
    for view in sorted(by_view):
        items = sorted(by_view[view], key=lambda r: tuple(r[c] for c in order))
        names = dedupe_names(list(regular) + [r["name"] for r in items])
        cols = [(n, None, None, *[None for _ in extra]) for n in names[: len(regular)]]
        cols += [(n, r["key"], r["section"], *[r[c] for c in extra]) for n, r in zip(names[len(regular):], items)]
        out[view] = cols
    return out


def dedupe_names(names: Sequence[str]) -> list[str]:
    """A name equal, ignoring case, to an earlier one gets the first free of ``_2``, ``_3`` ..."""
    taken: set[str] = set()
    next_number: dict[str, int] = {}
    out = []
    for name in names:
        unique, number = name, next_number.get(name.lower(), 2)
        while unique.lower() in taken:
            unique, number = f"{name}_{number}", number + 1
        next_number[name.lower()] = number
        taken.add(unique.lower())
        out.append(unique)
    return out
