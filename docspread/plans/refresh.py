"""Refreshing all client and event views from a stored catalogue of keys.

A refresh reads only the rows that arrived after the last one, adds their keys
and counts to the catalogue, and names the columns of all views from it. For
events the catalogue holds counts per key. A client's newer row replaces its older
one, so for clients it holds the keys of each row, and the latest row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators import naming as N
from ..operators.views import WideView, publish_views
from ..session import configure, fresh_location
from ..sources import versioned
from ..sources.tables import DocumentSource, client_source, event_source
from . import community as C

VERSION = "server_version"


def new_rows(spark: SparkSession, source: DocumentSource, log: str) -> tuple[DocumentSource, int] | None:
    """The source cut to rows that ``log`` has not absorbed, and their highest version; None if there are none.

    The bounds are literals on a stored column, so the scan skips older files and row groups.
    """
    lower = versioned.last_mark(spark, log)
    pending = source.relation if lower is None else f"(SELECT * FROM {source.relation} WHERE {VERSION} > {lower})"
    upper = spark.sql(f"SELECT max({VERSION}) FROM {pending}").first()[0]
    if upper is None:
        return None
    return source.with_relation(f"(SELECT * FROM {pending} WHERE {VERSION} <= {upper})"), upper


def update_catalogue(spark: SparkSession, client: DocumentSource, event: DocumentSource, root: str) -> None:
    """Add the keys of rows that arrived since the last update to the catalogue under ``root``."""
    for source, log, keys in ((client, "clients", C.client_keys), (event, "events", C.event_counts)):
        found = new_rows(spark, source, f"{root}/{log}")
        if found:
            versioned.append(spark, f"{root}/{log}", keys(spark, found[0]), found[1])


def catalogued_keys(spark: SparkSession, root: str) -> tuple[list[Row], list[Row]]:
    """Keys of current clients, ``section, key, clients``, and of events, ``event_type, section, key, events``."""
    clients, events = [], []
    if versioned.last_mark(spark, f"{root}/clients") is not None:
        rows = versioned.read(spark, f"{root}/clients", merge_schema=False)
        clients = C.count_client_keys(rows.groupBy("id").agg(F.max_by("keys", VERSION).alias("keys"))).collect()
    if versioned.last_mark(spark, f"{root}/events") is not None:
        rows = versioned.read(spark, f"{root}/events", merge_schema=False)
        events = rows.groupBy("event_type", "section", "key").agg(F.sum("events").alias("events")).collect()
    return clients, events


def row_count(view: WideView, clients: int, events: dict[str | None, int]) -> int:
    """Rows of a view, from the number of current clients and of events per type."""
    if view.view in (C.CLIENT_VIEW, C.CLIENT_DETAILED_VIEW):
        return clients
    return sum(events.values()) if view.view == C.EVENT_VIEW else events[view.group]


def refresh_views(spark: SparkSession, client: DocumentSource, event: DocumentSource, root: str,
                  persistent: bool = False, schema: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Bring the key catalogue under ``root`` up to date and republish every client and event view.

    All discovery finishes before any view is replaced. Views of event types
    that no longer occur are left in place. Rows must arrive in ascending
    ``server_version``, as both feeds number them. Returns ``(summary, manifest)``:
    one row per republished view with its column and row counts, and the
    column manifest of every view.
    """
    configure(spark)
    update_catalogue(spark, client, event, root)
    client_keys, event_keys = catalogued_keys(spark, root)
    clients = sum(r["clients"] for r in client_keys if r["section"] == C.ROWS)
    events = {r["event_type"]: r["events"] for r in event_keys if r["section"] == C.ROWS}
    built = C.views_of_keys(spark, client, event, client_keys, event_keys)
    publish_views(spark, built.views, persistent=persistent, schema=schema)
    summary = spark.createDataFrame([(v.view, len(v.columns), row_count(v, clients, events)) for v in built.views],
                                    "view string, column_count int, row_count long")
    return summary, built.manifest.select(*N.MANIFEST_COLUMNS)


def refresh_community_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Republish every client and event view; one row per view with column and row counts."""
    root = fresh_location(spark, "community_keys")
    return refresh_views(spark, client_source(base_dir), event_source(base_dir), root)[0]
