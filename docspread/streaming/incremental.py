"""Keeping event type tables and views current as events arrive.

Both jobs add events to one table per type (``type_tables``) and publish its
view. A key seen for the first time becomes a column, and a type that gains observation keys
stops showing the raw ``obs`` array, exactly as a full rebuild would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, fresh_location
from ..sources import versioned
from ..sources.layout import promote_json_keys
from ..sources.tables import raw_event_source, read_table
from .counts import run_to_end, table_stream
from .type_tables import TypeTables, add_events, keys_of, parsed_events


def refresh_from_feed(spark: SparkSession, feed: DataFrame, root: str, batches: int = 4) -> DataFrame:
    """Apply the event feed to the tables under ``root`` in ascending ``server_version`` batches.

    A run resumes after the last mark. Copies of an event share its
    ``server_version``, so they meet in one batch. Publishes one view per event type; returns the views' cells.
    """
    configure(spark)
    lower = versioned.last_mark(spark, root)
    pending = feed if lower is None else feed.where(F.col("server_version") > F.lit(lower))
    for upper in versioned.batch_bounds(pending, "server_version", batches):
        part = pending.where(F.col("server_version") <= F.lit(upper))
        part = part if lower is None else part.where(F.col("server_version") > F.lit(lower))
        # Copies go before the documents are parsed; brought together first, no task sorts a whole file.
        add_events(spark, root, part.repartition("id").dropDuplicates(["id"]), upper)
        lower = upper
    tables = TypeTables.load(spark, root)
    tables.publish(spark)
    return tables.cells(spark)


def community_incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep event type tables current from the feed in ``server_version`` batches; return their cells."""
    root = fresh_location(spark, "community_incremental_refresh")
    return refresh_from_feed(spark, read_table(spark, base_dir, "core_event"), root)


def event_type_views_query(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str):
    """Start a streaming query that keeps the type tables under ``root`` current; returns the query.

    Ids already seen are dropped by the query's deduplication state, so a
    repeated row changes nothing. A micro-batch is committed with its epoch, and a
    repeated epoch is skipped. The views are then published in ``spark``, which reads no data.
    """
    configure(spark)

    def write(batch: DataFrame, epoch: int) -> None:
        done = versioned.last_mark(spark, root)
        if done is None or epoch > done:
            add_events(batch.sparkSession, root, batch, epoch).publish(spark)

    return (stream.dropDuplicates(["id"]).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def stream_event_type_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the event type views current from events read as a stream; return their cells."""
    root = fresh_location(spark, "stream_event_type_views")
    run_to_end(event_type_views_query(spark, table_stream(spark, base_dir, "core_event"), f"{root}/tables", f"{root}/checkpoint"))
    return TypeTables.load(spark, f"{root}/tables").cells(spark)


def new_keys_query(spark: SparkSession, stream: DataFrame, reports: str, checkpoint: str):
    """Start a streaming query that adds each event type's new keys to the table ``reports``; returns the query.

    The reports are also the memory of what was reported. They grow with the
    number of keys, not of events. A repeated epoch is skipped.
    """
    configure(spark)

    def write(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        done = versioned.last_mark(session, reports)
        if done is not None and epoch <= done:
            return
        found = keys_of(parsed_events(session, batch))
        if done is not None:
            found = found.join(versioned.read(session, reports), ["event_type", "section", "key"], "left_anti")
        versioned.append(session, reports, found, epoch)

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def stream_new_event_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report every document and observation key of an event type once, when it first arrives: ``event_type, section, key, example_id``."""
    root = fresh_location(spark, "stream_new_event_keys")
    run_to_end(new_keys_query(spark, table_stream(spark, base_dir, "core_event"), f"{root}/reports", f"{root}/checkpoint"))
    return versioned.read(spark, f"{root}/reports")


def event_table_layout(spark: SparkSession, base_dir: str, table: str | None = None,
                       buckets: int = 16) -> DataFrame:
    """Write distinct events partitioned by ``event_type`` and bucketed by ``base_entity_id``; read it back."""
    rows = raw_event_source(base_dir).rows_frame(spark).dropDuplicates(["id"])
    return promote_json_keys(spark, rows, "json", {"event_type": ["eventType"], "base_entity_id": ["baseEntityId"]},
                             table, partition_by="event_type", bucket_by="base_entity_id", buckets=buckets).select(
        "id", "date_deleted", "server_version", "event_type", "base_entity_id", "json")
