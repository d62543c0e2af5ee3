"""Client-record jobs: current state, sub-object catalogues and extracts,
duplicate registrations, family groups and event enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import as_array, get, get_string, get_text, parse
from ..operators import graph, skew
from ..session import configure, fresh_location
from ..sources import versioned
from ..sources.layout import promote_json_keys
from ..sources.tables import PARSED, client_source, read_table
from . import community as C
from ..operators.views import long_form
from .events import events
from ..streaming.counts import run_to_end, table_stream

DOC = PARSED
CURRENT_COLUMNS = ("id", "server_version", "date_deleted", "is_deleted", "base_entity_id", "json")


def current_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest row of every client id, parsed (``_doc``)."""
    return client_source(base_dir).parsed_frame(spark)


def current_values(spark: SparkSession, base_dir: str, exprs: list[tuple[str, str]]) -> DataFrame:
    """Named values of the latest row of every client id; only these values are shuffled."""
    return client_source(base_dir).values_frame(spark, exprs)


def _current_state(rows: DataFrame) -> DataFrame:
    """Latest row per id of a client feed, with the promoted entity id."""
    latest = rows.groupBy("id").agg(F.max_by(F.struct("id", "date_deleted", "server_version", "json"),
                                              "server_version").alias("r")).select("r.*")
    return latest.selectExpr(
        "id", "server_version", "date_deleted", "date_deleted IS NOT NULL AS is_deleted",
        f"{get_string(parse('json'), ['baseEntityId'])} AS base_entity_id", "json")


def client_stream_query(stream: DataFrame, out: str, checkpoint: str):
    """Start a streaming query that adds each micro-batch of the client feed to ``out``; returns the query.

    A replayed batch rewrites its own folder. The latest row per id over all folders
    is the client table, whatever order the rows arrived in.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        rows = batch.select("id", "date_deleted", "server_version", "json").dropDuplicates(["id", "server_version"])
        rows.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def stream_client_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest row of every client id, from the client feed read as a stream."""
    configure(spark)
    root = fresh_location(spark, "stream_client_current_state")
    run_to_end(client_stream_query(table_stream(spark, base_dir, "core_client"), f"{root}/rows", f"{root}/checkpoint"))
    return _current_state(spark.read.parquet(f"{root}/rows")).select(*CURRENT_COLUMNS)


def merge_client_feed(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Upsert one batch of feed rows into the current-state table at ``target``.

    Rows at or below the last applied ``server_version`` are skipped, so
    re-running a batch, or an older one, changes nothing; a stopped run
    resumes after the last committed mark. The table is written merge-on-read:
    each batch appends its rows as one committed version, and reading keeps
    the newest row per id, so a batch costs time in proportion to its own
    size rather than the table's.
    """
    configure(spark)
    mark = versioned.last_mark(spark, target)
    batch = feed if mark is None else feed.where(F.col("server_version") > F.lit(mark))
    batch = batch.select("id", "date_deleted", "server_version", "json")
    top = batch.agg(F.max("server_version")).first()[0]
    if top is not None:
        versioned.append(spark, target, batch, mark=int(top))
    return read_client_state(spark, target)


def read_client_state(spark: SparkSession, target: str) -> DataFrame:
    """Current state from every committed batch of ``target``."""
    return _current_state(versioned.read(spark, target)).select(*CURRENT_COLUMNS)


def client_current_state(spark: SparkSession, base_dir: str, batches: int = 3) -> DataFrame:
    """Merge the client export feed into a current-state table, one ``server_version`` range at a time."""
    configure(spark)
    target = fresh_location(spark, "client_current_state")
    feed = read_table(spark, base_dir, "core_client")
    bounds = versioned.batch_bounds(feed, "server_version", batches)
    result = None
    for upper in bounds:
        result = merge_client_feed(spark, feed.where(F.col("server_version") <= F.lit(upper)), target)
    return result if result is not None else _current_state(feed).select(*CURRENT_COLUMNS)


def discover_client_sub_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys used inside ``identifiers`` and ``attributes`` of current clients, with client counts."""
    cat = C.client_catalogue(spark, client_source(base_dir))
    return cat.where(F.col("section").isin(*C.CLIENT_PARENTS)).select(
        F.col("section").alias("parent"), "key", "clients")


# Sub-object keys pulled by ``extract_client_sub_keys`` and their column names.
CLIENT_SUB_KEYS = (
    ("identifiers", "registry_id", "registry_id"), ("identifiers", "ANC_ID", "anc_id"),
    ("attributes", "age", "age"), ("attributes", "edd", "edd"), ("attributes", "phone_number", "phone_number"),
)


def extract_client_sub_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Given identifier and attribute keys of current clients as text columns."""
    return current_values(spark, base_dir, [("id", "id")] + [(c, get_text(DOC, [p, k])) for p, k, c in CLIENT_SUB_KEYS])


def client_duplicate_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base entity ids held by several current client rows, ranked by server version then id."""
    rows = current_values(spark, base_dir, [
        ("base_entity_id", get_string(DOC, ["baseEntityId"])), ("id", "id"), ("server_version", "server_version"),
    ]).where("base_entity_id IS NOT NULL")
    shared = rows.groupBy("base_entity_id").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("base_entity_id")
    dup = rows.join(shared, "base_entity_id")
    ranked = skew.rank_within_groups(dup, ["base_entity_id"], ["server_version", "id"], name="rank")
    return ranked.select("base_entity_id", "id", "rank")


def client_event_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with the name, gender and birth date of its current client record(s).

    One entity holds a large share of all events, so the join salts that
    entity's events over several tasks instead of sending them to one.
    """
    ev = events(spark, base_dir).selectExpr(
        "id", "_type AS event_type", f"{get_string(DOC, ['baseEntityId'])} AS base_entity_id").distinct()
    clients = current_values(spark, base_dir, [
        ("base_entity_id", get_string(DOC, ["baseEntityId"])), ("client_id", "id"),
        ("first_name", get_text(DOC, ["firstName"])), ("gender", get_text(DOC, ["gender"])),
        ("birthdate", get_text(DOC, ["birthdate"])), ("deleted", "date_deleted IS NOT NULL"),
    ]).where("base_entity_id IS NOT NULL AND NOT deleted").drop("deleted")
    joined = skew.salted_left_join(ev, clients, "base_entity_id", salt_of=["id"])
    return joined.select("id", "event_type", "client_id", "first_name", "gender", "birthdate")


def client_family_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected family groups over ``relationships.family`` links, named by their least entity id."""
    family = as_array(get(DOC, ["relationships", "family"]))
    nodes = current_values(spark, base_dir, [("node", get_string(DOC, ["baseEntityId"]))]).where("node IS NOT NULL")
    linked = current_values(spark, base_dir, [
        ("src", get_string(DOC, ["baseEntityId"])),
        ("family", f"transform({family}, x -> CASE WHEN schema_of_variant(x) = 'STRING' THEN CAST(x AS STRING) END)"),
    ])
    links = linked.selectExpr("src", "explode_outer(family) AS dst").where("src IS NOT NULL AND dst IS NOT NULL")
    labels = graph.connected_components(spark, nodes, links)
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "group_id").select(F.col("node").alias("base_entity_id"), "group_id", "size")


def client_table_layout(spark: SparkSession, base_dir: str, table: str | None = None,
                        buckets: int = 16) -> DataFrame:
    """Write current clients with ``base_entity_id`` promoted, bucketed and sorted on it; read it back."""
    rows = client_source(base_dir).rows_frame(spark)
    return promote_json_keys(spark, rows, "json", {"base_entity_id": ["baseEntityId"]}, table,
                             bucket_by="base_entity_id", buckets=buckets).select(
        "id", "date_deleted", "server_version", "base_entity_id", "json")


def client_key_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of ``client_view`` and ``client_detailed_view``: current clients, those with a value, and the share.

    Shows which registration fields are used. Columns come from the views'
    manifest, so a key present only as JSON null gets a zero row.
    """
    built = C.build_views(spark, client_source(base_dir), None, include=("client", "nested"))
    columns = spark.createDataFrame([(v.view, c.key) for v in built.views for c in v.key_columns],
                                    "view string, key string")
    cells = None
    for view in built.views:
        part = long_form(spark, view)
        cells = part if cells is None else cells.unionByName(part)
    filled = cells.groupBy("view", "key").agg(F.count(F.lit(1)).alias("filled"))
    total = client_source(base_dir).rows_frame(spark).count()
    return (columns.join(filled, ["view", "key"], "left")
            .select("view", "key", F.lit(total).cast("bigint").alias("total"),
                    F.coalesce("filled", F.lit(0)).alias("filled"))
            .withColumn("fill_rate", F.col("filled") / F.col("total")))
