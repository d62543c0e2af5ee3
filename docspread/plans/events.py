"""Event-level jobs over the service event feed: selections, extracts, decoded
details, key catalogues and activity reports.

Every job reads the distinct events once and parses each document once; the
reports aggregate with map-side partial aggregation, and ordering per client
entity uses a range-partitioned ranking, because one test entity and one
provider hold a large share of all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import structure as S
from ..functions.json import as_array, as_object, get, get_string, get_text, quote_str
from ..operators import skew
from ..session import configure, ensure_checkpoint_dir
from ..sources.tables import PARSED, event_source, raw_event_source
from . import community as C

DOC = PARSED
VISIT = f"_type = {quote_str(C.CONTACT_VISIT)}"
LATE_AFTER_DAYS = 7


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored event row with ``_doc``, ``_type`` and the decoded observation and detail maps.

    Rows sharing an id are identical copies, so jobs project the few values
    they need first and drop duplicate tuples afterwards: the shuffle that
    removes copies then moves those small tuples, never whole documents.
    """
    configure(spark)
    return spark.sql(C.event_relation(raw_event_source(base_dir)))


def once(rows: DataFrame, *values: str) -> DataFrame:
    """``id`` and the named SQL values of every event; copies are dropped by ``id``, before anything is exploded."""
    return rows.selectExpr("id", *values).dropDuplicates(["id"])


def events_of_type(spark: SparkSession, base_dir: str, event_type: str = C.CONTACT_VISIT) -> DataFrame:
    """Events whose top-level ``eventType`` is exactly ``event_type``, with their regular columns and text."""
    return once(events(spark, base_dir).where(F.col("_type") == F.lit(event_type)),
                "date_deleted", "server_version", "json")


# Keys pulled by ``extract_event_keys`` and their column names.
EVENT_KEYS = (
    ("baseEntityId", "base_entity_id"), ("eventType", "event_type"), ("eventDate", "event_date"),
    ("providerId", "provider_id"), ("locationId", "location_id"), ("formSubmissionId", "form_submission_id"),
    ("entityType", "entity_type"),
)


def extract_event_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text column per listed top-level key, one row per event."""
    return events(spark, base_dir).selectExpr(
        "id", *[f"{get_text(DOC, [k])} AS {c}" for k, c in EVENT_KEYS]).distinct()


VISIT_DETAIL_FIELDS = (
    ("Contact", "contact"), ("form_submission_ids", "form_submission_ids"),
    ("previous_contacts", "previous_contacts"), ("attention_flag_facts", "attention_flag_facts"),
    ("open_test_tasks", "open_test_tasks"),
)


def extract_visit_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed details fields of every contact visit, as text; other details fields are ignored."""
    return events(spark, base_dir).where(VISIT).selectExpr(
        "id", *[f"{get_text(DOC, ['details', k])} AS {c}" for k, c in VISIT_DETAIL_FIELDS]).distinct()


def decode_visit_embedded_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys and values of the JSON objects stored as strings in contact visit details."""
    entries = ", ".join(
        f"coalesce(transform(map_entries({column}), kv -> named_struct('section', {quote_str(section)}, 'key', kv.key, "
        f"'value', CAST(kv.value AS STRING))), array())"
        for section, column in (("prev_cntcts", "_prev"), ("attention_f_facts", "_aff")))
    visits = once(events(spark, base_dir).where(VISIT), f"concat({entries}) AS entries")
    return visits.selectExpr("id", "inline(entries)").where("value IS NOT NULL")


def decode_open_test_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per attribute of each decoded open test task; later tasks win per attribute."""
    objects = S.embedded_object_list(get(DOC, ["details", C.TASKS_FIELD]))
    entries = S.named_entries(objects, C.TASK_NAME_KEY)
    keyed = (f"map_from_entries(transform({entries}, e -> named_struct("
             f"'key', named_struct('task', e.task, 'attribute', e.attribute), 'value', e.value)))")
    return (events(spark, base_dir).where(VISIT)
            .selectExpr("id", f"explode_outer({keyed}) AS (k, v)").where("k IS NOT NULL")
            .selectExpr("id", "k.task AS task", "k.attribute AS attribute", "CAST(v AS STRING) AS value")
            .distinct())


def text_entries(map_sql: str) -> str:
    """Entries of a map of JSON values, as an array of ``(key, value)`` texts."""
    return f"transform(map_entries({map_sql}), kv -> named_struct('key', kv.key, 'value', CAST(kv.value AS STRING)))"


def explode_event_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ``(id, key, value)`` row per top-level entry of every event document."""
    return once(events(spark, base_dir), f"{text_entries(as_object(DOC))} AS entries").selectExpr("id", "inline(entries)")


def explode_event_obs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per object element of each event's ``obs`` array, with its 1-based position."""
    elements = as_array(get(DOC, [C.OBS_TITLE]))
    rows = (f"transform({elements}, (el, i) -> named_struct('position', CAST(i + 1 AS INT), "
            f"'field', {get_text('el', [C.OBS_ITEM])}, "
            f"'values', transform({as_array(get('el', ['values']))}, x -> CAST(x AS STRING)), "
            f"'element', IF({as_object('el')} IS NOT NULL, CAST(el AS STRING), NULL)))")
    return once(events(spark, base_dir), f"{rows} AS elements").selectExpr("id", "inline(elements)").where(
        "element IS NOT NULL")


def flatten_event_obs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's observation map ``obs.<field>.<attribute>`` as ``(id, key, value)`` rows."""
    return once(events(spark, base_dir), f"{text_entries('_obs')} AS entries").selectExpr("id", "inline(entries)")


# ---------------------------------------------------------------- catalogues

def discover_event_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level keys per event type with the number of events holding each."""
    cat = C.event_catalogue(spark, event_source(base_dir), parts=("top",))
    return cat.where("section = 'top' AND event_type IS NOT NULL").select("event_type", "key", "events")


def discover_obs_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened observation keys per event type with the number of events producing each."""
    cat = C.event_catalogue(spark, event_source(base_dir), parts=("obs",))
    return cat.where("section = 'obs' AND event_type IS NOT NULL").select("event_type", "key", "events")


def _visit_keys(cat: DataFrame) -> DataFrame:
    prefix = C.TASKS_SECTION + "."
    visits = cat.where(F.col("event_type") == C.CONTACT_VISIT).where(
        F.col("section").isin("prev_cntcts", "attention_f_facts", C.TASKS_SECTION))
    return visits.select(
        "section",
        F.when(F.col("section") == C.TASKS_SECTION, F.expr(f"substring(key, {len(prefix) + 1})"))
        .otherwise(F.col("key")).alias("key"),
    )


def discover_visit_embedded_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys found inside the JSON strings embedded in contact visit details."""
    return _visit_keys(C.event_catalogue(spark, event_source(base_dir), parts=("visit",)))


def event_key_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each top-level and observation key first and last appeared per event type."""
    first = F.min(F.struct("server_version", "id")).alias("first")
    cat = C.event_catalogue(spark, event_source(base_dir),
                            extra_aggs=[first, F.max("server_version").alias("last_server_version")], parts=("top", "obs"))
    return cat.where("section IN ('top', 'obs') AND event_type IS NOT NULL").select(
        "event_type", "key", F.col("first.server_version").alias("first_server_version"),
        "last_server_version", F.col("first.id").alias("first_id"))


# ---------------------------------------------------------------- reports

def _entity_and_type(df: DataFrame) -> DataFrame:
    """One small row per distinct event: ids, type, entity, date, provider and submission id."""
    return df.selectExpr("id", "server_version", "_type AS event_type",
                         f"{get_string(DOC, ['baseEntityId'])} AS base_entity_id",
                         f"{get_string(DOC, ['eventDate'])} AS event_date",
                         f"{get_string(DOC, ['providerId'])} AS provider_id",
                         f"{get_string(DOC, ['formSubmissionId'])} AS form_submission_id").distinct()


def entity_event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client entity and event type: event count, first and last event date, last server version."""
    rows = _entity_and_type(events(spark, base_dir)).where("base_entity_id IS NOT NULL AND event_type IS NOT NULL")
    return rows.groupBy("base_entity_id", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_date").alias("first_event"),
        F.max("event_date").alias("last_event"), F.max("server_version").alias("last_server_version"))


def event_duplicate_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events sharing a form submission id; ``keep`` marks the earliest stored one."""
    rows = _entity_and_type(events(spark, base_dir)).where("form_submission_id IS NOT NULL").select(
        "form_submission_id", "id", "server_version")
    groups = rows.groupBy("form_submission_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("server_version", "id")).alias("first"))
    dup = groups.where("n >= 2")
    return rows.join(dup, "form_submission_id").select(
        "form_submission_id", "id", "server_version",
        ((F.col("server_version") == F.col("first.server_version")) & (F.col("id") == F.col("first.id"))).alias("keep"))


def _lag_days(server_version: str, event_date: str) -> F.Column:
    at = F.expr(f"try_cast({event_date} AS TIMESTAMP)")
    return (F.col(server_version) - F.unix_millis(at)) / F.lit(86_400_000.0)


def late_event_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that reached the server more than a week after they happened."""
    rows = _entity_and_type(events(spark, base_dir)).withColumn("lag_days", _lag_days("server_version", "event_date"))
    return rows.where(F.col("lag_days") > LATE_AFTER_DAYS).select("id", "event_type", "provider_id", "lag_days")


def provider_monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per health worker and month: events recorded, distinct clients served, events sent late."""
    rows = _entity_and_type(events(spark, base_dir)).withColumn("month", F.substring("event_date", 1, 7))
    rows = rows.where(F.col("provider_id").isNotNull() & F.col("month").rlike(r"^[0-9]{4}-[0-9]{2}$"))
    late = (_lag_days("server_version", "event_date") > LATE_AFTER_DAYS)
    return rows.groupBy("provider_id", "month").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("base_entity_id").alias("clients"),
        F.count(F.when(late, F.lit(1))).alias("late"))


def contact_visit_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number each woman's contact visits by date and flag a recorded contact number that disagrees."""
    visits = events(spark, base_dir).where(VISIT).selectExpr(
        "id", f"{get_string(DOC, ['baseEntityId'])} AS base_entity_id",
        f"{get_string(DOC, ['eventDate'])} AS event_date",
        f"{get_string(DOC, ['details', 'Contact'])} AS contact").where("base_entity_id IS NOT NULL").distinct()
    # An absent date sorts first, as NULL does in ascending order.
    visits = visits.withColumn("_date_order", F.coalesce(F.col("event_date"), F.lit("")))
    visits = visits.withColumn("_has_date", F.col("event_date").isNotNull())
    ranked = skew.rank_within_groups(visits, ["base_entity_id"], ["_has_date", "_date_order", "id"])
    recorded = F.when(F.col("contact").rlike(r"^Contact [0-9]+$"), F.expr("try_cast(regexp_extract(contact, '^Contact ([0-9]+)$', 1) AS INT)"))
    return ranked.select(
        "base_entity_id", "id", "seq", recorded.alias("recorded"),
        (recorded.isNotNull() & (recorded != F.col("seq"))).alias("mismatch"))


def obs_value_type_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count observation value items per event type, field and shape (integer, decimal, date, empty, text)."""
    values = as_array("try_element_at(m, 'values')")
    items = (
        events(spark, base_dir).where("_type IS NOT NULL")
        .selectExpr("id", "_type AS event_type", f"posexplode_outer({S.object_elements(get(DOC, [C.OBS_TITLE]))}) AS (e, m)")
        .where("m IS NOT NULL")
        .selectExpr("id", "e", "event_type", f"CAST(try_element_at(m, {quote_str(C.OBS_ITEM)}) AS STRING) AS field",
                    f"posexplode_outer({values}) AS (i, item)")
        .where("schema_of_variant(item) = 'STRING'")
        .selectExpr("id", "e", "i", "event_type", "field", "trim(CAST(item AS STRING)) AS v")
        .distinct()
    )
    cls = (F.when(F.col("v").rlike(r"^-?[0-9]+$"), "integer")
           .when(F.col("v").rlike(r"^-?[0-9]+\.[0-9]+$"), "decimal")
           .when(F.col("v").rlike(r"^([0-9]{2}-[0-9]{2}-[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})$"), "date")
           .when(F.col("v") == "", "empty").otherwise("text"))
    return items.groupBy("event_type", "field", cls.alias("class")).agg(F.count(F.lit(1)).alias("items"))


# ---------------------------------------------------------------- view profiles

def _type_view_cells(spark: SparkSession, base_dir: str):
    event = event_source(base_dir)
    built = C.build_views(spark, None, event, include=("types",))
    return built.views, C.event_type_cells(spark, built.views, event)


def _view_columns(spark: SparkSession, views) -> DataFrame:
    rows = [(v.view, v.group, c.key) for v in views for c in v.key_columns]
    return spark.createDataFrame(rows, "view string, event_type string, key string")


def event_key_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event type view and column: rows, rows with a value, and their ratio."""
    views, cells = _type_view_cells(spark, base_dir)
    filled = cells.groupBy("view", "key").agg(F.count(F.lit(1)).alias("filled"))
    totals = (events(spark, base_dir).where("_type IS NOT NULL").select("id", F.col("_type").alias("event_type"))
              .distinct().groupBy("event_type").agg(F.count(F.lit(1)).alias("total")))
    columns = _view_columns(spark, views)
    return (columns.join(totals, "event_type").join(filled, ["view", "key"], "left")
            .select("view", "key", "total", F.coalesce("filled", F.lit(0)).alias("filled"))
            .withColumn("fill_rate", F.col("filled") / F.col("total")))


def _sketch_input(column: str) -> F.Column:
    """Value text for an HLL sketch; sketches skip empty strings, so every value gets a one-character prefix."""
    return F.concat(F.lit("v"), F.col(column))


def approx_event_key_cardinality(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct values per event type view column, from mergeable HLL sketches."""
    views, cells = _type_view_cells(spark, base_dir)
    est = cells.groupBy("view", "key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input("value"), lg_k)).alias("distinct_values"))
    columns = _view_columns(spark, views)
    return (columns.join(est, ["view", "key"], "left")
            .select("view", "key", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("double").alias("distinct_values")))


def approx_distinct_entities_per_type(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct client entities per event type and month (HLL sketches)."""
    rows = _entity_and_type(events(spark, base_dir)).where("event_type IS NOT NULL").withColumn(
        "month", F.substring("event_date", 1, 7))
    return rows.groupBy("event_type", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input("base_entity_id"), lg_k)).cast("double").alias("entities"))


def approx_provider_heavy_hitters(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Providers and entities holding at least ``share`` of all events, with their counts."""
    rows = _entity_and_type(events(spark, base_dir))
    dims = rows.select(F.explode(F.array(
        F.struct(F.lit("provider").alias("dimension"), F.col("provider_id").alias("value")),
        F.struct(F.lit("entity").alias("dimension"), F.col("base_entity_id").alias("value")))).alias("d")).select("d.*")
    # One pass: counts per value (NULL included) are written once; every event
    # has one provider value, so their sum is the number of events.
    ensure_checkpoint_dir(spark)
    counts = dims.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("events")).checkpoint()
    total = counts.where("dimension = 'provider'").agg(F.sum("events")).first()[0] or 0
    return counts.where(F.col("value").isNotNull() & (F.col("events") >= F.lit(total * share))).select(
        "dimension", "value", F.col("events").cast("double").alias("events"))

