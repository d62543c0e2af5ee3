"""Client and event views for the community health record feeds.

Sources: ``core_client`` (current row per client id) and ``core_event``
(distinct events). Views:

* ``client_view`` and ``event_view``: regular columns, then one text column
  per top-level key, in binary order.
* ``client_detailed_view``: top-level keys without ``identifiers`` and
  ``attributes``, then the keys of those two sub-objects.
* ``event_<type>_view``: one per event type, with its top-level keys and one
  column per observation field and attribute (``obs.<field>.<attribute>``).
* ``event_Contact Visit detailed_view``: the antenatal contact visit view,
  with the details fields and the keys of JSON embedded in detail strings.

Key discovery reads each table once for all groups and sections; only the
resulting column manifest, which grows with the number of distinct keys,
reaches the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import structure as S
from ..functions.json import as_object, get, get_string, get_text, key_set, quote_ident, quote_str
from ..operators import discover as D
from ..operators import naming as N
from ..operators.views import ViewColumn, WideView, keyed_cells, long_form, manifest_frame, publish_views
from ..session import configure
from ..sources.tables import COMMUNITY_REGULAR, PARSED, DocumentSource, client_source, copies_together, event_source

DOC = PARSED
CONTACT_VISIT = "Contact Visit"
CLIENT_VIEW = "client_view"
EVENT_VIEW = "event_view"
CLIENT_DETAILED_VIEW = "client_detailed_view"
CONTACT_VIEW = "event_Contact Visit detailed_view"
CLIENT_PARENTS = ("identifiers", "attributes")
OBS_TITLE = "obs"
OBS_ITEM = "formSubmissionField"
# Section names and column prefixes of the contact visit view, with the
# details field each one decodes.
EMBEDDED_OBJECTS = (("prev_cntcts", "previous_contacts"), ("attention_f_facts", "attention_flag_facts"))
TASKS_SECTION = "open_t_tasks"
TASKS_FIELD = "open_test_tasks"
TASK_NAME_KEY = "key"
# Section of a catalogue that counts the rows themselves.
ROWS = "rows"
# Details fields copied as text into the contact visit view.
DETAIL_TEXT_FIELDS = ("Contact", "form_submission_ids")


def event_type_view_name(event_type: str) -> str:
    return f"event_{event_type}_view"


def event_relation(source: DocumentSource, maps: tuple[str, ...] = ("obs", "visit")) -> str:
    """Parsed events plus their type, observation map and decoded visit details.

    ``maps`` picks the derived maps to include (``obs``: ``_obs``;
    ``visit``: ``_prev``, ``_aff`` and ``_tasks``); each is built once per
    row, and leaving out the ones a view never reads keeps its SQL short.
    """
    def details(field: str) -> str:
        return get(DOC, ["details", field])

    prev = S.embedded_object(details(EMBEDDED_OBJECTS[0][1]))
    aff = S.embedded_object(details(EMBEDDED_OBJECTS[1][1]))
    tasks = S.named_map(S.embedded_object_list(details(TASKS_FIELD)), TASK_NAME_KEY, TASKS_SECTION)
    derived = [f"{get_string(DOC, ['eventType'])} AS _type"]
    if "obs" in maps:
        derived.append(f"{S.keyed_map(get(DOC, [OBS_TITLE]), OBS_TITLE, OBS_ITEM)} AS _obs")
    if "visit" in maps:
        derived += [f"{prev} AS _prev", f"{aff} AS _aff", f"{tasks} AS _tasks"]
    return f"SELECT p.*, {', '.join(derived)} FROM ({source.parsed_sql()}) p"


def _empty_sections() -> str:
    return "CAST(array() AS ARRAY<STRUCT<section: STRING, key: STRING>>)"


def _event_entries(spark: SparkSession, source: DocumentSource, parts: tuple[str, ...]) -> DataFrame:
    """``event_type, id, server_version, entries`` of every row of ``source``; for ``parts`` see ``event_catalogue``."""
    configure(spark)
    rel = spark.sql(event_relation(source, parts))
    visit = f"_type = {quote_str(CONTACT_VISIT)}"
    if parts == ("visit",):
        rel = rel.where(visit)
    sections = {
        "top": D.section_keys("top", key_set(DOC)),
        "obs": D.section_keys("obs", "map_keys(_obs)"),
        "visit": f"IF({visit}, concat({D.section_keys('prev_cntcts', 'map_keys(_prev)')}, "
                 f"{D.section_keys('attention_f_facts', 'map_keys(_aff)')}, "
                 f"{D.section_keys(TASKS_SECTION, 'map_keys(_tasks)')}), {_empty_sections()})",
        ROWS: D.section_keys(ROWS, "array('')"),
    }
    return rel.selectExpr("_type AS event_type", "id", "server_version", f"concat({', '.join(map(sections.get, parts))}) AS entries")


def event_keys(spark: SparkSession, source: DocumentSource, parts: tuple[str, ...]) -> DataFrame:
    """The distinct ``(event_type, section, key)`` of ``event_catalogue``. Copies of events add none, so they need not be found."""
    rows = _event_entries(spark, replace(source, rows="all"), parts)
    return (rows.selectExpr("event_type", "explode_outer(entries) AS e").where("e IS NOT NULL")
            .select("event_type", "e.section", "e.key").distinct())


def event_catalogue(spark: SparkSession, source: DocumentSource, extra_aggs: list | None = None,
                    parts: tuple[str, ...] = ("top", "obs", "visit")) -> DataFrame:
    """One pass over the events: ``(event_type, section, key, events)``.

    ``parts`` names what to look for: ``top`` gives the section of top-level keys,
    ``obs`` that of flattened observation keys, and ``visit`` the sections ``prev_cntcts``,
    ``attention_f_facts`` and ``open_t_tasks`` of contact visits; ``rows`` gives one entry that every
    event has. Only the asked-for maps are built. ``event_type`` is NULL for events without a string
    type; those only count towards ``event_view``.
    """
    # Copies go before the keys are exploded.
    entries = (_event_entries(spark, copies_together(spark, source), parts).dropDuplicates(["id"])
               .selectExpr("event_type", "id", "server_version", "inline(entries)"))
    aggs = [F.count(F.lit(1)).alias("events")] + list(extra_aggs or [])
    return entries.groupBy("event_type", "section", "key").agg(*aggs)


def event_counts(spark: SparkSession, source: DocumentSource) -> DataFrame:
    """``event_catalogue`` with all of its sections, the number of events included."""
    return event_catalogue(spark, source, parts=("top", "obs", "visit", ROWS))


def client_keys(spark: SparkSession, source: DocumentSource) -> DataFrame:
    """``id, server_version, keys`` of every current client: its top keys and sub-object keys, and one entry that all have."""
    configure(spark)
    sections = [D.section_keys("top", key_set(DOC)), D.section_keys(ROWS, "array('')")] + [
        D.section_keys(p, f"map_keys({as_object(get(DOC, [p]))})") for p in CLIENT_PARENTS
    ]
    return source.values_frame(spark, [("id", "id"), ("server_version", "server_version"),
                                       ("keys", f"concat({', '.join(sections)})")])


def count_client_keys(keys: DataFrame) -> DataFrame:
    """``section, key, clients`` from one row of ``keys`` per client."""
    return keys.selectExpr("inline(keys)").groupBy("section", "key").agg(F.count(F.lit(1)).alias("clients"))


def client_catalogue(spark: SparkSession, source: DocumentSource) -> DataFrame:
    """One pass over current clients: ``(section, key, clients)`` for top keys and sub-object keys."""
    return count_client_keys(client_keys(spark, source)).where(F.col("section") != ROWS)


# ---------------------------------------------------------------- manifests

_SECTION_RANK = {"top": 0, "identifiers": 1, "attributes": 2, "obs": 1, "details": 1,
                 "prev_cntcts": 2, "attention_f_facts": 3, TASKS_SECTION: 4}


def _rank(section: F.Column) -> F.Column:
    expr = F.lit(None).cast("int")
    for name, rank in _SECTION_RANK.items():
        expr = F.when(section == name, F.lit(rank)).otherwise(expr)
    return expr


def _named(entries: DataFrame) -> DataFrame:
    """entries: ``view, section, key`` (key = the column label), plus ``name`` and ``rank``."""
    named = entries.withColumn("name", N.prefix_reserved(F.col("key"), F.col("key"), COMMUNITY_REGULAR))
    return named.withColumn("rank", _rank(F.col("section")))


def _manifest(views: DataFrame, entries: DataFrame) -> DataFrame:
    return N.column_manifest(views, _named(entries), COMMUNITY_REGULAR, [F.col("rank"), F.col("key")])


def client_manifests(clients: DataFrame) -> DataFrame:
    """Manifests of ``client_view`` and ``client_detailed_view`` from the client catalogue."""
    return _manifest(*client_entries(clients))


def client_entries(clients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(views, entries)`` of the two client views from the client catalogue."""
    keys = clients.select("section", "key")
    flat = keys.where("section = 'top'").select(F.lit(CLIENT_VIEW).alias("view"), "section", "key")
    nested_top = keys.where(f"section = 'top' AND key NOT IN ({', '.join(quote_str(p) for p in CLIENT_PARENTS)})")
    nested_sub = keys.where(F.col("section").isin(*CLIENT_PARENTS)).select(
        "section", F.concat(F.col("section"), F.lit("."), F.col("key")).alias("key"))
    nested = nested_top.unionByName(nested_sub).select(F.lit(CLIENT_DETAILED_VIEW).alias("view"), "section", "key")
    entries = flat.unionByName(nested)
    views = keys.limit(1).select(F.explode(F.array(F.lit(CLIENT_VIEW), F.lit(CLIENT_DETAILED_VIEW))).alias("view"))
    return views, entries


def event_manifests(events: DataFrame, include: tuple[str, ...] = ("flat", "types", "visit")) -> DataFrame:
    """Manifests of ``event_view``, every event type view and the contact visit view."""
    return _manifest(*event_entries(events, include))


def event_entries(events: DataFrame, include: tuple[str, ...] = ("flat", "types", "visit")) -> tuple[DataFrame, DataFrame]:
    """``(views, entries)`` of the event views from the event catalogue."""
    parts = []
    views = []
    if "flat" in include:
        flat = events.where("section = 'top'").select(F.lit(EVENT_VIEW).alias("view"), "section", "key").distinct()
        parts.append(flat)
        views.append(flat.select("view").distinct())
    typed = events.where("event_type IS NOT NULL")
    if "types" in include:
        with_obs = typed.where("section = 'obs'").select("event_type").distinct().withColumn("has_obs", F.lit(True))
        type_keys = (
            typed.where("section IN ('top', 'obs')")
            .join(with_obs, "event_type", "left")
            .where("NOT (section = 'top' AND key = 'obs' AND has_obs IS NOT NULL)")
            .select(F.concat(F.lit("event_"), F.col("event_type"), F.lit("_view")).alias("view"), "section", "key")
        )
        parts.append(type_keys)
        views.append(typed.select(F.concat(F.lit("event_"), F.col("event_type"), F.lit("_view")).alias("view")).distinct())
    if "visit" in include:
        visit = typed.where(F.col("event_type") == CONTACT_VISIT)
        top = visit.where("section = 'top' AND key != 'details'").select("section", "key")
        fixed = visit.limit(1).select(F.lit("details").alias("section"),
                                      F.explode(F.array(*[F.lit(k) for k in DETAIL_TEXT_FIELDS])).alias("key"))
        embedded = visit.where(F.col("section").isin("prev_cntcts", "attention_f_facts")).select(
            "section", F.concat(F.col("section"), F.lit("."), F.col("key")).alias("key"))
        tasks = visit.where(F.col("section") == TASKS_SECTION).select("section", "key")
        vparts = top.unionByName(fixed).unionByName(embedded).unionByName(tasks)
        parts.append(vparts.select(F.lit(CONTACT_VIEW).alias("view"), "section", "key"))
        views.append(visit.limit(1).select(F.lit(CONTACT_VIEW).alias("view")))
    entries = parts[0]
    for p in parts[1:]:
        entries = entries.unionByName(p)
    all_views = views[0]
    for v in views[1:]:
        all_views = all_views.unionByName(v)
    return all_views, entries


# ---------------------------------------------------------------- views


def _cell_expr(section: str, key: str) -> str:
    """SQL reading the cell labelled ``key`` of a ``section`` from the client or event relation."""
    if section in CLIENT_PARENTS:
        return get_text(DOC, [section, key[len(section) + 1:]])
    if section == "obs":
        return f"CAST(try_element_at(_obs, {quote_str(key)}) AS STRING)"
    if section == "details":
        return get_text(DOC, ["details", key])
    if section == "prev_cntcts":
        return f"CAST(try_element_at(_prev, {quote_str(key[len(section) + 1:])}) AS STRING)"
    if section == "attention_f_facts":
        return f"CAST(try_element_at(_aff, {quote_str(key[len(section) + 1:])}) AS STRING)"
    if section == TASKS_SECTION:
        return f"CAST(try_element_at(_tasks, {quote_str(key)}) AS STRING)"
    return get_text(DOC, [key])


@dataclass
class CommunityViews:
    """All client and event views of one refresh, with their manifests."""

    client: DocumentSource
    event: DocumentSource
    views: list[WideView]
    manifest: DataFrame

    def by_name(self) -> dict[str, WideView]:
        return {v.view: v for v in self.views}


def _wide_views(manifest_rows: dict[str, list[tuple[str, str | None]]], client: DocumentSource,
                event: DocumentSource) -> list[WideView]:
    # Event views read every stored row and keep one per id (copies are identical).
    raw = replace(event, rows="all") if event is not None else None
    copies = event is not None and event.rows == "distinct"
    flat_rel = raw.parsed_sql() if event is not None else None
    type_rel = event_relation(raw, ("obs",)) if event is not None else None
    visit_rel = event_relation(raw, ("visit",)) if event is not None else None
    out = []
    for view, cols in manifest_rows.items():
        columns = [ViewColumn(name, key, quote_ident(name) if key is None else _cell_expr(section, key), section)
                   for name, key, section in cols]
        if view in (CLIENT_VIEW, CLIENT_DETAILED_VIEW):
            out.append(WideView(view, client.parsed_sql(), columns, "id"))
        elif view == EVENT_VIEW:
            out.append(WideView(view, flat_rel, columns, "id", one_row_per_id=copies))
        elif view == CONTACT_VIEW:
            out.append(WideView(view, visit_rel, columns, "id", where=f"_type = {quote_str(CONTACT_VISIT)}",
                                group=CONTACT_VISIT, one_row_per_id=copies))
        else:
            event_type = view[len("event_"):-len("_view")]
            out.append(WideView(view, type_rel, columns, "id", where=f"_type = {quote_str(event_type)}",
                                group=event_type, one_row_per_id=copies))
    return out


def build_views(spark: SparkSession, client: DocumentSource | None, event: DocumentSource | None,
                include: tuple[str, ...] = ("client", "nested", "flat", "types", "visit")) -> CommunityViews:
    """Discover keys (one pass per table) and build the requested views without publishing them."""
    configure(spark)
    clients, events = [], []
    if client is not None and ({"client", "nested"} & set(include)):
        clients = _collect(client_catalogue(spark, client).select("section", "key"))
    if event is not None and ({"flat", "types", "visit"} & set(include)):
        parts = ("top", *(part for part, view in (("obs", "types"), ("visit", "visit")) if view in include))
        events = _collect(event_keys(spark, event, parts))
    return views_of_keys(spark, client, event, clients, events, include)


def views_of_keys(spark: SparkSession, client: DocumentSource | None, event: DocumentSource | None, client_keys: list,
                  event_keys: list, include: tuple[str, ...] = ("client", "nested", "flat", "types", "visit")) -> CommunityViews:
    """Build the requested views from collected rows of the two key catalogues."""
    wanted = {view for view, part in ((CLIENT_VIEW, "client"), (CLIENT_DETAILED_VIEW, "nested")) if part in include}
    entries = _client_view_entries([r for r in client_keys if r["section"] != ROWS])
    by_view = {view: items for view, items in entries.items() if view in wanted}
    by_view.update(_event_view_entries([r for r in event_keys if r["section"] != ROWS], include))
    built = _wide_views(N.assign_columns(by_view, COMMUNITY_REGULAR, ["rank", "key"]), client, event)
    return CommunityViews(client, event, built, manifest_frame(spark, built))


def _collect(catalogue: DataFrame) -> list:
    """The distinct keys of a catalogue, which the statements of the views name one by one."""
    return catalogue.collect()


def _entry(section: str, key: str) -> dict:
    name = f"json.{key}" if key in COMMUNITY_REGULAR else key
    return {"section": section, "key": key, "name": name, "rank": _SECTION_RANK[section]}


def _client_view_entries(keys: list) -> dict[str, list[dict]]:
    """The entries ``client_entries`` defines, from collected ``(section, key)`` rows."""
    if not keys:
        return {}
    flat = [_entry("top", r["key"]) for r in keys if r["section"] == "top"]
    nested = [_entry("top", r["key"]) for r in keys if r["section"] == "top" and r["key"] not in CLIENT_PARENTS]
    nested += [_entry(r["section"], f"{r['section']}.{r['key']}") for r in keys if r["section"] in CLIENT_PARENTS]
    return {CLIENT_VIEW: flat, CLIENT_DETAILED_VIEW: nested}


def _event_view_entries(keys: list, include: tuple[str, ...]) -> dict[str, list[dict]]:
    """The entries ``event_entries`` defines, from collected ``(event_type, section, key)`` rows."""
    out: dict[str, list[dict]] = {}
    if "flat" in include:
        top = sorted({r["key"] for r in keys if r["section"] == "top"})
        if top:
            out[EVENT_VIEW] = [_entry("top", k) for k in top]
    typed = [r for r in keys if r["event_type"] is not None]
    if "types" in include:
        with_obs = {r["event_type"] for r in typed if r["section"] == "obs"}
        for r in typed:
            items = out.setdefault(event_type_view_name(r["event_type"]), [])
            if r["section"] == "obs" or (r["section"] == "top" and not (r["key"] == "obs" and r["event_type"] in with_obs)):
                items.append(_entry(r["section"], r["key"]))
    if "visit" in include:
        visit = [r for r in typed if r["event_type"] == CONTACT_VISIT]
        if visit:
            items = [_entry("top", r["key"]) for r in visit if r["section"] == "top" and r["key"] != "details"]
            items += [_entry("details", k) for k in DETAIL_TEXT_FIELDS]
            items += [_entry(r["section"], f"{r['section']}.{r['key']}") for r in visit
                      if r["section"] in ("prev_cntcts", "attention_f_facts")]
            items += [_entry(r["section"], r["key"]) for r in visit if r["section"] == TASKS_SECTION]
            out[CONTACT_VIEW] = items
    return out



def event_type_cells(spark: SparkSession, views: list[WideView], event: DocumentSource) -> DataFrame:
    """Long form of all event type views, reading the events once."""
    typed = [v for v in views if v.group is not None and v.view != CONTACT_VIEW]
    entry = "named_struct('section', {s}, 'key', kv.key, 'value', CAST(kv.value AS STRING))"
    entries = (
        f"concat(coalesce(transform(map_entries({as_object(DOC)}), kv -> {entry.format(s=quote_str('top'))}), array()), "
        f"coalesce(transform(map_entries(_obs), kv -> {entry.format(s=quote_str('obs'))}), array()))"
    )
    relation = (f"SELECT id, any_value(_type) AS _type, any_value(entries) AS entries FROM (SELECT id, _type, "
                f"{entries} AS entries FROM ({event_relation(copies_together(spark, event), ('obs',))}) e) k GROUP BY id")
    return keyed_cells(spark, typed, relation, "id", "_type", "entries")


# ---------------------------------------------------------------- jobs over a folder of tables

def _single_view(spark: SparkSession, base_dir: str, include: str, view: str) -> DataFrame:
    client = client_source(base_dir)
    event = event_source(base_dir)
    built = build_views(spark, client, event, include=(include,))
    chosen = [v for v in built.views if v.view == view]
    if not chosen:
        return spark.createDataFrame([], "view string, id bigint, key string, value string")
    publish_views(spark, chosen)
    return long_form(spark, chosen[0])


def client_flat_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ``client_view`` and return its cells as ``(view, id, key, value)``."""
    return _single_view(spark, base_dir, "client", CLIENT_VIEW)


def client_nested_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ``client_detailed_view`` and return its cells."""
    return _single_view(spark, base_dir, "nested", CLIENT_DETAILED_VIEW)


def event_flat_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ``event_view`` and return its cells."""
    return _single_view(spark, base_dir, "flat", EVENT_VIEW)


def contact_visit_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the contact visit view and return its cells."""
    return _single_view(spark, base_dir, "visit", CONTACT_VIEW)


def event_type_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish one view per event type; return the cells of all of them from one pass over the events."""
    event = event_source(base_dir)
    built = build_views(spark, None, event, include=("types",))
    publish_views(spark, built.views)
    return event_type_cells(spark, built.views, event)


def community_view_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered columns of every client and event view: ``(view, position, column, key)``."""
    built = build_views(spark, client_source(base_dir), event_source(base_dir))
    return built.manifest
