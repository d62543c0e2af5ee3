"""Views of questionnaire responses: a row per response, a column per question.

Questions sit in items, which nest in other items and in answers to any depth
and may repeat. A question's column lists all of its answers in document order.
Responses are parsed once and stored, and the views read that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import as_array, as_object, get, get_string, quote_ident, quote_str
from ..operators.naming import assign_columns
from ..operators.views import ViewColumn, WideView, publish_views
from ..session import fresh_location
from ..sources.tables import PARSED, RESOURCE_REGULAR, DocumentSource, frame_relation, resource_source

ITEMS = "ARRAY<STRUCT<at: ARRAY<INT>, item: VARIANT>>"


def _items(array_v: str, at: str) -> str:
    """The objects of an item array, each with its place below ``at``."""
    return (f"filter(transform(coalesce({as_array(array_v)}, CAST(array() AS ARRAY<VARIANT>)), (x, j) -> named_struct("
            f"'at', concat({at}, array(j)), 'item', x)), n -> {as_object('n.item')} IS NOT NULL)")


def answered_items(v_sql: str, text_sql: str) -> str:
    """Every item of a response in document order: ``array<struct<at, link_id, answers: array<string>>>``.

    An item's place is a list of positions that starts with its parent's, so the order of places puts an item
    before those below it. Items in answers come before the item's own items.
    """
    in_answers = (f"flatten(transform(coalesce({as_array(get('e.item', ['answer']))}, CAST(array() AS ARRAY<VARIANT>)), "
                  f"(a, i) -> {_items(get('a', ['item']), 'concat(e.at, array(0, i))')}))")
    below = f"concat({in_answers}, {_items(get('e.item', ['item']), 'concat(e.at, array(1, 0))')})"
    steps = f"greatest(1, length({text_sql}) - length(replace({text_sql}, '{{', '')))"
    found = (f"aggregate(sequence(1, {steps}), named_struct('done', CAST(array() AS {ITEMS}), "
             f"'pending', {_items(get(v_sql, ['item']), 'CAST(array() AS ARRAY<INT>)')}), "
             f"(acc, i) -> IF(size(acc.pending) = 0, acc, named_struct('done', concat(acc.done, acc.pending), "
             f"'pending', flatten(transform(acc.pending, e -> {below})))), acc -> acc.done)")
    given = f"map_filter({as_object('a')}, (k, v) -> startswith(k, 'value') AND schema_of_variant(v) != 'VOID')"
    texts = (f"filter(transform(coalesce({as_array(get('n.item', ['answer']))}, CAST(array() AS ARRAY<VARIANT>)), "
             f"a -> CAST(transform(array({given}), m -> try_element_at(m, array_min(map_keys(m))))[0] AS STRING)), t -> t IS NOT NULL)")
    return (f"array_sort(transform({found}, n -> named_struct('at', n.at, 'link_id', {get_string('n.item', ['linkId'])}, "
            f"'answers', {texts})))")


def store_responses(spark: SparkSession, source: DocumentSource, folder: str) -> DataFrame:
    """Write the regular columns, ``_questionnaire`` and ``_items`` of all responses that are one JSON object; read them back.

    Sorted by questionnaire, so a view of one skips the row groups of the others.
    """
    responses = source.parsed_frame(spark).where(f"res_type = 'QuestionnaireResponse' AND {as_object(PARSED)} IS NOT NULL")
    stored = responses.selectExpr(*map(quote_ident, RESOURCE_REGULAR), f"{get_string(PARSED, ['questionnaire'])} AS _questionnaire",
                                  f"{answered_items(PARSED, quote_ident(source.doc))} AS _items")
    stored.hint("rebalance", "_questionnaire").sortWithinPartitions("_questionnaire").write.parquet(folder)
    return spark.read.schema(stored.schema).parquet(folder)


def response_views(responses: DataFrame) -> list[WideView]:
    """Build (without publishing) a view per questionnaire over stored responses; those that name none share one.

    Each question's column is an array of texts, NULL without an answer. The columns are
    found in one pass, in which responses with the same questions count once.
    """
    relation, entries = frame_relation(responses, "questionnaire_responses"), {}
    asked = (responses.selectExpr("_questionnaire AS questionnaire", "array_sort(array_distinct(_items.link_id)) AS ids").distinct()
             .select("questionnaire", F.explode_outer("ids").alias("link_id")).distinct())
    for r in asked.collect():
        listed = entries.setdefault(r.questionnaire, [])
        if r.link_id is not None:
            listed.append({"key": r.link_id, "name": r.link_id, "section": "item"})
    views = []
    for questionnaire, found in sorted(entries.items(), key=lambda e: (e[0] is not None, e[0])):
        view = f"questionnaire_{'unnamed' if questionnaire is None else questionnaire}_view"
        columns = []
        for name, key, section in assign_columns({view: found}, RESOURCE_REGULAR, ["key"])[view]:
            answers = f"flatten(transform(filter(_items, i -> i.link_id = {quote_str(key or '')}), i -> i.answers))"
            shown = f"transform(array({answers}), a -> IF(size(a) = 0, NULL, a))[0]"
            columns.append(ViewColumn(name, key, quote_ident(name) if key is None else shown, section))
        same = f"_questionnaire <=> {'NULL' if questionnaire is None else quote_str(questionnaire)}"
        views.append(WideView(view, relation, columns, "pid", where=same, group=questionnaire))
    return views


def questionnaire_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all responses, publish a view per questionnaire, and return ``questionnaire, pid, link_id, answers``."""
    responses = store_responses(spark, resource_source(base_dir), fresh_location(spark, "questionnaire_responses"))
    publish_views(spark, response_views(responses))
    items = responses.selectExpr("_questionnaire AS questionnaire", "pid", "inline(_items)")
    grouped = items.where("link_id IS NOT NULL AND size(answers) > 0").groupBy("questionnaire", "pid", "link_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "answers"))).alias("found"))
    return grouped.select("questionnaire", "pid", "link_id", F.flatten("found.answers").alias("answers"))
