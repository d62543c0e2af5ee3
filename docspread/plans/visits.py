"""Follow-up of antenatal contact visits: retention, forms that never arrived, tests still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import structure as S
from ..functions.json import as_array, get, get_string, parse, string_value
from . import community as C
from .events import DOC, VISIT, events, once

WOMAN = f"{get_string(DOC, ['baseEntityId'])} AS base_entity_id"
PROVIDER = f"{get_string(DOC, ['providerId'])} AS provider_id"


def contact_visit_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the women whose first visit fell in a month, how many came at least 1, 2, 3 ... times.

    Returns ``(cohort, visit, women, share)``. Visits without a woman or a
    ``yyyy-mm`` month do not count.
    """
    visits = once(events(spark, base_dir).where(VISIT), WOMAN, f"{get_string(DOC, ['eventDate'])} AS event_date").where(
        F.col("base_entity_id").isNotNull() & F.col("event_date").rlike("^[0-9]{4}-(0[1-9]|1[0-2])"))
    women = visits.groupBy("base_entity_id").agg(
        F.min(F.substring("event_date", 1, 7)).alias("cohort"), F.count(F.lit(1)).cast("int").alias("visits"))
    sizes = women.groupBy("cohort", "visits").agg(F.count(F.lit(1)).alias("women"))
    reached = (sizes.select("cohort", "women", F.explode(F.sequence(F.lit(1), "visits")).alias("visit"))
               .groupBy("cohort", "visit").agg(F.sum("women").alias("women")))
    cohorts = women.groupBy("cohort").agg(F.count(F.lit(1)).alias("size"))
    return reached.join(cohorts, "cohort").select("cohort", "visit", "women", (F.col("women") / F.col("size")).alias("share"))


def contact_visit_missing_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form submissions that a visit lists but that no stored event has: ``(id, form_submission_id, ...)``."""
    field = get(DOC, ["details", "form_submission_ids"])
    elements = f"coalesce({as_array(field)}, {as_array(parse(string_value(field)))})"
    listed = f"array_distinct(filter(transform({elements}, x -> {string_value('x')}), s -> s IS NOT NULL))"
    visits = once(events(spark, base_dir).where(VISIT), WOMAN, PROVIDER, f"{listed} AS listed").select(
        "id", F.explode("listed").alias("form_submission_id"), "base_entity_id", "provider_id")
    stored = events(spark, base_dir).selectExpr(f"{get_string(DOC, ['formSubmissionId'])} AS form_submission_id")
    return visits.join(stored, "form_submission_id", "left_anti").select(
        "id", "form_submission_id", "base_entity_id", "provider_id")


def open_test_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tests still open at each woman's latest visit, with due date and health worker.

    Visits without a date rank below all others; of equal dates the greatest
    id counts. Later entries of a task replace earlier ones.
    """
    entries = S.named_entries(S.embedded_object_list(get(DOC, ["details", C.TASKS_FIELD])), C.TASK_NAME_KEY)
    merged = S.last_wins_map(
        f"transform({entries}, e -> named_struct('key', named_struct('task', e.task, 'attribute', e.attribute), "
        f"'value', CAST(e.value AS STRING)))")
    visits = events(spark, base_dir).where(VISIT).selectExpr(
        "id", WOMAN, PROVIDER, f"{get_string(DOC, ['eventDate'])} AS event_date", f"map_entries({merged}) AS tasks"
    ).where("base_entity_id IS NOT NULL")
    latest = visits.groupBy("base_entity_id").agg(F.max_by(
        F.struct("id", "provider_id", "tasks"),
        F.struct(F.col("event_date").isNotNull(), F.coalesce("event_date", F.lit("")), "id")).alias("v"))
    is_open = "filter(v.tasks, t -> t.key.attribute = 'state' AND t.value = 'open')"
    due = "try_element_at(filter(v.tasks, d -> d.key.task = t.key.task AND d.key.attribute = 'dueDate'), 1).value"
    return latest.selectExpr(
        "base_entity_id", "v.id AS id", "v.provider_id AS provider_id",
        f"inline(transform({is_open}, t -> named_struct('task', t.key.task, 'due_date', {due})))").select(
        "base_entity_id", "task", "id", "due_date", "provider_id")
