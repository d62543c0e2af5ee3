"""Exports for other systems: the clinical record as it stands, and community records as clinical resources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import as_array, as_object, get, get_string, quote_str, string_value
from ..operators.skew import salted_left_join
from ..session import configure, fresh_location
from ..sources.ndjson import read_resources, write_resources
from ..sources.tables import PARSED, DocumentSource, client_source, raw_event_source, read_table
from .fhir import DELETED
from .resources import stored_documents

DOC = PARSED


# ---------------------------------------------------------------- the clinical record

# Why a resource has no readable document, as issue codes of an OperationOutcome and as text.
PROBLEMS = {
    "none": ("not-found", "no document was stored"),
    "missing": ("not-found", "the stored body is missing"),
    "damaged": ("structure", "the stored document cannot be read"),
}


def current_resources(versions: DataFrame) -> DataFrame:
    """The latest version of every resource, the greater ``pid`` deciding ties, unless that version is a deletion."""
    columns = ["res_id", "res_type", "res_ver", "pid", "res_deleted_at", "res_encoding", "res_text", "res_text_vc"]
    latest = versions.groupBy("res_id").agg(F.max_by(F.struct(*columns), F.struct("res_ver", "pid")).alias("r"))
    return latest.select("r.*").where(f"NOT {DELETED}")


def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per exported file: ``type, url, count`` and ``type_count``, the number of resources of the whole type."""
    files = read_resources(spark, folder).groupBy(F.col("resource_type").alias("type"), F.col("file").alias("url")).count()
    return files.join(files.groupBy("type").agg(F.sum("count").alias("type_count")), "type")


def export_errors(resources: DataFrame) -> DataFrame:
    """An OperationOutcome, as JSON text, for every resource without a readable document."""
    def told(part: int) -> Column:
        return F.create_map(*(F.lit(x) for status, problem in PROBLEMS.items() for x in (status, problem[part])))[F.col("status")]

    about = F.concat_ws("/", "res_type", "res_id", F.lit("_history"), "res_ver")
    issue = F.struct(F.lit("error").alias("severity"), told(0).alias("code"), F.concat(about, F.lit(": "), told(1)).alias("diagnostics"))
    return resources.where("document IS NULL").select(
        F.to_json(F.struct(F.lit("OperationOutcome").alias("resourceType"), F.array(issue).alias("issue"))).alias("value"))


def export_current(versions: DataFrame, objects: DataFrame, folder: str) -> DataFrame:
    """Export the current state of all resources below ``folder``; return a row per resource with its document.

    ``resources`` holds the documents, one a line, ``manifest`` lists the files and
    ``errors`` the resources without a readable document. An older version never stands in for
    one. ``state`` keeps the returned rows, from which all other files are made.
    """
    spark = versions.sparkSession
    stored_documents(current_resources(versions), objects).write.parquet(f"{folder}/state")
    state = spark.read.parquet(f"{folder}/state")
    write_resources(state.withColumnRenamed("res_type", "resource_type"), f"{folder}/resources")
    export_manifest(spark, f"{folder}/resources").write.json(f"{folder}/manifest")
    export_errors(state).write.text(f"{folder}/errors")
    return state.select("res_id", "res_type", "res_ver", "pid", "status", "document")


def fhir_bulk_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export every resource as it stands now, versions saved again by field devices included."""
    versions = read_table(spark, base_dir, "hfj_res_ver").unionByName(read_table(spark, base_dir, "hfj_res_ver_resync"))
    return export_current(versions, read_table(spark, base_dir, "pg_largeobject"), fresh_location(spark, "bulk_export"))


# ---------------------------------------------------------------- community records as clinical resources

def filled(v_sql: str) -> str:
    """A JSON string that is not empty, else NULL."""
    return f"nullif({string_value(v_sql)}, '')"


def field(*path: str) -> str:
    return filled(get(DOC, path))


def members(**values: str) -> str:
    """A struct of the given SQL values, in order."""
    return f"named_struct({', '.join(f'{quote_str(name)}, {value}' for name, value in values.items())})"


def if_any(value: str, *needed: str) -> str:
    """``value`` if one of the ``needed`` SQL values is present; NULL members are left out of JSON texts."""
    return f"IF(coalesce({', '.join(needed)}) IS NOT NULL, {value}, NULL)"


def live(source: DocumentSource, spark: SparkSession, values: dict[str, str]) -> DataFrame:
    """Named values of the rows that are not marked as deleted."""
    rows = source.values_frame(spark, [("id", "id"), ("date_deleted", "date_deleted"), *values.items()])
    return rows.where("date_deleted IS NULL").drop("date_deleted")


def patients(spark: SparkSession, clients: DocumentSource) -> DataFrame:
    """``id, entity, document``: a Patient for each current client."""
    values = live(clients, spark, {"entity": field("baseEntityId"), "family": field("lastName"), "first": field("firstName"),
                                   "middle": field("middleName"), "sex": f"lower({field('gender')})", "born": field("birthdate")})
    given = "nullif(array_compact(array(first, middle)), array())"
    patient = members(
        resourceType="'Patient'", id="concat('client-', id)",
        identifier=if_any(f"array({members(value='entity')})", "entity"),
        name=if_any(f"array({members(family='family', given=given)})", "family", "first", "middle"),
        gender="CASE WHEN sex IN ('f', 'female') THEN 'female' WHEN sex IN ('m', 'male') THEN 'male' ELSE 'unknown' END",
        birthDate="left(born, 10)")
    return values.selectExpr("id", "entity", f"to_json({patient}) AS document")


def observed() -> str:
    """The named observations of an event: position, field, and its non-empty answers joined by commas."""
    texts = f"filter(transform({as_array("try_element_at(o, 'values')")}, v -> {filled('v')}), t -> t IS NOT NULL)"
    named = members(n="i + 1", field=filled("try_element_at(o, 'formSubmissionField')"), answer=f"nullif(array_join({texts}, ', '), '')")
    objects = f"transform({as_array(get(DOC, ['obs']))}, (e, i) -> transform(array({as_object('e')}), o -> {named})[0])"
    return f"filter({objects}, o -> o.field IS NOT NULL)"


def care_resources(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """``resource_type, document``: an Encounter for each event, and an Observation for each of its answers.

    ``subjects`` names the patient of an entity. One entity can hold a large share of the events, so its events are dealt out.
    """
    known = salted_left_join(events, subjects, "entity", ["id"])
    subject = if_any(members(reference="subject"), "subject")
    encounter = members(
        resourceType="'Encounter'", id="concat('event-', id)", status="'finished'", **{"class": members(code="'FLD'")},
        type=if_any(f"array({members(text='event_type')})", "event_type"), subject=subject,
        period=if_any(members(start="at"), "at"))
    observation = members(
        resourceType="'Observation'", id="concat('event-', id, '-', o.n)", status="'final'", code=members(text="o.field"),
        subject=subject, encounter=members(reference="concat('Encounter/event-', id)"), effectiveDateTime="at", valueString="o.answer")
    answers = known.selectExpr("id", "subject", "at", "explode_outer(obs) AS o").where("o IS NOT NULL")
    return known.selectExpr("'Encounter' AS resource_type", f"to_json({encounter}) AS document").unionAll(
        answers.selectExpr("'Observation' AS resource_type", f"to_json({observation}) AS document"))


def write_clinical_resources(spark: SparkSession, clients: DocumentSource, events: DocumentSource, folder: str) -> DataFrame:
    """Write clients and their events as Patient, Encounter and Observation files; return what the files hold.

    Deleted rows are left out. Only strings that are not empty are taken over, and members without
    content are omitted. An event whose entity no client has gets no subject; of several such clients, the least id counts.
    """
    configure(spark)
    patients(spark, clients).write.parquet(f"{folder}/patients")
    people = spark.read.parquet(f"{folder}/patients")
    subjects = people.where("entity IS NOT NULL").groupBy("entity").agg(F.min("id").alias("id")).selectExpr(
        "entity", "concat('Patient/client-', id) AS subject")
    # Parsed once; the copy without repeated events serves the count of frequent entities and both kinds of resources.
    live(events, spark, {"entity": field("baseEntityId"), "event_type": field("eventType"), "at": field("eventDate"),
                         "obs": observed()}).dropDuplicates(["id"]).write.parquet(f"{folder}/events")
    care = care_resources(spark.read.parquet(f"{folder}/events"), subjects)
    write_resources(people.selectExpr("'Patient' AS resource_type", "document").unionAll(care), f"{folder}/resources")
    return read_resources(spark, f"{folder}/resources").select(
        "resource_type", F.get_json_object("document", "$.id").alias("id"), "document")


def community_to_fhir(spark: SparkSession, base_dir: str) -> DataFrame:
    """Community clients and their service events as clinical resources, ready to load into a clinical server."""
    return write_clinical_resources(spark, client_source(base_dir), raw_event_source(base_dir), fresh_location(spark, "clinical_resources"))

