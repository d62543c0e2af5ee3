"""An extract of service events for research that identifies nobody.

Ids become keyed hashes in the first projection, so nothing that the job stores holds one. Dates
become days since a person's first event, free text and dates among the answers are left out, and
so are a gender and birth year that few people share.
"""

from __future__ import annotations

import secrets
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import as_array, get, get_string, quote_str, string_value
from ..functions.structure import object_elements
from ..operators.skew import salted_left_join
from ..session import ensure_checkpoint_dir, fresh_location
from ..sources.tables import PARSED, DocumentSource, client_source, raw_event_source

DOC = PARSED
# Kinds of answers that cannot name a person.
SAFE_ANSWERS = ("integer", "decimal", "select")
# A gender and birth year must be shared by this many people to be shown.
LEAST_ALIKE = 5


def code(secret: str, kind: str, id_sql: str) -> str:
    """HMAC-SHA-256 of an id as SQL: equal ids have equal codes, and only the secret links a code to its id.

    The key derived from the secret stands in the query plan, so keep this job's event logs as safe as the secret.
    """
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (bytes(b ^ pad for b in key).hex() for pad in (0x36, 0x5C))
    message = f"encode(concat('{kind}:', {id_sql}), 'UTF-8')"
    return f"sha2(concat(X'{outer}', unhex(sha2(concat(X'{inner}', {message}), 256))), 256)"


def safe_answers() -> str:
    """``field, answers`` of each observation with answers of a safe kind, in order."""
    kind, name = (string_value(f"try_element_at(o, '{key}')") for key in ("fieldDataType", "formSubmissionField"))
    values = as_array("try_element_at(o, 'values')")
    texts = f"filter(transform({values}, v -> {string_value('v')}), t -> t IS NOT NULL)"
    safe = f"filter({object_elements(get(DOC, ['obs']))}, o -> {kind} IN ({', '.join(map(quote_str, SAFE_ANSWERS))}))"
    return (f"filter(transform({safe}, o -> named_struct('field', {name}, 'answers', {texts})), "
            f"a -> a.field IS NOT NULL AND size(a.answers) > 0)")


def coded_events(spark: SparkSession, events: DocumentSource, secret: str) -> DataFrame:
    """``person, event, event_type, date, found``: each event that has a person, a type and a valid date, once."""
    at = get_string(DOC, ["eventDate"])
    rows = events.values_frame(spark, [
        ("date_deleted", "date_deleted"), ("person", code(secret, "person", get_string(DOC, ["baseEntityId"]))),
        ("event", code(secret, "event", "CAST(id AS STRING)")), ("event_type", get_string(DOC, ["eventType"])),
        ("date", f"try_cast(regexp_extract({at}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}', 0) AS DATE)"), ("found", safe_answers())])
    return rows.where("date_deleted IS NULL").drop("date_deleted").dropna(
        subset=["person", "event_type", "date"]).dropDuplicates(["event"])


def coded_clients(spark: SparkSession, clients: DocumentSource, secret: str) -> DataFrame:
    """``person, gender, birth_year`` of everyone registered, from their latest client row."""
    born = f"regexp_extract({get_string(DOC, ['birthdate'])}, '^[0-9]{{4}}', 0)"
    rows = clients.values_frame(spark, [
        ("date_deleted", "date_deleted"), ("person", code(secret, "person", get_string(DOC, ["baseEntityId"]))),
        ("row", "named_struct('version', server_version, 'id', id)"), ("gender", get_string(DOC, ["gender"])),
        ("birth_year", f"try_cast({born} AS INT)")]).where("date_deleted IS NULL AND person IS NOT NULL")
    return rows.groupBy("person").agg(F.max_by(F.struct("gender", "birth_year"), "row").alias("r")).select("person", "r.*")


def people_of(events: DataFrame, clients: DataFrame) -> DataFrame:
    """``person, first, gender, birth_year`` of everyone with answers; what fewer than ``LEAST_ALIKE`` of them share is NULL."""
    seen = events.groupBy("person").agg(F.min("date").alias("first"), F.max(F.size("found")).alias("most")).where("most > 0")
    people = seen.drop("most").join(clients, "person", "left").withColumn("pair", F.to_json(F.struct("gender", "birth_year"))).checkpoint()
    common = people.groupBy("pair").count().where(F.col("count") >= LEAST_ALIKE)
    shown = F.col("count").isNotNull()
    return salted_left_join(people, common, "pair", ["person"]).select(
        "person", "first", F.when(shown, F.col("gender")).alias("gender"), F.when(shown, F.col("birth_year")).alias("birth_year"))


def by_field() -> str:
    """``found`` with one entry per field. Repeated fields are rare, so only events that have some are regrouped."""
    names = "array_distinct(found.field)"
    together = "flatten(filter(found, a -> a.field = f).answers)"
    return (f"IF(size({names}) = size(found), found, transform({names}, f -> named_struct('field', f, 'answers', {together})))")


def write_extract(spark: SparkSession, clients: DocumentSource, events: DocumentSource, folder: str, secret: str) -> DataFrame:
    """Write the extract to ``folder`` and return it: a row per event and field that has answers.

    One person can hold a large share of the events, so the events of frequent persons are dealt out.
    """
    ensure_checkpoint_dir(spark)
    stored = fresh_location(spark, "coded_events")
    coded_events(spark, events, secret).write.parquet(stored)
    coded = spark.read.parquet(stored)
    people = people_of(coded, coded_clients(spark, clients, secret))
    rows = salted_left_join(coded.where("size(found) > 0"), people, "person", ["event"])
    rows.selectExpr("person", "event", "event_type", "datediff(date, first) AS day", "gender", "birth_year",
                    f"inline({by_field()})").write.parquet(folder)
    return spark.read.parquet(folder)


def deidentified_event_extract(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Each person's course of care without anything that identifies the person.

    Give the same ``secret`` again to get the same codes; without one, a new secret is made and forgotten.
    """
    return write_extract(spark, client_source(base_dir), raw_event_source(base_dir), fresh_location(spark, "research_extract"),
                         secret or secrets.token_hex(32))
