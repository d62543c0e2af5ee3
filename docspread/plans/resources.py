"""Clinical resources: stored bodies of every version, and patients' latest measurements."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import structure as S
from ..functions.json import as_object, get, get_string, parse, string_value
from ..session import configure, ship_package
from ..sources.tables import PARSED, read_table
from .fhir import fhir_current_versions, reference_edges, resources

DOC = PARSED


def unzip(pages: list[bytes]) -> str | None:
    """Text of a gzip body cut into pages; None if it is cut short, damaged or not UTF-8."""
    body = zlib.decompressobj(zlib.MAX_WBITS | 16)
    try:
        text = b"".join(map(body.decompress, pages)) + body.flush()
        return text.decode() if body.eof and not body.unused_data else None
    except (zlib.error, UnicodeDecodeError):
        return None


def unzipped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for bodies in batches:
        yield pa.array([None if pages is None else unzip(pages) for pages in bodies.to_pylist()], pa.string())


def stored_documents(versions: DataFrame, objects: DataFrame) -> DataFrame:
    """The document of each of ``versions``, whether stored inline or as a compressed large object in pages of ``objects``.

    ``status`` tells where it was found (``inline``, ``external``) or why there
    is none: ``none`` was stored, its pages are ``missing``, or it is ``damaged``.
    """
    configure(versions.sparkSession)
    ship_package(versions.sparkSession)
    versions = versions.select("pid", "res_id", "res_type", "res_ver", "res_text", "res_text_vc")
    needed = versions.where("res_text_vc IS NULL AND res_text IS NOT NULL").select(F.col("res_text").alias("loid")).distinct()
    pages = objects.join(needed, "loid", "left_semi").dropDuplicates(["loid", "pageno"])
    bodies = pages.groupBy("loid").agg(F.sort_array(F.collect_list(F.struct("pageno", "data"))).alias("pages"))
    texts = bodies.select(F.col("loid").alias("res_text"), F.lit(True).alias("found"),
                          F.arrow_udf(unzipped, "string")(F.col("pages.data")).alias("body"))
    # Only versions that need a body are joined; the many others have no key to be dealt out by.
    needs_body = F.col("res_text_vc").isNull() & F.col("res_text").isNotNull()
    rows = versions.where(needs_body).join(texts, "res_text", "left").unionByName(
        versions.where(~needs_body), allowMissingColumns=True).withColumn(
        "object", F.expr(as_object(parse("coalesce(res_text_vc, body)"))))
    status = (F.when(F.col("res_text_vc").isNull() & F.col("res_text").isNull(), "none")
              .when(F.col("res_text_vc").isNull() & F.col("found").isNull(), "missing")
              .when(F.col("object").isNull(), "damaged")
              .when(F.col("res_text_vc").isNotNull(), "inline").otherwise("external"))
    return rows.select("pid", "res_id", "res_type", "res_ver", status.alias("status"),
                       F.expr("CAST(to_variant_object(object) AS STRING)").alias("document"))


def fhir_stored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document of every resource version."""
    return stored_documents(read_table(spark, base_dir, "hfj_res_ver"), read_table(spark, base_dir, "pg_largeobject"))


def patient_latest_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest measured value of each kind for each patient; entries made in error are left out."""
    current = fhir_current_versions(spark, base_dir).where("res_type = 'Observation'").select("pid")
    documents = resources(spark, base_dir).where("res_type = 'Observation'").join(current, "pid")
    value, coding = get(DOC, ["valueQuantity", "value"]), get(DOC, ["code", "coding"])
    kinds = (f"array_distinct(filter(transform({S.object_elements(coding)}, m -> named_struct("
             f"'system', {string_value("try_element_at(m, 'system')")}, "
             f"'code', {string_value("try_element_at(m, 'code')")})), k -> k.code IS NOT NULL))")
    measured = documents.selectExpr(
        "pid", "res_id", f"{get_string(DOC, ['subject', 'reference'])} AS subject",
        f"{get_string(DOC, ['status'])} AS status", f"{get_string(DOC, ['effectiveDateTime'])} AS at",
        f"IF(schema_of_variant({value}) RLIKE '^(BIGINT|DOUBLE|FLOAT|DECIMAL)', CAST({value} AS DOUBLE), NULL) AS value",
        f"{get_string(DOC, ['valueQuantity', 'unit'])} AS unit", f"{kinds} AS kinds",
    ).where("coalesce(status, '') != 'entered-in-error' AND value IS NOT NULL")
    dated = measured.where(
        F.col("at").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)$")
        & F.col("subject").rlike("^Patient/[^/]+$")).selectExpr(
        "pid", "res_id", "split(subject, '/')[1] AS target_id", "try_cast(at AS TIMESTAMP) AS effective", "value", "unit",
        "kinds").where("effective IS NOT NULL")
    patients = reference_edges(spark, base_dir, documents).where(
        "target_type = 'Patient' AND target_res_id IS NOT NULL").select(
        "pid", "target_id", F.col("target_res_id").alias("patient_res_id"))
    latest = (dated.join(patients, ["pid", "target_id"])
              .selectExpr("patient_res_id", "res_id", "effective", "value", "unit", "inline(kinds)")
              .groupBy("patient_res_id", "system", "code")
              .agg(F.max_by(F.struct("res_id", "effective", "value", "unit"), F.struct("effective", "res_id")).alias("o")))
    return latest.select("patient_res_id", "system", "code", F.col("o.res_id").alias("observation_res_id"),
                         "o.effective", "o.value", "o.unit")
