"""Slim history views, form version views and reports of new keys against plain versions in Python."""

import json
from collections import defaultdict

import brute as B
from pyspark.sql import functions as F

from docspread.operators.naming import dedupe_names
from docspread.plans import events, fhir, forms
from docspread.sources.tables import SUBMISSION_REGULAR
from docspread.streaming import incremental

REWRITTEN = {("meta", "versionId"), ("meta", "lastUpdated"), ("meta", "source")}


def document(text):
    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


def leaves(value, path=()):
    for key, v in value.items():
        if isinstance(v, dict):
            yield from leaves(v, (*path, key))
        else:
            yield (*path, key), v


def typed(value):
    """JSON values with booleans told apart from numbers."""
    if isinstance(value, list):
        return [typed(v) for v in value]
    if isinstance(value, dict):
        return {k: typed(v) for k, v in value.items()}
    return (type(value).__name__, value) if isinstance(value, (bool, str)) else value


def test_history_views_keep_changed_versions_only(spark, odd_dir):
    stored = [(r, document(r["res_text_vc"])) for name in ("hfj_res_ver", "hfj_res_ver_resync") for r in B.load(odd_dir, name)]
    versions = defaultdict(list)
    for r, doc in stored:
        if doc is not None:
            versions[r["res_id"]].append((r["res_ver"], r["pid"], r["res_type"], doc))
    kept = {}
    for rows in versions.values():
        before = None
        for _, pid, kind, doc in sorted(rows, key=lambda r: r[:2]):
            content = {p: typed(v) for p, v in leaves(doc) if p not in REWRITTEN}
            if content != before:
                kept[pid] = (kind, doc)
            before = content
    got = defaultdict(set)
    for r in fhir.fhir_deep_view_changes(spark, odd_dir).collect():
        assert r.res_type == kept[r.pid][0]
        got[r.pid].add(tuple(r.path))
    assert set(got) == set(kept) and len(kept) < len(stored)
    for pid, (_, doc) in kept.items():
        assert got[pid] >= {(), *(p for p, v in leaves(doc) if v is not None)}
    view = spark.table("changes_patient_all_versions_view")
    assert view.count() == sum(kind == "Patient" for kind, _ in kept.values())


def test_deep_views_with_like_names_are_both_published(spark, tmp_path, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/hfj_res_ver.parquet").where("res_text_vc IS NOT NULL").limit(2)
    kinds = F.when(F.col("pid") == rows.agg(F.min("pid")).first()[0], "A b").otherwise("a.b")
    rows.withColumn("res_type", kinds).write.parquet(f"{tmp_path}/hfj_res_ver.parquet")
    spark.read.parquet(f"{odd_dir}/hfj_forced_id.parquet").write.parquet(f"{tmp_path}/hfj_forced_id.parquet")
    fhir.fhir_deep_views(spark, str(tmp_path))
    assert [spark.table(f"deep_a_b_all_versions_view{n}").count() for n in ("", "_2")] == [1, 1]


def short(key):
    name = f"{key[:9]}~{key[-49:]}" if "/" in key and len(key) > 59 else key
    return f"json.{key}" if name in SUBMISSION_REGULAR else name


def test_each_form_version_has_its_own_columns(spark, odd_dir):
    versions = defaultdict(list)
    for r in B.load(odd_dir, "logger_instance"):
        doc = document(r["json"]) or {}
        number = doc.get("__version__")
        versions[r["xform_id"], number if isinstance(number, str) else None].append((r["id"], doc))
    want = set()
    for (form, number), rows in versions.items():
        keys = sorted({(short(k), k) for _, doc in rows for k in doc})
        names = dedupe_names([*SUBMISSION_REGULAR, *(n for n, _ in keys)])[len(SUBMISSION_REGULAR):]
        column = {k: n for (_, k), n in zip(keys, names)}
        want |= {(form, number, i, column[k], k) for i, doc in rows for k, v in doc.items() if v is not None}
    got = forms.form_views_by_version(spark, odd_dir).collect()
    assert len(got) == len(want) and {tuple(r)[:5] for r in got} == want
    views = forms.version_views(spark, odd_dir)
    assert {v.group for v in views} == set(versions)
    assert all(v.frame(spark).count() == len(versions[v.group]) for v in views[:3])


def test_new_keys_are_reported_once(spark, odd_dir, tmp_path):
    rows = spark.read.parquet(f"{odd_dir}/core_event.parquet")
    source, reports, state = (str(tmp_path / name) for name in ("events", "reports", "state"))
    for part in (rows.where("id % 3 = 0"), rows.where("id % 3 > 0"), rows.where("id % 3 = 0")):
        part.write.mode("append").parquet(source)
        stream = spark.readStream.schema(rows.schema).parquet(source)
        incremental.new_keys_query(spark, stream, reports, state).awaitTermination()
    got = incremental.versioned.read(spark, reports).collect()
    want = {(r.event_type, s, r.key) for s, job in (("top", events.discover_event_keys), ("obs", events.discover_obs_keys))
            for r in job(spark, odd_dir).collect()}
    assert len(got) == len(want) and {tuple(r)[:3] for r in got} == want
    texts = {r["id"]: r["json"] for r in B.load(odd_dir, "core_event")}
    assert all(r.key in document(texts[r.example_id]) for r in got if r.section == "top")
