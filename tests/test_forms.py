"""Survey form jobs against plain-Python readings of the same rows."""

import datetime as dt

import brute as B
from docspread.plans import forms as K
from docspread.sources.tables import SUBMISSION_REGULAR


def test_form_manifest(spark, odd_dir):
    rows = B.load(odd_dir, "logger_instance")
    keys = {}
    for r in rows:
        if r["xform_id"] is not None:
            keys.setdefault(r["xform_id"], set()).update(B.doc_or_empty(r["json"]))
    got = {}
    for r in K.form_view_manifest(spark, odd_dir).collect():
        got.setdefault(r["view"], []).append(r)
    assert set(got) == {f"logger_instance_xform_id_{x}_view" for x in keys}
    for x, ks in keys.items():
        named = []
        for k in ks:
            n = B.shorten(k)
            named.append(("json." + k if n in SUBMISSION_REGULAR else n, k))
        named.sort(key=lambda t: (t[0].encode(), t[1].encode()))
        exp_cols = B.dedupe_names(list(SUBMISSION_REGULAR) + [n for n, _ in named])
        cols = sorted(got[f"logger_instance_xform_id_{x}_view"], key=lambda r: r["position"])
        assert [c["column"] for c in cols] == exp_cols
        assert [c["key"] for c in cols] == [None] * 15 + [k for _, k in named]


def test_form_views(spark, odd_dir):
    got = {(r["view"], r["id"], r["key"]): r["value"] for r in K.form_views(spark, odd_dir).collect()}
    exp = {}
    for r in B.load(odd_dir, "logger_instance"):
        if r["xform_id"] is None:
            continue
        for k, v in B.doc_or_empty(r["json"]).items():
            if v is not None:
                exp[(f"logger_instance_xform_id_{r['xform_id']}_view", r["id"], k)] = B.text_of(v)
    assert set(got) == set(exp)
    assert all(B.same_value(got[k], exp[k]) for k in exp)


def test_shortening_examples(spark):
    from docspread.operators import naming as N
    keys = ["status", "g/status", "g/" + "a" * 57, "g/" + "a" * 58, "a" * 60]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    out = {r["key"]: r["name"] for r in N.prefix_reserved_keys(N.shorten_keys(df), SUBMISSION_REGULAR).collect()}
    assert out["status"] == "json.status"
    assert out["g/status"] == "g/status"
    assert out["g/" + "a" * 57] == "g/" + "a" * 57
    assert out["g/" + "a" * 58] == "g/" + "a" * 7 + "~" + "a" * 49
    assert out["a" * 60] == "a" * 60


def test_submission_ingest(spark, odd_dir):
    rows = B.load(odd_dir, "logger_instance")
    first = {}
    for r in rows:
        if B.parse_object(r["json"]) is not None:
            k = (r["date_created"], r["id"])
            if r["uuid"] not in first or k < first[r["uuid"]]:
                first[r["uuid"]] = k
    got = {r["id"]: r["status"] for r in K.form_submission_ingest(spark, odd_dir).collect()}
    for r in rows:
        if B.parse_object(r["json"]) is None:
            exp = "malformed"
        elif first[r["uuid"]] != (r["date_created"], r["id"]):
            exp = "redelivered"
        else:
            exp = "valid"
        assert got[r["id"]] == exp


def test_fill_rates_and_repeats(spark, odd_dir):
    rows = [r for r in B.load(odd_dir, "logger_instance") if r["xform_id"] is not None]
    totals, answered = {}, {}
    reps = {}
    for r in rows:
        totals[r["xform_id"]] = totals.get(r["xform_id"], 0) + 1
        doc = B.doc_or_empty(r["json"])
        for k, v in doc.items():
            key = (r["xform_id"], k)
            blank = v is None or (isinstance(v, str) and v.strip(" ") == "")
            answered[key] = answered.get(key, 0) + (0 if blank else 1)
    for r in B.load(odd_dir, "logger_instance"):
        for g, v in B.doc_or_empty(r["json"]).items():
            if isinstance(v, list):
                for i, el in enumerate(v, 1):
                    if isinstance(el, dict):
                        for k, x in el.items():
                            if x is not None:
                                reps[(r["id"], g, i, k)] = B.text_of(x)
    got = {(r["xform_id"], r["key"]): (r["total"], r["answered"]) for r in K.form_answer_fill_rates(spark, odd_dir).collect()}
    assert got == {k: (totals[k[0]], a) for k, a in answered.items()}
    got = {(r["id"], r["group"], r["position"], r["key"]): r["value"] for r in K.form_repeat_rows(spark, odd_dir).collect()}
    assert set(got) == set(reps) and all(B.same_value(got[k], reps[k]) for k in reps)


def test_validation_summary(spark, odd_dir):
    exp = {}
    for r in B.load(odd_dir, "logger_instance"):
        if r["xform_id"] is None:
            continue
        uid = B.string_at(B.parse_object(r["validation_status"]) or {}, "uid")
        k = (r["xform_id"], uid if uid is not None else "unreviewed")
        exp[k] = exp.get(k, 0) + 1
    got = {(r["xform_id"], r["label"]): r["submissions"] for r in K.form_validation_summary(spark, odd_dir).collect()}
    assert got == exp


def test_stream_form_counts(spark, odd_dir):
    from docspread.streaming import counts
    first = {}
    for r in B.load(odd_dir, "logger_instance"):
        if r["uuid"] is None:
            continue
        k = (r["date_created"], r["id"])
        if r["uuid"] not in first or k < first[r["uuid"]][0]:
            first[r["uuid"]] = (k, r["xform_id"])
    exp = {}
    for (created, _), x in first.values():
        day = created.astimezone(dt.timezone.utc).date()
        exp[(x, day)] = exp.get((x, day), 0) + 1
    got = {(r["xform_id"], r["day"]): r["submissions"] for r in counts.stream_form_submission_counts(spark, odd_dir).collect()}
    assert got == exp
