"""Typed form tables and questionnaire views against plain versions in Python."""

import datetime as dt
import re
from collections import defaultdict

import brute as B
from pyspark.sql import functions as F

from docspread.plans import questionnaires


def parsed(kind, text):
    text = text.strip(" ")
    try:
        if kind == "long" and re.fullmatch(r"-?(0|[1-9][0-9]*)", text) and -2**63 <= int(text) < 2**63:
            return int(text)
        if kind == "double" and re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?", text) and len(re.sub("[-.]", "", text)) <= 15:
            return float(text)
        if kind == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return dt.date.fromisoformat(text)
        if kind == "timestamp" and re.fullmatch(r"[0-9-]{10}T[0-9:]{8}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})", text):
            return dt.datetime.fromisoformat(text).timestamp()
    except ValueError:
        pass
    return None


def expected_cells(rows):
    values = defaultdict(dict)
    for r in rows:
        for key, v in B.doc_or_empty(r["json"]).items():
            if r["xform_id"] is not None and v is not None and not (isinstance(v, str) and not v.strip(" ")):
                values[r["xform_id"], key][r["id"]] = v
    out = {}
    for (form, key), found in values.items():
        kinds = (k for k in ("long", "double", "date", "timestamp")
                 if all(isinstance(v, str) and parsed(k, v) is not None for v in found.values()))
        kind = next(kinds, "string")
        out |= {(form, i, key): (kind, B.text_of(v) if kind == "string" else parsed(kind, v)) for i, v in found.items()}
    return out


def items(value):
    """Items of a response in document order: link id and answers."""
    def listed(v, key):
        found = v.get(key)
        return [x for x in found if isinstance(x, dict)] if isinstance(found, list) else []

    for item in listed(value, "item"):
        answers = listed(item, "answer")
        given = [min((k, i) for i, k in enumerate(a) if k.startswith("value") and a[k] is not None)[0]
                 if any(k.startswith("value") and a[k] is not None for k in a) else None for a in answers]
        link = item.get("linkId")
        yield link if isinstance(link, str) else None, [B.text_of(a[k]) for a, k in zip(answers, given) if k]
        for a in answers:
            yield from items(a)
        yield from items(item)


def test_each_question_has_its_answers(spark, odd_dir, tmp_path):
    # Responses made up for this test: repeated and nested questions, and items without an id.
    docs = ['{"questionnaire": "q", "item": [{"linkId": "a", "answer": [{"valueInteger": 1, "item": [{"linkId": "a", "answer": [{"valueString": "in"}]}]},'
            ' {"valueB": null, "valueC": {"x": 1.0}, "valueD": 2}, 5]}, {"item": [{"linkId": "b.c"}, {"linkId": "a", "answer": [{"valueBoolean": true}]}]}, "x"]}',
            '{"questionnaire": "q"}', '{"item": {"linkId": "a"}}', "[]", None]
    stored = spark.read.parquet(f"{odd_dir}/hfj_res_ver.parquet")
    extra = stored.limit(1).select("*", F.posexplode(F.array(*map(F.lit, docs)))).withColumns(
        {"res_type": F.lit("QuestionnaireResponse"), "pid": -F.col("pos").cast("long") - 1, "res_text_vc": F.col("col")}).drop("pos", "col")
    stored.unionByName(extra).write.parquet(f"{tmp_path}/hfj_res_ver.parquet")
    want = defaultdict(list)
    for r in B.load(str(tmp_path), "hfj_res_ver"):
        doc = B.parse_object(r["res_text_vc"])
        if r["res_type"] == "QuestionnaireResponse" and doc is not None:
            name = doc.get("questionnaire")
            for link, answers in items(doc):
                if link is not None and answers:
                    want[name if isinstance(name, str) else None, r["pid"], link] += answers
    got = {(r.questionnaire, r.pid, r.link_id): r.answers for r in questionnaires.questionnaire_views(spark, str(tmp_path)).collect()}
    assert set(got) == set(want)
    assert all(len(got[k]) == len(want[k]) and all(map(B.same_value, got[k], want[k])) for k in want)
    view = spark.table("questionnaire_q_view")
    assert view.columns[-2:] == ["a", "b.c"]
    assert {r.pid: r.a for r in view.collect()} == {-1: ["1", '{"x":1}', "in", "true"], -2: None}
