"""Follow-up of visits, stored bodies and strict parsing, on rows made up for these tests."""

import gzip
import json

from docspread.functions.json import parse
from docspread.plans import resources, visits
from docspread.plans.events import explode_event_documents
from docspread.session import configure


def write_events(spark, folder, documents):
    rows = [(i, None, i, d if isinstance(d, str) else json.dumps(d)) for i, d in documents]
    spark.createDataFrame(rows, "id long, date_deleted timestamp_ntz, server_version long, json string").write.parquet(
        f"{folder}/core_event.parquet")


def visit(woman, date, submission="s", details=None):
    return {"eventType": "Contact Visit", "baseEntityId": woman, "eventDate": date, "formSubmissionId": submission,
            "providerId": "p", "details": details or {}}


def test_text_after_a_document_makes_it_malformed(spark):
    configure(spark)
    texts = ['{"a":1}', '{"a":1} trailing', '{"a":1},{"a":2}', '{"a":1}] x', '{"a":', "", None, '{"a":1,"a":2}']
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").selectExpr(
        "i", f"CAST({parse('t')} AS STRING) AS v").orderBy("i").collect()
    assert [r.v for r in got] == ['{"a":1}', None, None, None, None, None, None, '{"a":2}']


def test_copies_of_an_event_count_once(spark, tmp_path):
    write_events(spark, tmp_path, [(1, {"k": "v", "n": None}), (1, {"k": "v", "n": None}), (2, '{"k":"v"} x')])
    assert sorted(map(tuple, explode_event_documents(spark, str(tmp_path)).collect())) == [(1, "k", "v"), (1, "n", None)]


def test_retention(spark, tmp_path):
    write_events(spark, tmp_path, [
        (1, visit("a", "2020-01-05")), (1, visit("a", "2020-01-05")), (2, visit("a", "2020-03-01")),
        (3, visit("b", "2020-01-09")), (4, visit("c", "2020-13-01")), (5, visit(None, "2020-01-01"))])
    got = sorted(map(tuple, visits.contact_visit_retention(spark, str(tmp_path)).collect()))
    assert got == [("2020-01", 1, 2, 1.0), ("2020-01", 2, 1, 0.5)]


def test_missing_forms(spark, tmp_path):
    write_events(spark, tmp_path, [
        (1, visit("a", "2020-01-05", "s1", {"form_submission_ids": '["s1","s2","s2",3]'})),
        (2, visit("b", "2020-01-05", "s3", {"form_submission_ids": ["s4"]})),
        (3, visit("b", "2020-01-05", "s5", {"form_submission_ids": "not json"}))])
    got = sorted(map(tuple, visits.contact_visit_missing_forms(spark, str(tmp_path)).collect()))
    assert got == [(1, "s2", "a", "p"), (2, "s4", "b", "p")]


def test_worklist_uses_the_latest_visit(spark, tmp_path):
    def tasks(*items):
        return {"open_test_tasks": json.dumps([json.dumps(i) for i in items])}
    write_events(spark, tmp_path, [
        (1, visit("a", "2020-01-05", details=tasks({"key": "old", "state": "open"}))),
        (2, visit("a", "2020-02-05", details=tasks({"key": "hiv", "state": "open", "dueDate": "d"}, {"key": "tb", "state": "done"}))),
        (9, visit("a", None, details=tasks({"key": "undated", "state": "open"}))),
        (4, visit("b", "2020-01-05", details=tasks({"key": "x", "state": "open"}))), (5, visit("b", "2020-01-05"))])
    assert list(map(tuple, visits.open_test_worklist(spark, str(tmp_path)).collect())) == [("a", "hiv", 2, "d", "p")]


def test_stored_documents(spark, tmp_path):
    body = gzip.compress(b'{"b":2}')
    versions = [(1, '{"a":1}', None), (2, None, 10), (3, None, 11), (4, None, 12), (5, None, None), (6, '{"a":1} x', None)]
    spark.createDataFrame([(p, p, "Patient", 1, t, b) for p, t, b in versions],
                          "pid long, res_id long, res_type string, res_ver long, res_text_vc string, res_text long").write.parquet(
        f"{tmp_path}/hfj_res_ver.parquet")
    pages = [(10, 1, body[9:]), (10, 0, body[:9]), (10, 0, body[:9]), (11, 0, body[:15])]
    spark.createDataFrame([(a, b, bytearray(c)) for a, b, c in pages], "loid long, pageno int, data binary").write.parquet(
        f"{tmp_path}/pg_largeobject.parquet")
    got = {r.pid: (r.status, r.document) for r in resources.fhir_stored_documents(spark, str(tmp_path)).collect()}
    assert got == {1: ("inline", '{"a":1}'), 2: ("external", '{"b":2}'), 3: ("damaged", None), 4: ("missing", None),
                   5: ("none", None), 6: ("damaged", None)}
