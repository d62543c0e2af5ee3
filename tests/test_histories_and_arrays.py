"""Field histories and child tables of arrays against plain versions in Python."""

from collections import defaultdict

import brute as B
from pyspark.sql import functions as F

from docspread.plans import arrays, histories
from docspread.sources.tables import COMMUNITY_REGULAR, DocumentSource, frame_relation


def fields(doc):
    for key, value in doc.items():
        if key not in ("identifiers", "attributes"):
            yield (key,), value
        elif isinstance(value, dict):
            yield from (((key, k), v) for k, v in value.items())


def expected_history(rows):
    versions = defaultdict(dict)
    for r in rows:
        doc = B.parse_object(r["json"])
        if doc is not None:
            versions[r["id"]][r["server_version"]] = dict(fields(doc))
    out = {}
    for client, by_version in versions.items():
        order, running = sorted(by_version), {}
        for version in order:
            now = {p: v for p, v in by_version[version].items() if v is not None}
            for path in list(running):
                if path not in now or B.canonical(now[path]) != B.canonical(running[path][1]):
                    start, value = running.pop(path)
                    out[client, path, start] = version, value
            for path, value in now.items():
                running.setdefault(path, (version, value))
        out |= {(client, path, start): (None, value) for path, (start, value) in running.items()}
    return out


def check_history(got, rows):
    want = expected_history(rows)
    assert len(got) == len(want)
    for r in got:
        valid_to, value = want[r.id, tuple(r.path), r.valid_from]
        assert r.valid_to == valid_to and B.same_value(r.value, B.text_of(value))


def test_field_history_of_stored_clients(spark, odd_dir):
    check_history(histories.client_field_history(spark, odd_dir).collect(), B.load(odd_dir, "core_client"))


def test_values_that_return_start_a_new_period(spark):
    docs = ['{"a": 1, "attributes": {"x": [1, 2]}}', '{"a": 1.0, "attributes": {"x": [1.0, 2]}}', '{"a": "1", "attributes": 5}', "broken",
            '{"a": null, "a.b": ""}', '{"a": 1, "identifiers": {"x": {"k": 1, "j": 2}}}', '{"a": 1, "identifiers": {"x": {"j": 2, "k": 1}}}', None]
    rows = [{"id": i, "date_deleted": None, "server_version": n, "json": doc} for i in (1, 1, 2) for n, doc in enumerate(docs)]
    frame = spark.createDataFrame(rows, "id long, date_deleted timestamp_ntz, server_version long, json string")
    source = DocumentSource(frame_relation(frame), COMMUNITY_REGULAR, "json")
    got = histories.field_history(spark, source).collect()
    check_history(got, rows)
    assert [(r.valid_from, r.valid_to) for r in sorted(got) if r.id == 1 and r.path == ["a"]] == [(0, 2), (2, 4), (5, None)]
    none = DocumentSource(frame_relation(frame.limit(0)), COMMUNITY_REGULAR, "json")
    assert histories.field_history(spark, none).count() == 0


def cells(value, path=()):
    if isinstance(value, dict):
        for key, v in value.items():
            yield from cells(v, (*path, key))
    elif value is not None and not isinstance(value, list):
        yield path, value


def elements(value, path=(), positions=()):
    if isinstance(value, dict):
        for key, v in value.items():
            yield from elements(v, (*path, key), positions)
    elif isinstance(value, list):
        for i, v in enumerate(value, 1):
            yield path, (*positions, i), v
            yield from elements(v, path, (*positions, i))


def test_every_array_has_a_child_table(spark, odd_dir, tmp_path):
    # Documents made up for this test: nested arrays, keys with dots, nulls and plain elements.
    odd = ['{"a": [[1, [2, null]], {"b.c": [{"d": {"e": 1.50}}], "f": "x"}], "b": {"c": []}}', '{"a": [null, {}, "", true]}', "[1]", None, "{"]
    stored = spark.read.parquet(f"{odd_dir}/hfj_res_ver.parquet")
    extra = stored.limit(1).select("*", F.posexplode(F.array(*map(F.lit, odd)))).withColumns(
        {"res_type": F.lit("Odd"), "pid": -F.col("pos").cast("long") - 1, "res_text_vc": F.col("col")}).drop("pos", "col")
    stored.unionByName(extra).write.parquet(f"{tmp_path}/hfj_res_ver.parquet")
    want, records = {}, defaultdict(int)
    for r in B.load(str(tmp_path), "hfj_res_ver"):
        for array_path, positions, element in elements(B.parse_object(r["res_text_vc"]) or {}):
            records[r["res_type"], array_path] += 1
            want |= {(r["res_type"], r["pid"], array_path, positions, path): v for path, v in cells(element)}
    got = arrays.fhir_array_tables(spark, str(tmp_path)).collect()
    assert len(got) == len(want)
    for r in got:
        assert B.same_value(r.value, B.text_of(want[r.res_type, r.pid, tuple(r.array_path), tuple(r.positions), tuple(r.path)]))
    view = spark.table("odd_a")
    assert view.columns == ["pid", "positions", "f", "value"] and view.count() == records["Odd", ("a",)]
    assert {(tuple(r.positions), r.f, r.value) for r in view.where("pid = -1").collect()} == {
        ((1,), None, None), ((1, 1), None, "1"), ((1, 2), None, None), ((1, 2, 1), None, "2"), ((1, 2, 2), None, None), ((2,), "x", None)}


def test_no_arrays_give_no_tables(spark, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/hfj_res_ver.parquet").limit(0).write.parquet(f"{tmp_path}/hfj_res_ver.parquet")
    assert arrays.fhir_array_tables(spark, str(tmp_path)).count() == 0
