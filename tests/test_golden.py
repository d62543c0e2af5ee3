"""Small hand-made cases for the edge semantics: nulls, shapes, awkward keys,
duplicates, embedded JSON, references and schema drift. All documents here
are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from docspread.functions import structure as S
from docspread.operators import views as V
from docspread.plans import community as C
from docspread.plans import fhir as R
from docspread.session import configure
from docspread.sources.tables import COMMUNITY_REGULAR, DocumentSource, frame_relation, parquet_relation

SCHEMA = "id long, date_deleted timestamp_ntz, server_version long, json string"


def client_src(spark, docs):
    df = spark.createDataFrame([(i + 1, None, 1, d) for i, d in enumerate(docs)], SCHEMA)
    return DocumentSource(frame_relation(df), COMMUNITY_REGULAR, "json", rows="latest", key="id",
                          version="server_version")


def event_src(spark, docs):
    df = spark.createDataFrame([(i + 1, None, 1, d) for i, d in enumerate(docs)], SCHEMA)
    return DocumentSource(frame_relation(df), COMMUNITY_REGULAR, "json", rows="distinct")


def view_of(spark, src, flag, name):
    built = C.build_views(spark, src if flag in ("client", "nested") else None,
                          src if flag not in ("client", "nested") else None, include=(flag,))
    return {v.view: v for v in built.views}[name]


def rows_of(spark, view):
    return {r["id"]: r.asDict() for r in view.frame(spark).collect()}


def test_top_level_keys(spark):
    src = client_src(spark, ['{"b":"x","a":1}', '{"a":null,"c":[1,2]}', "{}", None])
    v = view_of(spark, src, "client", "client_view")
    assert [c.name for c in v.columns] == ["id", "date_deleted", "server_version", "a", "b", "c"]
    rows = rows_of(spark, v)
    assert (rows[1]["a"], rows[1]["b"], rows[1]["c"]) == ("1", "x", None)
    assert (rows[2]["a"], rows[2]["c"]) == (None, "[1,2]")
    assert rows[3]["a"] is None and rows[4]["b"] is None


def test_named_sub_objects(spark):
    doc = '{"addresses":[],"attributes":{"age":30,"geo":{"x":1}},"identifiers":{"ANC_ID":"7"},"name":"A"}'
    v = view_of(spark, client_src(spark, [doc, '{"attributes":null,"name":"B"}']), "nested", "client_detailed_view")
    assert [c.name for c in v.columns][3:] == ["addresses", "name", "identifiers.ANC_ID", "attributes.age", "attributes.geo"]
    rows = rows_of(spark, v)
    assert rows[1]["attributes.geo"] == '{"x":1}' and rows[1]["identifiers.ANC_ID"] == "7"
    assert rows[2]["attributes.age"] is None and rows[2]["name"] == "B"


@pytest.mark.parametrize("obs,expected", [
    ('[{"f":"w","values":["61"],"unit":"kg"}]', {"obs.w.values": '["61"]', "obs.w.unit": "kg"}),
    ('[{"f":"w","a":1,"b":2},{"f":"w","a":3}]', {"obs.w.a": "3", "obs.w.b": "2"}),
    ('[{"a":1}]', {"obs..a": "1"}),
    ('[{"f":"w"}]', {}),
    ("[]", {}),
    ("null", {}),
    ('[null,{"f":"w","a":1}]', {"obs.w.a": "1"}),
    ('{}', {}),
    ("[1]", {}),
])
def test_keyed_array(spark, obs, expected):
    configure(spark)
    df = spark.createDataFrame([(f'{{"obs":{obs}}}',)], "j string").selectExpr("try_parse_json(j) AS v")
    obs_map = S.keyed_map("try_variant_get(v, '$.obs', 'variant')", "obs", "f")
    texts = df.selectExpr(f"transform_values({obs_map}, (k, x) -> CAST(x AS STRING)) AS m").first()["m"]
    assert dict(texts or {}) == expected


def test_leaves_and_deep_view(spark, tmp_path):
    configure(spark)
    docs = ['{"meta":{"src":{"id":"s"}},"name":[{"f":"A"}],"x":null,"e":{}}', '{"meta":"none"}', "{}", None]
    df = spark.createDataFrame([(i + 1, d) for i, d in enumerate(docs)], "pid long, t string")
    out = df.selectExpr("pid", f"explode({S.leaves('try_parse_json(t)', 't')}) AS l").selectExpr(
        "pid", "array_join(l.path, '.') AS p", "CAST(l.value AS STRING) AS v").collect()
    assert sorted((r["pid"], r["p"], r["v"]) for r in out) == [
        (1, "meta.src.id", "s"), (1, "name", '[{"f":"A"}]'), (1, "x", None), (2, "meta", "none")]
    rows = [(i + 1, None, None, None, "R4", False, None, None, "JSON", None, 10 + i, "Patient", 1, d)
            for i, d in enumerate(docs)]
    schema = ("pid long, partition_date date, partition_id int, res_deleted_at timestamp_ntz, res_version string, "
              "has_tags boolean, res_published timestamp_ntz, res_updated timestamp_ntz, res_encoding string, "
              "res_text long, res_id long, res_type string, res_ver long, res_text_vc string")
    base = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/hfj_res_ver.parquet")
    spark.createDataFrame([(1, None, None, "abc", 10, "Patient")],
                          "pid long, partition_date date, partition_id int, forced_id string, resource_pid long, "
                          "resource_type string").write.parquet(f"{base}/hfj_forced_id.parquet")
    views = R.deep_views(spark, base)
    assert len(views) == 1
    cols = [c.name for c in views[0].columns][13:]
    assert cols == ["Patient.referenceString", "Patient.meta", "Patient.meta.src.id", "Patient.name", "Patient.x"]
    frame = {r["pid"]: r for r in views[0].frame(spark).collect()}
    assert len(frame) == 4
    assert frame[1]["Patient.meta"] == '{"src":{"id":"s"}}'
    assert frame[1]["Patient.referenceString"] == "Patient/abc"
    assert frame[2]["Patient.referenceString"] == "Patient/11"


def test_reference_lookup_rules(spark, tmp_path):
    base = str(tmp_path)
    schema = "pid long, res_id long, res_type string"
    spark.createDataFrame([(1, 10, "Patient"), (2, 11, "Patient"), (3, 12, "Patient")], schema).write.parquet(
        f"{base}/hfj_res_ver.parquet")
    spark.createDataFrame([(1, 10, "abc"), (2, 12, None)], "pid long, resource_pid long, forced_id string").write.parquet(
        f"{base}/hfj_forced_id.parquet")
    got = {r["pid"]: r["reference_string"] for r in R.reference_strings(spark, base).collect()}
    assert got == {1: "Patient/abc", 2: "Patient/11", 3: "Patient/"}
    twice = str(tmp_path / "twice")
    spark.createDataFrame([(1, 13, "Patient")], schema).write.parquet(f"{twice}/hfj_res_ver.parquet")
    spark.createDataFrame([(1, 13, "a"), (2, 13, "b")], "pid long, resource_pid long, forced_id string").write.parquet(
        f"{twice}/hfj_forced_id.parquet")
    with pytest.raises(Exception):
        R.reference_strings(spark, twice).collect()


def test_contact_visit_embedded(spark):
    # Made-up antenatal visit documents.
    visit = ('{"baseEntityId":"b1","eventType":"Contact Visit","obs":[],'
             '"details":{"Contact":"Contact 2","form_submission_ids":"[\\"f1\\"]","other":"dropped",'
             '"previous_contacts":"{\\"weight\\":\\"61\\"}","attention_flag_facts":"{\\"anaemic\\":\\"1\\"}",'
             '"open_test_tasks":"[\\"{\\\\\\"key\\\\\\":\\\\\\"hb\\\\\\",\\\\\\"state\\\\\\":\\\\\\"open\\\\\\"}\\"]"}}')
    bare = '{"baseEntityId":"b2","eventType":"Contact Visit","obs":[]}'
    v = view_of(spark, event_src(spark, [visit, bare]), "visit", C.CONTACT_VIEW)
    names = [c.name for c in v.columns][3:]
    assert names == ["baseEntityId", "eventType", "obs", "Contact", "form_submission_ids", "prev_cntcts.weight",
                     "attention_f_facts.anaemic", "open_t_tasks.hb.state"]
    rows = rows_of(spark, v)
    assert rows[1]["Contact"] == "Contact 2" and rows[1]["form_submission_ids"] == '["f1"]'
    assert rows[1]["prev_cntcts.weight"] == "61" and rows[1]["attention_f_facts.anaemic"] == "1"
    assert rows[1]["open_t_tasks.hb.state"] == "open" and rows[1]["obs"] == "[]"
    assert all(rows[2][n] is None for n in names[3:])


def test_awkward_keys(spark):
    doc = ('{"x.y":1,"g/q":2,"it\'s":3,"q\\"r":4,"b[0]":5,"sp ace":6,"K":7,"k":8,"both\'\\"":9,'
           '"n":12345678.9,"m":1.50,"a":1,"a":2}')
    v = view_of(spark, client_src(spark, [doc, "{bad"]), "client", "client_view")
    names = [c.name for c in v.columns]
    assert "k_2" in names and "K" in names
    row = rows_of(spark, v)[1]
    by_key = {c.key: row[c.name] for c in v.columns if c.key is not None}
    assert by_key == {"x.y": "1", "g/q": "2", "it's": "3", 'q"r': "4", "b[0]": "5", "sp ace": "6", "K": "7",
                      "k": "8", "both'\"": "9", "n": "12345678.9", "m": "1.5", "a": "2"}
    assert all(x is None for k, x in rows_of(spark, v)[2].items() if k not in COMMUNITY_REGULAR)


def test_null_type_and_empty_table(spark):
    src = event_src(spark, ['{"eventType":null,"a":1}', '{"a":2}'])
    built = C.build_views(spark, None, src, include=("types", "flat"))
    assert [v.view for v in built.views] == ["event_view"]
    empty = event_src(spark, [])
    assert C.build_views(spark, None, empty, include=("types",)).views == []


def test_drift_and_refresh(spark, tmp_path):
    folder = str(tmp_path / "client")
    spark.createDataFrame([(1, None, 1, '{"a":1,"c":3}')], SCHEMA).write.parquet(folder)
    src = DocumentSource(parquet_relation(folder), COMMUNITY_REGULAR, "json", rows="latest", key="id",
                         version="server_version")
    built = C.build_views(spark, src, None, include=("client",))
    V.publish_views(spark, built.views)
    spark.createDataFrame([(2, None, 1, '{"a":5,"b":2}')], SCHEMA).write.mode("append").parquet(folder)
    seen = spark.table("client_view")
    assert seen.columns[3:] == ["a", "c"] and seen.count() == 2
    built = C.build_views(spark, src, None, include=("client",))
    V.publish_views(spark, built.views)
    assert spark.table("client_view").columns[3:] == ["a", "b", "c"]
