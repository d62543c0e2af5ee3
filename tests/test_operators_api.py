"""The DataFrame-level operators on small made-up documents."""

import pytest
from pyspark.sql import functions as F

from docspread.operators import extract as X
from docspread.operators import reshape as RS
from docspread.session import configure

DOCS = [
    (1, "A", '{"k":"x","sub":{"a":1,"b":{"c":2}},"obs":[{"f":"w","v":1},{"f":"w","v":3}],'
             '"emb":"{\\"p\\":1}","tasks":"[\\"{\\\\\\"key\\\\\\":\\\\\\"t\\\\\\",\\\\\\"s\\\\\\":\\\\\\"o\\\\\\"}\\"]"}'),
    (2, "B", '{"k":"y","obs":null}'),
]


@pytest.fixture
def docs(spark):
    configure(spark)
    df = spark.createDataFrame(DOCS, "id long, g string, t string")
    return X.parse_documents(df, "t", on_error="null")


def test_filters_and_extracts(spark, docs):
    assert [r.id for r in X.filter_by_column(docs, "g", "A").collect()] == [1]
    assert [r.id for r in X.filter_by_json_key(docs, "_doc", "k", "y").collect()] == [2]
    row = X.extract_nested_keys(X.extract_keys(docs, "_doc", ["k"]), "_doc", "sub", ["a", "b"]).where("id = 1").first()
    assert (row["k"], row["sub.a"], row["sub.b"]) == ("x", "1", '{"c":2}')
    row = X.extract_paths(docs, "_doc", [("sub", "b", "c")], "R").where("id = 1").first()
    assert row["R.sub.b.c"] == "2"
    with pytest.raises(Exception):
        X.parse_documents(spark.createDataFrame([("{bad",)], "t string"), "t").collect()


def test_embedded_and_keyed(spark, docs):
    df = X.value_at(X.value_at(docs, "_doc", ["emb"], "e"), "_doc", ["tasks"], "ts")
    df = X.decode_embedded_array(X.decode_embedded_object(df, "e", "emb_map"), "ts", "tasks_list")
    row = df.where("id = 1").selectExpr("CAST(emb_map['p'] AS STRING) AS p",
                                        "CAST(tasks_list[0]['s'] AS STRING) AS s").first()
    assert (row.p, row.s) == ("1", "o")
    out = RS.attach_keyed_array(docs, "_doc", "obs", "f", ["obs.w.v"]).orderBy("id").collect()
    assert [r["obs.w.v"] for r in out] == ["3", None]


def test_reshape(spark, docs):
    entries = RS.explode_object(docs, "_doc", keep=["id"]).where("id = 2").collect()
    assert sorted(r.key for r in entries) == ["k", "obs"]
    assert RS.explode_array(docs, "_doc", "obs", keep=["id"]).count() == 2
    leaves = RS.flatten_leaves(docs, "id", "_doc", "t").where("id = 1").selectExpr("array_join(path, '.') AS p").collect()
    assert sorted(r.p for r in leaves) == ["emb", "k", "obs", "sub.a", "sub.b.c", "tasks"]
    rows = spark.createDataFrame([(1, "a", "x", 1), (1, "a", "y", 2), (1, "b", "z", 1)], "id long, k string, v string, o int")
    assert RS.collect_object(rows, "id", "k", "v", "o").first()["object"] == {"a": "y", "b": "z"}
