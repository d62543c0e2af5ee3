"""Names, positions, references and comparisons where inputs nearly collide."""

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from docspread.functions.json import canonical, parse
from docspread.functions.structure import keyed_map, keyed_values
from docspread.operators.naming import column_manifest, dedupe_names
from docspread.operators.skew import rank_within_groups
from docspread.operators.views import unique_catalog_names
from docspread.sources.layout import promote_json_keys


def test_names_stay_unique():
    assert dedupe_names(["K", "k", "k_2", "k"]) == ["K", "k_2", "k_2_2", "k_3"]
    assert list(unique_catalog_names(["a b", "a.b", "a b 2"]).values()) == ["a_b", "a_b_2", "a_b_2_2"]


def test_manifest_names_stay_unique(spark):
    names = ["ID", "K", "k", "k_2", "k", "other", "k_2_2"]
    entries = spark.createDataFrame([("v", str(i), n) for i, n in enumerate(names)], "view string, key string, name string")
    rows = column_manifest(entries.select("view").distinct(), entries, ["id"], [F.col("key")]).orderBy("position").collect()
    assert [r["column"] for r in rows] == dedupe_names(["id", *names])
    assert [r["key"] for r in rows] == [None, *map(str, range(len(names)))]


def test_layout_keeps_empty_and_missing_types_apart(spark):
    texts = ['{"t":"a","k":"1"}', '{"t":"","k":"2"}', '{"k":"3"}', None] * 50
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, json string").repartition(8)
    table = promote_json_keys(spark, rows, "json", {"t": ["t"], "k": ["k"]}, partition_by="t", bucket_by="k", buckets=4)
    want = {0: "a", 1: "", 2: None, 3: None}
    got = table.collect()
    assert len(got) == 200 and all(r["t"] == want[r["id"] % 4] for r in got)
    assert [r["id"] % 4 for r in table.where("t = ''").collect()] == [1] * 50
    assert len(table.inputFiles()) <= 2 * 4


def test_ranks_keep_every_row(spark):
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        rows = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(700)).alias("g"), "id", F.sha1(F.col("id").cast("string")).alias("extra"))
        got = rank_within_groups(rows, ["g"], ["id"]).select("id", "extra", "seq").collect()
        want = rows.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("id"))).select("id", "extra", "seq").collect()
        assert sorted(got) == sorted(want)
    finally:
        spark.conf.set(key, before)


def test_values_of_the_innermost_object_are_found(spark):
    text = '{"resourceType":"Observation","subject":{"reference":"Patient/10"}}'
    rows = spark.createDataFrame([(text,)], "t string").selectExpr(f"inline({keyed_values(parse('t'), 't')})")
    assert [r.value for r in rows.where("key = 'reference'").selectExpr("CAST(value AS STRING) AS value").collect()] == ["Patient/10"]


def test_json_values_compare_by_type_and_value(spark):
    pairs = [("3000", "3e3", True), ("1.50", "1.5", True), ("5", '"5"', False), ("true", '"true"', False), ("1", "2", False),
             ("[1]", "[1.0]", True), ("[3000]", "[3e3]", True), ("1e-20", "2e-20", False), ("-0", "0.0", True), ("100", "1e2", True),
             ("[1, 2]", "[12]", False), ('["1"]', "[1]", False), ('["1.0"]', '["1"]', False), ("null", '"null"', False),
             ('{"a": [{"x": 1.50, "y": "1e2"}], "b": -7}', '{"b": -70e-1, "a": [{"y": "1e2", "x": 1.5}]}', True),
             (r'["a\"1"]', r'["a\"1.0"]', False), (json.dumps(["x1 " * 50_000]), json.dumps(["x1 " * 50_000]), True)]
    rows = spark.createDataFrame(pairs, "a string, b string, same boolean").selectExpr(
        "a", "same", f"{canonical(parse('a'))} = {canonical(parse('b'))} AS equal")
    assert all(r.same == r.equal for r in rows.collect())


def test_repeated_fields_need_no_session_setting(spark):
    other = spark.newSession()
    text = '[{"f":"x","v":1},{"f":"y","v":2},{"f":"x","v":3}]'
    row = other.createDataFrame([(text,)], "t string").selectExpr(f"{keyed_map(parse('t'), 'obs', 'f')} AS m").selectExpr(
        "CAST(m['obs.x.v'] AS STRING) AS x", "size(m) AS n").first()
    assert (row.x, row.n) == ("3", 2)
