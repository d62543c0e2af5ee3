"""Physical layout, published views and plan shape."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docspread.operators import skew
from docspread.plans import catalogue as K
from docspread.plans import community as C
from docspread.plans import events as E
from docspread.sources.tables import event_source
from docspread.streaming import incremental as I


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_layout_prunes(spark, odd_dir):
    table = I.event_table_layout(spark, odd_dir, table="layout_events_test")
    assert table.count() == event_source(odd_dir).rows_frame(spark).count()
    by_type = spark.table("layout_events_test").where(F.col("event_type") == "Contact Visit")
    assert "PartitionFilters: [isnotnull(event_type" in plan_of(by_type)
    entity = table.where("base_entity_id IS NOT NULL").first()["base_entity_id"]
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        by_entity = spark.table("layout_events_test").where(F.col("base_entity_id") == entity)
        assert "SelectedBucketsCount: 1 out of 16" in plan_of(by_entity)
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


def test_persistent_views_readable_from_new_session(spark, odd_dir):
    listed = {r["view"]: r["catalog_name"] for r in K.publish_persistent_views(spark, odd_dir).collect()}
    other = spark.newSession()
    assert other.table(listed["event_view"]).count() == event_source(odd_dir).rows_frame(spark).count()
    assert other.table(listed[C.CONTACT_VIEW]).count() > 0


def test_wide_view_parses_once_and_stays_in_jvm(spark, odd_dir):
    built = C.build_views(spark, None, event_source(odd_dir), include=("flat",))
    frame = built.views[0].frame(spark)
    optimized = frame._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"AS _doc#[0-9]+", optimized)) == 1
    plan = plan_of(frame)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_type_cells_read_events_once(spark, odd_dir):
    event = event_source(odd_dir)
    built = C.build_views(spark, None, event, include=("types",))
    plan = plan_of(C.event_type_cells(spark, built.views, event))
    assert plan.count("FileScan parquet") == 1
    assert "BroadcastHashJoin" in plan


def copied_events(spark, folder):
    """A source of events made up for the tests; the first is stored twice."""
    rows = [(i, None, i, '{"eventType":"A","k%d":1,"obs":[{"formSubmissionField":"f","v":2}]}' % i) for i in (1, 1, 2)]
    spark.createDataFrame(rows, "id long, date_deleted timestamp, server_version long, json string").write.parquet(
        f"{folder}/core_event.parquet")
    return event_source(str(folder))


def below_shuffle_by_id(df) -> str:
    plan = plan_of(df)
    return plan[plan.index("Exchange hashpartitioning(id"):]


def test_copies_meet_before_documents_are_parsed(spark, tmp_path):
    """No task sorts the parsed documents of a whole file: below the shuffle, rows are only read."""
    event = copied_events(spark, tmp_path)
    cells = C.event_type_cells(spark, C.build_views(spark, None, event, include=("types",)).views, event)
    assert "Aggregate" not in below_shuffle_by_id(cells)
    assert sorted((r.id, r.key) for r in cells.collect()) == [
        (1, "eventType"), (1, "k1"), (1, "obs.f.v"), (2, "eventType"), (2, "k2"), (2, "obs.f.v")]


def test_keys_of_views_move_no_documents(spark, tmp_path):
    event, parts = copied_events(spark, tmp_path), ("top", "obs")
    keys, counted = C.event_keys(spark, event, parts), C.event_catalogue(spark, event, parts=parts)
    assert "hashpartitioning(id" not in plan_of(keys)
    assert "Aggregate" not in below_shuffle_by_id(counted)
    want = {("top", "eventType"): 2, ("top", "obs"): 2, ("top", "k1"): 1, ("top", "k2"): 1, ("obs", "obs.f.v"): 2}
    assert {(r.section, r.key): r.events for r in counted.collect()} == want
    assert sorted((r.section, r.key) for r in keys.collect()) == sorted(want)


def test_rank_within_groups_matches_window(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("g"),
        ((F.col("id") * 7919) % 5000).alias("o"))
    got = skew.rank_within_groups(df, ["g"], ["o"], partitions=7)
    exp = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    assert sorted(map(tuple, got.select("g", "o", "seq").collect())) == sorted(map(tuple, exp.select("g", "o", "seq").collect()))


def test_salted_join_matches_plain_join(spark):
    left = spark.range(0, 4000).select("id", F.when(F.col("id") % 2 == 0, F.lit("hot")).when(F.col("id") % 5 > 0,
        (F.col("id") % 97).cast("string")).alias("k"))
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("5", 3), ("none", 4)], "k string, v int")
    got = skew.salted_left_join(left, right, "k", salt_of=["id"], salt_buckets=8, hot_share=0.01)
    exp = left.join(right, "k", "left")
    assert sorted(map(tuple, got.select("id", "k", "v").collect()), key=repr) == \
        sorted(map(tuple, exp.select("id", "k", "v").collect()), key=repr)


def test_approximations_within_bounds(spark, mid_dir):
    rows = E._entity_and_type(E.events(spark, mid_dir)).where("event_type IS NOT NULL").withColumn(
        "month", F.substring("event_date", 1, 7))
    exact = {(r["event_type"], r["month"]): r["n"] for r in
             rows.groupBy("event_type", "month").agg(F.count_distinct("base_entity_id").alias("n")).collect()}
    for r in E.approx_distinct_entities_per_type(spark, mid_dir).collect():
        n = exact[(r["event_type"], r["month"])]
        assert (r["entities"] == n) if n < 100 else abs(r["entities"] - n) <= 0.03 * n
    lengths = {}
    distinct = E.events(spark, mid_dir).where("_type IS NOT NULL").select("id", "_type", F.length("json").alias("n")).distinct()
    for r in distinct.collect():
        lengths.setdefault(r["_type"], []).append(r["n"])
    for r in K.approx_document_size_quantiles(spark, mid_dir).where("source = 'event'").collect():
        vals = sorted(lengths[r["group_value"]])
        assert r["n"] == len(vals)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in vals
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - q * len(vals)) <= max(1, 0.01 * len(vals)) + 1 for k in ranks)


@pytest.mark.parametrize("dimension", ["provider", "entity"])
def test_heavy_hitters(spark, mid_dir, dimension):
    rows = E._entity_and_type(E.events(spark, mid_dir))
    total = rows.count()
    col = "provider_id" if dimension == "provider" else "base_entity_id"
    exact = {r[col]: r["n"] for r in rows.groupBy(col).agg(F.count(F.lit(1)).alias("n")).collect() if r[col] is not None}
    got = {r["value"]: r["events"] for r in E.approx_provider_heavy_hitters(spark, mid_dir).where(
        F.col("dimension") == dimension).collect()}
    assert {v for v, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[v] >= 0.009 * total and abs(got[v] - exact[v]) <= 0.001 * total for v in got)


def test_catalogue_covers_view_keys(spark, odd_dir):
    cat = K.document_key_catalogue(spark, odd_dir)
    manifest = C.community_view_manifest(spark, odd_dir).where("key IS NOT NULL")
    event_keys = {r["key"] for r in cat.where("source = 'event' AND section = 'top'").collect()}
    view_keys = {r["key"] for r in manifest.where("view = 'event_view'").collect()}
    assert view_keys <= event_keys | {r["key"] for r in E.explode_event_documents(spark, odd_dir).collect()}
    assert cat.count() == cat.distinct().count()


def test_driver_naming_matches_spark_manifest(spark, odd_dir):
    from docspread.operators import naming as N
    from docspread.plans import fhir as R
    from docspread.plans import forms as FM

    def spark_rows(df):
        return {(r["view"], r["position"], r["column"], r["key"]) for r in df.select(*N.MANIFEST_COLUMNS).collect()}

    client = C.client_catalogue(spark, C.client_source(odd_dir))
    events = C.event_catalogue(spark, event_source(odd_dir))
    want = spark_rows(C.client_manifests(client).unionByName(C.event_manifests(events)))
    assert spark_rows(C.community_view_manifest(spark, odd_dir)) == want
    assert spark_rows(FM.form_view_manifest(spark, odd_dir)) == spark_rows(FM.form_manifest(spark, odd_dir))
    assert spark_rows(R.fhir_deep_view_manifest(spark, odd_dir)) == spark_rows(R.deep_manifest(spark, odd_dir))


def test_reading_few_view_columns_shuffles_only_those(spark, odd_dir):
    built = C.build_views(spark, None, event_source(odd_dir), include=("flat",))
    view = built.views[0]
    plan = plan_of(view.frame(spark).select("id", "_rev"))
    assert "Exchange hashpartitioning(id" in plan
    assert plan.count("try_variant_get(_doc") == 2
    assert view.frame(spark).count() == view.frame(spark).select("id").distinct().count()
