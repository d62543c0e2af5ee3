"""Incremental and streaming jobs end in the same cells as a full rebuild,
across stops, restarts and repeated input."""

import datetime as dt
import shutil

import brute as B
import pytest
from pyspark.sql import functions as F

from docspread.plans import clients, community as C
from docspread.sources import versioned
from docspread.streaming import counts, incremental as I


def cells(df):
    return sorted(tuple(r) for r in df.select("view", "id", "key", "value").collect())


def test_incremental_refresh_matches_full_build(spark, odd_dir, tmp_path):
    full = cells(C.event_type_views(spark, odd_dir))
    feed = spark.read.parquet(f"{odd_dir}/core_event.parquet")
    mid = feed.approxQuantile("server_version", [0.5], 0.0)[0]
    store = str(tmp_path / "store")
    I.refresh_from_feed(spark, feed.where(F.col("server_version") <= mid), store, batches=2)
    first_mark = versioned.last_mark(spark, store)
    assert first_mark is not None and first_mark <= mid
    assert cells(I.refresh_from_feed(spark, feed, store, batches=3)) == full
    before = versioned.committed(spark, store)
    assert cells(I.refresh_from_feed(spark, feed, store, batches=3)) == full
    assert versioned.committed(spark, store) == before


def made_up_events(spark):
    """Events made up for the tests: two types and one event without a type."""
    texts = ['{"eventType":"A","a":1}', '{"eventType":"B","b":2}', '{"eventType":"A","c":3}', '{"d":4}']
    return spark.createDataFrame([(i, None, i, text) for i, text in enumerate(texts)],
                                 "id long, date_deleted timestamp, server_version long, json string")


def test_resumes_after_a_killed_write(spark, odd_dir, tmp_path, monkeypatch):
    feed, full = spark.read.parquet(f"{odd_dir}/core_event.parquet"), cells(C.event_type_views(spark, odd_dir))
    root, written = str(tmp_path / "tables"), []

    def killed(spark, folder, *rest, to=versioned.append_with):
        if len(written) == 1:
            feed.limit(5).write.parquet(f"{folder}/attempt=left-behind/type-x")
            raise KeyboardInterrupt
        written.append(to(spark, folder, *rest))

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(versioned, "append_with", killed)
        I.refresh_from_feed(spark, feed, root, batches=3)
    assert len(versioned.committed(spark, root)) == 1
    assert cells(I.refresh_from_feed(spark, feed, root, batches=2)) == full


def test_client_state_resumes_after_a_killed_write(spark, odd_dir, tmp_path):
    feed, root = spark.read.parquet(f"{odd_dir}/core_client.parquet"), str(tmp_path / "clients")
    half = feed.approxQuantile("server_version", [0.5], 0.0)[0]
    clients.merge_client_feed(spark, feed.where(F.col("server_version") <= half), root)
    feed.limit(3).write.parquet(f"{root}/attempt=left-behind")
    got = {r.id: r.server_version for r in clients.merge_client_feed(spark, feed, root).collect()}
    want = {r.id: r.v for r in feed.groupBy("id").agg(F.max("server_version").alias("v")).collect()}
    assert got == want


def test_streams_read_folders_of_part_files(spark, odd_dir, tmp_path):
    for name in ("core_event", "core_client", "logger_instance"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (I.stream_event_type_views, counts.stream_event_daily_counts, counts.stream_form_submission_counts,
                clients.stream_client_current_state):
        one, several = (sorted(map(str, job(spark, folder).collect())) for folder in (odd_dir, str(tmp_path)))
        assert one and one == several, job.__name__


def test_stream_keeps_the_latest_client_rows(spark, odd_dir):
    latest = {}
    for r in B.load(odd_dir, "core_client"):
        latest[r["id"]] = max(latest.get(r["id"], -1), r["server_version"])
    got = clients.stream_client_current_state(spark, odd_dir).collect()
    assert {r.id: r.server_version for r in got} == latest and len(got) == len(latest)


def test_stream_views_match_full_build(spark, odd_dir):
    assert cells(I.stream_event_type_views(spark, odd_dir)) == cells(C.event_type_views(spark, odd_dir))


def _split(spark, odd_dir, tmp_path, name, order):
    rows = spark.read.parquet(f"{odd_dir}/{name}.parquet")
    a, b = tmp_path / "part1", tmp_path / "part2"
    ordered = rows.orderBy(order)
    n = rows.count()
    ordered.limit(n // 2).write.parquet(str(a))
    ordered.subtract(ordered.limit(n // 2)).write.parquet(str(b))
    return rows.schema, a, b


def test_stream_form_counts_resume(spark, odd_dir, tmp_path):
    schema, a, b = _split(spark, odd_dir, tmp_path, "logger_instance", F.desc("date_created"))
    src = tmp_path / "incoming"
    src.mkdir()
    shutil.copytree(a, src / "part1")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(src))
        counts.run_to_end(counts.form_submission_counts_query(spark, stream, out, ckpt))

    run()
    shutil.copytree(b, src / "part2")
    run()
    run()
    got = counts.submission_counts(spark, out).collect()
    first = {}
    for r in B.load(odd_dir, "logger_instance"):
        k = (r["date_created"], r["id"])
        if r["uuid"] is not None and (r["uuid"] not in first or k < first[r["uuid"]][0]):
            first[r["uuid"]] = (k, r["xform_id"])
    exp = {}
    for (created, _), x in first.values():
        day = created.astimezone(dt.timezone.utc).date()
        exp[(x, day)] = exp.get((x, day), 0) + 1
    assert {(r["xform_id"], r["day"]): r["submissions"] for r in got} == exp


def test_stream_daily_counts_resume(spark, odd_dir, tmp_path):
    schema, a, b = _split(spark, odd_dir, tmp_path, "core_event", F.desc("server_version"))
    src = tmp_path / "incoming"
    src.mkdir()
    shutil.copytree(a, src / "part1")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(src))
        counts.run_to_end(counts.event_daily_counts_query(spark, stream, out, ckpt))

    run()
    shutil.copytree(b, src / "part2")
    shutil.copytree(a, src / "again")
    run()
    got = {(r["event_type"], r["day"]): r["events"] for r in counts.latest_per_key(spark, out, ["event_type", "day"]).collect()}
    full = {(r["event_type"], r["day"]): r["events"] for r in counts.stream_event_daily_counts(spark, odd_dir).collect()}
    assert got == full


def test_stream_adds_view_columns_for_new_keys(spark, tmp_path):
    schema = "id long, date_deleted timestamp, server_version long, json string"
    source, store, ckpt = (str(tmp_path / name) for name in ("events", "store", "ckpt"))

    def arrive(number, text):
        spark.createDataFrame([(number, None, number, text)], schema).write.mode("append").parquet(source)
        I.event_type_views_query(spark, spark.readStream.schema(schema).parquet(source), store, ckpt).awaitTermination()
        return spark.table("event_home_visit_view")

    assert arrive(1, '{"eventType":"Home Visit","a":"x"}').columns == ["id", "date_deleted", "server_version", "a", "eventType"]
    view = arrive(2, '{"eventType":"Home Visit","b":5,"B":6,"id":7}')
    assert view.columns == ["id", "date_deleted", "server_version", "B", "a", "b_2", "eventType", "json.id"]
    assert sorted(map(tuple, view.collect())) == [(1, None, 1, None, "x", None, "Home Visit", None),
                                                  (2, None, 2, "6", None, "5", "Home Visit", "7")]
