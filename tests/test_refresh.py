"""Refreshing views from the stored key catalogue."""

import pytest

from docspread.operators.views import ViewColumn, WideView, publish_views
from docspread.plans import refresh
from docspread.sources import versioned
from docspread.sources.tables import client_source, event_source


def test_refresh_reads_new_rows_only_and_equals_a_full_one(spark, odd_dir, tmp_path):
    feeds, root = str(tmp_path / "feeds"), str(tmp_path / "keys")
    tables = {name: spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("core_client", "core_event")}
    cuts = {name: rows.approxQuantile("server_version", [0.8], 0)[0] for name, rows in tables.items()}
    for part in ("server_version <= {}", "server_version > {}"):
        for name, rows in tables.items():
            rows.where(part.format(cuts[name])).write.mode("append").parquet(f"{feeds}/{name}.parquet")
        got = refresh.refresh_views(spark, client_source(feeds), event_source(feeds), root)
    want = refresh.refresh_views(spark, client_source(odd_dir), event_source(odd_dir), str(tmp_path / "full"))
    for mine, full in zip(got, want):
        assert sorted(mine.collect(), key=str) == sorted(full.collect(), key=str)
    second = versioned.read(spark, f"{root}/events", with_batch=True).where("batch = 1 AND section = 'rows'").groupBy().sum("events").first()[0]
    assert second == tables["core_event"].where(f"server_version > {cuts['core_event']}").select("id").distinct().count()
    assert refresh.new_rows(spark, event_source(feeds), f"{root}/events") is None


def test_later_refreshes_skip_older_rows_in_the_scan(spark, odd_dir, tmp_path):
    versioned.append(spark, str(tmp_path), spark.range(1), 10)
    source, _ = refresh.new_rows(spark, event_source(odd_dir), str(tmp_path))
    plan = spark.sql(source.rows_sql())._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(server_version,10)" in plan[plan.index("PushedFilters"):]


def test_refused_view_leaves_all_old_views(spark):
    def view(name, value):
        return WideView(name, "SELECT 1L AS id", [ViewColumn("id", None, "id"), ViewColumn("v", "v", value)], "id")

    publish_views(spark, [view("first_kept", "'old'"), view("second_kept", "'old'")])
    with pytest.raises(Exception, match="no_such_column"):
        publish_views(spark, [view("first_kept", "'new'"), view("second_kept", "no_such_column")])
    assert [spark.table(name).first()["v"] for name in ("first_kept", "second_kept")] == ["old", "old"]
