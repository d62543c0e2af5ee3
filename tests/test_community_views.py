"""Client and event views against a plain-Python reading of the same rows."""

import pytest

import brute as B
from docspread.plans import community as C
from docspread.plans import refresh


def cells(df):
    return {(r["view"], r["id"], r["key"]): r["value"] for r in df.collect()}


def assert_cells(got, expected):
    assert set(got) == set(expected), (sorted(set(got) - set(expected))[:5], sorted(set(expected) - set(got))[:5])
    bad = [(k, got[k], expected[k]) for k in expected if not B.same_value(got[k], expected[k])]
    assert not bad, bad[:5]


def expected_flat(rows, view):
    out = {}
    for r in rows:
        doc = B.doc_or_empty(r["json"])
        for k, v in doc.items():
            if v is not None:
                out[(view, r["id"], k)] = B.text_of(v)
    return out


@pytest.mark.parametrize("which", ["odd", "small"])
def test_event_flat_view(spark, odd_dir, small_dir, which):
    base = odd_dir if which == "odd" else small_dir
    got = cells(C.event_flat_view(spark, base))
    assert_cells(got, expected_flat(B.distinct_events(base), "event_view"))


def test_client_flat_view(spark, odd_dir):
    got = cells(C.client_flat_view(spark, odd_dir))
    assert_cells(got, expected_flat(B.current_clients(odd_dir), "client_view"))
    assert spark.table("client_view").columns[:3] == ["id", "date_deleted", "server_version"]


def test_client_nested_view(spark, odd_dir):
    got = cells(C.client_nested_view(spark, odd_dir))
    exp = {}
    for r in B.current_clients(odd_dir):
        doc = B.doc_or_empty(r["json"])
        for k, v in doc.items():
            if k not in ("identifiers", "attributes") and v is not None:
                exp[("client_detailed_view", r["id"], k)] = B.text_of(v)
        for p in ("identifiers", "attributes"):
            sub = doc.get(p)
            if isinstance(sub, dict):
                for k, v in sub.items():
                    if v is not None:
                        exp[("client_detailed_view", r["id"], f"{p}.{k}")] = B.text_of(v)
    assert_cells(got, exp)


def expected_type_views(base):
    rows = B.distinct_events(base)
    by_type = {}
    for r in rows:
        doc = B.doc_or_empty(r["json"])
        t = B.string_at(doc, "eventType")
        if t is not None:
            by_type.setdefault(t, []).append((r["id"], doc))
    exp = {}
    for t, docs in by_type.items():
        has_obs = any(B.obs_map(d) for _, d in docs)
        for i, d in docs:
            for k, v in d.items():
                if has_obs and k == "obs":
                    continue
                if v is not None:
                    exp[(f"event_{t}_view", i, k)] = B.text_of(v)
            for k, v in B.obs_map(d).items():
                if v is not None:
                    exp[(f"event_{t}_view", i, k)] = B.text_of(v)
    return exp


def test_event_type_views(spark, odd_dir):
    assert_cells(cells(C.event_type_views(spark, odd_dir)), expected_type_views(odd_dir))


def test_contact_visit_view(spark, odd_dir):
    got = cells(C.contact_visit_view(spark, odd_dir))
    view = C.CONTACT_VIEW
    exp = {}
    for r in B.distinct_events(odd_dir):
        doc = B.doc_or_empty(r["json"])
        if B.string_at(doc, "eventType") != "Contact Visit":
            continue
        i = r["id"]
        for k, v in doc.items():
            if k != "details" and v is not None:
                exp[(view, i, k)] = B.text_of(v)
        for f in ("Contact", "form_submission_ids"):
            v = B.value_at(doc, "details", f)
            if v is not None:
                exp[(view, i, f)] = B.text_of(v)
        for section, field in (("prev_cntcts", "previous_contacts"), ("attention_f_facts", "attention_flag_facts")):
            obj = B.embedded_object(B.value_at(doc, "details", field))
            for k, v in (obj or {}).items():
                if v is not None:
                    exp[(view, i, f"{section}.{k}")] = B.text_of(v)
        for (task, a), v in B.task_map(doc).items():
            if v is not None:
                exp[(view, i, f"open_t_tasks.{task}.{a}")] = B.text_of(v)
    assert_cells(got, exp)


def test_manifest_names_and_order(spark, odd_dir):
    rows = C.community_view_manifest(spark, odd_dir).collect()
    by_view = {}
    for r in rows:
        by_view.setdefault(r["view"], []).append(r)
    flat = sorted(by_view["event_view"], key=lambda r: r["position"])
    assert [r["column"] for r in flat[:3]] == ["id", "date_deleted", "server_version"]
    keys = [r["key"] for r in flat[3:]]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    expected_keys = set()
    for r in B.distinct_events(odd_dir):
        expected_keys |= set(B.doc_or_empty(r["json"]))
    assert set(keys) == expected_keys
    for view, cols in by_view.items():
        cols.sort(key=lambda r: r["position"])
        assert [r["position"] for r in cols] == list(range(1, len(cols) + 1))
        names = [r["column"] for r in cols]
        assert len({n.lower() for n in names}) == len(names), view
        raw = [r["key"] if r["key"] is not None else r["column"] for r in cols]
        raw = [("json." + k if k in ("id", "date_deleted", "server_version") and i >= 3 else k) for i, k in enumerate(raw)]
        assert names == B.dedupe_names(raw), view


def test_refresh_counts(spark, odd_dir):
    summary = {r["view"]: (r["column_count"], r["row_count"]) for r in refresh.refresh_community_views(spark, odd_dir).collect()}
    manifest = C.community_view_manifest(spark, odd_dir).groupBy("view").count().collect()
    assert {r["view"]: r["count"] for r in manifest} == {v: c for v, (c, _) in summary.items()}
    assert summary["event_view"][1] == len(B.distinct_events(odd_dir))
    assert summary["client_view"][1] == len(B.current_clients(odd_dir))


def test_key_profiles(spark, odd_dir):
    from docspread.plans import events as E
    exp = expected_type_views(odd_dir)
    distinct, filled = {}, {}
    for (view, _, key), value in exp.items():
        distinct.setdefault((view, key), set()).add(value)
        filled[(view, key)] = filled.get((view, key), 0) + 1
    card = {(r["view"], r["key"]): r["distinct_values"] for r in E.approx_event_key_cardinality(spark, odd_dir).collect()}
    bad = []
    for k, vals in distinct.items():
        n = len(vals)
        ok = card[k] == n if n < 100 else abs(card[k] - n) <= 0.05 * n
        if not ok:
            bad.append((k, n, card[k]))
    assert not bad, bad[:5]
    rates = {(r["view"], r["key"]): r["filled"] for r in E.event_key_fill_rates(spark, odd_dir).collect()}
    assert set(rates) == set(card)
    assert all(rates[k] == filled.get(k, 0) for k in rates)
