"""Clinical resource jobs against plain-Python readings of the same rows."""

import datetime as dt

import brute as B
from docspread.plans import fhir as R


def _docs(base):
    return [(r, B.parse_object(r["res_text_vc"])) for r in B.load(base, "hfj_res_ver")]


def test_flatten_resource_leaves(spark, odd_dir):
    got = {(r["pid"], tuple(r["path"])): (r["depth"], r["value"]) for r in R.flatten_resource_leaves(spark, odd_dir).collect()}
    exp = {}
    for r, doc in _docs(odd_dir):
        for path, v in B.leaves(doc):
            exp[(r["pid"], path)] = (len(path), B.text_of(v))
    assert set(got) == set(exp)
    assert all(got[k][0] == exp[k][0] and B.same_value(got[k][1], exp[k][1]) for k in exp)


def test_discover_resource_paths(spark, odd_dir):
    got = {(r["res_type"], r["path"]): r["versions"] for r in R.discover_resource_paths(spark, odd_dir).collect()}
    exp = {}
    for r, doc in _docs(odd_dir):
        for label in {".".join(p) for p, _ in B.leaves(doc)}:
            exp[(r["res_type"], label)] = exp.get((r["res_type"], label), 0) + 1
    assert got == exp


def _forced(base):
    out = {}
    for r in B.load(base, "hfj_forced_id"):
        out.setdefault(r["resource_pid"], []).append(r["forced_id"])
    return out


def test_resolve_resource_references(spark, odd_dir):
    forced = _forced(odd_dir)
    got = {r["pid"]: r["reference_string"] for r in R.resolve_resource_references(spark, odd_dir).collect()}
    for r in B.load(odd_dir, "hfj_res_ver"):
        f = forced.get(r["res_id"])
        exp = f"{r['res_type']}/{f[0] or ''}" if f else f"{r['res_type']}/{r['res_id']}"
        assert got[r["pid"]] == exp


def test_deep_views(spark, odd_dir):
    got = {(r["view"], r["pid"], r["key"]): r["value"] for r in R.fhir_deep_views(spark, odd_dir).collect()}
    forced = _forced(odd_dir)
    docs = _docs(odd_dir)
    paths = {}
    for r, doc in docs:
        if r["res_text_vc"] is not None:
            paths.setdefault(r["res_type"], set()).update(p for p, _ in B.leaves(doc))
    exp = {}
    for r, doc in docs:
        t = r["res_type"]
        if t not in paths:
            continue
        view = f"{t}_all_versions_view"
        f = forced.get(r["res_id"])
        exp[(view, r["pid"], f"{t}.referenceString")] = f"{t}/{f[0] or ''}" if f else f"{t}/{r['res_id']}"
        for p in paths[t]:
            v = B.value_at(doc or {}, *p)
            if v is not None:
                exp[(view, r["pid"], f"{t}." + ".".join(p))] = B.text_of(v)
    assert set(got) == set(exp)
    assert all(B.same_value(got[k], exp[k]) for k in exp)


def test_deep_manifest_order(spark, odd_dir):
    rows = R.fhir_deep_view_manifest(spark, odd_dir).collect()
    by_view = {}
    for r in rows:
        by_view.setdefault(r["view"], []).append(r)
    for view, cols in by_view.items():
        cols.sort(key=lambda r: r["position"])
        assert [r["column"] for r in cols[:13]] == list(R.RESOURCE_REGULAR)
        t = view[: -len("_all_versions_view")]
        assert cols[13]["key"] == f"{t}.referenceString"
        keys = [r["key"] for r in cols[14:]]
        assert keys == sorted(keys, key=lambda k: k.encode())


def test_leaf_map_views(spark, odd_dir):
    got = {(r["pid"], r["path"]): r["value"] for r in R.fhir_leaf_map_views(spark, odd_dir).collect()}
    exp = {}
    for r, doc in _docs(odd_dir):
        for path, v in sorted(B.leaves(doc)):
            exp[(r["pid"], ".".join(path))] = B.text_of(v)
    assert set(got) == set(exp)
    assert all(B.same_value(got[k], exp[k]) for k in exp)


def test_current_versions_and_state_as_of(spark, odd_dir):
    rows = B.load(odd_dir, "hfj_res_ver")

    def latest(cands):
        best = {}
        for r in cands:
            if r["res_id"] not in best or r["res_ver"] > best[r["res_id"]]["res_ver"]:
                best[r["res_id"]] = r
        return {k: v for k, v in best.items() if v["res_deleted_at"] is None and v["res_encoding"] != "DEL"}

    got = {r["res_id"]: r["pid"] for r in R.fhir_current_versions(spark, odd_dir).collect()}
    assert got == {k: v["pid"] for k, v in latest(rows).items()}
    at = dt.datetime(2023, 1, 1)
    got = {r["res_id"]: r["pid"] for r in R.fhir_state_as_of(spark, odd_dir).collect()}
    assert got == {k: v["pid"] for k, v in latest([r for r in rows if r["res_updated"] <= at]).items()}


def test_ingest_classification(spark, odd_dir):
    got = {r["pid"]: r["status"] for r in R.fhir_ingest_validated(spark, odd_dir).collect()}
    for r in B.load(odd_dir, "hfj_res_ver"):
        t = r["res_text_vc"]
        if t is None:
            exp = "deleted" if r["res_deleted_at"] is not None else "external"
        else:
            exp = "valid" if B.parse_object(t) is not None else "malformed"
        assert got[r["pid"]] == exp, (r["pid"], t[:80] if t else t)


def _refs(doc):
    out = set()

    def walk(v, key=None):
        if isinstance(v, dict):
            for k, x in v.items():
                walk(x, k)
        elif isinstance(v, list):
            for x in v:
                walk(x, key)
        elif key == "reference" and isinstance(v, str):
            parts = v.split("/")
            if len(parts) == 2 and all(parts):
                out.add(tuple(parts))
    walk(doc)
    return out


def test_reference_edges(spark, odd_dir):
    rows = B.load(odd_dir, "hfj_res_ver")
    types = {(r["res_id"], r["res_type"]) for r in rows}
    forced = {}
    for f in B.load(odd_dir, "hfj_forced_id"):
        for rid, t in types:
            if rid == f["resource_pid"]:
                forced[(t, f["forced_id"])] = rid
    by_number = {(t, str(rid)): rid for rid, t in types}
    exp = {}
    for r in rows:
        doc = B.parse_object(r["res_text_vc"])
        if doc is None:
            continue
        for t, i in _refs(doc):
            exp[(r["pid"], t, i)] = forced.get((t, i), by_number.get((t, i)))
    got = {(r["pid"], r["target_type"], r["target_id"]): r["target_res_id"]
           for r in R.fhir_reference_edges(spark, odd_dir).collect()}
    assert got == exp


def test_version_changes(spark, odd_dir):
    rows = [r for r in B.load(odd_dir, "hfj_res_ver") if B.parse_object(r["res_text_vc"]) is not None]
    by_res = {}
    for r in rows:
        by_res.setdefault(r["res_id"], []).append(r)
    exp = {}
    for rid, vs in by_res.items():
        vs.sort(key=lambda r: r["res_ver"])
        for prev, cur in zip(vs, vs[1:]):
            a = {p: B.text_of(v) for p, v in B.leaves(B.parse_object(prev["res_text_vc"]))}
            b = {p: B.text_of(v) for p, v in B.leaves(B.parse_object(cur["res_text_vc"]))}
            for p in set(a) | set(b):
                if p not in a:
                    exp[(rid, cur["res_ver"], ".".join(p))] = "added"
                elif p not in b:
                    exp[(rid, cur["res_ver"], ".".join(p))] = "removed"
                elif not (a[p] == b[p] or (a[p] is not None and b[p] is not None and B.same_value(a[p], b[p]))):
                    exp[(rid, cur["res_ver"], ".".join(p))] = "changed"
    got = {(r["res_id"], r["res_ver"], r["path"]): r["change"] for r in R.fhir_version_changes(spark, odd_dir).collect()}
    assert got == exp


def test_collect_leaf_objects(spark, odd_dir):
    got = {r["pid"]: B.parse(r["leaf_map"]) for r in R.collect_leaf_objects(spark, odd_dir).collect()}
    for r, doc in _docs(odd_dir):
        ls = B.leaves(doc)
        if not ls:
            assert r["pid"] not in got
            continue
        exp = {}
        for p, v in sorted(ls):
            exp[".".join(p)] = v
        assert B.canonical(got[r["pid"]]) == B.canonical(exp)


def test_patient_compartment(spark, odd_dir):
    from collections import deque
    rows = B.load(odd_dir, "hfj_res_ver")
    latest = {}
    for r in rows:
        if r["res_id"] not in latest or r["res_ver"] > latest[r["res_id"]]["res_ver"]:
            latest[r["res_id"]] = r
    current = {k: v for k, v in latest.items() if v["res_deleted_at"] is None and v["res_encoding"] != "DEL"}
    docs = {k: B.parse_object(v["res_text_vc"]) for k, v in current.items()}
    nodes = {k: current[k]["res_type"] for k, d in docs.items() if d is not None}
    types = {(r["res_id"], r["res_type"]) for r in rows}
    forced = {}
    for f in B.load(odd_dir, "hfj_forced_id"):
        for rid, t in types:
            if rid == f["resource_pid"]:
                forced[(t, f["forced_id"])] = rid
    by_number = {(t, str(rid)): rid for rid, t in types}
    into = {}
    for a in nodes:
        for t, i in _refs(docs[a]):
            b = forced.get((t, i), by_number.get((t, i)))
            if b is not None and b in nodes and b != a:
                into.setdefault(b, set()).add(a)
    exp = {}
    for p, t in nodes.items():
        if t != "Patient":
            continue
        seen = {p: 0}
        queue = deque([p])
        while queue:
            x = queue.popleft()
            for y in into.get(x, ()):
                if y not in seen:
                    seen[y] = seen[x] + 1
                    queue.append(y)
        for m, d in seen.items():
            if m != p:
                exp[(p, m)] = (nodes[m], d)
    got = {(r["patient_res_id"], r["member_res_id"]): (r["member_type"], r["depth"])
           for r in R.fhir_patient_compartment(spark, odd_dir).collect()}
    assert got == exp
