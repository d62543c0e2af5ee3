"""Event and client reports against plain-Python readings of the same rows."""

import datetime as dt
import re

import brute as B
from docspread.plans import clients as CL
from docspread.plans import events as E


def _events(base):
    return [(r, B.doc_or_empty(r["json"])) for r in B.distinct_events(base)]


def test_flatten_and_explode_obs(spark, odd_dir):
    exp = {}
    for r, doc in _events(odd_dir):
        for k, v in B.obs_map(doc).items():
            exp[(r["id"], k)] = B.text_of(v)
    got = {(r["id"], r["key"]): r["value"] for r in E.flatten_event_obs(spark, odd_dir).collect()}
    assert set(got) == set(exp)
    assert all(got[k] == exp[k] or B.same_value(got[k], exp[k]) for k in exp)
    n = sum(1 for _, d in _events(odd_dir) if isinstance(d.get("obs"), list) for el in d["obs"] if isinstance(el, dict))
    assert E.explode_event_obs(spark, odd_dir).count() == n


def test_entity_summary(spark, odd_dir):
    exp = {}
    for r, doc in _events(odd_dir):
        e, t = B.string_at(doc, "baseEntityId"), B.string_at(doc, "eventType")
        if e is None or t is None:
            continue
        d = B.string_at(doc, "eventDate")
        cur = exp.setdefault((e, t), [0, None, None, None])
        cur[0] += 1
        if d is not None:
            cur[1] = d if cur[1] is None or d.encode() < cur[1].encode() else cur[1]
            cur[2] = d if cur[2] is None or d.encode() > cur[2].encode() else cur[2]
        cur[3] = r["server_version"] if cur[3] is None else max(cur[3], r["server_version"])
    got = {(r["base_entity_id"], r["event_type"]): [r["events"], r["first_event"], r["last_event"], r["last_server_version"]]
           for r in E.entity_event_summary(spark, odd_dir).collect()}
    assert got == exp


def test_contact_visit_sequence(spark, odd_dir):
    visits = {}
    for r, doc in _events(odd_dir):
        if B.string_at(doc, "eventType") == "Contact Visit" and B.string_at(doc, "baseEntityId") is not None:
            visits.setdefault(B.string_at(doc, "baseEntityId"), []).append((r, doc))
    exp = {}
    for e, vs in visits.items():
        vs.sort(key=lambda t: (B.string_at(t[1], "eventDate") is not None, (B.string_at(t[1], "eventDate") or "").encode(), t[0]["id"]))
        for i, (r, doc) in enumerate(vs, 1):
            c = B.string_at(doc, "details", "Contact")
            m = re.fullmatch(r"Contact ([0-9]+)", c) if c is not None else None
            rec = int(m.group(1)) if m else None
            exp[r["id"]] = (e, i, rec, rec is not None and rec != i)
    got = {r["id"]: (r["base_entity_id"], r["seq"], r["recorded"], r["mismatch"])
           for r in E.contact_visit_sequence(spark, odd_dir).collect()}
    assert got == exp


def test_duplicate_submissions(spark, odd_dir):
    groups = {}
    for r, doc in _events(odd_dir):
        f = B.string_at(doc, "formSubmissionId")
        if f is not None:
            groups.setdefault(f, []).append(r)
    exp = {}
    for f, rs in groups.items():
        if len(rs) >= 2:
            first = min(rs, key=lambda r: (r["server_version"], r["id"]))
            for r in rs:
                exp[(f, r["id"])] = r["id"] == first["id"]
    got = {(r["form_submission_id"], r["id"]): r["keep"] for r in E.event_duplicate_submissions(spark, odd_dir).collect()}
    assert got == exp


def test_late_arrivals(spark, odd_dir):
    exp = {}
    for r, doc in _events(odd_dir):
        d = B.string_at(doc, "eventDate")
        try:
            at = dt.datetime.fromisoformat(d) if d else None
        except ValueError:
            at = None
        if at is None or at.tzinfo is None:
            continue
        lag = (r["server_version"] - at.timestamp() * 1000) / 86_400_000
        if lag > 7:
            exp[r["id"]] = lag
    got = {r["id"]: r["lag_days"] for r in E.late_event_arrivals(spark, odd_dir).collect()}
    assert set(got) == set(exp)
    assert all(abs(got[k] - exp[k]) < 1e-6 for k in exp)


def test_enrichment(spark, odd_dir):
    clients = {}
    for c in B.current_clients(odd_dir):
        if c["date_deleted"] is not None:
            continue
        doc = B.doc_or_empty(c["json"])
        e = B.string_at(doc, "baseEntityId")
        if e is not None:
            clients.setdefault(e, []).append((c["id"], B.text_of(doc.get("firstName")), B.text_of(doc.get("gender")),
                                              B.text_of(doc.get("birthdate"))))
    exp = []
    for r, doc in _events(odd_dir):
        match = clients.get(B.string_at(doc, "baseEntityId"), [(None, None, None, None)])
        for m in match:
            exp.append((r["id"], B.string_at(doc, "eventType")) + m)
    got = [tuple(r) for r in CL.client_event_enrichment(spark, odd_dir).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def test_family_groups(spark, odd_dir):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            lo, hi = sorted([ra, rb], key=lambda s: s.encode())
            parent[hi] = lo

    for c in B.current_clients(odd_dir):
        doc = B.doc_or_empty(c["json"])
        e = B.string_at(doc, "baseEntityId")
        if e is None:
            continue
        find(e)
        fam = B.value_at(doc, "relationships", "family")
        for x in fam if isinstance(fam, list) else []:
            if isinstance(x, str):
                union(e, x)
    comps = {}
    for n in list(parent):
        comps.setdefault(find(n), []).append(n)
    exp = {}
    for members in comps.values():
        least = min(members, key=lambda s: s.encode())
        for m in members:
            exp[m] = (least, len(members))
    got = {r["base_entity_id"]: (r["group_id"], r["size"]) for r in CL.client_family_groups(spark, odd_dir).collect()}
    assert got == exp


def test_current_state_and_duplicates(spark, odd_dir):
    cur = {c["id"]: c for c in B.current_clients(odd_dir)}
    got = {r["id"]: r for r in CL.client_current_state(spark, odd_dir).collect()}
    assert set(got) == set(cur)
    for i, c in cur.items():
        assert got[i]["server_version"] == c["server_version"]
        assert got[i]["is_deleted"] == (c["date_deleted"] is not None)
        assert got[i]["base_entity_id"] == B.string_at(B.doc_or_empty(c["json"]), "baseEntityId")
    held = {}
    for c in cur.values():
        e = B.string_at(B.doc_or_empty(c["json"]), "baseEntityId")
        if e is not None:
            held.setdefault(e, []).append(c)
    exp = {}
    for e, cs in held.items():
        if len(cs) >= 2:
            for i, c in enumerate(sorted(cs, key=lambda c: (c["server_version"], c["id"])), 1):
                exp[(e, c["id"])] = i
    got = {(r["base_entity_id"], r["id"]): r["rank"] for r in CL.client_duplicate_registrations(spark, odd_dir).collect()}
    assert got == exp


def test_obs_profile(spark, odd_dir):
    exp = {}
    for r, doc in _events(odd_dir):
        t = B.string_at(doc, "eventType")
        obs = doc.get("obs")
        if t is None or not isinstance(obs, list):
            continue
        for el in obs:
            if not isinstance(el, dict):
                continue
            f = el.get("formSubmissionField")
            f = None if f is None else B.text_of(f)
            vals = el.get("values")
            for item in vals if isinstance(vals, list) else []:
                if not isinstance(item, str):
                    continue
                v = item.strip(" ")
                if re.fullmatch(r"-?[0-9]+", v):
                    c = "integer"
                elif re.fullmatch(r"-?[0-9]+\.[0-9]+", v):
                    c = "decimal"
                elif re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
                    c = "date"
                elif v == "":
                    c = "empty"
                else:
                    c = "text"
                exp[(t, f, c)] = exp.get((t, f, c), 0) + 1
    got = {(r["event_type"], r["field"], r["class"]): r["items"] for r in E.obs_value_type_profile(spark, odd_dir).collect()}
    assert got == exp


def test_embedded_decoding(spark, odd_dir):
    objs, tasks = {}, {}
    for r, doc in _events(odd_dir):
        if B.string_at(doc, "eventType") != "Contact Visit":
            continue
        for section, field in (("prev_cntcts", "previous_contacts"), ("attention_f_facts", "attention_flag_facts")):
            for k, v in (B.embedded_object(B.value_at(doc, "details", field)) or {}).items():
                if v is not None:
                    objs[(r["id"], section, k)] = B.text_of(v)
        for (task, a), v in B.task_map(doc).items():
            tasks[(r["id"], task, a)] = B.text_of(v)
    got = {(r["id"], r["section"], r["key"]): r["value"] for r in E.decode_visit_embedded_objects(spark, odd_dir).collect()}
    assert got.keys() == objs.keys() and all(B.same_value(got[k], objs[k]) for k in objs)
    got = {(r["id"], r["task"], r["attribute"]): r["value"] for r in E.decode_open_test_tasks(spark, odd_dir).collect()}
    assert got.keys() == tasks.keys() and all(got[k] == tasks[k] or B.same_value(got[k], tasks[k]) for k in tasks)


def test_stream_daily_counts(spark, odd_dir):
    from docspread.streaming import counts
    exp = {}
    for r, doc in _events(odd_dir):
        t, d = B.string_at(doc, "eventType"), B.string_at(doc, "eventDate")
        if t is None or d is None:
            continue
        try:
            day = dt.date.fromisoformat(d[:10])
        except ValueError:
            continue
        exp[(t, day)] = exp.get((t, day), 0) + 1
    got = {(r["event_type"], r["day"]): r["events"] for r in counts.stream_event_daily_counts(spark, odd_dir).collect()}
    assert got == exp


def test_client_key_fill_rates(spark, odd_dir):
    cur = B.current_clients(odd_dir)
    filled = {}
    keys = set()
    for c in cur:
        doc = B.doc_or_empty(c["json"])
        for k, v in doc.items():
            keys.add(("client_view", k))
            if v is not None:
                filled[("client_view", k)] = filled.get(("client_view", k), 0) + 1
    got = {(r["view"], r["key"]): (r["total"], r["filled"]) for r in CL.client_key_fill_rates(spark, odd_dir).collect()}
    flat = {k: v for k, v in got.items() if k[0] == "client_view"}
    assert flat == {k: (len(cur), filled.get(k, 0)) for k in keys}
