"""Exports against plain versions in Python, over stored rows and rows made up for these tests."""

import gzip
import hashlib
import hmac
import json
import zlib
from collections import Counter, defaultdict
from datetime import date, datetime

import brute as B
import pytest

from docspread.plans import exports, research

# Made up: people registered twice or deleted, empty and wrongly typed values, line breaks, and unnamed or repeated fields.
CLIENTS = [
    {"baseEntityId": "twice", "firstName": "A\nb", "middleName": "", "lastName": "O'N \"q\"", "gender": "F", "birthdate": "1990-01-02T00:00"},
    {"baseEntityId": "twice", "firstName": 5, "gender": "MALE", "birthdate": "1991"},
    {"baseEntityId": "", "gender": ["F"], "birthdate": None}, "broken",
]
EVENTS = [
    {"baseEntityId": "twice", "eventType": "Visit", "eventDate": "2020-03-01T10:00", "obs": [
        None, 7, {"values": ["no field"], "fieldDataType": "select"},
        {"formSubmissionField": "f", "values": ["a", "", 3, None, "b\r\n"], "fieldDataType": "select"},
        {"formSubmissionField": "g", "values": "text", "fieldDataType": "integer"},
        {"formSubmissionField": "f", "values": ["c"], "fieldDataType": "decimal"},
        {"formSubmissionField": "name", "values": ["Ann"], "fieldDataType": "text"}]},
    {"baseEntityId": "twice", "eventType": "Call", "eventDate": "2020-02-28", "obs": {"formSubmissionField": "f"}},
    {"baseEntityId": "nobody", "eventType": "", "eventDate": "2020-02-30", "obs": [
        {"formSubmissionField": "", "values": ["1"], "fieldDataType": "integer"}]}, "{", {},
]


@pytest.fixture(scope="module")
def community(spark, odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("community")
    for table, docs in {"core_client": CLIENTS, "core_event": EVENTS}.items():
        stored = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        rows = [(i, None, 1, d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs, 1)]
        made = spark.createDataFrame([*rows, (99, datetime(2020, 1, 1), 1, json.dumps(docs[0]))], stored.schema)
        stored.unionByName(made).unionByName(made).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def live(rows):
    return [(r, B.doc_or_empty(r["json"])) for r in rows if r["date_deleted"] is None]


def drop_empty(value):
    """A document without members that have no content."""
    if isinstance(value, dict):
        value = {k: w for k, v in value.items() if (w := drop_empty(v)) is not None}
    elif isinstance(value, list):
        value = [w for v in value if (w := drop_empty(v)) is not None]
    return value if value not in ("", None, {}, []) else None


def expected_resources(folder):
    clients, events = live(B.current_clients(folder)), live(B.distinct_events(folder))
    holder = {}
    for r, d in clients:
        if entity := B.string_at(d, "baseEntityId"):
            holder[entity] = min(r["id"], holder.get(entity, r["id"]))
        sex = (B.string_at(d, "gender") or "").lower()
        yield {"resourceType": "Patient", "id": f"client-{r['id']}", "identifier": [{"value": entity}],
               "name": [{"family": B.string_at(d, "lastName"), "given": [B.string_at(d, "firstName"), B.string_at(d, "middleName")]}],
               "gender": {"f": "female", "female": "female", "m": "male", "male": "male"}.get(sex, "unknown"),
               "birthDate": (B.string_at(d, "birthdate") or "")[:10]}
    for r, d in events:
        client, at, event = holder.get(B.string_at(d, "baseEntityId")), B.string_at(d, "eventDate"), f"event-{r['id']}"
        subject = {"reference": client and f"Patient/client-{client}"}
        yield {"resourceType": "Encounter", "id": event, "status": "finished", "class": {"code": "FLD"},
               "type": [{"text": B.string_at(d, "eventType")}], "subject": subject, "period": {"start": at}}
        obs = d.get("obs")
        for n, o in enumerate(obs if isinstance(obs, list) else [], 1):
            if name := B.string_at(o, "formSubmissionField"):
                values = o.get("values") if isinstance(o.get("values"), list) else []
                yield {"resourceType": "Observation", "id": f"{event}-{n}", "status": "final", "code": {"text": name}, "subject": subject,
                       "encounter": {"reference": f"Encounter/{event}"}, "effectiveDateTime": at,
                       "valueString": ", ".join(v for v in values if isinstance(v, str) and v)}


def test_community_records_become_clinical_resources(spark, community):
    got = exports.community_to_fhir(spark, community).collect()
    want = {(d["resourceType"], d["id"]): drop_empty(d) for d in expected_resources(community)}
    assert len(got) == len(want)
    for r in got:
        assert json.loads(r.document) == want[r.resource_type, r.id]


def expected_extract(folder, secret):
    def code(kind, value):
        return hmac.new(secret.encode(), f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()

    counted, registered = defaultdict(list), {}
    for r, d in live(B.distinct_events(folder)):
        person, kind, at = (B.string_at(d, k) for k in ("baseEntityId", "eventType", "eventDate"))
        try:
            day = date.fromisoformat((at or "")[:10])
        except ValueError:
            continue
        if person is not None and kind is not None:
            fields = defaultdict(list)
            for o in d["obs"] if isinstance(d.get("obs"), list) else []:
                name = B.string_at(o, "formSubmissionField")
                if name is not None and o.get("fieldDataType") in ("integer", "decimal", "select") and isinstance(o.get("values"), list):
                    fields[name] += [v for v in o["values"] if isinstance(v, str)]
            counted[person].append((r["id"], kind, day, {k: v for k, v in fields.items() if v}))
    for r, d in sorted(live(B.current_clients(folder)), key=lambda c: (c[0]["server_version"], c[0]["id"])):
        born = (B.string_at(d, "birthdate") or "")[:4]
        registered[B.string_at(d, "baseEntityId")] = B.string_at(d, "gender"), int(born) if len(born) == 4 and born.isdigit() else None
    shown = {p: registered.get(p, (None, None)) for p, events in counted.items() if any(e[3] for e in events)}
    alike = Counter(shown.values())
    for person, events in counted.items():
        first = min(e[2] for e in events)
        for event, kind, day, fields in events:
            for name, answers in fields.items():
                about = shown[person] if alike[shown[person]] >= 5 else (None, None)
                yield code("person", person), code("event", event), kind, (day - first).days, *about, name, tuple(answers)


@pytest.mark.parametrize("secret", ["made up for this test", "long " * 20])
def test_research_extract(spark, community, secret):
    got = research.deidentified_event_extract(spark, community, secret).collect()
    assert Counter((*r[:-1], tuple(r.answers)) for r in got) == Counter(expected_extract(community, secret))


def test_pairs_that_five_people_share_are_shown(spark, tmp_path):
    people = [("F", "1980-01-01")] * 5 + [("M", "1980-01-01")] * 4
    event = {"eventType": "v", "eventDate": "2020-01-01", "obs": [{"formSubmissionField": "f", "fieldDataType": "select", "values": ["y"]}]}
    tables = {"core_client": [{"gender": g, "birthdate": b} for g, b in people], "core_event": [event] * 9}
    for name, docs in tables.items():
        spark.createDataFrame([(i, None, 1, json.dumps(d | {"baseEntityId": f"p{i}"})) for i, d in enumerate(docs)],
                              "id long, date_deleted timestamp_ntz, server_version long, json string").write.parquet(f"{tmp_path}/{name}.parquet")
    got = research.deidentified_event_extract(spark, str(tmp_path)).collect()
    assert Counter((r.gender, r.birth_year) for r in got) == {("F", 1980): 5, (None, None): 4}
    again = research.deidentified_event_extract(spark, str(tmp_path)).collect()
    assert not {r.person for r in got} & {r.person for r in again}


def stored_document(row, pages):
    if row["res_text_vc"] is not None:
        return B.parse_object(row["res_text_vc"])
    try:
        body = zlib.decompressobj(31)
        text = body.decompress(b"".join(data for _, data in sorted(pages[row["res_text"]]))) + body.flush()
        return B.parse_object(text.decode()) if body.eof else None
    except (zlib.error, UnicodeDecodeError):
        return None


def test_export_of_the_current_record(spark, odd_dir, tmp_path):
    versions = [spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("hfj_res_ver", "hfj_res_ver_resync")]
    # Made up: equal version numbers, a deleted and a damaged latest version, and a body stored apart.
    like = versions[0].where("res_text_vc IS NOT NULL AND res_deleted_at IS NULL").limit(1)
    made = [(-1, 1, 1, "JSON", None, '{"old":1}'), (-2, 1, 1, "JSON", None, '{"older":1}'), (-3, 2, 1, "JSON", None, "{}"),
            (-4, 2, 2, "DEL", None, None), (-5, 3, 1, "JSON", None, "{}"), (-6, 3, 2, "JSON", None, "{"), (-7, 4, 1, "JSONC", -9, None)]
    rows = spark.createDataFrame([(p, -i, v, e, t, d) for p, i, v, e, t, d in made],
                                 "pid long, res_id long, res_ver long, res_encoding string, res_text long, res_text_vc string")
    extra = rows.crossJoin(like.drop(*rows.columns)).withColumn("res_type", rows.res_encoding)
    versions = versions[0].unionByName(versions[1]).unionByName(extra)
    objects = spark.read.parquet(f"{odd_dir}/pg_largeobject.parquet")
    body = spark.createDataFrame([(-9, 0, bytearray(gzip.compress(b'{"note":"a\\nb"}')))], objects.schema)
    objects = objects.unionByName(body)
    got = {r.res_id: r for r in exports.export_current(versions, objects, f"{tmp_path}/out").collect()}

    latest, pages = {}, defaultdict(set)
    for o in objects.collect():
        pages[o.loid].add((o.pageno, bytes(o.data)))
    for r in versions.collect():
        if r.res_id not in latest or (r.res_ver, r.pid) > (latest[r.res_id].res_ver, latest[r.res_id].pid):
            latest[r.res_id] = r
    latest = {i: r for i, r in latest.items() if r.res_deleted_at is None and r.res_encoding != "DEL"}
    assert got.keys() == latest.keys() and -2 not in got and got[-1].pid == -1 and got[-3].status == "damaged"
    documents = defaultdict(list)
    for i, r in latest.items():
        want = stored_document(r, pages)
        assert (got[i].res_type, got[i].res_ver, got[i].pid) == (r.res_type, r.res_ver, r.pid)
        assert B.canonical(B.parse(got[i].document)) == B.canonical(want)
        if want is not None:
            documents[r.res_type].append(B.canonical(want))

    manifest = [json.loads(line.value) for line in spark.read.text(f"{tmp_path}/out/manifest").collect()]
    lines = defaultdict(list)
    for entry in manifest:
        found = (tmp_path / "out/resources" / entry["url"]).read_text().splitlines()
        assert len(found) == entry["count"] and entry["type_count"] == len(documents[entry["type"]])
        lines[entry["type"]] += [B.canonical(B.parse(line)) for line in found]
    assert {t: sorted(d) for t, d in lines.items()} == {t: sorted(d) for t, d in documents.items()}
    errors = [json.loads(r.value)["issue"][0]["diagnostics"] for r in spark.read.text(f"{tmp_path}/out/errors").collect()]
    assert len(errors) == sum(r.document is None for r in got.values())
    assert "JSON/-3/_history/2: the stored document cannot be read" in errors


def test_empty_tables_export_nothing(spark, odd_dir, tmp_path):
    for name in ("hfj_res_ver", "hfj_res_ver_resync", "pg_largeobject", "core_client", "core_event"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (exports.fhir_bulk_export, exports.community_to_fhir, research.deidentified_event_extract):
        assert job(spark, str(tmp_path)).count() == 0
