"""Plain-Python versions of the jobs' rules, written from their documented
semantics, for checking the Spark results row by row on small tables."""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow.parquet as pq


def load(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()


def _reject(name):
    raise ValueError(name)


def parse(text):
    """Parse one JSON value; malformed text (or trailing text) gives None. Repeated keys: last wins."""
    if text is None:
        return None
    try:
        return json.loads(text, parse_float=Decimal, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None


def parse_object(text):
    v = parse(text)
    return v if isinstance(v, dict) else None


def doc_or_empty(text):
    v = parse_object(text)
    return v if v is not None else {}


def text_of(v):
    """Text of a JSON value: strings unquoted, JSON null as None, others as canonical JSON."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return canonical(v)


def _norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float, Decimal)):
        d = Decimal(str(v)).normalize()
        return ("num", str(d))
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def canonical(v) -> str:
    return json.dumps(_norm(v), sort_keys=True, separators=(",", ":"))


def same_value(spark_text, expected_text) -> bool:
    """Compare two value texts: exact for strings, as JSON values otherwise."""
    if spark_text == expected_text:
        return True
    a, b = parse(spark_text), parse(expected_text)
    if a is None or b is None:
        return False
    return canonical(a) == canonical(b)


def distinct_events(base_dir):
    seen = {}
    for r in load(base_dir, "core_event"):
        seen.setdefault(r["id"], r)
    return list(seen.values())


def current_clients(base_dir):
    best = {}
    for r in load(base_dir, "core_client"):
        cur = best.get(r["id"])
        if cur is None or r["server_version"] > cur["server_version"]:
            best[r["id"]] = r
    return list(best.values())


def string_at(doc, *keys):
    v = doc
    for k in keys:
        if not isinstance(v, dict) or k not in v:
            return None
        v = v[k]
    return v if isinstance(v, str) else None


def value_at(doc, *keys):
    v = doc
    for k in keys:
        if not isinstance(v, dict) or k not in v:
            return None
        v = v[k]
    return v


def obs_map(doc):
    out = {}
    obs = doc.get("obs")
    if not isinstance(obs, list):
        return out
    for el in obs:
        if not isinstance(el, dict):
            continue
        f = el.get("formSubmissionField")
        f = "" if f is None else text_of(f)
        for a, v in el.items():
            if a == "formSubmissionField":
                continue
            out[f"obs.{f}.{a}"] = v
    return out


def embedded_object(v):
    if not isinstance(v, str):
        return None
    o = parse(v)
    return o if isinstance(o, dict) else None


def task_map(doc):
    out = {}
    s = value_at(doc, "details", "open_test_tasks")
    if not isinstance(s, str):
        return out
    arr = parse(s)
    if not isinstance(arr, list):
        return out
    for el in arr:
        obj = el if isinstance(el, dict) else embedded_object(el)
        if obj is None:
            continue
        task = obj.get("key")
        task = "" if task is None else text_of(task)
        for a, v in obj.items():
            if a == "key":
                continue
            out[(task, a)] = v
    return out


def leaves(doc, prefix=()):
    out = []
    if not isinstance(doc, dict):
        return out
    for k, v in doc.items():
        p = prefix + (k,)
        if isinstance(v, dict):
            out.extend(leaves(v, p))
        else:
            out.append((p, v))
    return out


def nodes(doc, prefix=()):
    out = []
    if not isinstance(doc, dict):
        return out
    for k, v in doc.items():
        p = prefix + (k,)
        out.append((p, v))
        if isinstance(v, dict):
            out.extend(nodes(v, p))
    return out


def shorten(key):
    if "/" in key and len(key) > 59:
        return key[:9] + "~" + key[-49:]
    return key


def dedupe_names(names):
    seen = {}
    out = []
    for n in names:
        c = seen.get(n.lower(), 0) + 1
        seen[n.lower()] = c
        out.append(n if c == 1 else f"{n}_{c}")
    return out
