"""Plain-Python statements of what the document jobs return, for comparison in tests."""

import json
import re
from collections import Counter, defaultdict

import duckdb

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def snake(name):
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_")
    return s.lower()


def usable_documents(data_dir):
    con = duckdb.connect()
    rows = con.execute(f"select record_id, load_id, collection, fetched_at, http_status, body "
                       f"from read_parquet('{data_dir}/api_raw.parquet')").fetchall()
    bad = {r[1] for r in rows if r[4] != 200}
    docs = []
    for rid, load, coll, fetched, status, body in rows:
        if load in bad:
            continue
        try:
            d = json.loads(body)
        except ValueError:
            continue
        if isinstance(d, dict):
            docs.append((rid, load, coll, fetched, d))
    return docs


def _walk(table, obj, prefix, emit_leaf, emit_row, order):
    for k, v in obj.items():
        name = prefix + snake(k)
        if isinstance(v, dict):
            _walk(table, v, name + "__", emit_leaf, emit_row, order)
        elif isinstance(v, list):
            child = table + "__" + name
            for i, e in enumerate(v):
                emit_row(child)
                if isinstance(e, dict):
                    _walk(child, e, "", emit_leaf, emit_row, order + (i,))
                elif e is not None and not isinstance(e, list):
                    emit_leaf(child, "value", e, order + (i,))
        elif v is not None:
            emit_leaf(table, name, v, order)


def ingest_counts(data_dir):
    counts = Counter()
    for rid, load, coll, fetched, d in usable_documents(data_dir):
        counts[(load, coll)] += 1
        _walk(coll, d, "", lambda *a: None, lambda t, load=load: counts.__setitem__((load, t), counts[(load, t)] + 1), ())
        if coll == "launches":
            counts[(load, "payloads")] += len(d.get("payloads") or [])
    return {k: v for k, v in counts.items() if v > 0}


def _kind(v):
    if isinstance(v, bool):
        return "boolean", None
    if isinstance(v, int):
        return "number", "int"
    if isinstance(v, float):
        return "number", "frac"
    return "string", "iso" if ISO.match(v) else "text"


def inferred_types(data_dir):
    values = defaultdict(list)
    for rid, load, coll, fetched, d in usable_documents(data_dir):
        def leaf(table, col, v, order):
            values[(table, col)].append(((fetched, rid, order), v))
        _walk(coll, d, "", leaf, lambda t: None, ())
    out = {}
    for key, vals in values.items():
        vals.sort(key=lambda x: x[0])
        first = _kind(vals[0][1])[0]
        subs = [_kind(v)[1] for _, v in vals if _kind(v)[0] == first]
        if first == "boolean":
            t = "boolean"
        elif first == "number":
            t = "double" if "frac" in subs else "bigint"
        else:
            t = "timestamp" if all(s == "iso" for s in subs) else "string"
        out[key] = t
    return out
