"""A plain-Python, one-change-at-a-time model of the write feed, used by the tests as the
brute-force answer that the set-based Spark jobs must reproduce."""

from __future__ import annotations

import datetime as dt
import json
import re

ENTITY_COLUMNS = {
    "scores": {"student_id": "bigint", "semester_id": "bigint", "subject_name": "string",
               "score": "double"},
    "students": {"student_code": "string", "full_name": "string", "major": "string"},
    "courses": {"semester_id": "bigint", "teacher_id": "bigint", "name": "string"},
    "semesters": {"name": "string", "start_date": "date"},
}


class Number(str):
    """A JSON number as it was written."""


def _json(v):
    if isinstance(v, Number):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_json(x)}" for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(_json, v)) + "]"
    return json.dumps(v, ensure_ascii=False)


def _text(v):
    return v if v is None else str(v) if isinstance(v, str) else _json(v)


def _read(text, kind):
    if text is None:
        return None, True
    if kind == "string":
        return text, True
    if kind == "bigint":
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(1 << 63) <= int(text) < (1 << 63):
            return int(text), True
        return None, False
    if kind == "double":
        if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", text):
            return float(text), True
        return None, False
    if kind == "date":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            try:
                return dt.date.fromisoformat(text), True
            except ValueError:
                return None, False
        return None, False
    raise ValueError(kind)


def parse(entity, op, body):
    """(usable, fields as text) of one change, by the feed's rules."""
    if op == "delete":
        return True, None
    if body is None:
        return False, None
    try:
        obj = json.loads(body, parse_int=Number, parse_float=Number)
    except ValueError:
        return False, None
    if not isinstance(obj, dict) or not obj:
        return False, None
    cols = ENTITY_COLUMNS[entity]
    if any(k not in cols for k in obj):
        return False, None
    fields = {k: _text(v) for k, v in obj.items()}
    for k, v in fields.items():
        if not _read(v, cols[k])[1]:
            return False, None
    if entity == "students" and op == "insert" and fields.get("student_code") is None:
        return False, None
    return True, fields


def typed(entity, fields):
    return {k: _read(v, ENTITY_COLUMNS[entity][k])[0] for k, v in fields.items()}


def apply_feed(tables, changes, entities=("scores", "students", "courses", "semesters"),
               cascade=True, accounts=True, after_each=None):
    """Apply ``changes`` (dicts with seq, entity, op, target_id, body) in seq order.

    ``tables`` maps names to {id: row dict}; it is changed in place. Returns outcomes as
    {seq: (entity, op, target_id, status, new_id)}. ``after_each(seq, outcome)`` is called after
    every change, with the tables as they are then.
    """
    seen = {}
    for c in changes:
        seen.setdefault(c["seq"], c)
    next_id = {e: max(tables[e], default=0) + 1 for e in tables}
    out = {}
    done = None
    for seq in sorted(seen):
        if after_each and done in out:
            after_each(done, out[done])
        done = seq
        c = seen[seq]
        e, op, t = c["entity"], c["op"], c["target_id"]
        if e not in entities:
            continue
        ok, fields = parse(e, op, c["body"])
        if not ok:
            out[seq] = (e, op, t, 500, None)
            continue
        rows = tables[e]
        if op == "insert":
            nid = next_id[e]
            next_id[e] += 1
            row = {k: None for k in ENTITY_COLUMNS[e]}
            row.update(typed(e, fields))
            row["id"] = nid
            rows[nid] = row
            if e == "students" and accounts:
                uid = next_id["users"]
                next_id["users"] += 1
                tables["users"][uid] = {"id": uid, "username": fields["student_code"],
                                        "password": None, "role": "student",
                                        "student_id": nid, "fcm_token": None}
            out[seq] = (e, op, t, 200, nid)
        elif op == "update":
            if t is None or t not in rows:
                out[seq] = (e, op, t, 404, None)
                continue
            rows[t].update(typed(e, fields))
            code = fields.get("student_code")
            if e == "students" and accounts and code not in (None, ""):
                for u in tables["users"].values():
                    if u["student_id"] == t:
                        u["username"] = code
            out[seq] = (e, op, t, 200, None)
        else:
            if e == "students" and cascade and t is not None:
                for name in ("scores", "users"):
                    tbl = tables[name]
                    for k in [k for k, r in tbl.items() if r["student_id"] == t]:
                        del tbl[k]
            if t is not None and t in rows:
                del rows[t]
                out[seq] = (e, op, t, 200, None)
            else:
                out[seq] = (e, op, t, 404, None)
    if after_each and done in out:
        after_each(done, out[done])
    return out
