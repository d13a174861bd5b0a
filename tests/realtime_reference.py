"""Brute-force reference for the realtime rules, in plain Python over json.loads.

Used only by tests: it reads the poll tables with pyarrow and applies the
storage rules one poll at a time, so Spark results can be checked row for row.
"""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq

_INT = re.compile(r"^[+-]?[0-9]+$")


def read_polls(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["poll_id"] in seen:
            continue
        seen.add(r["poll_id"])
        out.append(r)
    return out


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def _int(v, bits=32):
    t = _text(v)
    if t is None or not _INT.match(t):
        return None
    n = int(t)
    limit = 2 ** (bits - 1)
    return n if -limit <= n < limit else None


def epoch(v):
    if isinstance(v, dict):
        return _int(v.get("low"), 64)
    return _int(v, 64)


def _obj(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def parse(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def trip_entities(doc):
    ents = doc.get("entity")
    if ents is None:
        ents = doc.get("entities")
    return ents or []


def trip_reason(body):
    doc = parse(body)
    if doc is None:
        return "unparseable"
    for e in trip_entities(doc):
        if _obj(e, "tripUpdate", "stopTimeUpdate") and _obj(e, "tripUpdate", "trip", "tripId") is None:
            return "missing_trip_id"
    return None


def alert_reason(body):
    doc = parse(body)
    if doc is None:
        return "unparseable"
    ents = doc.get("entity") or []
    ids = [e.get("id") if isinstance(e, dict) else None for e in ents]
    if any(i is None for i in ids):
        return "missing_alert_id"
    if len({_text(i) for i in ids}) < len(ids):
        return "repeated_alert_id"
    return None


def stop_updates(folder: str) -> list[tuple]:
    out = []
    for p in read_polls(folder, "trip_update_polls"):
        if trip_reason(p["body"]) is not None:
            continue
        for ei, e in enumerate(trip_entities(parse(p["body"]))):
            trip = _obj(e, "tripUpdate", "trip") or {}
            for ui, u in enumerate(_obj(e, "tripUpdate", "stopTimeUpdate") or []):
                out.append((
                    p["poll_id"], _text(trip.get("tripId")), _text(trip.get("startTime")),
                    _text(trip.get("startDate")), _text(u.get("stopId")), _int(u.get("stopSequence")),
                    _int(u.get("scheduleRelationship")), epoch(_obj(u, "arrival", "time")),
                    _int(_obj(u, "arrival", "delay")), epoch(_obj(u, "departure", "time")),
                    _int(_obj(u, "departure", "delay")), ei, ui, p["fetched_at"],
                ))
    return out


def trip_headers(folder: str) -> list[tuple]:
    out = []
    for p in read_polls(folder, "trip_update_polls"):
        if trip_reason(p["body"]) is not None:
            continue
        ents = trip_entities(parse(p["body"]))
        ts = epoch(_obj(ents[0], "tripUpdate", "timestamp")) if ents else None
        out.append((p["poll_id"], p["fetched_at"], ts, len(ents)))
    return out


def alert_rows(folder: str):
    headers, alerts, texts, entities, periods = [], [], [], [], []
    for p in read_polls(folder, "alert_polls"):
        if alert_reason(p["body"]) is not None:
            continue
        doc = parse(p["body"])
        ents = doc.get("entity") or []
        headers.append((p["poll_id"], p["fetched_at"], _int(_obj(doc, "header", "timestamp"), 64),
                        len(ents)))
        for e in ents:
            aid = _text(e.get("id"))
            a = e.get("alert") or {}
            alerts.append((p["poll_id"], aid, _int(a.get("cause")), _int(a.get("effect"))))
            for field, key in (("header", "headerText"), ("description", "descriptionText"),
                               ("url", "url")):
                for t in _obj(a, key, "translation") or []:
                    texts.append((p["poll_id"], aid, field, _text(t.get("language")),
                                  _text(t.get("text"))))
            for ie in a.get("informedEntity") or []:
                entities.append((p["poll_id"], aid, _text(ie.get("agencyId")),
                                 _text(ie.get("routeId")), _text(ie.get("stopId")),
                                 _text(_obj(ie, "trip", "tripId"))))
            for per in a.get("activePeriod") or []:
                periods.append((p["poll_id"], aid, epoch(per.get("start")), epoch(per.get("end"))))
    return headers, alerts, texts, entities, periods


def latest(folder: str) -> dict:
    best = {}
    polls = {}
    for row in stop_updates(folder):
        key = (row[1], row[3], row[4])
        order = (row[0], row[11], row[12])
        polls.setdefault(key, set()).add(row[0])
        if key not in best or order > best[key][0]:
            best[key] = (order, row)
    return {k: (v[1], len(polls[k])) for k, v in best.items()}
