"""A plain-Python statement of the snapshot rules, used to check the Spark
jobs on small tables.  Python's json module keeps the last of repeated keys."""

import json
import math
import re

import pandas as pd

NUMERIC = re.compile(r"^[ \t\n\r]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\r]*$")
INTEGER = re.compile(r"^[ \t\n\r]*([+-]?[0-9]+)[ \t\n\r]*$")
TEXT = {"lat": "lat", "lng": "lng", "location": "location", "regPlate": "reg_plate", "lastUpdate": "last_update"}
INTS = {"zoneId": "zone_id", "modelId": "model_id", "sideNumber": "side_number", "range": "range"}
MISSING = object()


def _reject_constant(name):
    raise ValueError(name)


def parse(body):
    if body is None:
        return MISSING
    try:
        return json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return MISSING


def to_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and abs(v) < 2**63 else None
    if isinstance(v, str):
        m = INTEGER.match(v)
        if m:
            n = int(m.group(1))
            return n if -2**63 <= n < 2**63 else None
        m = NUMERIC.match(v)
        if m:
            f = float(m.group(1))
            return int(f) if math.isfinite(f) and abs(f) < 2**63 else None
    return None


def to_float(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        m = NUMERIC.match(v)
        return float(m.group(1)) if m else None
    return None


def to_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


def reason(status, doc):
    if status >= 400:
        return "http_error"
    if doc is MISSING:
        return "bad_json"
    if not isinstance(doc, dict) or not isinstance(doc.get("cars"), list):
        return "no_cars"
    for car in doc["cars"]:
        if not isinstance(car, dict) or to_int(car.get("id")) is None:
            return "bad_car_id"
    return None


def checked(snapshots: pd.DataFrame) -> pd.DataFrame:
    polls = snapshots.drop_duplicates("snapshot_id").sort_values("snapshot_id").reset_index(drop=True)
    docs = [parse(b) for b in polls["body"]]
    polls["reason"] = [reason(s, d) for s, d in zip(polls["status"], docs)]
    polls["doc"] = docs
    polls["n_cars"] = [len(d["cars"]) if r is None else None for d, r in zip(docs, polls["reason"])]
    return polls


def readings(polls: pd.DataFrame, high_water: int = 0) -> pd.DataFrame:
    out, next_id = [], high_water + 1
    for p in polls[polls["reason"].isna()].itertuples():
        for pos, car in enumerate(p.doc["cars"]):
            row = {"id": next_id, "timestamp": p.polled_at, "car_id": to_int(car.get("id"))}
            for k, c in TEXT.items():
                row[c] = to_text(car.get(k))
            for k, c in INTS.items():
                row[c] = to_int(car.get(k))
            row["fuel"] = to_float(car.get("fuel"))
            row["available"] = bool(car.get("available"))
            row["_snapshot_id"], row["_pos"], row["_zone"] = p.snapshot_id, pos, p.zone
            out.append(row)
            next_id += 1
    return pd.DataFrame(out)
