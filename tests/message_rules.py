"""A plain-Python statement of the message rules, used to check the Spark jobs.

It follows the rules record by record with the standard ``json`` module, so it
is slow and only meant for the small tables the tests read.
"""

from __future__ import annotations

import datetime as dt
import json
import re

MEASURES = (
    "temperature_2m", "relative_humidity_2m", "rain", "snowfall", "weather_code",
    "surface_pressure", "cloud_cover", "cloud_cover_low", "cloud_cover_high",
    "wind_direction_10m", "wind_direction_100m", "soil_temperature_28_to_100cm",
)
REQUIRED = ("date", "temperature_2m", "relative_humidity_2m")
_SHAPE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")


class _Reject(ValueError):
    pass


def _pairs(kv):
    keys = [k for k, _ in kv]
    if len(set(keys)) != len(keys):
        raise _Reject("repeated key")
    return dict(kv)


def _no_constants(name):
    raise _Reject(name)


def is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def parse_wire_timestamp(text: str) -> dt.datetime | None:
    m = _SHAPE.match(text)
    if not m:
        return None
    try:
        return dt.datetime(*(int(g) for g in m.groups()))
    except ValueError:
        return None


def load_object(value: bytes | None):
    """(status, object) for the first four checks; object is None unless it is one."""
    if value is None:
        return "null_payload", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def status(value: bytes | None) -> str:
    early, obj = load_object(value)
    if early:
        return early
    if any(k not in obj for k in REQUIRED):
        return "missing_required"
    if not isinstance(obj["date"], str):
        return "wrong_type"
    if any(k in obj and not is_number(obj[k]) for k in MEASURES):
        return "wrong_type"
    if parse_wire_timestamp(obj["date"]) is None:
        return "bad_timestamp"
    return "accepted"


def parsed(value: bytes) -> dict:
    """Typed observation of an accepted message."""
    obj = json.loads(bytes(value).decode("utf-8"))
    out = {"date": parse_wire_timestamp(obj["date"])}
    for k in MEASURES:
        x = obj.get(k)
        if x is None:
            out[k] = None
        elif k == "weather_code":
            out[k] = int(dt_round(float(x)))
        else:
            out[k] = float(x)
    return out


def dt_round(x: float) -> float:
    """Half away from zero, as Spark's round."""
    import math
    return math.floor(x + 0.5) if x >= 0 else -math.floor(-x + 0.5)
