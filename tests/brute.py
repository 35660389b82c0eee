"""Plain-Python model of the cleaning rules, for checking the Spark plans.

Written directly from the documented behaviour, row by row, with the standard
``json`` module; it shares no code with the library.  Only for small inputs.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

NUMERAL = re.compile(r"[ \t\n\r\f\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\v]*")
INTEGER = re.compile(r"[+-]?[0-9]+")
OPD = re.compile(r"([0-9]{2})([A-Za-z]{3})([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})")
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
CODES = ["V1", "V2", "V3", "V4", "V5", "V6", "V7", "V8", "V9", "V10"]


def classify(line: str):
    """('blank'|'corrupt'|'reading', object or None)."""
    if line.strip() == "":
        return "blank", None
    try:
        value = json.loads(line)
    except ValueError:
        return "corrupt", None
    if not isinstance(value, dict):
        return "corrupt", None
    return "reading", value


def to_bigint(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x if -(2**63) <= x < 2**63 else None
    if isinstance(x, str) and INTEGER.fullmatch(x):
        v = int(x)
        return v if -(2**63) <= v < 2**63 else None
    return None


def to_double(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        try:
            v = float(x)
        except OverflowError:
            return None
    elif isinstance(x, str) and NUMERAL.fullmatch(x):
        v = float(x)
    else:
        return None
    return None if math.isnan(v) or math.isinf(v) else v


def typed(obj: dict) -> dict:
    opd = obj.get("OPD_DATE")
    return {
        "vehicle_id": to_bigint(obj.get("VEHICLE_ID")),
        "trip_id": to_bigint(obj.get("EVENT_NO_TRIP")),
        "opd_date": opd if isinstance(opd, str) else None,
        "act_time": to_double(obj.get("ACT_TIME")),
        "meters": to_double(obj.get("METERS")),
        "latitude": to_double(obj.get("GPS_LATITUDE")),
        "longitude": to_double(obj.get("GPS_LONGITUDE")),
        "satellites": to_double(obj.get("GPS_SATELLITES")),
        "hdop": to_double(obj.get("GPS_HDOP")),
    }


def parse_opd(text):
    if text is None:
        return None
    m = OPD.fullmatch(text)
    if not m or m.group(2).upper() not in MONTHS:
        return None
    try:
        return datetime(int(m.group(3)), MONTHS.index(m.group(2).upper()) + 1, int(m.group(1)),
                        int(m.group(4)), int(m.group(5)), int(m.group(6)))
    except ValueError:
        return None


def event_time(opd, act):
    if opd is None or act is None or abs(act) > 9e9:
        return None
    micros = int(Decimal(repr(act)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) * 1_000_000)
    return opd + timedelta(microseconds=micros)


def judge_batch(rows: list[dict]) -> list[dict]:
    """Judge one batch; each row needs ``seq`` plus the typed fields."""
    out = [dict(r) for r in rows]
    for r in out:
        r["opd"] = parse_opd(r["opd_date"])
        r["tstamp"] = event_time(r["opd"], r["act_time"])
        for k in ("trip_pos", "prev_tstamp", "prev_meters", "delta_meters", "delta_seconds", "raw_speed", "speed"):
            r[k] = None
        r["non_increasing"] = False
    trips = defaultdict(list)
    for r in out:
        if r["vehicle_id"] is not None and r["trip_id"] is not None:
            trips[(r["vehicle_id"], r["trip_id"])].append(r)
    for members in trips.values():
        members.sort(key=lambda r: (r["tstamp"] is None, r["tstamp"] or datetime.min, r["seq"]))
        for i, r in enumerate(members):
            r["trip_pos"] = i + 1
            if i > 0:
                p = members[i - 1]
                r["prev_tstamp"], r["prev_meters"] = p["tstamp"], p["meters"]
            if r["meters"] is not None and r["prev_meters"] is not None:
                r["delta_meters"] = r["meters"] - r["prev_meters"]
            if r["tstamp"] is not None and r["prev_tstamp"] is not None:
                r["delta_seconds"] = (r["tstamp"] - r["prev_tstamp"]) / timedelta(microseconds=1) / 1e6
                r["non_increasing"] = r["tstamp"] <= r["prev_tstamp"]
            dm, ds = r["delta_meters"], r["delta_seconds"]
            if dm is not None and ds is not None:
                if ds != 0:
                    r["raw_speed"] = dm / ds
                elif dm > 0:
                    r["raw_speed"] = math.inf
                elif dm < 0:
                    r["raw_speed"] = -math.inf
        for i, r in enumerate(members):
            r["speed"] = r["raw_speed"]
            if r["speed"] is None and i + 1 < len(members):
                r["speed"] = members[i + 1]["raw_speed"]
    keys = Counter((r["vehicle_id"], r["opd_date"], r["act_time"]) for r in out)
    for r in out:
        lat, lon, sats = r["latitude"], r["longitude"], r["satellites"]
        flags = {
            "V1": any(r[c] is None for c in ("vehicle_id", "trip_id", "act_time", "opd_date", "latitude", "longitude")),
            "V2": not (lat is not None and 45 <= lat <= 46),
            "V3": not (lon is not None and -123 <= lon <= -122),
            "V4": r["meters"] is not None and r["meters"] < 0,
            "V5": not (sats is not None and 3 <= sats <= 31),
            "V6": r["act_time"] is not None and r["act_time"] > 86400,
            "V7": r["speed"] is not None and r["speed"] > 40,
            "V8": sats is None and r["hdop"] is not None,
            "V9": keys[(r["vehicle_id"], r["opd_date"], r["act_time"])] > 1,
            "V10": r["non_increasing"],
        }
        r["violations"] = [c for c in CODES if flags[c]]
    return out


def judge_archive(lines) -> tuple[list[dict], list[tuple]]:
    """Judge archive lines ``(archive_day, line_no, line)``; returns (readings, corrupt)."""
    batches, corrupt = defaultdict(list), []
    for day, no, line in lines:
        kind, obj = classify(line)
        if kind == "corrupt":
            corrupt.append((day, no, line))
        elif kind == "reading":
            batches[day].append({"archive_day": day, "line_no": no, "seq": no, "line": line, **typed(obj)})
    judged = []
    for rows in batches.values():
        judged.extend(judge_batch(rows))
    return judged, corrupt


FLUSH_MICROS = 1200 * 1_000_000
BATCH = 10_000


def _micros(ts: datetime) -> int:
    return (ts - datetime(1970, 1, 1, tzinfo=ts.tzinfo)) // timedelta(microseconds=1)


def delivery_readings(deliveries) -> list[dict]:
    """Readings of ``(message_id, publish_time, delivered_at, data)`` rows in delivery order."""
    out = []
    for mid, _pub, delivered, data in deliveries:
        if data is None or len(data) == 0:
            continue
        kind, obj = classify(data)
        if kind == "reading":
            out.append({"message_id": mid, "delivered_at": delivered, **typed(obj)})
    out.sort(key=lambda r: (r["delivered_at"], r["message_id"]))
    for i, r in enumerate(out):
        r["seq"] = i
    return out


def assign_timed_batches(readings: list[dict]) -> None:
    """Set ``batch_no`` by 1,200-s delivery intervals (UTC-aligned) plus the 10,000 cut."""
    batch_no, last_key, pos = 0, None, 0
    last_interval = None
    for r in readings:
        interval = _micros(r["delivered_at"]) // FLUSH_MICROS
        if interval != last_interval:
            last_interval, pos = interval, 0
        key = (interval, pos // BATCH)
        if key != last_key:
            batch_no += 1
            last_key = key
        r["batch_no"] = batch_no
        pos += 1


def judge_by(readings: list[dict], key) -> list[dict]:
    groups = defaultdict(list)
    for r in readings:
        groups[key(r)].append(r)
    out = []
    for rows in groups.values():
        out.extend(judge_batch(rows))
    return out
