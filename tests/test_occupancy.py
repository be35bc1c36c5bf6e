"""Hourly occupancy and left-without-treatment counts against brute force, on hand-built flow events."""

import datetime as dt
import random

from wardlens.plans import flow
from wardlens.sources.tables import SCHEMAS

H = dt.timedelta(hours=1)


def _events(spark, rows):
    """Flow events from (event_id, visit_id, hospital_id, kind, ts)."""
    schema = SCHEMAS["flow_events"]
    out = []
    for eid, vid, hid, kind, ts in rows:
        r = {f.name: None for f in schema.fields}
        r.update(event_id=eid, visit_id=vid, hospital_id=hid, kind=kind, ts=ts, ingest_ts=ts)
        out.append(tuple(r[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def _brute(rows, max_stay=24):
    visits = {}
    for _, vid, hid, kind, ts in rows:
        if vid is None or ts is None:
            continue
        v = visits.setdefault(vid, {"a": None, "d": None})
        if kind == "arrived" and (v["a"] is None or ts < v["a"][0]):
            v["a"] = (ts, hid)
        if kind == "discharged" and (v["d"] is None or ts < v["d"]):
            v["d"] = ts
    stays = []
    for v in visits.values():
        if v["a"] is None:
            continue
        arr, hid = v["a"]
        bound = arr + max_stay * H
        leave = v["d"] if v["d"] is not None and v["d"] >= arr else bound
        stays.append((hid, arr, leave))
    out = set()
    for hid in {s[0] for s in stays}:
        mine = [s for s in stays if s[0] == hid]
        h, hi = min(_hour(s[1]) for s in mine), max(_hour(s[2]) for s in mine)
        while h <= hi:
            t = h + H
            out.add((
                hid, h,
                sum(_hour(s[1]) == h for s in mine),
                sum(_hour(s[2]) == h for s in mine),
                sum(s[1] < t <= s[2] for s in mine),
            ))
            h += H
    return out


def _got(spark, rows):
    df = flow.hourly_occupancy(_events(spark, rows))
    return {(r.hospital_id, r.hour_start, r.arrivals, r.departures, r.occupancy) for r in df.collect()}


def test_occupancy_edge_cases(spark):
    t = dt.datetime
    rows = [
        (1, 1, 1, "arrived", t(2025, 5, 1, 10, 0)),        # arrives on the hour: not present at 10:00
        (2, 1, 1, "discharged", t(2025, 5, 1, 12, 0)),     # leaves on the hour: still present at 12:00
        (3, 1, 1, "discharged", t(2025, 5, 1, 12, 0)),     # redelivered discharge (another event id)
        (4, 2, 1, "arrived", t(2025, 5, 1, 10, 30)),       # never discharged: leaves 24 hours on
        (5, 3, 1, "arrived", t(2025, 5, 1, 11, 15)),
        (6, 3, 1, "discharged", t(2025, 5, 1, 9, 0)),      # discharge stamped before arrival is ignored
        (7, 4, 2, "arrived", t(2025, 5, 1, 23, 50)),
        (8, 4, 2, "discharged", t(2025, 5, 3, 8, 0)),      # a stay of 32 hours
        (9, 5, 2, "discharged", t(2025, 5, 1, 8, 0)),      # no arrival event: not counted
        (10, None, 2, "arrived", t(2025, 5, 1, 8, 0)),     # no visit id: not counted
        (11, 6, 2, "arrived", None),                       # no event time
        (7, 4, 2, "arrived", t(2025, 5, 1, 23, 50)),       # exact repeat of an event
    ]
    got = _got(spark, rows)
    assert got == _brute(rows)
    by = {(r[0], r[1]): r[2:] for r in got}
    assert by[(1, t(2025, 5, 1, 10))] == (2, 0, 2)
    assert by[(1, t(2025, 5, 1, 12))] == (0, 1, 2)
    assert by[(1, t(2025, 5, 2, 10))] == (0, 1, 1)
    assert by[(1, t(2025, 5, 2, 11))] == (0, 1, 0)
    assert by[(2, t(2025, 5, 3, 7))] == (0, 0, 1)
    assert by[(2, t(2025, 5, 3, 8))] == (0, 1, 0)
    assert min(h for s, h in by if s == 2) == t(2025, 5, 1, 23)


def test_occupancy_random_against_brute_force(spark):
    rng = random.Random(11)
    rows, eid = [], 0
    start = dt.datetime(2025, 5, 1)
    for vid in range(300):
        hid = rng.choice([1, 2, 3])
        arr = start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
        eid += 1
        rows.append((eid, vid, hid, "arrived", arr))
        if rng.random() < 0.8:
            eid += 1
            rows.append((eid, vid, hid, "discharged", arr + dt.timedelta(minutes=rng.randrange(-30, 60 * 30))))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    assert _got(spark, rows) == _brute(rows)


def _brute_left(rows, max_stay=24):
    ev = [r for r in rows if r[1] is not None and r[4] is not None]
    end = max(r[4] for r in ev)
    first = {}
    for _, vid, hid, kind, ts in ev:
        if kind == "arrived" and (vid not in first or ts < first[vid][0]):
            first[vid] = (ts, hid)
    out = {}
    for vid, (arr, hid) in first.items():
        if arr + max_stay * H > end:
            continue
        later = {k for _, v, _, k, ts in ev if v == vid and ts >= arr}
        key = (hid, arr.year, arr.month)
        a, nr, nt = out.get(key, (0, 0, 0))
        out[key] = (a + 1, nr + ("roomed" not in later), nt + ("treated" not in later))
    return out


def test_left_without_treatment_against_brute_force(spark):
    t = dt.datetime
    rows = [
        (1, 1, 1, "arrived", t(2025, 5, 1, 10)),
        (2, 1, 1, "roomed", t(2025, 5, 1, 10, 5)),
        (3, 1, 1, "treated", t(2025, 5, 1, 11)),
        (4, 2, 1, "arrived", t(2025, 5, 1, 12)),
        (5, 2, 1, "treated", t(2025, 5, 1, 11)),       # stamped before the arrival: ignored
        (6, 3, 1, "arrived", t(2025, 5, 31, 23)),      # May visit, roomed in June
        (7, 3, 1, "roomed", t(2025, 6, 1, 0, 30)),
        (8, 4, 2, "arrived", t(2025, 6, 2, 9)),        # within 24 hours of the last event: still open
        (9, 5, 2, "treated", t(2025, 6, 2, 12)),       # no arrival: not counted; last event of the table
        (10, None, 2, "arrived", t(2025, 5, 1)),       # no visit id
        (3, 1, 1, "treated", t(2025, 5, 1, 11)),       # exact repeat
    ]
    got = {(r.hospital_id, r.year, r.month): (r.arrivals, r.not_roomed, r.not_treated)
           for r in flow.left_without_treatment(_events(spark, rows)).collect()}
    assert got == _brute_left(rows)
    assert got == {(1, 2025, 5): (3, 1, 2)}
    rng = random.Random(5)
    rows, eid = [], 0
    for vid in range(200):
        arr = dt.datetime(2025, 5, 1) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 60))
        for kind, p in (("arrived", 0.95), ("roomed", 0.8), ("treated", 0.7)):
            if rng.random() < p:
                eid += 1
                rows.append((eid, vid, rng.choice([1, 2]), kind, arr + dt.timedelta(minutes=rng.randrange(-20, 300))))
    got = {(r.hospital_id, r.year, r.month): (r.arrivals, r.not_roomed, r.not_treated)
           for r in flow.left_without_treatment(_events(spark, rows)).collect()}
    assert got == _brute_left(rows)
