"""Breach streaks and readmission by chronic condition against brute-force Python on hand-built visits."""

import datetime as dt
import random

from wardlens.plans import cohorts, flow
from wardlens.sources.tables import SCHEMAS


def _visits(spark, rows):
    """Visit rows from (visit_id, patient_id, hospital_id, arrival, wait, loaded_at)."""
    schema = SCHEMAS["visits"]
    out = []
    for vid, pid, hid, arrival, wait, loaded in rows:
        r = {f.name: None for f in schema.fields}
        r.update(visit_id=vid, patient_id=pid, hospital_id=hid, arrival_ts=arrival, severity=2, icu_flag=0,
                 emergency_flag=0, complaint_flag=0, wait_time_minutes=wait, loaded_at=loaded)
        out.append(tuple(r[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


def _current(rows):
    cur = {}
    for r in rows:
        if r[0] not in cur or r[5] > cur[r[0]][5]:
            cur[r[0]] = r
    return list(cur.values())


def _brute_streaks(rows, wait_limit=30, limit_pct=20.0):
    daily = {}
    for vid, pid, hid, arrival, wait, loaded in _current(rows):
        if wait is None or wait < 0:
            continue
        m, b = daily.get((hid, arrival.date()), (0, 0))
        daily[(hid, arrival.date())] = (m + 1, b + (wait > wait_limit))
    over = sorted(k for k, (m, b) in daily.items() if 100.0 * b > limit_pct * m)
    streaks, cur = [], None
    for hid, d in over:
        if cur and cur[0] == hid and cur[2] + dt.timedelta(days=1) == d:
            cur[2] = d
        else:
            cur = [hid, d, d]
            streaks.append(cur)
    out = set()
    for hid, s, e in streaks:
        days = [(hid, s + dt.timedelta(days=i)) for i in range((e - s).days + 1)]
        m = sum(daily[k][0] for k in days)
        b = sum(daily[k][1] for k in days)
        out.add((hid, s, e, len(days), m, b, round(100.0 * b / m, 9)))
    return out


def test_breach_streaks_edge_cases(spark):
    t = dt.datetime
    rows = [
        # Site 1: days 1-2 over, day 3 under, day 5 over (day 4 has no visit).
        (1, 10, 1, t(2024, 1, 1, 8), 40.0, t(2024, 1, 1)),
        (2, 11, 1, t(2024, 1, 2, 23, 59), 31.0, t(2024, 1, 2)),
        (3, 12, 1, t(2024, 1, 3, 0, 1), 30.0, t(2024, 1, 3)),     # equal to the limit: no breach
        (4, 13, 1, t(2024, 1, 5, 9), 50.0, t(2024, 1, 5)),
        (5, 14, 1, t(2024, 1, 5, 10), None, t(2024, 1, 5)),       # unmeasured wait is left out
        (6, 15, 1, t(2024, 1, 3, 10), -5.0, t(2024, 1, 3)),       # negative wait is nulled by cleansing
        # A correction of visit 3 (later load) that breaches makes day 3 over and joins the run.
        (3, 12, 1, t(2024, 1, 3, 0, 1), 35.0, t(2024, 1, 4)),
        # Exact copy of a row.
        (1, 10, 1, t(2024, 1, 1, 8), 40.0, t(2024, 1, 1)),
        # Site 2: share exactly at the limit (1 of 5 = 20 %) is not over; 2 of 5 is.
        *[(100 + i, 20 + i, 2, t(2024, 2, 1, i), 45.0 if i < 1 else 5.0, t(2024, 2, 1)) for i in range(5)],
        *[(200 + i, 30 + i, 2, t(2024, 2, 2, i), 45.0 if i < 2 else 5.0, t(2024, 2, 2)) for i in range(5)],
    ]
    got = {
        (r.hospital_id, r.start_date, r.end_date, r.days, r.measured, r.breached, round(r.breach_pct, 9))
        for r in flow.breach_streaks(_visits(spark, rows)).collect()
    }
    assert got == _brute_streaks(rows)
    assert (1, dt.date(2024, 1, 1), dt.date(2024, 1, 3), 3, 3, 3, 100.0) in got
    assert (2, dt.date(2024, 2, 2), dt.date(2024, 2, 2), 1, 5, 2, 40.0) in got


def test_breach_streaks_random_against_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for vid in range(600):
        hid = rng.choice([1, 2, 3])
        arrival = dt.datetime(2024, 3, 1) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 40))
        wait = rng.choice([None, -1.0, 10.0, 30.0, 31.0, 60.0, 5.0])
        rows.append((vid, vid % 50, hid, arrival, wait, arrival))
        if rng.random() < 0.1:
            rows.append((vid, vid % 50, hid, arrival, rng.choice([5.0, 90.0]), arrival + dt.timedelta(days=1)))
    got = {
        (r.hospital_id, r.start_date, r.end_date, r.days, r.measured, r.breached, round(r.breach_pct, 9))
        for r in flow.breach_streaks(_visits(spark, rows)).collect()
    }
    assert got == _brute_streaks(rows)


def test_readmission_by_chronic_condition(spark):
    t = dt.datetime
    rows = [
        (1, 100, 1, t(2024, 1, 1, 8), 1.0, t(2024, 1, 1)),
        (2, 100, 1, t(2024, 1, 20), 1.0, t(2024, 1, 20)),    # 19 days after visit 1: readmission
        (3, 100, 2, t(2024, 3, 20), 1.0, t(2024, 3, 20)),    # 60 days later: none
        (4, 200, 1, t(2024, 1, 1), 1.0, t(2024, 1, 1)),
        (5, 200, 1, t(2024, 1, 1, 9), 1.0, t(2024, 1, 1)),   # same day: visit 4 is no readmission
        (6, 300, 1, t(2024, 1, 1), 1.0, t(2024, 1, 1)),      # patient missing from the register
        (7, 300, 1, t(2024, 1, 31), 1.0, t(2024, 1, 31)),    # 30 days later: readmission
        (8, None, 1, t(2024, 1, 1), 1.0, t(2024, 1, 1)),     # no patient: not counted
        (9, 400, 1, t(2024, 1, 1), 1.0, t(2024, 1, 1)),
    ]
    patients = spark.createDataFrame(
        [(100, " asthma ", t(2020, 1, 1)), (200, None, t(2020, 1, 1)), (400, "  ", t(2020, 1, 1))],
        "patient_id long, chronic_condition string, registered_at timestamp",
    )
    out = cohorts.readmission_by_chronic_condition(_visits(spark, rows), patients).collect()
    got = {r.chronic_condition: (r.patients, r.visits, r.readmissions) for r in out}
    assert got == {"asthma": (1, 3, 1), "none": (2, 3, 0), "unregistered": (1, 2, 1)}
    assert {r.chronic_condition: r.readmission_rate for r in out}["unregistered"] == 0.5
