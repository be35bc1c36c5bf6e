"""One patient at one site holding over a third of all visits: results match brute force, the hot key is pre-reduced."""

import datetime as dt
import random
import statistics

import pytest

from wardlens.plans import cohorts, flow
from wardlens.sources.tables import SCHEMAS

HOT_PATIENT, HOT_SITE = 7, 1


def _log():
    rng = random.Random(3)
    rows, vid = [], 0
    start = dt.datetime(2024, 1, 1)
    for _ in range(1200):                      # the hot patient: many visits a day at one site
        vid += 1
        rows.append((vid, HOT_PATIENT, HOT_SITE, start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 90)),
                     rng.choice([None, 5.0, 12.5, 30.0, 45.0])))
    for _ in range(1800):
        vid += 1
        rows.append((vid, rng.randrange(100, 700), rng.choice([1, 2, 3]),
                     start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 200)), rng.choice([None, 3.0, 20.0, 61.0])))
    return rows


def _frame(spark, rows):
    schema = SCHEMAS["visits"]
    out = []
    for vid, pid, hid, arrival, wait in rows:
        r = {f.name: None for f in schema.fields}
        r.update(visit_id=vid, patient_id=pid, hospital_id=hid, arrival_ts=arrival, severity=2, icu_flag=0,
                 emergency_flag=0, complaint_flag=0, wait_time_minutes=wait, loaded_at=arrival)
        out.append(tuple(r[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


@pytest.fixture(scope="module")
def log():
    return _log()


def test_hot_patient_readmission(spark, log):
    by_patient = {}
    for vid, pid, hid, arrival, _ in log:
        by_patient.setdefault(pid, []).append((arrival, vid, hid))
    expected = {}
    for visits in by_patient.values():
        visits.sort()
        for i, (arrival, _, hid) in enumerate(visits):
            nxt = visits[i + 1][0] if i + 1 < len(visits) else None
            n, r = expected.get(hid, (0, 0))
            expected[hid] = (n + 1, r + (nxt is not None and 1 <= (nxt.date() - arrival.date()).days <= 30))
    df = _frame(spark, log)
    got = {r.hospital_id: (r.visits, r.readmissions) for r in cohorts.readmission_30d(df).collect()}
    assert got == expected
    # The hot patient reaches the per-patient window as one row per calendar day, not one per visit.
    days = {a.date() for _, p, _, a, _ in log if p == HOT_PATIENT}
    hot_rows = cohorts._readmission_days(df, 30).filter(f"patient_id = {HOT_PATIENT}").count()
    assert hot_rows == len(days) < 1200


def test_hot_patient_retention(spark, log):
    months = {}
    for _, pid, _, arrival, _ in log:
        months.setdefault(pid, set()).add(arrival.year * 12 + arrival.month - 1)
    expected = {}
    for ms in months.values():
        c = min(ms)
        for k in range(4):
            size, active = expected.get((c, k), (0, 0))
            expected[(c, k)] = (size + 1, active + ((c + k) in ms))
    got = {
        (r.cohort_year * 12 + r.cohort_month - 1, r.month_offset): (r.cohort_size, r.active_patients)
        for r in cohorts.cohort_retention(_frame(spark, log)).collect()
    }
    assert got == expected


def test_hot_site_percentiles(spark, log):
    waits = [w for _, _, hid, _, w in log if hid == HOT_SITE and w is not None]
    q = statistics.quantiles(waits, n=100, method="inclusive")
    row = [r for r in flow.flow_percentiles(_frame(spark, log)).collect()
           if r.hospital_id == HOT_SITE and r.stage == "wait"][0]
    assert row.n == len(waits)
    assert row.p50 == pytest.approx(statistics.median(waits))
    assert row.p90 == pytest.approx(q[89])
    assert row.p95 == pytest.approx(q[94])
