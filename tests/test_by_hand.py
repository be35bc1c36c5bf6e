"""Jobs against values worked out by hand, on a few made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from wardlens.plans import clinical, cohorts, finance, forecast, history, jobs, network, outcomes, pressure, satisfaction
from wardlens.sources.tables import SCHEMAS

M = dt.timedelta(minutes=1)
DAY = dt.timedelta(days=1)
T0 = dt.datetime(2025, 3, 10, 12, 0)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def table(spark):
    """Builds an input table from partial rows; absent columns are null."""

    def build(name, rows):
        schema = SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)

    return build


def visit(visit_id, at=T0, **more):
    return {"visit_id": visit_id, "hospital_id": 1, "patient_id": 1, "arrival_ts": at, "loaded_at": at + DAY} | more


def test_crowd_counts_both_ends_and_equal_instants(table):
    at = dt.datetime(2025, 3, 10, 17, 59)  # the hour reaches over the end of a time slice
    rows = [visit(1, at, wait_time_minutes=10.0), visit(2, at + 60 * M, wait_time_minutes=31.0), visit(3, at + 60 * M, wait_time_minutes=-5.0),
            visit(4, at + 121 * M, treatment_delay_minutes=61.0), visit(5, at, hospital_id=2), visit(5, at, hospital_id=2)]
    assert rows_of(pressure.crowding_effect(table("visits", rows))) == [
        (1, 0, 2, 10.0, 61.0, 0.0, 100.0), (1, 2, 2, 31.0, None, 100.0, None), (2, 0, 1, None, None, None, None)]


def test_backtest_of_a_straight_line_and_a_gap(table):
    month = lambda m, revenue: {"hospital_id": 1, "year": 2024, "month": m, "revenue": Decimal(revenue)}
    got = rows_of(forecast.forecast_backtest(table("financials", [month(1, 10), month(2, 20), month(4, 50), month(None, 9)])))
    # From month 2 on the line gives 40 for month 4, where 50 came; one month alone has no line.
    assert got == [(1, "revenue", 2, 1, 10.0, -10.0, 30.0)]


def test_restated_month(table):
    at, end = dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 2, 1)
    rows = [
        visit(1, at, treatment_delay_minutes=10.0, outcome=" DIED"), visit(1, at, treatment_delay_minutes=10.0, outcome=" DIED"),
        visit(1, at, loaded_at=end + 8 * DAY, treatment_delay_minutes=30.0, outcome="Discharged"),
        visit(2, at, loaded_at=end + 7 * DAY, treatment_delay_minutes=-1.0, outcome=" "), visit(3, at, loaded_at=end + 9 * DAY),
    ]
    assert rows_of(history.kpi_restatement(table("visits", rows))) == [(1, 2025, 1, 2, 3, 10.0, 30.0, 1.0, 0.0)]


def test_changes_name_field_and_values(table):
    rows = [visit(1, outcome="a"), visit(1, outcome="a"), visit(1, loaded_at=T0 + 2 * DAY, outcome="A", severity=3),
            visit(1, loaded_at=T0 + 3 * DAY, outcome="a", severity=3), visit(2)]
    got = [(r.visit_id, r.version, r.changed_column, r.changed_at, r.old_value, r.new_value) for r in history.visit_change_log(table("visits", rows)).collect()]
    assert sorted(got, key=str) == [
        (1, 2, "outcome", T0 + 2 * DAY, "a", "A"), (1, 2, "severity", T0 + 2 * DAY, None, "3"), (1, 3, "outcome", T0 + 3 * DAY, "A", "a")]


def test_log_and_stream_disagree(table):
    def event(eid, vid, kind, minutes):
        return {"event_id": eid, "visit_id": vid, "hospital_id": 1, "kind": kind, "ts": T0 + minutes * M, "ingest_ts": T0 + minutes * M}

    visits = [visit(1, wait_time_minutes=10.0, treatment_delay_minutes=5.0), visit(2), visit(3, T0 - DAY)]
    events = [event(1, 1, "arrived", 0), event(2, 1, "roomed", 11), event(3, 1, "treated", 16), event(4, 9, "discharged", 3)]
    assert rows_of(history.flow_log_reconciliation(table("visits", visits), table("flow_events", events))) == [(1, T0.date(), 1, 1, 1, 1, 1, 1, 0)]


def test_moves_between_risk_bands(table):
    rows = [visit(1, chronic_risk="low "), visit(2, T0 + DAY), visit(3, T0 + 4 * DAY, chronic_risk="HIGH", icu_flag=1),
            visit(4, T0 + 5 * DAY, chronic_risk="High", icu_flag=0), visit(5, patient_id=None, chronic_risk="Low"), visit(6, patient_id=8, chronic_risk="Low"),
            visit(7, T0 + DAY, patient_id=8, chronic_risk="Low", icu_flag=0)]
    got = rows_of(cohorts.chronic_risk_transitions(table("visits", rows), table("patients", [{"patient_id": 1}])))
    assert got == [("None", "High", "High", 1, 1.0, 1.0, 0.0), ("None", "Low", "High", 1, 1.0, 4.0, 1.0), ("Unregistered", "Low", "Low", 1, 1.0, 1.0, 0.0)]


def test_burnout_ahead_of_longer_waits(table):
    staff = [{"hospital_id": 1, "year": 2024, "month": m, "burnout_index": Decimal(b)} for m, b in ((11, 2), (12, 4), (12, 4))]
    visits = [visit(1, dt.datetime(2024, 12, 5), wait_time_minutes=10.0), visit(2, dt.datetime(2025, 1, 5), wait_time_minutes=30.0)]
    got = {(r.measure, r.lag): (r.n, r.correlation) for r in pressure.burnout_cascade(table("staffing", staff), table("visits", visits), table("financials", [])).collect()}
    assert len(got) == 20 and got["wait", 1] == (2, pytest.approx(1.0))
    assert got["wait", 0] == (1, None) and got["readmission", 3] == (0, None)


def test_staff_for_next_winter(table):
    days = [dt.datetime(2024, 1, 5)] * 2 + [dt.datetime(2024, 2, 5)] + [dt.datetime(2025, 1, 9)] * 6 + [dt.datetime(2025, 2, 3)]
    staff = [{"hospital_id": 1, "year": 2025, "month": 1, "headcount": h, "submitted_at": T0 + d * DAY} for h, d in ((9, 0), (2, 1), (3, 1))]
    got = rows_of(pressure.surge_staffing_plan(table("visits", [visit(i, d) for i, d in enumerate(days)]), table("staffing", staff)))
    # January 2025 is the last complete month: 6 visits after 2 a year before, with 3 staff for 7 visits of the year.
    february = next(r for r in got if r[1:3] == (2025, 2))
    assert len(got) == 12 and february == (1, 2025, 2, 1, 3.0, 3.0, 2.0, 1.5, -1.5)
    assert next(r for r in got if r[1:3] == (2026, 1))[3:6] == (6, 3.0, 18.0)


def test_surge_against_the_same_weekday(table):
    counts = {0: 4, 7: 4, 14: 4, 21: 4, 28: 8, 35: 8, 50: 90, 56: 16, 63: 12}  # no visits on days 42 and 49
    visits = [visit(1000 * d + k, T0 + d * DAY) for d, n in counts.items() for k in range(n)]
    assert rows_of(pressure.surge_days(table("visits", visits))) == [(1, (T0 + 56 * DAY).date(), 16, 4.0, 4.0)]


def test_weak_hospitals_share_a_pattern(table):
    site = lambda i, margin, staff: {"hospital_id": i, "profit_margin": Decimal(margin), "operational_cost": Decimal(100), "staffing_cost": Decimal(staff)}
    money = table("financials", [site(1, "0.1", 60), site(2, "0.1", 70), site(3, "0.16", 40), site(9, "0.1", 1)])
    sites = table("hospital", [{"hospital_id": i, "hospital_name": f"h{i}"} for i in (1, 2, 3)])
    got = {r[0]: tuple(r)[1:] for r in finance.weak_margin_cost_pattern(money, sites).collect()}
    assert got["staffing"] == (2, 1, 65.0, 40.0, 25.0, pytest.approx(50**0.5), None)
    assert set(got) == {"staffing", "emergency", "icu"} and got["icu"][:2] == (0, 0)


def test_dissatisfied_though_on_time(table):
    quick = {"wait_time_minutes": 5.0, "treatment_delay_minutes": 0.0, "complaint_flag": 0}
    rows = [visit(1, satisfied=0, severity=5, **quick), visit(2, satisfied=1, severity=2, **quick), visit(3, satisfied=0, **quick | {"wait_time_minutes": 30.0})]
    got = {(r.attribute, r.value): tuple(r)[2:] for r in satisfaction.satisfaction_gap_profile(table("visits", rows)).collect()}
    assert got["severity", "Unknown"] == (1, 1, 1.0, 2.0) and got["site", "1"] == (2, 1, 0.5, 1.0) and got["outcome", "Unknown"][0] == 2


def test_star_schema_keeps_every_fact(spark, table, tmp_path):
    visits = [visit(1, severity=4, outcome=" died "), visit(2, hospital_id=77, patient_id=None, severity=0, wait_time_minutes=-1.0), visit(3, patient_id=55)]
    tables = (table("staffing", [{"hospital_id": 1, "year": 2025, "month": 2}]), table("financials", [{"hospital_id": 8, "year": 2025}] * 2),
              table("hospital", [{"hospital_id": 1}]), table("patients", [{"patient_id": 1}]))
    for _ in range(2):  # a rerun replaces
        got = jobs.star_schema_refresh(spark, table("visits", visits), *tables, str(tmp_path)).collect()
    assert sorted((r.visit_id, r.hospital_key, r.patient_key, r.date_key, r.severity_label, r.severity_bucket, r.wait_minutes, r.died) for r in got) == [
        (1, 1, 1, 20250310, "Resus", "High", None, 1), (2, -1, -1, 20250310, "Unknown", "Unknown", None, None), (3, 1, -1, 20250310, "Unknown", "Unknown", None, None)]
    finance_fact = spark.read.parquet(f"{tmp_path}/fact_finance").collect()
    assert [(r.hospital_key, r.date_key) for r in finance_fact] == [(-1, -1)]
    assert spark.read.parquet(f"{tmp_path}/dim_date").count() == 39  # 1 February to 10 March, and the unknown day


def test_satisfaction_model_is_saved_and_uses_only_early_facts(spark, table, tmp_path):
    rng = random.Random(6)
    rows = []
    for i in range(1500):
        wait = rng.choice([None, -4.0, 3000.0, *(5.0 * k for k in range(20))])
        happy = int(rng.random() > (0.5 if wait is None or wait < 0 else min(wait, 100) / 100))
        rows.append(visit(i, T0 + rng.randrange(50) * DAY, wait_time_minutes=wait, satisfied=happy, satisfaction=99.0 * happy))
    got = satisfaction.satisfaction_model(table("visits", rows), str(tmp_path / "model")).collect()
    assert len(got) == sum(r["arrival_ts"] >= dt.datetime(2025, 4, 1) for r in rows)
    assert all(0 <= r.probability <= 1 for r in got)
    mean = lambda flag: sum(r.probability for r in got if r.satisfied == flag) / sum(r.satisfied == flag for r in got)
    assert mean(1) > mean(0) + 0.1
    changed = table("visits", [r | {"satisfied": 1, "satisfaction": 1.0, "outcome": "Died", "complaint_flag": 1} for r in rows])
    again = satisfaction.score_satisfaction(changed.filter("arrival_ts >= timestamp'2025-04-01'"), str(tmp_path / "model"))
    assert {r.visit_id: r.probability for r in again.collect()} == {r.visit_id: r.probability for r in got}


def test_margin_change_by_cost_part(table):
    def month(year, m, revenue, cost, staff):
        return {"hospital_id": 1, "year": year, "month": m, "revenue": revenue and Decimal(revenue), "operational_cost": Decimal(cost),
                "staffing_cost": Decimal(staff), "emergency_department_cost": Decimal(10), "icu_cost": Decimal(0)}

    rows = [month(2024, 1, 100, 80, 50), month(2024, 1, 100, 80, 50), month(2025, 1, 200, 150, 80), month(2025, 2, 900, 1, 1), month(2024, 2, None, 1, 1)]
    (got,) = finance.margin_bridge(table("financials", rows)).collect()
    assert tuple(got)[:3] == (1, 2025, 1) and tuple(got)[3:] == pytest.approx((0.2, 0.25, 0.1, 0.05, 0.0, -0.1))


def test_month_that_splits_the_waits(table):
    waits = {1: 10, 2: 10, 3: 10, 4: 30, 5: 30, 6: 30, 7: 99}  # July is not complete
    rows = [visit(m, dt.datetime(2024, m, 28), wait_time_minutes=float(w), treatment_delay_minutes=5.0) for m, w in waits.items()]
    rows.append(visit(8, dt.datetime(2024, 6, 2), wait_time_minutes=-500.0))
    assert rows_of(network.kpi_breakpoint(table("visits", rows))) == [(1, "wait", 2024, 4, 10.0, 30.0, pytest.approx(1.0))]


def test_deaths_against_case_mix(table):
    mild, grave = {"severity": 1, "icu_flag": 0, "emergency_flag": 0}, {"severity": 4, "icu_flag": 1, "emergency_flag": 1}
    rows = [visit(i, hospital_id=i % 2, outcome=" DIED " if i == 1 else "Home", **grave) for i in range(4)]
    rows += [visit(9, hospital_id=7, outcome="Home", **mild), visit(10, outcome=" ", **grave), visit(11, outcome="Died", **grave | {"severity": 0})]
    got = {r.hospital_id: tuple(r)[1:] for r in outcomes.case_mix_mortality(table("visits", rows)).collect()}
    spread = 0.375**0.5 / 0.5
    assert got == {0: (2, 0, 0.5, 0.0, pytest.approx(spread), "as expected"), 1: (2, 1, 0.5, 2.0, pytest.approx(spread), "as expected"), 7: (1, 0, 0.0, None, None, "as expected")}


def test_alarm_limits_of_the_risk_score(table):
    flags = {"icu_flag": 0, "emergency_flag": 0}
    rows = [visit(1, severity=3, outcome="Died", **flags), visit(2, severity=3, outcome="Home", **flags), visit(3, severity=1, outcome="Home", treatment_delay_minutes=61.0, **flags)]
    got = rows_of(outcomes.risk_score_validation(table("visits", rows)))
    assert got == [(2.7, 3, 1, 1.0, 0.0, pytest.approx(1 / 3), 0.75, 0.75), (3.6, 2, 1, 1.0, 0.5, 0.5, 0.75, 0.75)]


def test_terms_of_triage_notes(table):
    rows = [visit(1, icu_flag=1, triage_note="Severe COUGH, severe\n cough"), visit(2, icu_flag=0, triage_note="severe burn"), visit(3, icu_flag=1, triage_note=" ?"), visit(4, icu_flag=1)]
    got = {r.term: tuple(r)[1:] for r in clinical.triage_note_terms(table("visits", rows)).collect()}
    assert got == {"severe": (2, 1, 0.5, 1.0), "cough": (1, 0, 1.0, 2.0), "severe cough": (1, 0, 1.0, 2.0), "cough severe": (1, 0, 1.0, 2.0), "burn": (1, 1, 0.0, 0.0), "severe burn": (1, 1, 0.0, 0.0)}


def test_staff_follow_growth_within_their_region(spark, table, tmp_path):
    # Visits of January and March: sites 1 and 2 shrink, 3 and 4 grow, 5 is alone in its region.
    counts = {1: (2, 1), 2: (2, 1), 3: (1, 1), 4: (1, 1), 5: (1, 9)}
    days = [(site, dt.datetime(2025, month, 31)) for site, pair in counts.items() for month, n in zip((1, 3), pair) for _ in range(n)]
    visits = table("visits", [visit(i, at, hospital_id=site) for i, (site, at) in enumerate(days)])
    staff = table("staffing", [{"hospital_id": i, "year": 2025, "month": 1, "submitted_at": T0, "headcount": 10} for i in counts])
    sites = table("hospital", [{"hospital_id": i, "region": "x" if i < 5 else "y"} for i in counts])
    # Shares of 0.5 and 1 per head make targets of 6.67 and 13.33, so each site lends or takes 3.
    assert rows_of(jobs.staff_reallocation(spark, visits, staff, sites, str(tmp_path))) == [("x", 1, 3, 3), ("x", 2, 4, 3)]


def test_readmission_model_scores_every_late_visit(spark, table, tmp_path):
    rng = random.Random(3)
    rows = [visit(1000 * p + k, dt.datetime(2024, 6, 1) + rng.randrange(360 * 24) * dt.timedelta(hours=1), patient_id=p) for p in range(1, 80) for k in range(1 + p % 12)]
    rows += [visit(1, dt.datetime(2025, 3, 2), patient_id=500), visit(2, dt.datetime(2025, 4, 1), patient_id=500), visit(3, dt.datetime(2025, 4, 1, 5), patient_id=500),
             visit(4, dt.datetime(2025, 5, 31), patient_id=501), visit(5, dt.datetime(2025, 4, 2), patient_id=None)]
    got = {r.visit_id: r for r in outcomes.readmission_model(spark, table("visits", rows), table("patients", [{"patient_id": 500, "registered_at": T0}]), str(tmp_path)).collect()}
    assert set(got) == {r["visit_id"] for r in rows if r["arrival_ts"] >= dt.datetime(2025, 3, 1) and r["patient_id"]}
    assert all(0 <= r.probability <= 1 for r in got.values())
    assert [got[i].readmitted for i in (1, 2, 3, 4)] == [1, 0, 0, None]
