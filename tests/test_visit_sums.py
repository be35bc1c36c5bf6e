"""Figures of sites and months from sums that they share, against those from the visits themselves."""

import contextlib
import datetime as dt
import io

import pytest

from tests.test_by_hand import T0, table, visit  # table is a fixture
from wardlens.plans import jobs


def odd_visits():
    """Null and blank labels, impossible values, copies, a correction, a visit without a site and one without a time."""
    later = T0 + dt.timedelta(days=40)
    return [
        visit(1, outcome=" DIED", severity=4, wait_time_minutes=50.0, satisfaction=20.0, complaint_flag=1, icu_flag=1, chronic_risk="high"),
        visit(2, outcome="died", severity=9, wait_time_minutes=-5.0, treatment_delay_minutes=90.0, complaint_flag=0, chronic_risk=" "),
        visit(2, outcome="died", severity=9, wait_time_minutes=-5.0, treatment_delay_minutes=90.0, complaint_flag=0, chronic_risk=" "),
        visit(3, outcome="died", severity=2, wait_time_minutes=40.0),
        visit(3, loaded_at=later, outcome="Discharged ", severity=2, wait_time_minutes=10.0, satisfaction=90.0, chronic_risk="HIGH", icu_flag=0),
        visit(4, later, hospital_id=2, outcome=" ", severity=4, satisfaction=30.0, chronic_risk=None),
        visit(5, later, hospital_id=2, outcome="discharged", severity=1, complaint_flag=1),
        visit(6, hospital_id=None, outcome="admitted", severity=4, wait_time_minutes=31.0),
        visit(7, hospital_id=2, arrival_ts=None, severity=4, satisfaction=10.0),
    ]


def test_dashboard_pages_do_not_read_the_visits_again(spark, table, tmp_path, monkeypatch):
    plans, write_all = {}, jobs._write_all

    def noted(outputs, out_dir):
        for name, page in outputs.items():
            with contextlib.redirect_stdout(io.StringIO()) as text:
                page.explain()
            plans[name] = text.getvalue()
        write_all(outputs, out_dir)

    monkeypatch.setattr(jobs, "_write_all", noted)
    inputs = [table(name, []) for name in ("hospital", "financials", "staffing")]
    cards = jobs.executive_dashboard_refresh(spark, *inputs, table("visits", odd_visits()), str(tmp_path))
    assert len(plans) == 11 and not [name for name, plan in plans.items() if "current_visits" in plan]
    assert cards.count() == 0
    assert not {"triage_note", "patient_id", "satisfied"} & set(spark.read.parquet(f"{tmp_path}/current_visits").columns)
