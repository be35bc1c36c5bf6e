"""Physical plans of the batch jobs: no Python per row, no Cartesian products, pruned and filtered scans."""

import contextlib
import inspect
import io
import re

import pytest

from tests.support import data_dir
from wardlens import runs

# Jobs that write tables or run streams when called; their plans are checked by running them elsewhere.
WRITING = {
    "visit_incremental_merge", "visit_analytics_refresh", "financial_diagnosis_refresh", "forecast_refresh",
    "visit_log_ingest", "financials_load", "flow_event_ingest", "untreated_alert", "cardiac_alert", "live_kpis",
    "live_enrich", "live_wait_times", "live_sla_breach", "live_occupancy", "live_critical_alerts",
    "star_schema_refresh", "surge_staffing_plan", "satisfaction_model",
    "staff_reallocation", "executive_dashboard_refresh", "readmission_model",
}
# Jobs that attach a one-row global aggregate to their rows (a broadcast of exactly one row).
ONE_ROW_ATTACH = {
    "network_tiers", "quality_finance_quadrant", "system_kpis", "left_without_treatment",
    "visit_share", "volume_vs_breach", "deviation_from_network", "flow_log_reconciliation", "satisfaction_gap_profile",
    "volume_forecast", "compliance_grid", "kpi_breakpoint", "risk_score_validation", "triage_note_terms",
}
# Jobs about every column of the visit log.
ALL_VISIT_COLUMNS = {"clean_visits", "visit_change_log"}

BATCH = sorted(
    name
    for name, fn in inspect.getmembers(runs, inspect.isfunction)
    if fn.__module__ == runs.__name__ and not name.startswith("_") and name not in WRITING
)


def _plan(spark, name):
    df = getattr(runs, name)(spark, data_dir("sf0.001"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _scans(plan, table):
    """(ReadSchema fields, PushedFilters) of each scan of ``table``."""
    out = []
    for block in re.split(r"\n(?=\(\d+\) )", plan):
        if block.startswith("(") and "Scan parquet" in block.splitlines()[0] and f"/{table}.parquet" in block:
            schema = re.search(r"ReadSchema: struct<(.*)>", block)
            pushed = re.search(r"PushedFilters: \[(.*)\]", block)
            fields = [f.split(":")[0] for f in schema.group(1).split(",")] if schema else []
            out.append((fields, pushed.group(1) if pushed else ""))
    return out


@pytest.mark.parametrize("name", BATCH)
def test_plan_stays_in_the_jvm_and_pairs_nothing(spark, name):
    plan = _plan(spark, name)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    if name not in ONE_ROW_ATTACH:
        assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", [n for n in BATCH if n not in ALL_VISIT_COLUMNS])
def test_visit_scans_read_only_needed_columns(spark, name):
    for fields, _ in _scans(_plan(spark, name), "visits"):
        assert len(fields) < 17, f"{name} reads every visit column"


@pytest.mark.parametrize("name", ["visit_share", "volume_vs_breach", "deviation_from_network", "compliance_grid", "kpi_breakpoint", "case_mix_mortality"])
def test_sites_are_not_gathered_in_one_task(spark, name):
    """A window without partition keys would bring every site to one task."""
    assert "windowspecdefinition(specifiedwindowframe" not in _plan(spark, name)


def test_filters_reach_the_scan(spark):
    occupancy = _scans(_plan(spark, "hourly_occupancy"), "flow_events")
    assert occupancy and all("IsNotNull(visit_id)" in pushed for _, pushed in occupancy)
    assert set(occupancy[0][0]) == {"visit_id", "hospital_id", "kind", "ts"}
    register = _scans(_plan(spark, "readmission_by_chronic_condition"), "patients")
    assert register and "IsNotNull(patient_id)" in register[0][1]
    assert set(register[0][0]) == {"patient_id", "chronic_condition", "registered_at"}


def test_finance_checks_read_the_facts_once(spark):
    assert len(_scans(_plan(spark, "integrity_check"), "financials")) == 1


def test_labels_of_visits_are_trimmed_without_patterns(spark):
    """A regular expression per visit would cost more than the rest of the job."""
    assert "regexp_replace(outcome" not in _plan(spark, "hospital_performance_matrix")
