"""Runnable jobs: each binds one analytics function to the tables of a data folder.

Every function here takes a SparkSession and the folder holding the parquet
tables (``<folder>/<table>.parquet``) and returns the job's result as a lazy
DataFrame. Refresh jobs that write tables put them under the session's work
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import clinical, cohorts, dimensions, finance, flow, history, jobs, merge, network, outcomes, pressure, quality, satisfaction
from wardlens.plans import forecast as fc
from wardlens.session import use_utc, work_root
from wardlens.sources import Tables
from wardlens.sources.tables import SCHEMAS, check_columns, table_path
from wardlens.streaming import alerts, due
from wardlens.streaming import flow as stream


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base_dir)


# Financial diagnosis -------------------------------------------------------


def network_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.network_position(_tables(spark, base_dir).financials)


def hospital_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return finance.hospital_summary(t.financials, t.hospital)


def cost_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return finance.cost_structure(t.financials, t.hospital)


def quarterly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.quarterly_trend(_tables(spark, base_dir).financials)


def capital_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.capital_allocation(_tables(spark, base_dir).financials)


def funding_dependency(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return finance.funding_dependency(t.financials, t.hospital)


def finance_ops_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return finance.finance_ops_scorecard(t.financials, t.hospital)


def risk_view(spark: SparkSession, base_dir: str) -> DataFrame:
    _tables(spark, base_dir)
    return finance.register_risk_view(
        spark, table_path(base_dir, "financials"), table_path(base_dir, "hospital")
    )


def monitoring_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return finance.monitoring_flags(t.financials, t.hospital)


def integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return finance.integrity_check(t.financials, t.hospital)


def margin_operations_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.margin_operations_correlation(_tables(spark, base_dir).financials)


def peer_group_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return finance.peer_group_deviation(t.financials, t.hospital)


def archetype_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return finance.archetype_matrix(t.financials, t.hospital)


def quality_finance_quadrant(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.quality_finance_quadrant(_tables(spark, base_dir).financials)


# Forecast ------------------------------------------------------------------


def forecast_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.forecast_series(_tables(spark, base_dir).financials)


def trend_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.trend_coefficients(_tables(spark, base_dir).financials)


def future_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.future_periods(_tables(spark, base_dir).financials)


def forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return fc.forecast(t.financials, t.hospital)


def trend_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return fc.trend_ranking(t.financials, t.hospital)


# Visit log: cleansing and validation ---------------------------------------


def clean_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.clean_visits(_tables(spark, base_dir).visits)


def visit_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.visit_quarantine(t.visits, t.patients, t.hospital)


# Clinical ------------------------------------------------------------------


def clinical_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return clinical.clinical_flags(_tables(spark, base_dir).visits)


def triage_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return clinical.triage_alignment(_tables(spark, base_dir).visits)


def mortality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return clinical.mortality_score(_tables(spark, base_dir).visits)


def high_risk_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return clinical.high_risk_audit(_tables(spark, base_dir).visits)


def delay_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return clinical.delay_effect(_tables(spark, base_dir).visits)


def satisfaction_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return clinical.satisfaction_classifier(_tables(spark, base_dir).visits)


# Patient journeys ----------------------------------------------------------


def readmission_30d(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.readmission_30d(_tables(spark, base_dir).visits)


def readmission_by_chronic_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return cohorts.readmission_by_chronic_condition(t.visits, t.patients)


def frequent_attenders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return cohorts.frequent_attenders(t.visits, t.patients)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_tables(spark, base_dir).visits)


def retention_by_facility(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.retention_by_facility(_tables(spark, base_dir).visits)


# Patient flow --------------------------------------------------------------


def flow_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return flow.flow_percentiles(_tables(spark, base_dir).visits)


def network_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return flow.network_tiers(_tables(spark, base_dir).visits)


def bottleneck_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return flow.bottleneck_ratio(_tables(spark, base_dir).visits)


def sla_breach(spark: SparkSession, base_dir: str) -> DataFrame:
    return flow.sla_breach(_tables(spark, base_dir).visits)


def breach_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return flow.breach_streaks(_tables(spark, base_dir).visits)


def volume_vs_breach(spark: SparkSession, base_dir: str) -> DataFrame:
    return flow.volume_vs_breach(_tables(spark, base_dir).visits)


def four_hour_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    return flow.four_hour_compliance(_tables(spark, base_dir).visits)


def flow_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return flow.flow_percentiles_approx(_tables(spark, base_dir).visits)


def length_of_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    return flow.length_of_stay(_tables(spark, base_dir).flow_events)


def hourly_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return flow.hourly_occupancy(_tables(spark, base_dir).flow_events)


def left_without_treatment(spark: SparkSession, base_dir: str) -> DataFrame:
    return flow.left_without_treatment(_tables(spark, base_dir).flow_events)


# Network and site KPIs -----------------------------------------------------


def system_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return network.system_kpis(t.visits, t.financials)


def visit_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.visit_share(_tables(spark, base_dir).visits)


def seasonal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.seasonal_profile(_tables(spark, base_dir).visits)


def deviation_from_network(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.deviation_from_network(_tables(spark, base_dir).visits)


def satisfaction_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.satisfaction_trend(_tables(spark, base_dir).visits)


def chronic_icu_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.chronic_icu_demand(_tables(spark, base_dir).visits)


def outcome_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.outcome_distribution(_tables(spark, base_dir).visits)


def critical_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.critical_alerts(_tables(spark, base_dir).visits)


def hospital_month_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.hospital_month_visits(_tables(spark, base_dir).visits)


def distinct_patients_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.distinct_patients_approx(_tables(spark, base_dir).visits)


def volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.volume_forecast(_tables(spark, base_dir).visits)


def compliance_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.compliance_grid(_tables(spark, base_dir).visits)


def arrival_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.arrival_pattern(_tables(spark, base_dir).visits)


def winter_surge_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return network.winter_surge_report(t.visits, t.staffing)


# Dimensions and monthly loads ----------------------------------------------


def hospital_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.hospital_dimension(_tables(spark, base_dir).hospital)


def patient_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.patient_dimension(_tables(spark, base_dir).patients)


def staffing_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.staffing_load(_tables(spark, base_dir).staffing)


def burnout_overtime(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.burnout_overtime(_tables(spark, base_dir).staffing)


def hospital_month_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return dimensions.hospital_month_fact(t.financials, t.staffing, t.visits)


def hospital_performance_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return dimensions.hospital_performance_matrix(t.hospital, t.financials, t.visits, t.staffing)


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.forecast_backtest(_tables(spark, base_dir).financials)


def weak_margin_cost_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return finance.weak_margin_cost_pattern(t.financials, t.hospital)


def chronic_risk_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return cohorts.chronic_risk_transitions(t.visits, t.patients)


def crowding_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return pressure.crowding_effect(_tables(spark, base_dir).visits)


def surge_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return pressure.surge_days(_tables(spark, base_dir).visits)


def burnout_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return pressure.burnout_cascade(t.staffing, t.visits, t.financials)


def satisfaction_gap_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return satisfaction.satisfaction_gap_profile(_tables(spark, base_dir).visits)


def visit_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.visit_change_log(_tables(spark, base_dir).visits)


def kpi_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.kpi_restatement(_tables(spark, base_dir).visits)


def flow_log_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return history.flow_log_reconciliation(t.visits, t.flow_events)


def margin_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.margin_bridge(_tables(spark, base_dir).financials)


def kpi_breakpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.kpi_breakpoint(_tables(spark, base_dir).visits)


def case_mix_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.case_mix_mortality(_tables(spark, base_dir).visits)


def risk_score_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.risk_score_validation(_tables(spark, base_dir).visits)


def triage_note_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return clinical.triage_note_terms(_tables(spark, base_dir).visits)


# Refresh jobs that write tables -------------------------------------------


def _out_dir(spark: SparkSession, base_dir: str, job: str) -> str:
    """Stable output folder of one job for one input folder, under the work root.

    A rerun on the same input replaces what the previous run wrote.
    """
    key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{job}/{key}"


def financials_load(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return jobs.financials_load(spark, t.financials, _out_dir(spark, base_dir, "financials_load"))


def forecast_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return jobs.forecast_refresh(spark, t.financials, t.hospital, _out_dir(spark, base_dir, "forecast_refresh"))


def financial_diagnosis_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return jobs.financial_diagnosis_refresh(
        spark,
        table_path(base_dir, "financials"),
        table_path(base_dir, "hospital"),
        t.financials,
        t.hospital,
        _out_dir(spark, base_dir, "financial_diagnosis_refresh"),
    )


def visit_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return jobs.visit_log_ingest(spark, t.visits, t.patients, t.hospital, _out_dir(spark, base_dir, "visit_log_ingest"))


def visit_incremental_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return merge.visit_incremental_merge(spark, t.visits, _out_dir(spark, base_dir, "visit_incremental_merge"))


def visit_analytics_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return jobs.visit_analytics_refresh(
        spark, t.visits, t.patients, t.hospital, _out_dir(spark, base_dir, "visit_analytics_refresh")
    )


def star_schema_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    out = _out_dir(spark, base_dir, "star_schema_refresh")
    return jobs.star_schema_refresh(spark, t.visits, t.staffing, t.financials, t.hospital, t.patients, out)


def surge_staffing_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return jobs.surge_staffing_plan(spark, t.visits, t.staffing, _out_dir(spark, base_dir, "surge_staffing_plan"))


def satisfaction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return satisfaction.satisfaction_model(t.visits, f"{_out_dir(spark, base_dir, 'satisfaction_model')}/model")


def staff_reallocation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return jobs.staff_reallocation(spark, t.visits, t.staffing, t.hospital, _out_dir(spark, base_dir, "staff_reallocation"))


def executive_dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    out = _out_dir(spark, base_dir, "executive_dashboard_refresh")
    return jobs.executive_dashboard_refresh(spark, t.hospital, t.financials, t.staffing, t.visits, out)


def readmission_model(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return outcomes.readmission_model(spark, t.visits, t.patients, _out_dir(spark, base_dir, "readmission_model"))


# Live flow streams ---------------------------------------------------------


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    path = table_path(base_dir, "flow_events")
    check_columns(spark.read.parquet(path).schema, "flow_events")
    return stream.read_events(spark, path[: -len(".parquet")] + "*.parquet")


def _stream_run(spark: SparkSession, base_dir: str, job: str) -> stream.StreamRun:
    out = _out_dir(spark, base_dir, job)
    return stream.StreamRun(sink=f"{out}/sink", checkpoint=f"{out}/checkpoint")


def _write_when_due(spark: SparkSession, base_dir: str, job: str, results, columns: str) -> DataFrame:
    """Run an alert job over the stream and read what it has written so far."""
    run = _stream_run(spark, base_dir, job)
    due.write_when_due(_events(spark, base_dir), run, results).awaitTermination()
    return spark.read.schema(columns).parquet(run.sink).drop("batch")


def _ingested(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    """All flow events that the stream has delivered, each once."""
    run = _stream_run(spark, base_dir, job)
    stream.flow_event_ingest(_events(spark, base_dir), run).awaitTermination()
    return spark.read.parquet(run.sink)


def flow_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingested(spark, base_dir, "flow_event_ingest").select(*SCHEMAS["flow_events"].fieldNames())


def live_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream.live_occupancy(_ingested(spark, base_dir, "live_occupancy"))


def live_wait_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream.live_wait_times(_ingested(spark, base_dir, "live_wait_times"))


def live_sla_breach(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream.live_sla_breach(_ingested(spark, base_dir, "live_sla_breach"))


def live_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    hospital = _tables(spark, base_dir).hospital
    run = _stream_run(spark, base_dir, "live_enrich")
    stream.live_enrich(_events(spark, base_dir), hospital, run).awaitTermination()
    return spark.read.parquet(run.sink).select(*stream.ENRICHED_COLUMNS)


def untreated_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = "visit_id long, hospital_id long, patient_id long, roomed_ts timestamp, deadline_ts timestamp"
    return _write_when_due(spark, base_dir, "untreated_alert", alerts.untreated_alerts, columns)


def cardiac_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = "visit_id long, hospital_id long, severity int, roomed_ts timestamp, deadline_ts timestamp"
    return _write_when_due(spark, base_dir, "cardiac_alert", alerts.cardiac_alerts, columns)


def live_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = ", ".join(f"{k} long" for k in stream.KINDS)
    columns = f"hospital_id long, window_start timestamp, window_end timestamp, {counts}"
    return _write_when_due(spark, base_dir, "live_kpis", alerts.hourly_counts, columns)


def live_critical_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = "hospital_id long, window_start timestamp, metric string, visits long, value double, limit double, excess double"
    return _write_when_due(spark, base_dir, "live_critical_alerts", alerts.critical_alerts, columns)
