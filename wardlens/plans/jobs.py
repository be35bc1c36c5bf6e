"""Refresh jobs: whole pipelines that check inputs, write their tables and report.

Each job writes under an output folder it is given (on a cluster, a folder
under ``spark.checkpoint.dir`` that every executor can reach), replaces what
an earlier run of the same job wrote there, and returns its main table read
back from storage. Reading back cuts the lineage: later steps and callers
start from durable files, not from a recomputation of the whole pipeline.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens import params
from wardlens.operators.current import VISIT_COLUMNS, current_visits
from wardlens.operators.visit_sums import shared_sums
from wardlens.functions import tidy_label
from wardlens.plans import clinical, cohorts, dimensions, finance, flow, network, pressure, quality, star
from wardlens.plans import forecast as fc

log = logging.getLogger("wardlens.jobs")

FINANCIALS_COLUMNS = [
    "hospital_id", "year", "month", "revenue", "operational_cost", "government_funding",
    "equipment_investment", "profit_margin", "staffing_cost", "emergency_department_cost", "icu_cost",
    "expansion_projects_flag", "bed_occupancy_rate", "avg_wait_time_minutes", "readmission_rate",
    "avg_burnout_index",
]


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _write_all(outputs: dict[str, DataFrame], out_dir: str, workers: int = params.CONCURRENT_WRITES) -> None:
    """Write independent outputs as concurrent Spark jobs, one folder each.

    Small outputs leave most task slots idle when written one after another;
    submitted together, the scheduler fills the cluster with their stages.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(_write, df, f"{out_dir}/{name}") for name, df in outputs.items()]
        for f in futures:
            f.result()


def financials_load(spark: SparkSession, financials: DataFrame, out_dir: str) -> DataFrame:
    """Distinct finance rows with a month, marked when restated; null-month rows quarantined.

    Writes ``quarantine`` (rows without a month) and ``financials`` (partitioned
    by year) and returns the loaded table.
    """
    loaded, quarantine = dimensions.financials_split(financials)
    _write(quarantine, f"{out_dir}/quarantine")
    _write(loaded, f"{out_dir}/financials", ["year"])
    return spark.read.parquet(f"{out_dir}/financials").select(*FINANCIALS_COLUMNS, "restated")


def forecast_refresh(
    spark: SparkSession,
    financials: DataFrame,
    hospital: DataFrame,
    out_dir: str,
    horizon: int = params.FORECAST_HORIZON,
    base_year: int = params.BASE_YEAR,
) -> DataFrame:
    """Fit per-site trends, write forecast, trend ranking and the insufficient-history list.

    The coefficients (one row per site) are written first and both outputs are
    built from that table, so the fit runs once.
    """
    coef_path = f"{out_dir}/trend_coefficients"
    _write(fc.trend_coefficients(financials, base_year), coef_path)
    coef = spark.read.parquet(coef_path)
    named = coef.join(hospital.select("hospital_id", "hospital_name"), "hospital_id")
    forecast = fc.forecast_from_coefficients(named, horizon, base_year)
    _write(forecast, f"{out_dir}/forecast")
    _write(fc.ranking_from_coefficients(named), f"{out_dir}/trend_ranking")
    short = coef.filter("insufficient_history").select("hospital_id", "n")
    _write(short, f"{out_dir}/insufficient_history")
    n_short = spark.read.parquet(f"{out_dir}/insufficient_history").count()
    log.info("forecast refresh: %d site(s) with insufficient history", n_short)
    return spark.read.parquet(f"{out_dir}/forecast").drop("insufficient_history")


def financial_diagnosis_refresh(
    spark: SparkSession, financials_path: str, hospital_path: str, financials: DataFrame, hospital: DataFrame, out_dir: str
) -> DataFrame:
    """Compute and write the nine diagnosis results; return the per-hospital diagnosis table."""
    outputs = {
        "network_position": finance.network_position(financials),
        "hospital_summary": finance.hospital_summary(financials, hospital),
        "cost_structure": finance.cost_structure(financials, hospital),
        "quarterly_trend": finance.quarterly_trend(financials),
        "capital_allocation": finance.capital_allocation(financials),
        "funding_dependency": finance.funding_dependency(financials, hospital),
        "finance_ops_scorecard": finance.finance_ops_scorecard(financials, hospital),
        "monitoring_flags": finance.monitoring_flags(financials, hospital),
        "integrity_check": finance.integrity_check(financials, hospital),
        "diagnosis": finance.diagnosis(financials, hospital),
    }
    _write_all(outputs, out_dir)
    finance.register_risk_view(spark, financials_path, hospital_path)
    return spark.read.parquet(f"{out_dir}/diagnosis")


def _reasons_and_rows(visits: DataFrame, patients: DataFrame, hospital: DataFrame) -> DataFrame:
    return quality.quarantine_reasons(current_visits(visits), patients, hospital)


def visit_log_ingest(
    spark: SparkSession, visits: DataFrame, patients: DataFrame, hospital: DataFrame, out_dir: str
) -> DataFrame:
    """Current visit rows, quarantine of failures, clean table partitioned by arrival month.

    Writes ``quarantine`` (visit_id, reason, loaded_at) and ``clean_visits``
    (partitioned by ``arrival_month``) and a one-row ``report`` of rows read,
    visits kept and visits quarantined.
    """
    tagged = _reasons_and_rows(visits, patients, hospital).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(tagged.select("visit_id", F.explode("reasons").alias("reason"), "loaded_at"), f"{out_dir}/quarantine")
        clean = tagged.filter(F.size("reasons") == 0).select(
            *[tidy_label(c).alias(c) if c in ("triage_priority", "outcome") else F.col(c) for c in VISIT_COLUMNS],
            F.date_format("arrival_ts", "yyyy-MM").alias("arrival_month"),
        )
        _write(clean, f"{out_dir}/clean_visits", ["arrival_month"])
    finally:
        tagged.unpersist()
    kept = spark.read.parquet(f"{out_dir}/clean_visits")
    quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    report = visits.agg(F.count(F.lit(1)).alias("rows_read")).select(
        "rows_read",
        F.lit(kept.count()).alias("visits_kept"),
        F.lit(quarantined.select("visit_id").distinct().count()).alias("visits_quarantined"),
    )
    _write(report, f"{out_dir}/report")
    r = spark.read.parquet(f"{out_dir}/report").first()
    log.info("visit ingest: read %d rows, kept %d visits, quarantined %d", r[0], r[1], r[2])
    return kept.select(*VISIT_COLUMNS)


def _clustered_by_visit(spark: SparkSession, visits: DataFrame, out_dir: str, name: str) -> DataFrame:
    """``visits`` written as a table bucketed by visit_id, so that per-visit work on it needs no shuffle."""
    buckets = params.VISIT_BUCKETS or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"wardlens_{name}_" + hashlib.sha1(out_dir.encode()).hexdigest()[:12]
    visits.write.mode("overwrite").bucketBy(buckets, "visit_id").option("path", f"{out_dir}/{name}").saveAsTable(table)
    return spark.table(table)


def visit_analytics_refresh(
    spark: SparkSession, visits: DataFrame, patients: DataFrame, hospital: DataFrame, out_dir: str
) -> DataFrame:
    """Raw log → clean current visits → notes, percentiles, scores, SLAs, cohorts → compliance grid.

    The cleansed current table is written once, bucketed by visit_id (as many
    buckets as the session's shuffle partitions unless set), so the downstream
    jobs' per-visit dedupe finds its input already clustered and adds no
    shuffle; the results, independent of each other, are written concurrently,
    and the compliance grid read back is returned.
    """
    cv = _clustered_by_visit(spark, quality.clean_visits(visits), out_dir, "clean_visits")
    outputs = {
        "clinical_flags": clinical.clinical_flags(cv),
        "triage_alignment": clinical.triage_alignment(cv),
        "flow_percentiles": flow.flow_percentiles(cv),
        "network_tiers": flow.network_tiers(cv),
        "mortality_score": clinical.mortality_score(cv),
        "sla_breach": flow.sla_breach(cv),
        "volume_forecast": network.volume_forecast(cv),
        "cohort_retention": cohorts.cohort_retention(cv),
        "quarantine": quality.visit_quarantine(visits, patients, hospital),
        "compliance_grid": network.compliance_grid(cv),
    }
    _write_all(outputs, out_dir)
    return spark.read.parquet(f"{out_dir}/compliance_grid")


def star_schema_refresh(
    spark: SparkSession,
    visits: DataFrame,
    staffing: DataFrame,
    financials: DataFrame,
    hospital: DataFrame,
    patients: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write all facts and dimensions of the star schema, check their keys, and return the visit fact.

    A fact key without a dimension row is an error, as it would silently drop
    facts from reports.
    """
    facts = star.facts(visits, staffing, financials, hospital, patients)
    _write_all(facts, out_dir)
    written = {name: spark.read.parquet(f"{out_dir}/{name}") for name in facts}
    dates = written["fact_visit"].select("date_key")
    for name in ("fact_staffing", "fact_finance"):
        dates = dates.union(written[name].select("date_key"))
    dims = star.dimensions(hospital, patients, dates)
    _write_all(dims, out_dir)
    for name, (key, users) in star.KEYS.items():
        members = spark.read.parquet(f"{out_dir}/{name}").select(key)
        for fact in users:
            lost = written[fact].select(key).distinct().join(members, key, "left_anti").count()
            if lost:
                raise ValueError(f"{fact} has {lost} value(s) of {key} that {name} lacks")
    return written["fact_visit"]


def surge_staffing_plan(spark: SparkSession, visits: DataFrame, staffing: DataFrame, out_dir: str) -> DataFrame:
    """Write the staffing plan of the next twelve months, replacing the earlier one, and return it."""
    _write(pressure.surge_staffing_plan(visits, staffing), f"{out_dir}/plan")
    return spark.read.parquet(f"{out_dir}/plan")


def staff_reallocation(spark: SparkSession, visits: DataFrame, staffing: DataFrame, hospital: DataFrame, out_dir: str) -> DataFrame:
    """Write the plan of staff moves between sites, replacing the earlier one, and return it."""
    _write(pressure.staff_reallocation(visits, staffing, hospital), f"{out_dir}/plan")
    return spark.read.parquet(f"{out_dir}/plan")


def executive_dashboard_refresh(
    spark: SparkSession, hospital: DataFrame, financials: DataFrame, staffing: DataFrame, visits: DataFrame, out_dir: str
) -> DataFrame:
    """Write the data of the three management pages, replacing the earlier ones, and return the action cards per site.

    The pages share sums of the visits, which are written first, so the visits are summed up once.
    """
    used = visits.drop("triage_note", "patient_id", "triage_priority", "emergency_flag", "satisfied")
    current = _clustered_by_visit(spark, current_visits(used), out_dir, "current_visits")
    _write(shared_sums(current), f"{out_dir}/visit_sums")
    sums = spark.read.parquet(f"{out_dir}/visit_sums")
    pages = {
        "page_1/kpis": network.system_kpis(sums, financials),
        "page_1/performance_matrix": dimensions.hospital_performance_matrix(hospital, financials, sums, staffing),
        "page_1/archetypes": finance.archetype_matrix(financials, hospital),
        "page_1/critical_alerts": network.critical_alerts(sums),
        "page_2/burnout_overtime": dimensions.burnout_overtime(staffing),
        "page_2/visits_by_severity": network.seasonal_profile(sums),
        "page_2/chronic_icu_demand": network.chronic_icu_demand(sums),
        "page_2/outcomes": network.outcome_distribution(sums),
        "page_3/quality_finance": finance.quality_finance_quadrant(financials),
        "page_3/satisfaction_trend": network.satisfaction_trend(sums),
        "page_3/action_cards": finance.action_cards(financials, sums),
    }
    _write_all(pages, out_dir)
    return spark.read.parquet(f"{out_dir}/page_3/action_cards")
