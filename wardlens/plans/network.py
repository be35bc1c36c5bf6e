"""Network and site KPIs from current visits, for the executive pages and alerts.

Visit-level work is always an aggregate first (per site, per month, or per
site-month); anything global (shares, peaks, ranks, reference sites) then runs
as a window over those aggregated rows, whose number follows the number of
sites and months, never the number of visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens import params
from wardlens.functions import died, month_index, non_negative, risk_score, safe_div, trim_blank
from wardlens.operators.current import clean_current_visits, current_visits
from wardlens.operators.ranking import rank_largest_first
from wardlens.operators.totals import with_totals
from wardlens.operators.visit_sums import mean, visit_sums
from wardlens.plans.flow import breach_pct

def _mortality(outcome: Column | str = "outcome") -> Column:
    """Share of non-null outcomes that are 'died'."""
    return F.avg(died(outcome).cast("double"))


def system_kpis(visits: DataFrame, financials: DataFrame) -> DataFrame:
    """Headline network KPIs in one row; each source is summarised on its own."""
    fin = financials.agg(
        F.avg(F.col("readmission_rate").cast("double")).alias("readmission_rate"),
        F.avg(F.col("bed_occupancy_rate").cast("double")).alias("bed_occupancy_rate"),
        F.avg(F.col("profit_margin").cast("double")).alias("avg_profit_margin"),
        F.sum("revenue").cast("double").alias("total_revenue"),
    )
    v = visit_sums(visits).select(
        mean("wait").alias("avg_wait_minutes"),
        mean("satisfaction").alias("avg_satisfaction"),
        mean("death").alias("mortality_rate"),
    )
    return with_totals(v, fin).select(
        "avg_wait_minutes",
        "readmission_rate",
        "avg_satisfaction",
        "mortality_rate",
        "bed_occupancy_rate",
        "avg_profit_margin",
        "total_revenue",
    )


def visit_share(visits: DataFrame) -> DataFrame:
    """Each site's share of all current visits, with the largest and smallest shares."""
    sites = current_visits(visits).groupBy("hospital_id").agg(F.count(F.lit(1)).alias("visits"))
    totals = sites.agg(F.sum("visits").alias("_all"), F.max("visits").alias("_most"), F.min("visits").alias("_least"))
    return with_totals(sites, totals).select(
        "hospital_id",
        "visits",
        (F.col("visits") / F.col("_all")).alias("share"),
        (F.col("_most") / F.col("_all")).alias("max_share"),
        (F.col("_least") / F.col("_all")).alias("min_share"),
    )


def seasonal_profile(visits: DataFrame) -> DataFrame:
    """Monthly visits by acuity with each acuity's peak and trough month."""
    m = visit_sums(visits, "year", "month", "severity").filter(F.col("severity").isNotNull())
    w = Window.partitionBy("severity")
    hi, lo = F.max("visits").over(w), F.min("visits").over(w)
    return m.select(
        "year",
        "month",
        "severity",
        "visits",
        (F.col("visits") == hi).alias("is_peak"),
        (F.col("visits") == lo).alias("is_trough"),
        (F.lit(100.0) * (F.col("visits") / lo - 1)).alias("pct_over_trough"),
    )


_DEVIATION_METRICS = {
    "wait": "wait_time_minutes",
    "delay": "treatment_delay_minutes",
    "satisfaction": "satisfaction",
    "mortality": "_died",
}


def deviation_from_network(visits: DataFrame, threshold_pct: float = params.DEVIATION_THRESHOLD_PCT) -> DataFrame:
    """Per site and metric, % deviation from the network value and an outlier flag.

    Sites keep (sum, count) per metric; the network value is the sum of those
    over all site rows, so one pass over visits serves both levels exactly.
    """
    cur = clean_current_visits(visits).withColumn("_died", died("outcome").cast("double"))
    aggs = []
    for name, col in _DEVIATION_METRICS.items():
        aggs += [F.sum(col).alias(f"s_{name}"), F.count(col).alias(f"n_{name}")]
    sites = cur.groupBy("hospital_id").agg(*aggs)
    whole = sites.agg(*[F.sum(f"{k}_{name}").alias(f"all_{k}_{name}") for name in _DEVIATION_METRICS for k in "sn"])
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                safe_div(F.col(f"s_{name}"), F.col(f"n_{name}")).alias("value"),
                safe_div(F.col(f"all_s_{name}"), F.col(f"all_n_{name}")).alias("network_value"),
            )
            for name in _DEVIATION_METRICS
        ]
    )
    long = with_totals(sites, whole).select("hospital_id", F.explode(rows).alias("r")).select("hospital_id", "r.*")
    dev = safe_div(F.lit(100.0) * (F.col("value") - F.col("network_value")), F.col("network_value"))
    return long.select(
        "hospital_id",
        "metric",
        "value",
        "network_value",
        dev.alias("deviation_pct"),
        F.coalesce(F.abs(dev) > threshold_pct, F.lit(False)).alias("is_outlier"),
    )


def satisfaction_trend(visits: DataFrame) -> DataFrame:
    """Monthly satisfaction and complaint rate; a month at or below every earlier month is a record low."""
    m = visit_sums(visits, "year", "month").select(
        "year", "month", "visits", mean("satisfaction").alias("avg_satisfaction"), mean("complaint").alias("complaint_rate")
    )
    earlier = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    prior_min = F.min("avg_satisfaction").over(earlier)
    low = F.col("avg_satisfaction").isNotNull() & (prior_min.isNull() | (F.col("avg_satisfaction") <= prior_min))
    return m.select("year", "month", "visits", "avg_satisfaction", "complaint_rate", low.alias("is_record_low"))


def chronic_icu_demand(visits: DataFrame) -> DataFrame:
    """ICU admission rate per site and chronic-risk band."""
    g = visit_sums(visits, "hospital_id", "chronic_risk").select("hospital_id", "chronic_risk", "visits", "icu_visits")
    return g.withColumn("icu_rate", F.col("icu_visits") / F.col("visits"))


def outcome_distribution(visits: DataFrame) -> DataFrame:
    """Visits by outcome per site and each outcome's share of the site's visits."""
    g = visit_sums(visits, "hospital_id", "outcome").select("hospital_id", "outcome", "visits")
    return g.withColumn("share", F.col("visits") / F.sum("visits").over(Window.partitionBy("hospital_id")))


def site_kpis(visits: DataFrame) -> DataFrame:
    """Per site: mean wait, delay, satisfaction and mortality rate of current visits."""
    return visit_sums(visits, "hospital_id").select(
        "hospital_id",
        mean("wait").alias("avg_wait_minutes"),
        mean("delay").alias("avg_delay_minutes"),
        mean("satisfaction").alias("avg_satisfaction"),
        mean("death").alias("mortality_rate"),
    )


def critical_alerts(visits: DataFrame, rules=params.ALERT_RULES) -> DataFrame:
    """One row per site and breached KPI rule, ranked by relative excess over the limit."""
    kpis = site_kpis(visits)
    checks = []
    for metric, direction, limit in rules:
        v = F.col(metric)
        breached = v > limit if direction == "above" else v < limit
        checks.append(
            F.when(
                breached,
                F.struct(
                    F.lit(metric).alias("metric"),
                    v.cast("double").alias("value"),
                    F.lit(float(limit)).alias("limit"),
                ),
            )
        )
    long = kpis.select("hospital_id", F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("r"))
    long = long.select("hospital_id", "r.*").withColumn(
        "excess", F.abs(F.col("value") - F.col("limit")) / F.abs(F.col("limit"))
    )
    return rank_largest_first(long, "excess", "alert_rank")


def hospital_month_visits(visits: DataFrame) -> DataFrame:
    """Visit-side monthly fact per site: volume, distinct patients, timings, breaches, satisfaction.

    Distinct patients come from a (site, month, patient) aggregate whose
    partial sums also carry the other measures, so no per-group set is built.
    """
    cur = clean_current_visits(visits)
    keys = [F.year("arrival_ts").alias("year"), F.month("arrival_ts").alias("month")]
    fine = cur.groupBy("hospital_id", *keys, "patient_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("wait_time_minutes").alias("s_wait"),
        F.count("wait_time_minutes").alias("n_wait"),
        F.sum("treatment_delay_minutes").alias("s_delay"),
        F.count("treatment_delay_minutes").alias("n_delay"),
        F.count(F.when(F.col("wait_time_minutes") > params.WAIT_LIMIT_MINUTES, 1)).alias("b_wait"),
        F.count(F.when(F.col("treatment_delay_minutes") > params.DELAY_LIMIT_MINUTES, 1)).alias("b_delay"),
        F.sum("satisfaction").alias("s_sat"),
        F.count("satisfaction").alias("n_sat"),
    )
    g = fine.groupBy("hospital_id", "year", "month").agg(
        F.sum("visits").alias("visits"),
        F.count("patient_id").alias("patients"),
        *[F.sum(c).alias(c) for c in ("s_wait", "n_wait", "s_delay", "n_delay", "b_wait", "b_delay", "s_sat", "n_sat")],
    )
    return g.select(
        "hospital_id",
        "year",
        "month",
        F.col("visits").cast("bigint").alias("visits"),
        F.col("patients").cast("bigint").alias("patients"),
        safe_div(F.col("s_wait"), F.col("n_wait")).alias("avg_wait"),
        safe_div(F.col("s_delay"), F.col("n_delay")).alias("avg_delay"),
        safe_div(F.lit(100.0) * F.col("b_wait"), F.col("n_wait")).alias("wait_breach_pct"),
        safe_div(F.lit(100.0) * F.col("b_delay"), F.col("n_delay")).alias("delay_breach_pct"),
        safe_div(F.col("s_sat"), F.col("n_sat")).alias("avg_satisfaction"),
    )


def distinct_patients_approx(visits: DataFrame, precision: int = params.DISTINCT_SKETCH_BITS) -> DataFrame:
    """Visits (exact) and approximate distinct patients per site and month.

    Every group has one HyperLogLog sketch of fixed size, merged map side, so a
    hot site costs no more than a quiet one. With 2^14 registers the error is
    below one percent in large groups; small groups are nearly exact.
    """
    cur = current_visits(visits).select(
        "hospital_id", F.year("arrival_ts").alias("year"), F.month("arrival_ts").alias("month"), "patient_id"
    )
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", F.lit(precision)))
    return cur.groupBy("hospital_id", "year", "month").agg(
        F.count(F.lit(1)).alias("visits"), F.coalesce(sketch, F.lit(0)).cast("bigint").alias("patients")
    )


def _complete_months(monthly: DataFrame, cur: DataFrame) -> DataFrame:
    """Site-month rows with m3, the latest complete month of the network's current visits.

    A month is complete when the latest arrival lies on or after its last day.
    """
    latest = F.to_date(F.max("arrival_ts"))
    complete = F.when(latest >= F.last_day(latest), 0).otherwise(1)
    return with_totals(monthly, cur.agg((month_index(latest) - complete).alias("m3")))


def _site_month(cur: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    return cur.groupBy("hospital_id", month_index("arrival_ts").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), *(extra or [])
    )


def _drift_counts() -> list[Column]:
    return [
        F.sum(F.when(F.col("m") == F.col("m3") - 2, F.col("n")).otherwise(0)).cast("bigint").alias("v1"),
        F.sum(F.when(F.col("m") == F.col("m3") - 1, F.col("n")).otherwise(0)).cast("bigint").alias("v2"),
        F.sum(F.when(F.col("m") == F.col("m3"), F.col("n")).otherwise(0)).cast("bigint").alias("v3"),
    ]


def recent_volumes(visits: DataFrame) -> DataFrame:
    """Per site with any, visits in the last three complete months: v1, v2 and v3, the latest."""
    cur = current_visits(visits)
    sm = _complete_months(_site_month(cur), cur)
    return sm.filter(F.col("m").between(F.col("m3") - 2, F.col("m3"))).groupBy("hospital_id").agg(*_drift_counts())


def volume_forecast(visits: DataFrame) -> DataFrame:
    """Per site: visits in the last three complete months, mean drift, next month, rank."""
    v = recent_volumes(visits)
    drift = (F.col("v3") - F.col("v1")) / 2.0
    out = v.select(
        "hospital_id",
        "v1",
        "v2",
        "v3",
        drift.alias("drift"),
        (F.col("v3") + drift).alias("forecast_next"),
        (F.col("v1") + F.col("v2") + F.col("v3")).alias("volume_3m"),
    )
    return rank_largest_first(out, "volume_3m", "volume_rank")


def compliance_grid(visits: DataFrame, **weights) -> DataFrame:
    """One row per site: breach rates, volume drift, top risk score, satisfaction-rule accuracy."""
    cur = clean_current_visits(visits).withColumn("_score", risk_score(**weights))
    measured = (
        F.col("satisfied").isNotNull() & F.col("wait_time_minutes").isNotNull() & F.col("treatment_delay_minutes").isNotNull()
    )
    pred = (F.col("wait_time_minutes") < params.WAIT_LIMIT_MINUTES) & (
        F.col("treatment_delay_minutes") < params.DELAY_LIMIT_MINUTES
    )
    extra = [
        F.count("wait_time_minutes").alias("n_wait"),
        F.count(F.when(F.col("wait_time_minutes") > params.WAIT_LIMIT_MINUTES, 1)).alias("b_wait"),
        F.count("treatment_delay_minutes").alias("n_delay"),
        F.count(F.when(F.col("treatment_delay_minutes") > params.DELAY_LIMIT_MINUTES, 1)).alias("b_delay"),
        F.max("_score").alias("max_score"),
        F.count(F.when(measured, 1)).alias("n_rule"),
        F.count(F.when(measured & (pred == (F.col("satisfied") == 1)), 1)).alias("ok_rule"),
    ]
    sm = _complete_months(_site_month(cur, extra), cur)
    g = sm.groupBy("hospital_id").agg(
        *[F.sum(c).alias(c) for c in ("n_wait", "b_wait", "n_delay", "b_delay", "n_rule", "ok_rule")],
        F.max("max_score").alias("max_score"),
        *_drift_counts(),
    )
    drift = (F.col("v3") - F.col("v1")) / 2.0
    return g.select(
        "hospital_id",
        safe_div(F.lit(100.0) * F.col("b_wait"), F.col("n_wait")).alias("wait_breach_pct"),
        safe_div(F.lit(100.0) * F.col("b_delay"), F.col("n_delay")).alias("delay_breach_pct"),
        drift.alias("volume_drift"),
        (F.col("v3") + drift).alias("forecast_next"),
        F.col("max_score").cast("double").alias("max_score"),
        safe_div(F.col("ok_rule").cast("double"), F.col("n_rule")).alias("rule_accuracy"),
    )


def winter_surge_report(visits: DataFrame, staffing: DataFrame) -> DataFrame:
    """Network month by month: volume, acuity-4 cases, satisfaction, burnout, overtime.

    One row per calendar month present in current visits or staffing returns.
    Visits and staffing returns are each summarised to months on their own and
    then joined, so neither multiplies the other; a month missing on one side
    gets zero counts and null means. Staffing counts each distinct return once
    and reads negative overtime as missing.
    """
    cur = current_visits(visits)
    v = cur.groupBy(F.year("arrival_ts").alias("year"), F.month("arrival_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("severity") == 4, 1)).alias("severe_visits"),
        F.avg("satisfaction").alias("avg_satisfaction"),
    )
    s = staffing.distinct()
    s = s.groupBy("year", "month").agg(
        F.avg(F.col("burnout_index").cast("double")).alias("avg_burnout"),
        F.avg(F.when(F.col("overtime_hours") >= 0, F.col("overtime_hours")).cast("double")).alias("avg_overtime"),
    )
    out = v.join(s, ["year", "month"], "full")
    return out.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce("severe_visits", F.lit(0)).cast("bigint").alias("severe_visits"),
        "avg_satisfaction",
        "avg_burnout",
        "avg_overtime",
    )


def arrival_pattern(visits: DataFrame) -> DataFrame:
    """Per site, current visits by weekday (1 = Monday) and hour of arrival (UTC).

    For rosters: arrivals, their share of the site's visits, mean wait and
    delay, and the share of waits over the limit in each weekday-hour slot.
    The slot aggregate comes first; the site share is a window over at most
    168 slot rows per site.
    """
    cur = clean_current_visits(visits)
    slots = cur.groupBy(
        "hospital_id",
        (F.weekday("arrival_ts") + 1).cast("int").alias("weekday"),
        F.hour("arrival_ts").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("wait_time_minutes").alias("avg_wait_minutes"),
        F.avg("treatment_delay_minutes").alias("avg_delay_minutes"),
        breach_pct("wait_time_minutes", params.WAIT_LIMIT_MINUTES).alias("wait_breach_pct"),
    )
    site_total = F.sum("visits").over(Window.partitionBy("hospital_id"))
    return slots.select(
        "hospital_id",
        "weekday",
        "hour",
        F.col("visits").cast("bigint").alias("visits"),
        (F.col("visits") / site_total).alias("share_of_site"),
        "avg_wait_minutes",
        "avg_delay_minutes",
        "wait_breach_pct",
    )


def kpi_breakpoint(visits: DataFrame, least_months: int = 3) -> DataFrame:
    """The month that best splits each site's monthly wait, delay, satisfaction and mortality into a before and an after.

    ``explained`` is the part of the series' variation that the split accounts
    for. Both parts have at least ``least_months`` months; incomplete months and
    series without variation are left out. A series has one row per month, so the
    sums over its parts are short.
    """
    cur = current_visits(visits)
    kpis = {
        "wait": F.avg(non_negative("wait_time_minutes")),
        "delay": F.avg(non_negative("treatment_delay_minutes")),
        "satisfaction": F.avg(non_negative("satisfaction")),
        "mortality": _mortality(trim_blank("outcome")),
    }
    monthly = _complete_months(_site_month(cur, [v.alias(k) for k, v in kpis.items()]), cur).filter("m <= m3")
    pairs = F.array(*[F.struct(F.lit(k).alias("metric"), F.round(k, 9).alias("value")) for k in kpis])
    series = monthly.select("hospital_id", "m", F.inline(pairs)).filter("value is not null")

    whole = Window.partitionBy("hospital_id", "metric")
    in_order = whole.orderBy("m")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("value")
    splits = series.select(
        "hospital_id",
        "metric",
        "m",
        F.count(value).over(earlier).alias("n1"),
        F.count(value).over(whole).alias("n"),
        F.avg(value).over(earlier).alias("before"),
        F.avg(value).over(whole.orderBy(F.col("m").desc())).alias("after"),
        F.var_pop(value).over(whole).alias("variance"),
        (F.max(value).over(whole) > F.min(value).over(whole)).alias("varies"),
    ).filter(F.col("varies") & (F.col("n1") >= least_months) & (F.col("n") - F.col("n1") >= least_months))
    # Variation between the two parts, as a share of the whole.
    between = F.col("n1") * (F.col("n") - F.col("n1")) / (F.col("n") * F.col("n")) * F.pow(F.col("before") - F.col("after"), 2)
    splits = splits.withColumn("explained", between / F.col("variance"))
    best = F.max_by(F.struct("m", "before", "after", "explained"), F.struct(F.round("explained", 9), -F.col("m")))
    return splits.groupBy("hospital_id", "metric").agg(best.alias("b")).select(
        "hospital_id",
        "metric",
        F.floor(F.col("b.m") / 12).cast("int").alias("year"),
        (F.col("b.m") % 12 + 1).cast("int").alias("month"),
        "b.before",
        "b.after",
        "b.explained",
    )
