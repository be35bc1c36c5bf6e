"""Deaths and readmissions: case mix, validity of the risk score, and who will return within 30 days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens import params
from wardlens.functions import died, risk_score, round_half_up, safe_div, tidy_label, trim_blank
from wardlens.operators import logistic
from wardlens.operators.current import current_visits, latest_rows
from wardlens.operators.totals import with_totals


def _with_known_outcome(visits: DataFrame) -> DataFrame:
    """Current visits of valid acuity and known outcome, with ``death`` (0 or 1)."""
    rows = current_visits(visits).withColumn("death", died(trim_blank("outcome")).cast("long"))
    return rows.filter(F.col("severity").between(1, 4) & F.col("death").isNotNull())


def case_mix_mortality(visits: DataFrame, spreads: float = params.MORTALITY_SPREADS) -> DataFrame:
    """Observed deaths per site against those expected from the network's risk at equal acuity, ICU and emergency status.

    ``ratio_sd`` is the spread of the ratio that chance alone gives; a site stands
    out when its ratio is more than ``spreads`` of them away from 1.
    """
    case = ["severity", "icu_flag", "emergency_flag"]
    cells = _with_known_outcome(visits).groupBy("hospital_id", *case).agg(F.count(F.lit(1)).alias("n"), F.sum("death").alias("died"))
    risks = cells.groupBy(*case).agg((F.sum("died") / F.sum("n")).alias("risk"))
    sites = cells.join(risks, case).groupBy("hospital_id").agg(
        F.sum("n").alias("visits"),
        F.sum("died").alias("deaths"),
        F.sum(F.col("n") * F.col("risk")).alias("expected_deaths"),
        F.sum(F.col("n") * F.col("risk") * (1 - F.col("risk"))).alias("variance"),
    )
    ratio, spread = F.col("ratio"), spreads * F.col("ratio_sd")
    band = F.when(ratio > 1 + spread, "higher than expected").when(ratio < 1 - spread, "lower than expected").otherwise("as expected")
    return sites.select(
        "hospital_id",
        "visits",
        "deaths",
        "expected_deaths",
        safe_div("deaths", "expected_deaths").alias("ratio"),
        safe_div(F.sqrt("variance"), "expected_deaths").alias("ratio_sd"),
    ).withColumn("band", band)


def _pairs_won(by: str) -> Column:
    """(death, survivor) pairs in which the death has the higher ``by``, equal values counting half."""
    below = F.coalesce(F.sum("survivors").over(Window.orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return F.col("deaths").cast("double") * (below + F.col("survivors") / 2)


def risk_score_validation(visits: DataFrame, **weights) -> DataFrame:
    """Hits and false alarms of the mortality risk score at every possible alarm limit, next to acuity alone.

    Visits are counted per score and acuity first. The score takes few values (one
    per combination of acuity, flags and delay), so the ordered sums run over a
    handful of rows.
    """
    counts = [F.sum("deaths").alias("deaths"), F.sum("survivors").alias("survivors")]
    cells = _with_known_outcome(visits).groupBy(round_half_up(risk_score(**weights), 1).alias("score"), "severity").agg(
        F.sum("death").alias("deaths"), F.sum(1 - F.col("death")).alias("survivors")
    )

    def separation(by: str) -> DataFrame:
        won = cells.groupBy(by).agg(*counts).withColumn("won", _pairs_won(by))
        pairs = F.sum("deaths").cast("double") * F.sum("survivors")
        return won.agg(safe_div(F.sum("won"), pairs).alias(f"{by}_auc"), *[F.sum(c).alias(f"all_{c}") for c in ("deaths", "survivors")])

    scores = with_totals(cells.groupBy("score").agg(*counts), separation("score"))
    scores = with_totals(scores, separation("severity").select("severity_auc"))
    at_least = Window.orderBy(F.col("score").desc())
    flagged_deaths, false_alarms = F.sum("deaths").over(at_least), F.sum("survivors").over(at_least)
    return scores.select(
        "score",
        (flagged_deaths + false_alarms).alias("flagged"),
        flagged_deaths.alias("flagged_deaths"),
        safe_div(flagged_deaths, "all_deaths").alias("sensitivity"),
        safe_div(F.col("all_survivors") - false_alarms, "all_survivors").alias("specificity"),
        safe_div(flagged_deaths, flagged_deaths + false_alarms).alias("precision"),
        "score_auc",
        "severity_auc",
    )


#: Visits a day over the last quarter, and the part of the day that is left after the arrival.
_DAILY = "((before_90 + 0.5) / 100)"
_REST_OF_DAY = "(1 - (hour(arrival_ts) * 60 + minute(arrival_ts)) / 1440)"

#: What is known at discharge: the patient's earlier visits, register entry and this visit.
#: Patients who come several times a day mostly return on the same day, which is no readmission.
_RETURN_FEATURES = {
    "not_today": f"exp(-{_DAILY} * {_REST_OF_DAY})",
    "later_this_month": f"exp(-{_DAILY} * {_REST_OF_DAY}) * (1 - exp(-30 * {_DAILY}))",
    "last_month": "ln(1 + before_30)",
    "last_quarter": "ln(1 + before_90)",
    "last_year": "ln(1 + before_365)",
    "recency": "exp(-coalesce(day - previous_day, 1000) / 30)",
    "chronic": "coalesce(chronic, 0)",
    "registered": "chronic is not null",
    "age": "coalesce(least(greatest(age, 0), 110), 45) / 100",
    "high_risk": "coalesce(band = 'High', false)",
    "low_risk": "coalesce(band = 'Low', false)",
    "acuity": "coalesce(severity, 0)",
    "icu": "coalesce(icu_flag, 0)",
}


def visits_with_history(visits: DataFrame, patients: DataFrame, days: int = params.READMISSION_DAYS) -> DataFrame:
    """Current visits of known patients with their history up to the day before, and ``readmitted``.

    ``readmitted`` is 1 if the patient's next visit comes 1 to ``days`` calendar
    days later, and null where the log ends too early to tell. History is counted
    over one row per patient and day, so a patient who comes very often costs no
    more than one row a day.
    """
    moment = F.struct("arrival_ts", "visit_id")
    current = current_visits(visits).withColumn("day", F.unix_date(F.to_date("arrival_ts")))
    rows = current.filter("patient_id is not null").select(
        "visit_id", "patient_id", "hospital_id", "arrival_ts", "day", "icu_flag",
        F.when(F.col("severity").between(1, 4), F.col("severity")).alias("severity"), tidy_label("chronic_risk").alias("band"),
    )
    journey = Window.partitionBy("patient_id").orderBy("day")
    seen = lambda span: F.coalesce(F.sum("n").over(journey.rangeBetween(-span, -1)), F.lit(0)).alias(f"before_{span}")
    daily = rows.groupBy("patient_id", "day").agg(F.count(F.lit(1)).alias("n"), F.max(moment).alias("last"))
    daily = daily.select(
        "patient_id", "day", "last", seen(30), seen(90), seen(365),
        F.lag("day").over(journey).alias("previous_day"), F.lead("day").over(journey).alias("next_day"),
    )
    register = latest_rows(patients.filter("patient_id is not null"), "patient_id", "registered_at").select(
        "patient_id", "birth_date", trim_blank("chronic_condition").isNotNull().cast("int").alias("chronic")
    )
    returns = (moment == F.col("last")) & F.coalesce(F.col("next_day") - F.col("day") <= days, F.lit(False))
    joined = with_totals(rows.join(daily, ["patient_id", "day"]).join(register, "patient_id", "left"), current.agg(F.max("day").alias("log_end")))
    return joined.withColumn("readmitted", F.when(F.col("log_end") - F.col("day") >= days, returns.cast("int"))).withColumn(
        "age", (F.col("day") - F.unix_date("birth_date")) / 365.25
    ).drop("last", "next_day", "log_end", "birth_date")


def readmission_model(
    spark: SparkSession, visits: DataFrame, patients: DataFrame, out_dir: str, cut: dt.datetime = params.READMISSION_CUT
) -> DataFrame:
    """Train on visits before ``cut`` (UTC) whose following 30 days end before it, and score the visits from ``cut`` on.

    Writes ``history`` (visits with their features) and ``model`` under ``out_dir``.
    """
    visits_with_history(visits, patients).write.mode("overwrite").parquet(f"{out_dir}/history")
    history = spark.read.parquet(f"{out_dir}/history")
    last_day = (cut.date() - dt.date(1970, 1, 1)).days - params.READMISSION_DAYS - 1
    logistic.train(history.filter((F.col("day") <= last_day) & F.col("readmitted").isNotNull()), "readmitted", _RETURN_FEATURES, f"{out_dir}/model")
    later = history.filter(F.col("arrival_ts") >= F.lit(cut.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp"))
    return logistic.score(later, f"{out_dir}/model").select("visit_id", "patient_id", "hospital_id", "readmitted", "probability")
