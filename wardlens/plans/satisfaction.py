"""Patient satisfaction: a model that predicts it when treatment begins, and who is dissatisfied although seen on time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens import params
from wardlens.functions import label_or_unknown, valid_severity
from wardlens.operators import logistic
from wardlens.operators.current import current_visits
from wardlens.operators.totals import with_totals

#: What is known when treatment begins. Minutes are capped, since a broken clock says no more than a long wait.
_FEATURES = {
    "wait": "coalesce(least(greatest(wait_time_minutes, 0), 180), 0)",
    "delay": "coalesce(least(greatest(treatment_delay_minutes, 0), 240), 0)",
    "wait_known": "double(coalesce(wait_time_minutes >= 0, false))",
    "delay_known": "double(coalesce(treatment_delay_minutes >= 0, false))",
    "highest_acuity": "double(coalesce(severity = 4, false))",
    "icu": "double(coalesce(icu_flag, 0))",
    "emergency": "double(coalesce(emergency_flag, 0))",
}


def train_satisfaction_model(surveyed: DataFrame, path: str) -> None:
    """Fit a logistic regression of ``satisfied`` on current visits and save it with its feature steps."""
    logistic.train(surveyed, "satisfied", _FEATURES, path)


def score_satisfaction(visits: DataFrame, path: str) -> DataFrame:
    """Each visit with ``probability``, the chance that its patient will be satisfied, by a saved model."""
    return logistic.score(visits, path)


def satisfaction_model(visits: DataFrame, path: str, cut: dt.datetime = params.SATISFACTION_CUT) -> DataFrame:
    """Train on surveyed visits before ``cut`` (UTC), save the model to ``path``, and score the later ones."""
    surveyed = current_visits(visits).filter("satisfied is not null")
    split = F.lit(cut.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    columns = ["visit_id", "satisfied", "wait_time_minutes", "treatment_delay_minutes", "severity", "icu_flag", "emergency_flag"]
    train_satisfaction_model(surveyed.filter(F.col("arrival_ts") < split).select(*columns), path)
    later = surveyed.filter(F.col("arrival_ts") >= split).select(*columns)
    return score_satisfaction(later, path).select("visit_id", "satisfied", "probability")


def satisfaction_gap_profile(
    visits: DataFrame, wait_limit: float = params.WAIT_LIMIT_MINUTES, delay_limit: float = params.DELAY_LIMIT_MINUTES
) -> DataFrame:
    """Share of dissatisfied patients among those seen on time, by site, acuity, priority, outcome and complaint.

    ``lift`` compares the share with that of all patients seen on time. Missing
    and impossible values are reported as Unknown.
    """
    on_time = (
        (F.col("wait_time_minutes") >= 0) & (F.col("wait_time_minutes") < wait_limit)
        & (F.col("treatment_delay_minutes") >= 0) & (F.col("treatment_delay_minutes") < delay_limit)
    )
    values = {
        "site": F.col("hospital_id").cast("string"),
        "severity": valid_severity().cast("string"),
        "priority": label_or_unknown("triage_priority"),
        "outcome": label_or_unknown("outcome"),
        "complaint": F.col("complaint_flag").cast("string"),
    }
    rows = current_visits(visits).filter(on_time & F.col("satisfied").isNotNull())
    pairs = [F.struct(F.lit(a).alias("attribute"), F.coalesce(v, F.lit("Unknown")).alias("value")) for a, v in values.items()]
    rows = rows.select((F.col("satisfied") == 0).cast("long").alias("unhappy"), F.explode(F.array(*pairs)).alias("a"))
    groups = rows.groupBy("a.attribute", "a.value").agg(F.count(F.lit(1)).alias("visits"), F.sum("unhappy").alias("dissatisfied"))
    # Each visit is counted once under every attribute, so one of them gives the totals.
    total = groups.filter("attribute = 'complaint'").agg((F.sum("dissatisfied") / F.sum("visits")).alias("_rate"))
    rate = F.col("dissatisfied") / F.col("visits")
    return with_totals(groups, total).select(
        "attribute", "value", "visits", "dissatisfied", rate.alias("dissatisfied_rate"), F.try_divide(rate, F.col("_rate")).alias("lift")
    )
