"""Patient journeys: 30-day readmission (per site and per chronic condition), cohort retention and frequent attenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens import params
from wardlens.functions import tidy_label
from wardlens.operators.cohort import retention
from wardlens.operators.current import current_visits, latest_rows


def _readmission_days(visits: DataFrame, days: int) -> DataFrame:
    """(patient_id, day, hospital_id) rows of current visits with ``n`` visits and ``readmitted`` (0 or 1).

    A visit's next visit (by arrival time, then visit_id) is 1..days calendar
    days later exactly when the visit is the patient's last of its day and the
    patient has any visit in the following ``days`` days. So visits reduce to
    (patient, day, site) rows with a partial aggregate before the shuffle by
    patient: a patient seen a thousand times holds at most one row per day and
    site, and the window that finds the next visit day runs over those.
    """
    cur = current_visits(visits).filter(F.col("patient_id").isNotNull())
    daily = cur.groupBy("patient_id", F.unix_date(F.to_date("arrival_ts")).alias("day"), "hospital_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("arrival_ts", "visit_id")).alias("last")
    )
    by_day = Window.partitionBy("patient_id").orderBy("day")
    daily = daily.withColumn("day_last", F.max("last").over(by_day.rangeBetween(0, 0))).withColumn(
        "next_day", F.min("day").over(by_day.rangeBetween(1, days))
    )
    readmitted = (F.col("last") == F.col("day_last")) & F.col("next_day").isNotNull()
    return daily.select("patient_id", "day", "hospital_id", "n", F.when(readmitted, 1).otherwise(0).alias("readmitted"))


def _rates(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        key,
        F.col("visits").cast("bigint").alias("visits"),
        F.col("readmissions").cast("bigint").alias("readmissions"),
        (F.col("readmissions") / F.col("visits")).alias("readmission_rate"),
    )


def readmission_30d(visits: DataFrame, days: int = params.READMISSION_DAYS) -> DataFrame:
    """Per site of the earlier visit, share of visits followed by the same patient's next visit 1..days later."""
    per_site = _readmission_days(visits, days).groupBy("hospital_id").agg(
        F.sum("n").alias("visits"), F.sum("readmitted").alias("readmissions")
    )
    return _rates(per_site, "hospital_id")


def readmission_by_chronic_condition(
    visits: DataFrame, patients: DataFrame, days: int = params.READMISSION_DAYS
) -> DataFrame:
    """Readmission rate (as in ``readmission_30d``) per chronic condition of the patient register.

    The condition label is the register's chronic_condition trimmed; null or
    blank is 'none', and a patient missing from the register is
    'unregistered' (a patient registered twice takes the latest registration). Visits are first summed to one row per patient, so the
    join with the register meets one row per patient on each side (a shuffle
    join on patient_id, or a broadcast only when Spark measures the register
    as small), and the final grouping runs over those rows.
    """
    per_patient = _readmission_days(visits, days).groupBy("patient_id").agg(
        F.sum("n").alias("visits"), F.sum("readmitted").alias("readmissions")
    )
    label = F.coalesce(F.nullif(F.trim("chronic_condition"), F.lit("")), F.lit("none"))
    register = latest_rows(patients.filter(F.col("patient_id").isNotNull()), "patient_id", "registered_at").select(
        "patient_id", label.alias("condition")
    )
    joined = per_patient.join(register, "patient_id", "left").select(
        F.coalesce("condition", F.lit("unregistered")).alias("chronic_condition"), "visits", "readmissions"
    )
    per_condition = joined.groupBy("chronic_condition").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("visits").alias("visits"), F.sum("readmissions").alias("readmissions")
    )
    return per_condition.select(
        "chronic_condition",
        F.col("patients").cast("bigint").alias("patients"),
        F.col("visits").cast("bigint").alias("visits"),
        F.col("readmissions").cast("bigint").alias("readmissions"),
        (F.col("readmissions") / F.col("visits")).alias("readmission_rate"),
    )


def cohort_retention(visits: DataFrame, max_offset: int = params.RETENTION_MAX_OFFSET) -> DataFrame:
    """Monthly cohorts by first visit month and the share visiting 0..3 months later."""
    return retention(current_visits(visits), [], max_offset)


def retention_by_facility(visits: DataFrame, max_offset: int = params.RETENTION_MAX_OFFSET) -> DataFrame:
    """Cohort retention per site: first visit month at that site, return visits there."""
    return retention(current_visits(visits), ["hospital_id"], max_offset)


def frequent_attenders(
    visits: DataFrame, patients: DataFrame, min_visits: int = params.FREQUENT_ATTENDER_MIN_VISITS
) -> DataFrame:
    """Patients with at least ``min_visits`` current visits, with sites, span and chronic condition.

    Counting distinct sites goes through a (patient, site) aggregate first, so
    no per-patient set is ever collected.
    """
    cur = current_visits(visits).filter(F.col("patient_id").isNotNull())
    ps = cur.groupBy("patient_id", "hospital_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last")
    )
    per_patient = ps.groupBy("patient_id").agg(
        F.sum("n").alias("visits"),
        F.count(F.lit(1)).alias("sites"),
        F.min("first").alias("first_visit"),
        F.max("last").alias("last_visit"),
    )
    frequent = per_patient.filter(F.col("visits") >= min_visits)
    chronic = patients.select("patient_id", "chronic_condition").dropDuplicates(["patient_id"])
    return frequent.join(chronic, "patient_id", "left").select(
        "patient_id",
        F.col("visits").cast("bigint").alias("visits"),
        F.col("sites").cast("bigint").alias("sites"),
        "first_visit",
        "last_visit",
        "chronic_condition",
    )


def chronic_risk_transitions(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """How often, how soon and how badly patients move between chronic-risk bands, per chronic condition.

    A transition leads from one visit with a band to the patient's next one;
    staying in a band is one too. Probabilities add up to 1 per condition and
    first band.
    """
    banded = current_visits(visits).filter("patient_id is not null").withColumn("band", tidy_label("chronic_risk")).filter("band is not null")
    journey = Window.partitionBy("patient_id").orderBy("arrival_ts", "visit_id")
    after = F.lead(F.struct("band", "arrival_ts", "icu_flag")).over(journey)
    moves = banded.select("patient_id", F.col("band").alias("from_band"), F.to_date("arrival_ts").alias("day"), after.alias("next"))
    moves = moves.filter("next is not null").select(
        "patient_id",
        "from_band",
        F.col("next.band").alias("to_band"),
        F.datediff(F.to_date("next.arrival_ts"), "day").alias("days"),
        (F.col("next.icu_flag") == 1).cast("double").alias("icu"),
    )
    register = patients.select("patient_id", F.coalesce("chronic_condition", F.lit("None")).alias("chronic_condition"))
    groups = moves.join(register, "patient_id", "left").groupBy(
        F.coalesce("chronic_condition", F.lit("Unregistered")).alias("chronic_condition"), "from_band", "to_band"
    )
    counts = groups.agg(
        F.count(F.lit(1)).alias("transitions"), F.percentile("days", F.lit(0.5)).alias("median_days"), F.avg("icu").alias("next_icu_rate")
    )
    leaving = F.sum("transitions").over(Window.partitionBy("chronic_condition", "from_band"))
    return counts.select(
        "chronic_condition", "from_band", "to_band", "transitions", (F.col("transitions") / leaving).alias("probability"), "median_days", "next_icu_rate"
    )
