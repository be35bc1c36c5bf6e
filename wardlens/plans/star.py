"""Star schema of the network: visit, staffing and finance facts with site, patient and date dimensions.

Facts keep every row. A key without a row in its dimension becomes that of the
dimension's unknown member, so inner joins of facts with dimensions lose nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens import params
from wardlens.functions import died, non_negative, trim_blank
from wardlens.operators.current import current_visits
from wardlens.plans.dimensions import hospital_dimension, patient_dimension, staffing_load

#: Key of each dimension's unknown member.
UNKNOWN = -1

#: Key column of each dimension, and the facts that refer to it.
KEYS = {
    "dim_site": ("hospital_key", ("fact_visit", "fact_staffing", "fact_finance")),
    "dim_patient": ("patient_key", ("fact_visit",)),
    "dim_date": ("date_key", ("fact_visit", "fact_staffing", "fact_finance")),
}


def date_key(day: Column | str) -> Column:
    """A date as the whole number yyyymmdd; the unknown member's key for null."""
    return F.coalesce(F.date_format(day, "yyyyMMdd").cast("int"), F.lit(UNKNOWN))


def _known(facts: DataFrame, members: DataFrame, column: str, key: str) -> DataFrame:
    """``facts`` with ``key``: the value of ``column`` if ``members`` has it, else that of the unknown member.

    Null ids match nobody. A second join key spreads them, which one key alone
    would bring to a single task.
    """
    found = members.select(F.col(column).alias("_member"), F.lit(0).cast("long").alias("_spread")).distinct()
    spread = F.when(F.col(column).isNull(), F.monotonically_increasing_id() + 1).otherwise(F.lit(0))
    joined = facts.withColumn("_row", spread).join(found, (F.col(column) == F.col("_member")) & (F.col("_row") == F.col("_spread")), "left")
    return joined.withColumn(key, F.coalesce("_member", F.lit(UNKNOWN))).drop("_member", "_spread", "_row")


def _by_severity(names: dict[int, str]) -> Column:
    table = F.create_map(*[F.lit(x) for item in names.items() for x in item])
    return F.coalesce(F.try_element_at(table, F.col("severity")), F.lit("Unknown"))


def visit_fact(
    visits: DataFrame,
    hospital: DataFrame,
    patients: DataFrame,
    labels: dict[int, str] = params.SEVERITY_LABELS,
    buckets: dict[int, str] = params.SEVERITY_BUCKETS,
) -> DataFrame:
    """One row per current visit with its keys, severity label and bucket, minutes and outcome."""
    keyed = _known(_known(current_visits(visits), hospital, "hospital_id", "hospital_key"), patients, "patient_id", "patient_key")
    return keyed.select(
        "visit_id",
        "hospital_key",
        "patient_key",
        date_key("arrival_ts").alias("date_key"),
        _by_severity(labels).alias("severity_label"),
        _by_severity(buckets).alias("severity_bucket"),
        "icu_flag",
        "emergency_flag",
        non_negative("wait_time_minutes").alias("wait_minutes"),
        non_negative("treatment_delay_minutes").alias("delay_minutes"),
        "satisfaction",
        died(trim_blank("outcome")).cast("int").alias("died"),
        "complaint_flag",
    )


def _monthly(rows: DataFrame, hospital: DataFrame) -> DataFrame:
    """Site-month rows with the keys of their site and of the month's first day."""
    keyed = _known(rows, hospital, "hospital_id", "hospital_key").withColumn("date_key", date_key(F.make_date("year", "month", F.lit(1))))
    rest = [c for c in rows.columns if c not in ("hospital_id", "year", "month")]
    return keyed.select("hospital_key", "date_key", *rest)


def facts(visits: DataFrame, staffing: DataFrame, financials: DataFrame, hospital: DataFrame, patients: DataFrame) -> dict[str, DataFrame]:
    """The three fact tables: visits, latest staffing per site-month, and finance rows with exact repeats once."""
    return {
        "fact_visit": visit_fact(visits, hospital, patients),
        "fact_staffing": _monthly(staffing_load(staffing), hospital),
        "fact_finance": _monthly(financials.distinct(), hospital),
    }


def dimensions(hospital: DataFrame, patients: DataFrame, dates: DataFrame) -> dict[str, DataFrame]:
    """The dimension tables; ``dates`` has the date_key values that the facts use."""

    def with_unknown(rows: DataFrame, key: str) -> DataFrame:
        labels = {"hospital_name", "name_key", "archetype", "region"}
        member = [F.lit(UNKNOWN) if f.name == key else F.lit("Unknown" if f.name in labels else None) for f in rows.schema]
        unknown = rows.sparkSession.range(1).select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(member, rows.schema)])
        return rows.unionByName(unknown)

    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    span = dates.filter(F.col("date_key") != UNKNOWN).agg(F.min(day).alias("first"), F.max(day).alias("last")).filter("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    calendar = days.select(
        date_key("day").alias("date_key"), "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
        F.month("day").alias("month"), (F.weekday("day") + 1).alias("iso_weekday"),
    )
    return {
        "dim_site": with_unknown(hospital_dimension(hospital).withColumnRenamed("hospital_id", "hospital_key"), "hospital_key"),
        "dim_patient": with_unknown(patient_dimension(patients).withColumnRenamed("patient_id", "patient_key"), "patient_key"),
        "dim_date": with_unknown(calendar, "date_key"),
    }
