"""Current version of keyed rows, and the cleansed visit table built on it.

The visit log is loaded in batches; a correction arrives as a new row with the
same visit_id and a later loaded_at, and exact copies repeat. The current
table keeps, per key, the row with the latest load time. The plan is one hash
shuffle on the key; Spark's partial window-group limit keeps only the newest
row per key on the map side before that shuffle, so copies and superseded
versions never cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions import non_negative, tidy_label, valid_severity

VISIT_COLUMNS = [
    "visit_id",
    "patient_id",
    "hospital_id",
    "arrival_ts",
    "severity",
    "triage_priority",
    "icu_flag",
    "emergency_flag",
    "wait_time_minutes",
    "treatment_delay_minutes",
    "triage_note",
    "satisfaction",
    "satisfied",
    "outcome",
    "chronic_risk",
    "complaint_flag",
    "loaded_at",
]


def latest_rows(df: DataFrame, keys: str | list[str], order_col: str, earliest: bool = False) -> DataFrame:
    """One row per key: the row with the latest (or earliest) ``order_col``.

    Rows tying on key and order column must be copies of each other; any one
    is kept.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = F.col(order_col).asc_nulls_last() if earliest else F.col(order_col).desc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_version", F.row_number().over(w)).filter(F.col("_version") == 1).drop("_version")


def current_visits(visits: DataFrame) -> DataFrame:
    """Per visit_id the row with the latest loaded_at; raw values unchanged."""
    return latest_rows(visits, "visit_id", "loaded_at")


def cleanse(current: DataFrame) -> DataFrame:
    """Null impossible values and tidy labels of current visit rows.

    Acuity outside 1..4 and negative minutes become null (large minutes stay);
    triage_priority and outcome are trimmed and put in title case.
    """
    return current.select(
        *[
            valid_severity("severity").alias("severity")
            if c == "severity"
            else non_negative(c).alias(c)
            if c in ("wait_time_minutes", "treatment_delay_minutes")
            else tidy_label(c).alias(c)
            if c in ("triage_priority", "outcome")
            else F.col(c)
            for c in current.columns
        ]
    )


def clean_current_visits(visits: DataFrame) -> DataFrame:
    """Current visits with impossible values nulled and labels tidied."""
    return cleanse(current_visits(visits))
