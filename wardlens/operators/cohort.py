"""Cohort retention over distinct (entity, month) activity.

Visits are reduced to one row per (keys, patient) holding the set of months
the patient was active, with a partial aggregate: each map task merges a
patient's visits into a set bounded by the months of the log, so a patient
who visits very often costs no more than one who visits monthly, and the
visit log crosses the network once. The cohort month is the set's minimum;
one aggregate by (keys, cohort) then counts the cohort and, for each offset
0..max_offset, the patients whose set holds cohort + offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions import month_index


def retention(
    visits: DataFrame, keys: list[str], max_offset: int, ts: str = "arrival_ts", patient: str = "patient_id"
) -> DataFrame:
    """Cohort size, active patients and retention % per (keys, cohort month, offset 0..max_offset)."""
    months = (
        visits.filter(F.col(patient).isNotNull())
        .groupBy(*keys, patient)
        .agg(F.collect_set(month_index(ts)).alias("months"))
        .select(*keys, F.array_min("months").alias("cohort"), "months")
        .filter(F.col("cohort").isNotNull())
    )
    offsets = range(max_offset + 1)
    per_cohort = months.groupBy(*keys, "cohort").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.count(F.when(F.array_contains("months", F.col("cohort") + k), 1)).alias(f"active_{k}") for k in offsets],
    )
    cells = F.array(*[F.struct(F.lit(k).alias("offset"), F.col(f"active_{k}").alias("n")) for k in offsets])
    out = per_cohort.select(*keys, "cohort", "cohort_size", F.explode(cells).alias("c"))
    active_n = F.col("c.n").cast("bigint")
    return out.select(
        *keys,
        F.expr("cohort div 12").cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("c.offset").cast("int").alias("month_offset"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        active_n.alias("active_patients"),
        (F.lit(100.0) * active_n / F.col("cohort_size")).alias("retention_pct"),
    )
