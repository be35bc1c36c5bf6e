"""How the visit log changed after its first load, and whether the flow stream agrees with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens import params
from wardlens.functions import died, non_negative, trim_blank
from wardlens.operators.current import current_visits
from wardlens.operators.totals import with_totals
from wardlens.streaming.flow import minutes_between, visit_times


def visit_change_log(visits: DataFrame) -> DataFrame:
    """One row per changed field of each later version of a visit, with its value before and after.

    Versions are the rows of a visit in load order; rows loaded at the same
    time are copies. Values are compared exactly, and null differs from any
    value. The log crosses the network once, by visit.
    """
    fields = [c for c in visits.columns if c not in ("visit_id", "loaded_at")]
    by_load = Window.partitionBy("visit_id").orderBy("loaded_at")
    versions = visits.select("visit_id", "loaded_at", F.struct(*fields).alias("now"))
    versions = versions.select(
        "*", F.dense_rank().over(by_load).alias("version"), F.lag("now").over(by_load).alias("before")
    ).filter("version > 1 and before is not null")
    changes = [
        F.when(
            ~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")),
            F.struct(
                F.lit(c).alias("changed_column"),
                F.col(f"before.{c}").cast("string").alias("old_value"),
                F.col(f"now.{c}").cast("string").alias("new_value"),
            ),
        )
        for c in fields
    ]
    rows = versions.select("visit_id", "version", F.col("loaded_at").alias("changed_at"), F.explode(F.array_compact(F.array(*changes))).alias("c"))
    return rows.select("visit_id", F.col("version").cast("int").alias("version"), "c.changed_column", "changed_at", "c.old_value", "c.new_value")


def kpi_restatement(visits: DataFrame, report_delay: str = params.REPORT_DELAY) -> DataFrame:
    """Monthly visits, mean treatment delay and mortality per site: as first reported, and now.

    The first report of a month knows the rows loaded by its end plus
    ``report_delay``. A row stands in it if it was loaded by then and the
    visit's next version was not; it stands in the present view if there is no
    next version. So one pass over each visit's versions serves both views.
    """
    month = F.date_trunc("month", "arrival_ts")
    reported = F.add_months(month, 1).cast("timestamp") + F.expr(f"INTERVAL {report_delay}")
    later = F.lead("loaded_at").over(Window.partitionBy("visit_id").orderBy("loaded_at"))
    rows = visits.select(
        "hospital_id",
        F.year(month).alias("year"),
        F.month(month).alias("month"),
        ((F.col("loaded_at") <= reported) & (later.isNull() | (later > reported))).alias("first"),
        later.isNull().alias("now"),
        non_negative("treatment_delay_minutes").alias("delay"),
        died(trim_blank("outcome")).cast("double").alias("died"),
    ).filter("first or now")
    view = lambda v, agg, c: agg(F.when(F.col(v), c))
    return rows.groupBy("hospital_id", "year", "month").agg(
        *[view(v, F.count, F.lit(1)).alias(f"{v}_visits") for v in ("first", "now")],
        *[view(v, F.avg, F.col("delay")).alias(f"{v}_avg_delay") for v in ("first", "now")],
        *[view(v, F.avg, F.col("died")).alias(f"{v}_mortality") for v in ("first", "now")],
    )


def flow_log_reconciliation(visits: DataFrame, flow_events: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Per site and day: visits in the log and the stream or only one of them, and times that disagree.

    A visit belongs to its site and day in the log, else to those of its first
    event. Only days from the stream's first on are compared. Minutes differ if
    they are more than ``tolerance`` apart.
    """
    log = current_visits(visits).select(
        "visit_id",
        F.struct(F.col("hospital_id"), F.to_date("arrival_ts").alias("day")).alias("log"),
        non_negative("wait_time_minutes").alias("wait"),
        non_negative("treatment_delay_minutes").alias("delay"),
    )
    first = flow_events.groupBy("visit_id").agg(F.min(F.struct("ts", "event_id", "hospital_id")).alias("e"))
    stream = visit_times(flow_events).join(first, "visit_id").select(
        "visit_id",
        F.struct(F.col("e.hospital_id").alias("hospital_id"), F.to_date("e.ts").alias("day")).alias("stream"),
        minutes_between("arrived.ts", "roomed.ts").alias("stream_wait"),
        minutes_between("roomed.ts", "treated.ts").alias("stream_delay"),
    )
    both = log.join(stream, "visit_id", "full").select("*", F.coalesce("log", "stream").alias("at"))
    begin = flow_events.agg(F.to_date(F.min("ts")).alias("begin"))
    both = with_totals(both, begin).filter(F.col("at.day") >= F.col("begin"))
    matched = F.col("log").isNotNull() & F.col("stream").isNotNull()
    number = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    times = []
    for name in ("wait", "delay"):
        gap = F.abs(F.col(f"stream_{name}") - F.col(name))
        times += [number(matched & gap.isNotNull(), f"{name}_compared"), number(matched & (gap > tolerance), f"{name}_differs")]
    return both.groupBy("at.hospital_id", "at.day").agg(
        number(matched, "in_both"), number(F.col("stream").isNull(), "log_only"), number(F.col("log").isNull(), "stream_only"), *times
    )
