"""Patient-flow timing: percentiles, tiers, bottlenecks and service-level breaches.

Door-to-room wait and room-to-treatment delay are read from cleansed current
visits (negative minutes are null). Exact percentiles use Spark's
``percentile`` aggregate, which keeps a value-to-count map per group and
merges partial maps after the shuffle: its size follows the number of
distinct minute values, not the number of visits. Where values are
continuous and the log is very large, the approximate variants use
``percentile_approx`` with a bounded sketch instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens import params
from wardlens.functions import safe_div
from wardlens.operators.current import clean_current_visits
from wardlens.operators.totals import with_totals

STAGES = {"wait": "wait_time_minutes", "delay": "treatment_delay_minutes"}
QUANTILES = [0.5, 0.9, 0.95]


def _stage_rows(agg: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Unpivot per-stage aggregate columns ``<stage>_<field>`` into one row per stage."""
    rows = F.array(
        *[
            F.struct(F.lit(stage).alias("stage"), *[F.col(f"{stage}_{f}").alias(f) for f in fields])
            for stage in STAGES
        ]
    )
    return agg.select(*keys, F.explode(rows).alias("r")).select(*keys, "r.*")


def flow_percentiles(visits: DataFrame) -> DataFrame:
    """Min, median, mean, P90, P95 and max of wait and delay, network-wide and per site."""
    cur = clean_current_visits(visits).select("hospital_id", *STAGES.values())
    aggs = [F.grouping_id().alias("gid")]
    for stage, col in STAGES.items():
        aggs += [
            F.count(col).alias(f"{stage}_n"),
            F.min(col).alias(f"{stage}_min"),
            F.percentile(col, QUANTILES).alias(f"{stage}_p"),
            F.avg(col).alias(f"{stage}_mean"),
            F.max(col).alias(f"{stage}_max"),
        ]
    agg = cur.rollup("hospital_id").agg(*aggs)
    agg = agg.withColumn("hospital_id", F.when(F.col("gid") == 0, F.col("hospital_id")))
    rows = _stage_rows(agg, ["hospital_id"], ["n", "min", "p", "mean", "max"])
    return rows.filter(F.col("n") > 0).select(
        "hospital_id",
        "stage",
        F.col("n").cast("bigint").alias("n"),
        F.col("min").cast("double").alias("min"),
        F.col("p")[0].alias("p50"),
        F.col("mean").alias("mean"),
        F.col("p")[1].alias("p90"),
        F.col("p")[2].alias("p95"),
        F.col("max").cast("double").alias("max"),
    )


def _tier(value: Column, p50: Column, p90: Column, p95: Column) -> Column:
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value <= p50, "Fast")
        .when(value <= p90, "Typical")
        .when(value <= p95, "Slow")
        .otherwise("Critical")
    )


def network_tiers(visits: DataFrame) -> DataFrame:
    """Every current visit placed against network wait and delay percentiles.

    The network percentiles are one global aggregate (partial value-count maps
    merged into one row), broadcast to the per-visit pass, so no visit row is
    ever gathered into a single partition and the log is read once for the
    percentiles and once for the visits.
    """
    cur = clean_current_visits(visits).select("visit_id", "hospital_id", *STAGES.values())
    net = cur.agg(
        F.percentile("wait_time_minutes", QUANTILES).alias("_w"),
        F.percentile("treatment_delay_minutes", QUANTILES).alias("_d"),
    )
    w, d = F.col("_w"), F.col("_d")
    return with_totals(cur, net).select(
        "visit_id",
        "hospital_id",
        "wait_time_minutes",
        "treatment_delay_minutes",
        _tier(F.col("wait_time_minutes"), w[0], w[1], w[2]).alias("wait_tier"),
        _tier(F.col("treatment_delay_minutes"), d[0], d[1], d[2]).alias("delay_tier"),
    )


def bottleneck_ratio(visits: DataFrame) -> DataFrame:
    """Per site, treatment delay against wait by medians and by means."""
    cur = clean_current_visits(visits)
    agg = cur.groupBy("hospital_id").agg(
        F.percentile("wait_time_minutes", 0.5).alias("median_wait"),
        F.percentile("treatment_delay_minutes", 0.5).alias("median_delay"),
        F.avg("wait_time_minutes").alias("mean_wait"),
        F.avg("treatment_delay_minutes").alias("mean_delay"),
    )
    return agg.select(
        "hospital_id",
        "median_wait",
        "median_delay",
        "mean_wait",
        "mean_delay",
        safe_div(F.col("median_delay"), F.col("median_wait")).alias("median_ratio"),
        safe_div(F.col("mean_delay"), F.col("mean_wait")).alias("mean_ratio"),
    )


def breach_pct(col: str, limit: float) -> Column:
    """100 × share of non-null values strictly above the limit; null when none measured."""
    return safe_div(F.lit(100.0) * F.count(F.when(F.col(col) > limit, 1)), F.count(col))


def sla_breach(
    visits: DataFrame,
    wait_limit: float = params.WAIT_LIMIT_MINUTES,
    delay_limit: float = params.DELAY_LIMIT_MINUTES,
) -> DataFrame:
    """Per site, share of visits over the wait and treatment-delay limits."""
    cur = clean_current_visits(visits)
    return cur.groupBy("hospital_id").agg(
        F.count("wait_time_minutes").alias("wait_measured"),
        breach_pct("wait_time_minutes", wait_limit).alias("wait_breach_pct"),
        F.count("treatment_delay_minutes").alias("delay_measured"),
        breach_pct("treatment_delay_minutes", delay_limit).alias("delay_breach_pct"),
    )


def breach_streaks(
    visits: DataFrame,
    wait_limit: float = params.WAIT_LIMIT_MINUTES,
    limit_pct: float = params.BREACH_STREAK_LIMIT_PCT,
) -> DataFrame:
    """Per site, runs of consecutive UTC calendar days whose wait-breach share is over ``limit_pct``.

    A day counts when it has a measured wait and more than ``limit_pct`` percent
    of its measured waits are strictly over ``wait_limit``; a day with no
    measured wait ends a run. Each run gives its first and last day, length,
    measured and breaching visits and pooled breach share.

    Visits are summed to one row per site and day before anything else (a
    partial aggregate, so a hot site is combined map side); the runs are then
    found as gaps and islands over those site-days: ``day - row_number()``
    over a site's over-limit days is constant within a run. The windows run
    per site over at most one row per calendar day.
    """
    cur = clean_current_visits(visits).filter(F.col("wait_time_minutes").isNotNull())
    daily = cur.groupBy("hospital_id", F.to_date("arrival_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("measured"), F.count(F.when(F.col("wait_time_minutes") > wait_limit, 1)).alias("breached")
    )
    over = daily.filter(F.lit(100.0) * F.col("breached") > F.lit(limit_pct) * F.col("measured"))
    by_site = Window.partitionBy("hospital_id").orderBy("day")
    runs = over.withColumn("run", F.date_sub("day", F.row_number().over(by_site).cast("int")))
    streaks = runs.groupBy("hospital_id", "run").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("measured").alias("measured"),
        F.sum("breached").alias("breached"),
    )
    return streaks.select(
        "hospital_id",
        "start_date",
        "end_date",
        F.col("days").cast("int").alias("days"),
        F.col("measured").cast("bigint").alias("measured"),
        F.col("breached").cast("bigint").alias("breached"),
        (F.lit(100.0) * F.col("breached") / F.col("measured")).alias("breach_pct"),
    )


def volume_vs_breach(
    visits: DataFrame, reference_site: int | None = None, wait_limit: float = params.WAIT_LIMIT_MINUTES
) -> DataFrame:
    """Per site, volume and wait-breach rate as multiples of a reference site's.

    The reference defaults to the site with fewest visits (lowest id on ties).
    It is one row, picked by an aggregate over the sites and attached to all.
    """
    sites = clean_current_visits(visits).groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("visits"), breach_pct("wait_time_minutes", wait_limit).alias("wait_breach_pct")
    )
    site = F.struct("visits", "hospital_id", "wait_breach_pct")
    chosen = F.min(site) if reference_site is None else F.max(F.when(F.col("hospital_id") == reference_site, site))
    sites = with_totals(sites, sites.agg(chosen.alias("_ref")))
    return sites.select(
        "hospital_id",
        "visits",
        "wait_breach_pct",
        safe_div(F.col("visits").cast("double"), F.col("_ref.visits")).alias("volume_ratio"),
        safe_div(F.col("wait_breach_pct"), F.col("_ref.wait_breach_pct")).alias("breach_ratio"),
    )


def four_hour_compliance(
    visits: DataFrame,
    limit_minutes: float = params.FOUR_HOUR_LIMIT_MINUTES,
    target_pct: float = params.FOUR_HOUR_TARGET_PCT,
) -> DataFrame:
    """Per site, share of measured visits treated within four hours of arrival."""
    cur = clean_current_visits(visits).filter(
        F.col("wait_time_minutes").isNotNull() & F.col("treatment_delay_minutes").isNotNull()
    )
    total = F.col("wait_time_minutes") + F.col("treatment_delay_minutes")
    agg = cur.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("measured"), F.count(F.when(total <= limit_minutes, 1)).alias("within_limit")
    )
    pct = F.lit(100.0) * F.col("within_limit") / F.col("measured")
    return agg.select("hospital_id", "measured", "within_limit", pct.alias("compliance_pct"),
                      (pct >= target_pct).alias("meets_target"))


def flow_percentiles_approx(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate P50, P90, P95 of wait and delay per site, with exact counts.

    ``percentile_approx`` keeps a fixed-size sketch per group (rank error at
    most 1/accuracy of n) and returns values present in the data.
    """
    cur = clean_current_visits(visits)
    aggs = []
    for stage, col in STAGES.items():
        aggs += [
            F.count(col).alias(f"{stage}_n"),
            F.percentile_approx(col, QUANTILES, accuracy).alias(f"{stage}_p"),
        ]
    rows = _stage_rows(cur.groupBy("hospital_id").agg(*aggs), ["hospital_id"], ["n", "p"])
    return rows.filter(F.col("n") > 0).select(
        "hospital_id",
        "stage",
        F.col("n").cast("bigint").alias("n"),
        F.col("p")[0].alias("p50"),
        F.col("p")[1].alias("p90"),
        F.col("p")[2].alias("p95"),
    )


def length_of_stay(events: DataFrame) -> DataFrame:
    """Per site, whole minutes from a visit's arrival to its discharge in the flow stream.

    A stay runs from the visit's first 'arrived' event to its first
    'discharged' event, at the site of the arrival; visits not (yet)
    discharged, and discharges stamped before the arrival, are left out.
    Redelivered or repeated events cannot change a first time, so the events
    need no dedupe. The per-visit step is a partial aggregate; stays are whole
    minutes, so the per-site percentile state is bounded by the longest stay,
    not by the number of visits.
    """
    arrived = F.col("kind") == "arrived"
    per_visit = events.groupBy("visit_id").agg(
        F.min(F.when(arrived, F.struct("ts", "hospital_id"))).alias("a"),
        F.min(F.when(F.col("kind") == "discharged", F.col("ts"))).alias("discharged"),
    )
    micros = F.unix_micros("discharged") - F.unix_micros(F.col("a.ts"))
    stays = per_visit.filter(F.col("a").isNotNull() & (micros >= 0)).select(
        F.col("a.hospital_id").alias("hospital_id"), F.floor(micros / F.lit(60_000_000)).alias("stay")
    )
    agg = stays.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile("stay", QUANTILES).alias("p"),
        F.avg("stay").alias("mean"),
        F.max("stay").alias("max"),
    )
    return agg.select(
        "hospital_id",
        F.col("stays").cast("bigint").alias("stays"),
        F.col("p")[0].alias("median_stay_minutes"),
        F.col("p")[1].alias("p90_stay_minutes"),
        F.col("p")[2].alias("p95_stay_minutes"),
        F.col("mean").alias("mean_stay_minutes"),
        F.col("max").cast("bigint").alias("max_stay_minutes"),
    )


def hourly_occupancy(events: DataFrame, max_stay_hours: int = params.OCCUPANCY_MAX_STAY_HOURS) -> DataFrame:
    """Per site and UTC hour: arrivals, departures and patients present at the hour's end.

    A visit is present from its first 'arrived' event (at that event's site)
    until it leaves at its 'discharged' event, however late. A visit never
    discharged leaves ``max_stay_hours`` after its arrival, so open visits do
    not pile up. It is
    present at instant t when arrival < t <= leave. Visits without an arrival
    event are not counted.

    Visits reduce to one (site, arrival hour, leave hour) row by a partial
    aggregate on visit_id; those are counted per site and hour. Occupancy is
    the running sum of arrivals minus departures over a site's hours with a
    change: a window per site over at most one row per hour, however many
    visits the site has. The hours up to the site's next change keep the same
    occupancy and are filled in from a sequence, so every hour from the
    site's first arrival to its last departure has a row.
    """
    arrived = (F.col("kind") == "arrived") & F.col("ts").isNotNull()
    per_visit = events.filter(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(
        F.min(F.when(arrived, F.struct("ts", "hospital_id"))).alias("a"),
        F.min(F.when(F.col("kind") == "discharged", F.col("ts"))).alias("discharged"),
    )
    arrival = F.col("a.ts")
    bound = arrival + F.make_dt_interval(F.lit(0), F.lit(max_stay_hours))
    leave = F.when(F.col("discharged") >= arrival, F.col("discharged")).otherwise(bound)
    stays = per_visit.filter(F.col("a").isNotNull()).select(
        F.col("a.hospital_id").alias("hospital_id"),
        F.date_trunc("hour", arrival).alias("arrival_hour"),
        F.date_trunc("hour", leave).alias("leave_hour"),
    )
    moves = stays.select(
        "hospital_id",
        F.explode(
            F.array(
                F.struct(F.col("arrival_hour").alias("hour"), F.lit(1).alias("arr"), F.lit(0).alias("dep")),
                F.struct(F.col("leave_hour").alias("hour"), F.lit(0).alias("arr"), F.lit(1).alias("dep")),
            )
        ).alias("m"),
    )
    per_hour = moves.groupBy("hospital_id", F.col("m.hour").alias("hour")).agg(
        F.sum("m.arr").alias("arr"), F.sum("m.dep").alias("dep")
    )
    by_hour = Window.partitionBy("hospital_id").orderBy("hour")
    upto = by_hour.rowsBetween(Window.unboundedPreceding, 0)
    one_hour = F.make_dt_interval(F.lit(0), F.lit(1))
    runs = per_hour.select(
        "hospital_id",
        "hour",
        "arr",
        "dep",
        (F.sum("arr").over(upto) - F.sum("dep").over(upto)).alias("occ"),
        F.coalesce(F.lead("hour").over(by_hour) - one_hour, F.col("hour")).alias("until"),
    )
    filled = runs.select("*", F.explode(F.sequence("hour", "until", one_hour)).alias("hour_start"))
    first = F.col("hour_start") == F.col("hour")
    return filled.select(
        "hospital_id",
        "hour_start",
        F.when(first, F.col("arr")).otherwise(0).cast("bigint").alias("arrivals"),
        F.when(first, F.col("dep")).otherwise(0).cast("bigint").alias("departures"),
        F.col("occ").cast("bigint").alias("occupancy"),
    )


def left_without_treatment(events: DataFrame, max_stay_hours: int = params.OCCUPANCY_MAX_STAY_HOURS) -> DataFrame:
    """Per site and UTC month of arrival: visits that left before rooming or treatment.

    A visit's arrival is its first 'arrived' event (at that event's site). It
    counts as roomed (treated) when it has a 'roomed' ('treated') event at or
    after the arrival; earlier stamps are ignored, as in the length of stay.
    Visits whose arrival lies within ``max_stay_hours`` of the last event in
    the table are still open and left out, so a late treatment is never
    missed. not_treated_pct = 100 * not_treated / arrivals.

    The per-visit step is one partial aggregate on visit_id keeping only the
    first arrival and the latest rooming and treatment times; the table's
    last event time is a one-row global aggregate attached by broadcast.
    """
    ev = events.filter(F.col("visit_id").isNotNull() & F.col("ts").isNotNull())
    kind = F.col("kind")
    per_visit = ev.groupBy("visit_id").agg(
        F.min(F.when(kind == "arrived", F.struct("ts", "hospital_id"))).alias("a"),
        F.max(F.when(kind == "roomed", F.col("ts"))).alias("roomed"),
        F.max(F.when(kind == "treated", F.col("ts"))).alias("treated"),
    )
    end = ev.agg(F.max("ts").alias("_data_end"))
    closed = with_totals(per_visit.filter(F.col("a").isNotNull()), end).filter(
        F.col("a.ts") + F.make_dt_interval(F.lit(0), F.lit(max_stay_hours)) <= F.col("_data_end")
    )
    arrival = F.col("a.ts")
    monthly = closed.groupBy(
        F.col("a.hospital_id").alias("hospital_id"), F.year(arrival).alias("year"), F.month(arrival).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count(F.when(F.coalesce(F.col("roomed") < arrival, F.lit(True)), 1)).alias("not_roomed"),
        F.count(F.when(F.coalesce(F.col("treated") < arrival, F.lit(True)), 1)).alias("not_treated"),
    )
    return monthly.select(
        "hospital_id",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("arrivals").cast("bigint").alias("arrivals"),
        F.col("not_roomed").cast("bigint").alias("not_roomed"),
        F.col("not_treated").cast("bigint").alias("not_treated"),
        (F.lit(100.0) * F.col("not_treated") / F.col("arrivals")).alias("not_treated_pct"),
    )
