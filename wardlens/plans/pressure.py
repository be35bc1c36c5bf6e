"""Pressure on the emergency departments: crowding, burnout, and staff for the next winter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens import params
from wardlens.functions import died, month_index, non_negative, safe_div, trim_blank
from wardlens.operators.current import current_visits
from wardlens.operators.totals import with_totals
from wardlens.plans.network import recent_volumes


def crowding_effect(
    visits: DataFrame,
    span_minutes: int = 60,
    slice_minutes: int = params.CROWDING_SLICE_MINUTES,
    wait_limit: float = params.WAIT_LIMIT_MINUTES,
    delay_limit: float = params.DELAY_LIMIT_MINUTES,
) -> DataFrame:
    """Waits, delays and breaches per site and number of other patients who arrived in the hour up to each arrival.

    A site's visits are cut into time slices, each of which also sees the hour
    before it. So a very large site is counted in many tasks, and every visit
    within exactly one.
    """
    at = F.unix_micros("arrival_ts")
    span, size = span_minutes * 60_000_000, slice_minutes * 60_000_000
    slice_of = lambda t: F.floor(t / F.lit(size))
    current = current_visits(visits).select(
        "hospital_id",
        at.alias("at"),
        non_negative("wait_time_minutes").alias("wait"),
        non_negative("treatment_delay_minutes").alias("delay"),
    )
    seen = current.withColumn("slice", F.explode(F.sequence(slice_of(F.col("at")), slice_of(F.col("at") + span))))
    before = Window.partitionBy("hospital_id", "slice").orderBy("at").rangeBetween(-span, 0)
    counted = seen.withColumn("crowd", F.count(F.lit(1)).over(before) - 1).filter(F.col("slice") == slice_of(F.col("at")))
    breach = lambda c, limit: F.lit(100.0) * F.avg(F.when(F.col(c).isNotNull(), (F.col(c) > limit).cast("double")))
    return counted.groupBy("hospital_id", "crowd").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("wait").alias("avg_wait"),
        F.avg("delay").alias("avg_delay"),
        breach("wait", wait_limit).alias("wait_breach_pct"),
        breach("delay", delay_limit).alias("delay_breach_pct"),
    )


CASCADE_MEASURES = ("wait", "delay", "satisfaction", "mortality", "readmission")


def burnout_cascade(staffing: DataFrame, visits: DataFrame, financials: DataFrame, max_lag: int = 3) -> DataFrame:
    """Correlation of a site's burnout with its waits, delays, satisfaction, mortality and readmissions, 0 to ``max_lag`` months later.

    All inputs are reduced to site-months first. Every measure and lag has a
    row; the correlation is null with fewer than two pairs or without variation.
    """
    month = (F.col("year") * 12 + F.col("month") - 1).alias("m")
    burnout = staffing.distinct().groupBy("hospital_id", month).agg(F.avg(F.col("burnout_index").cast("double")).alias("burnout"))
    care = current_visits(visits).groupBy("hospital_id", month_index("arrival_ts").alias("m")).agg(
        F.avg(non_negative("wait_time_minutes")).alias("wait"),
        F.avg(non_negative("treatment_delay_minutes")).alias("delay"),
        F.avg("satisfaction").alias("satisfaction"),
        F.avg(died(trim_blank("outcome")).cast("double")).alias("mortality"),
    )
    returns = financials.filter("month is not null").groupBy("hospital_id", month).agg(F.avg(F.col("readmission_rate").cast("double")).alias("readmission"))
    lags = burnout.filter("burnout is not null").select(
        "hospital_id", "burnout", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"), "m"
    )
    pairs = lags.withColumn("m", F.col("m") + F.col("lag")).join(care.join(returns, ["hospital_id", "m"], "full"), ["hospital_id", "m"])

    def correlated(measure: str, lag: int):
        x = F.when((F.col("lag") == lag) & F.col(measure).isNotNull(), F.col("burnout"))
        y = F.when(F.col("lag") == lag, F.col(measure))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.struct(F.lit(measure).alias("measure"), F.lit(lag).alias("lag"), F.count(x).alias("n"), F.when(varies, F.corr(x, y)).alias("correlation"))

    every = F.array(*[correlated(measure, lag) for measure in CASCADE_MEASURES for lag in range(max_lag + 1)])
    return pairs.agg(every.alias("r")).select(F.inline("r"))


def surge_staffing_plan(visits: DataFrame, staffing: DataFrame) -> DataFrame:
    """Each site's expected visits in the twelve months after the last complete one, and the staff they need.

    Last year's visits of the same month are carried on by the growth of the
    latest three months over a year ago; visits per head are those of the latest
    twelve months. Staff beyond the latest headcount is the extra need.
    """
    current = current_visits(visits).select("hospital_id", F.to_date("arrival_ts").alias("day"))
    counts = current.groupBy("hospital_id", month_index("day").alias("m")).agg(F.count(F.lit(1)).alias("visits"), F.max("day").alias("day"))
    complete = F.when(F.last_day(F.max("day")) == F.max("day"), 0).otherwise(1)
    last = counts.agg((month_index(F.max("day")) - complete).alias("last"))

    monthly = staffing.groupBy("hospital_id", (F.col("year") * 12 + F.col("month") - 1).alias("m")).agg(
        F.max(F.struct("submitted_at", "headcount")).getField("headcount").alias("headcount")
    )
    latest_year = F.col("m").between(F.col("last") - 11, F.col("last"))
    heads = with_totals(monthly.join(counts.drop("day"), ["hospital_id", "m"], "left"), last).filter("m <= last").groupBy("hospital_id").agg(
        F.sum(F.when(latest_year & F.col("headcount").isNotNull(), F.coalesce("visits", F.lit(0)))).alias("attended"),
        F.sum(F.when(latest_year, F.col("headcount"))).alias("heads"),
        F.max_by("headcount", "m").alias("headcount"),
    )
    ahead = lambda first, until: F.coalesce(F.sum(F.when(F.col("m").between(F.col("last") - first, F.col("last") - until), F.col("visits"))), F.lit(0))
    sites = with_totals(counts, last).groupBy("hospital_id", "last").agg(
        safe_div(ahead(2, 0), ahead(14, 12)).alias("growth"),
        F.map_from_entries(F.collect_list(F.when(latest_year, F.struct("m", "visits")))).alias("by_month"),
    )
    plan = sites.join(heads, "hospital_id", "left").withColumn("m", F.explode(F.sequence(F.col("last") + 1, F.col("last") + 12)))
    plan = plan.withColumn("last_year_visits", F.coalesce(F.try_element_at("by_month", F.col("m") - 12), F.lit(0)))
    plan = plan.withColumn("forecast_visits", F.col("last_year_visits") * F.col("growth"))
    plan = plan.withColumn("visits_per_head", safe_div("attended", "heads"))
    plan = plan.withColumn("needed_headcount", safe_div("forecast_visits", "visits_per_head"))
    return plan.select(
        "hospital_id",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        "last_year_visits",
        "growth",
        "forecast_visits",
        "visits_per_head",
        "needed_headcount",
        (F.col("needed_headcount") - F.col("headcount")).alias("extra_headcount"),
    )


def surge_days(visits: DataFrame, weeks: int = 8, limit: float = 3.0) -> DataFrame:
    """Days on which a site took in far more patients than on the same weekday of the ``weeks`` before.

    The score, twice the difference of the square roots, varies by about 1 by
    chance at small and large sites alike. A day is judged once the site has a
    full history for it; dates without visits count 0.
    """
    number = F.unix_date("day")
    days = current_visits(visits).groupBy("hospital_id", F.to_date("arrival_ts").alias("day")).agg(F.count(F.lit(1)).alias("visits"))
    before = Window.partitionBy("hospital_id", number % 7).orderBy(number).rangeBetween(-7 * weeks, -7)
    first = F.min(number).over(Window.partitionBy("hospital_id"))
    judged = days.select(
        "*", (number - first >= 7 * weeks).alias("judged"), (F.coalesce(F.sum("visits").over(before), F.lit(0)) / F.lit(weeks)).alias("expected")
    )
    score = F.lit(2.0) * (F.sqrt("visits") - F.sqrt("expected"))
    return judged.filter("judged").select("hospital_id", "day", "visits", "expected", score.alias("surge_score")).filter(F.col("surge_score") > limit)


def staff_reallocation(visits: DataFrame, staffing: DataFrame, hospital: DataFrame) -> DataFrame:
    """Which sites lend how many staff to which sites of their region, to follow the expected growth in visits.

    A region's staff are shared out by headcount times expected growth. The
    spare staff of a region form one line in order of site, and so do its open
    places; each stretch of the two lines between neighbouring ends belongs to one
    pair of sites. So no pairs are tried out, and only one row per site is sorted
    in each region.
    """
    monthly = F.struct("year", "month", "submitted_at", "headcount")
    heads = staffing.groupBy("hospital_id").agg(F.max(monthly).getField("headcount").alias("headcount"))
    volume = recent_volumes(visits).filter("v3 > 0").select("hospital_id", F.greatest(F.lit(0.0), 1.5 - 0.5 * F.col("v1") / F.col("v3")).alias("growth"))
    sites = hospital.select("hospital_id", "region").join(volume, "hospital_id").join(heads.filter("headcount > 0"), "hospital_id")

    region = Window.partitionBy("region")
    weight = F.col("headcount") * F.col("growth")
    target = weight * safe_div(F.sum("headcount").over(region), F.sum(weight).over(region))
    moves = sites.select("region", "hospital_id", F.round(F.col("headcount") - target, 6).alias("spare"))
    moves = moves.select("region", "hospital_id", (F.col("spare") > 0).alias("lends"), F.floor(F.abs("spare")).alias("staff")).filter("staff > 0")
    line = F.sum("staff").over(Window.partitionBy("region", "lends").orderBy("hospital_id"))
    ends = moves.withColumn("end", line).groupBy("region", "end").agg(
        F.max(F.when(F.col("lends"), F.col("hospital_id"))).alias("from"), F.max(F.when(~F.col("lends"), F.col("hospital_id"))).alias("to")
    )
    backwards = region.orderBy(F.col("end").desc())
    stretches = ends.select(
        "region",
        F.last("from", ignorenulls=True).over(backwards).alias("from_hospital_id"),
        F.last("to", ignorenulls=True).over(backwards).alias("to_hospital_id"),
        (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("staff"),
    )
    return stretches.filter("from_hospital_id is not null and to_hospital_id is not null")
