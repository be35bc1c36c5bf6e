"""Per-site least-squares forecast of revenue and operating cost.

Months go on one numbered axis, (year - base_year) * 12 + month. Each site gets
its own line for revenue and for cost; the forecast extends each site from
its own last reported month. The only shuffle of size is the per-site
aggregate of the moment sums; everything after it works on one row per site,
and the six future months come from exploding a fixed sequence on those
rows, not from a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens import params
from wardlens.functions import period, round_half_up
from wardlens.operators.regression import denominator, intercept, moment_sums, slope


def forecast_series(financials: DataFrame, base_year: int = params.BASE_YEAR) -> DataFrame:
    """Monthly finance rows on the numbered month axis; gaps stay gaps."""
    return financials.select(
        "hospital_id",
        "year",
        "month",
        period("year", "month", base_year).cast("int").alias("period"),
        "revenue",
        "operational_cost",
        "profit_margin",
    )


def trend_coefficients(financials: DataFrame, base_year: int = params.BASE_YEAR) -> DataFrame:
    """Slope and intercept of revenue and of operating cost against month number, per site."""
    sums = moment_sums(forecast_series(financials, base_year), ["hospital_id"], "period", ["revenue", "operational_cost"])
    rev_slope = slope("revenue")
    cost_slope = slope("operational_cost")
    den = denominator()
    return sums.select(
        "hospital_id",
        F.col("n").cast("bigint").alias("n"),
        F.col("last_period").cast("int").alias("last_period"),
        rev_slope.alias("rev_slope"),
        intercept("revenue", rev_slope).alias("rev_intercept"),
        cost_slope.alias("cost_slope"),
        intercept("operational_cost", cost_slope).alias("cost_intercept"),
        F.coalesce(den == 0, F.lit(True)).alias("insufficient_history"),
    )


def future_periods(
    financials: DataFrame, horizon: int = params.FORECAST_HORIZON, base_year: int = params.BASE_YEAR
) -> DataFrame:
    """The next ``horizon`` calendar months after each site's own last month."""
    last = forecast_series(financials, base_year).groupBy("hospital_id").agg(F.max("period").alias("last_period"))
    return _steps(last, horizon, base_year).select("hospital_id", "step", "period", "forecast_year", "forecast_month")


def _steps(df: DataFrame, horizon: int, base_year: int) -> DataFrame:
    """Explode each site row into steps 1..horizon with period, year and month."""
    out = df.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    out = out.withColumn("period", (F.col("last_period") + F.col("step")).cast("int"))
    p1 = F.col("period") - 1
    return out.withColumn(
        "forecast_year", (F.lit(base_year) + F.expr("(period - 1) div 12")).cast("int")
    ).withColumn("forecast_month", (p1 % 12 + 1).cast("int"))


def forecast(
    financials: DataFrame,
    hospital: DataFrame,
    horizon: int = params.FORECAST_HORIZON,
    base_year: int = params.BASE_YEAR,
) -> DataFrame:
    """Six-month revenue, cost and margin forecast per site with a risk flag."""
    coef = trend_coefficients(financials, base_year).join(
        hospital.select("hospital_id", "hospital_name"), "hospital_id"
    )
    return forecast_from_coefficients(coef, horizon, base_year)


def forecast_from_coefficients(
    coef: DataFrame, horizon: int = params.FORECAST_HORIZON, base_year: int = params.BASE_YEAR
) -> DataFrame:
    """Forecast rows from per-site coefficients that already carry hospital_name."""
    steps = _steps(coef, horizon, base_year)
    rev = F.col("rev_intercept") + F.col("rev_slope") * F.col("period")
    cost = F.col("cost_intercept") + F.col("cost_slope") * F.col("period")
    flag = (
        F.when(F.col("cost_slope") > F.col("rev_slope"), params.FLAG_COST_OUTPACES)
        .when(rev - cost < 0, params.FLAG_NET_LOSS)
        .otherwise(params.FLAG_HEALTHY)
    )
    margin = F.when(rev != 0, (rev - cost) / rev)
    return steps.select(
        "hospital_name",
        "hospital_id",
        F.col("step").cast("int").alias("step"),
        "forecast_year",
        "forecast_month",
        round_half_up(rev, 0).alias("forecast_revenue"),
        round_half_up(cost, 0).alias("forecast_operational_cost"),
        round_half_up(margin, 4).alias("forecast_profit_margin"),
        flag.alias("risk_flag"),
        "insufficient_history",
    )


def trend_ranking(financials: DataFrame, hospital: DataFrame, base_year: int = params.BASE_YEAR) -> DataFrame:
    """One row per site with rounded monthly trends, worst cost-versus-revenue gap first."""
    coef = trend_coefficients(financials, base_year).join(
        hospital.select("hospital_id", "hospital_name"), "hospital_id"
    )
    return ranking_from_coefficients(coef)


def ranking_from_coefficients(coef: DataFrame) -> DataFrame:
    """Trend ranking rows from per-site coefficients that carry hospital_name."""
    out = coef.select(
        "hospital_name",
        "hospital_id",
        round_half_up("rev_slope", 0).alias("monthly_revenue_trend"),
        round_half_up("cost_slope", 0).alias("monthly_cost_trend"),
        F.when(F.col("cost_slope") > F.col("rev_slope"), "Yes").otherwise("No").alias("cost_outpacing_revenue"),
    )
    return out.orderBy(
        (F.col("monthly_cost_trend") - F.col("monthly_revenue_trend")).desc_nulls_last(), "hospital_id"
    )


def forecast_backtest(
    financials: DataFrame, horizon: int = params.FORECAST_HORIZON, base_year: int = params.BASE_YEAR
) -> DataFrame:
    """Errors of the trend forecast refitted at every past month of a site, per measure and months ahead.

    Months without a forecast, an actual or a last value don't count. The naive
    forecast repeats the last month. The facts are summed per site-month once;
    running sums over a site's few months then give the fit at each of them.
    """
    measures = ["revenue", "operational_cost"]
    rows = forecast_series(financials, base_year).filter("month is not null")
    months = moment_sums(rows, ["hospital_id", "period"], "period", measures)
    means = rows.groupBy("hospital_id", "period").agg(*[F.avg(F.col(y).cast("double")).alias(f"mean_{y}") for y in measures])
    by_month = Window.partitionBy("hospital_id").orderBy("period")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    sums = ["n", "sx", "sxx", *[f"{s}_{y}" for y in measures for s in ("sy", "sxy")]]
    ahead = lambda y: F.array(*[F.max(f"mean_{y}").over(by_month.rangeBetween(k, k)) for k in range(1, horizon + 1)])
    fits = months.join(means, ["hospital_id", "period"]).select(
        "hospital_id",
        "period",
        *[F.sum(c).over(so_far).alias(c) for c in sums],
        *[F.col(f"mean_{y}") for y in measures],
        *[ahead(y).alias(f"ahead_{y}") for y in measures],
    )
    lines = [
        F.struct(F.lit(y).alias("measure"), slope(y).alias("slope"), intercept(y, slope(y)).alias("intercept"), F.col(f"mean_{y}").alias("naive"), F.col(f"ahead_{y}").alias("ahead"))
        for y in measures
    ]
    tries = fits.select("hospital_id", "period", F.inline(F.array(*lines)))
    tries = tries.select("*", F.posexplode("ahead").alias("k", "actual")).withColumn("step", F.col("k") + 1)
    predicted = F.col("intercept") + F.col("slope") * (F.col("period") + F.col("step"))
    tries = tries.withColumn("predicted", predicted).dropna(subset=["predicted", "actual", "naive"])
    error = F.col("predicted") - F.col("actual")
    return tries.groupBy("hospital_id", "measure", "step").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_abs_error"),
    )
