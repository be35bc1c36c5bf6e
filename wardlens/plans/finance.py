"""Financial diagnosis of the network from the hospital-month fact table.

Facts are summed per hospital_id first (a partial aggregate, one row per
site), and only those site rows meet the hospital dimension. Grouping by the
stored hospital name therefore never shuffles the fact table by a string key,
and no side of a join grows with the number of fact rows. Sums over money stay
decimal until the final rounding, so totals are exact.

Means of monthly ratios (margin, occupancy, readmission, burnout) are plain
means of the monthly values; government dependency is a ratio of sums. Rows
are used as they come: exact repeats and restated months count each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens import params
from wardlens.functions import quarter_label, round_half_up, safe_div
from wardlens.operators.ranking import rank_largest_first
from wardlens.operators.totals import with_totals
from wardlens.operators.visit_sums import visit_sums

MONEY_COLUMNS = [
    "revenue",
    "operational_cost",
    "government_funding",
    "equipment_investment",
    "staffing_cost",
    "emergency_department_cost",
    "icu_cost",
]
RATE_COLUMNS = [
    "profit_margin",
    "bed_occupancy_rate",
    "avg_wait_time_minutes",
    "readmission_rate",
    "avg_burnout_index",
]
# Rate sums are cast to this type before dividing by a count (as decimal(20,0)),
# which gives the mean 20 exact decimal places.
_SUM_TYPE = T.DecimalType(24, 6)
_COUNT_TYPE = T.DecimalType(20, 0)


def _partial_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Decomposable per-group sums: money totals, rate sums and non-null counts."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.sum(c).alias(f"sum_{c}") for c in MONEY_COLUMNS]
    for c in RATE_COLUMNS:
        aggs += [F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}")]
    return df.groupBy(*keys).agg(*aggs)


def _merge_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate partial sums to coarser keys (sums of sums, counts of counts)."""
    aggs = [F.sum("rows").alias("rows")]
    aggs += [F.sum(f"sum_{c}").alias(f"sum_{c}") for c in MONEY_COLUMNS]
    for c in RATE_COLUMNS:
        aggs += [F.sum(f"sum_{c}").alias(f"sum_{c}"), F.sum(f"n_{c}").alias(f"n_{c}")]
    return df.groupBy(*keys).agg(*aggs)


def mean_of(rate: str) -> Column:
    """Plain mean of a monthly rate from its partial sum and non-null count."""
    return decimal_mean(F.col(f"sum_{rate}"), F.col(f"n_{rate}"))


def decimal_mean(total: Column, count: Column) -> Column:
    """total / count as a decimal with 20 places; null when count is 0."""
    return safe_div(total.cast(_SUM_TYPE), count.cast(_COUNT_TYPE))


def site_sums(financials: DataFrame) -> DataFrame:
    """One row per hospital_id of the facts (known or not) with partial sums."""
    return _partial_sums(financials, ["hospital_id"])


def name_sums(financials: DataFrame, hospital: DataFrame) -> DataFrame:
    """Partial sums per hospital_name exactly as stored, over matched facts only.

    Site rows are joined to the dimension (inner: facts of unknown sites drop
    out); two sites with one name fall into one group.
    """
    sites = site_sums(financials).join(hospital.select("hospital_id", "hospital_name"), "hospital_id")
    return _merge_sums(sites, ["hospital_name"])


_MONEY_SUM_TYPE = T.DecimalType(22, 2)


def money_ratio(num: Column, den: Column) -> Column:
    """Ratio of two money sums as a decimal with 16 places; null on a 0 or null divisor.

    Both sums are narrowed to decimal(22,2) first so Spark's decimal division
    keeps 16 fractional digits; rounding to 1 or 3 places afterwards is then
    exact in practice.
    """
    return safe_div(num.cast(_MONEY_SUM_TYPE), den.cast(_MONEY_SUM_TYPE))


def _gov_ratio() -> Column:
    return money_ratio(F.col("sum_government_funding"), F.col("sum_revenue"))


def _pct_of_cost(part: str) -> Column:
    return money_ratio(F.col(f"sum_{part}"), F.col("sum_operational_cost")) * 100


def network_position(financials: DataFrame) -> DataFrame:
    """Whole-network totals, net result, mean margin and cost shares (one row)."""
    s = _partial_sums(financials, [])
    return s.select(
        round_half_up("sum_revenue", 0).alias("total_revenue"),
        round_half_up("sum_operational_cost", 0).alias("total_operational_cost"),
        round_half_up(F.col("sum_revenue") - F.col("sum_operational_cost"), 0).alias("net_result"),
        round_half_up("sum_government_funding", 0).alias("total_government_funding"),
        round_half_up("sum_equipment_investment", 0).alias("total_equipment_investment"),
        round_half_up(mean_of("profit_margin"), 3).alias("avg_profit_margin"),
        round_half_up(_pct_of_cost("staffing_cost"), 1).alias("staffing_pct_of_cost"),
        round_half_up(_pct_of_cost("emergency_department_cost"), 1).alias("ed_pct_of_cost"),
        round_half_up(_pct_of_cost("icu_cost"), 1).alias("icu_pct_of_cost"),
    )


def hospital_summary(financials: DataFrame, hospital: DataFrame) -> DataFrame:
    """Per hospital name: revenue, cost, net result, mean margin, funding, equipment; weakest first."""
    s = name_sums(financials, hospital)
    return s.select(
        "hospital_name",
        round_half_up("sum_revenue", 0).alias("revenue"),
        round_half_up("sum_operational_cost", 0).alias("operational_cost"),
        round_half_up(F.col("sum_revenue") - F.col("sum_operational_cost"), 0).alias("net_result"),
        round_half_up(mean_of("profit_margin"), 3).alias("avg_profit_margin"),
        round_half_up("sum_government_funding", 0).alias("government_funding"),
        round_half_up("sum_equipment_investment", 0).alias("equipment_investment"),
    ).orderBy(F.col("avg_profit_margin").asc_nulls_first(), "hospital_name")


def cost_structure(financials: DataFrame, hospital: DataFrame) -> DataFrame:
    """Per hospital name: cost split into staffing, ED and ICU, staff share, gov dependency."""
    s = name_sums(financials, hospital)
    return s.select(
        "hospital_name",
        round_half_up("sum_revenue", 0).alias("total_revenue"),
        round_half_up("sum_operational_cost", 0).alias("total_operational_cost"),
        round_half_up("sum_staffing_cost", 0).alias("total_staffing_cost"),
        round_half_up("sum_emergency_department_cost", 0).alias("total_ed_cost"),
        round_half_up("sum_icu_cost", 0).alias("total_icu_cost"),
        round_half_up("sum_government_funding", 0).alias("total_government_funding"),
        round_half_up("sum_equipment_investment", 0).alias("total_equipment"),
        round_half_up(mean_of("profit_margin"), 3).alias("avg_profit_margin"),
        round_half_up(_pct_of_cost("staffing_cost"), 1).alias("staffing_pct_of_cost"),
        round_half_up(_gov_ratio(), 3).alias("gov_dependency_ratio"),
    ).orderBy(F.col("avg_profit_margin").asc_nulls_first(), "hospital_name")


def quarterly_trend(financials: DataFrame) -> DataFrame:
    """Network mean margin, revenue and cost per year and calendar quarter."""
    return (
        financials.groupBy("year", quarter_label("month").alias("quarter"))
        .agg(
            F.sum("profit_margin").alias("sum_profit_margin"),
            F.count("profit_margin").alias("n_profit_margin"),
            F.sum("revenue").alias("sum_revenue"),
            F.sum("operational_cost").alias("sum_operational_cost"),
        )
        .select(
            "year",
            "quarter",
            round_half_up(mean_of("profit_margin"), 3).alias("avg_profit_margin"),
            round_half_up("sum_revenue", 0).alias("revenue"),
            round_half_up("sum_operational_cost", 0).alias("operational_cost"),
        )
        .orderBy("year", "quarter")
    )


def capital_allocation(financials: DataFrame) -> DataFrame:
    """Months, mean margin and mean equipment spend with and without expansion projects."""
    return financials.groupBy("expansion_projects_flag").agg(
        F.count(F.lit(1)).alias("months"),
        round_half_up(decimal_mean(F.sum("profit_margin"), F.count("profit_margin")), 3).alias(
            "avg_profit_margin"
        ),
        round_half_up(
            decimal_mean(F.sum("equipment_investment"), F.count("equipment_investment")), 0
        ).alias("avg_equipment_spend"),
    )


def funding_dependency(financials: DataFrame, hospital: DataFrame) -> DataFrame:
    """Hospitals ranked by government funding as a share of their own revenue."""
    s = name_sums(financials, hospital)
    return s.select(
        "hospital_name",
        round_half_up(_gov_ratio(), 3).alias("gov_dependency_ratio"),
        round_half_up("sum_government_funding", 0).alias("total_government_funding"),
    ).orderBy(F.col("gov_dependency_ratio").desc_nulls_last(), "hospital_name")


def finance_ops_scorecard(financials: DataFrame, hospital: DataFrame) -> DataFrame:
    """Per hospital name: mean margin beside occupancy, wait, readmission, burnout, dependency."""
    s = name_sums(financials, hospital)
    return s.select(
        "hospital_name",
        round_half_up(mean_of("profit_margin"), 3).alias("avg_profit_margin"),
        round_half_up(mean_of("bed_occupancy_rate"), 3).alias("avg_occupancy"),
        round_half_up(mean_of("avg_wait_time_minutes"), 1).alias("avg_wait"),
        round_half_up(mean_of("readmission_rate"), 3).alias("avg_readmission"),
        round_half_up(mean_of("avg_burnout_index"), 3).alias("avg_burnout"),
        round_half_up(_gov_ratio(), 3).alias("gov_dependency"),
    )


def risk_class(
    margin: Column,
    gov: Column,
    margin_limit: float = params.RISK_MARGIN_LIMIT,
    gov_limit: float = params.RISK_GOV_LIMIT,
    watch_limit: float = params.RISK_WATCH_LIMIT,
) -> Column:
    """HIGH RISK / WATCH / STABLE; strict bounds, a null test is not true."""
    return (
        F.when((margin < margin_limit) & (gov > gov_limit), "HIGH RISK")
        .when(margin < watch_limit, "WATCH")
        .otherwise("STABLE")
    )


def monitor_class(
    margin: Column,
    equipment: Column,
    margin_limit: float = params.RISK_MARGIN_LIMIT,
    equipment_limit: float = params.EQUIPMENT_LIMIT,
) -> Column:
    """PRIORITY REVIEW / UNDER-CAPITALIZED / STABLE; strict bounds."""
    return (
        F.when(margin < margin_limit, "PRIORITY REVIEW")
        .when(equipment < equipment_limit, "UNDER-CAPITALIZED")
        .otherwise("STABLE")
    )


def risk_frame(
    financials: DataFrame,
    hospital: DataFrame,
    margin_limit: float = params.RISK_MARGIN_LIMIT,
    gov_limit: float = params.RISK_GOV_LIMIT,
    watch_limit: float = params.RISK_WATCH_LIMIT,
) -> DataFrame:
    """Unrounded per-name means, dependency and risk class."""
    s = name_sums(financials, hospital)
    margin = mean_of("profit_margin").cast("double")
    gov = _gov_ratio().cast("double")
    return s.select(
        "hospital_name",
        margin.alias("margin"),
        mean_of("bed_occupancy_rate").cast("double").alias("occupancy"),
        gov.alias("gov_dependency"),
        mean_of("readmission_rate").cast("double").alias("readmit_rate"),
        mean_of("avg_burnout_index").cast("double").alias("burnout"),
        risk_class(mean_of("profit_margin"), _gov_ratio(), margin_limit, gov_limit, watch_limit).alias("risk_flag"),
    )


RISK_VIEW_SQL = """
WITH site AS (
  SELECT hospital_id,
         SUM(profit_margin) AS sum_margin, COUNT(profit_margin) AS n_margin,
         SUM(bed_occupancy_rate) AS sum_occ, COUNT(bed_occupancy_rate) AS n_occ,
         SUM(readmission_rate) AS sum_readmit, COUNT(readmission_rate) AS n_readmit,
         SUM(avg_burnout_index) AS sum_burnout, COUNT(avg_burnout_index) AS n_burnout,
         SUM(government_funding) AS gov, SUM(revenue) AS revenue
  FROM parquet.`{financials}` GROUP BY hospital_id
), named AS (
  SELECT h.hospital_name,
         try_divide(CAST(SUM(s.sum_margin) AS DECIMAL(24,6)), CAST(SUM(s.n_margin) AS DECIMAL(20,0))) AS margin,
         try_divide(CAST(SUM(s.sum_occ) AS DECIMAL(24,6)), CAST(SUM(s.n_occ) AS DECIMAL(20,0))) AS occupancy,
         try_divide(CAST(SUM(s.gov) AS DECIMAL(22,2)), CAST(SUM(s.revenue) AS DECIMAL(22,2))) AS gov_dependency,
         try_divide(CAST(SUM(s.sum_readmit) AS DECIMAL(24,6)), CAST(SUM(s.n_readmit) AS DECIMAL(20,0))) AS readmit_rate,
         try_divide(CAST(SUM(s.sum_burnout) AS DECIMAL(24,6)), CAST(SUM(s.n_burnout) AS DECIMAL(20,0))) AS burnout
  FROM site s JOIN parquet.`{hospital}` h ON s.hospital_id = h.hospital_id
  GROUP BY h.hospital_name
)
SELECT hospital_name,
       CAST(margin AS DOUBLE) AS margin,
       CAST(occupancy AS DOUBLE) AS occupancy,
       CAST(gov_dependency AS DOUBLE) AS gov_dependency,
       CAST(readmit_rate AS DOUBLE) AS readmit_rate,
       CAST(burnout AS DOUBLE) AS burnout,
       CASE WHEN margin < {margin_limit} AND gov_dependency > {gov_limit} THEN 'HIGH RISK'
            WHEN margin < {watch_limit} THEN 'WATCH'
            ELSE 'STABLE' END AS risk_flag
FROM named
"""


def register_risk_view(
    spark: SparkSession,
    financials_path: str,
    hospital_path: str,
    name: str = "risk_view",
    margin_limit: float = params.RISK_MARGIN_LIMIT,
    gov_limit: float = params.RISK_GOV_LIMIT,
    watch_limit: float = params.RISK_WATCH_LIMIT,
) -> DataFrame:
    """Register the standing risk view over the parquet paths and return it.

    The view is stored as SQL text over the files, so every read lists and
    scans the files again and answers with the current data.
    """
    sql = RISK_VIEW_SQL.format(
        financials=financials_path,
        hospital=hospital_path,
        margin_limit=repr(float(margin_limit)),
        gov_limit=repr(float(gov_limit)),
        watch_limit=repr(float(watch_limit)),
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    return spark.table(name)


def monitoring_flags(
    financials: DataFrame,
    hospital: DataFrame,
    margin_limit: float = params.RISK_MARGIN_LIMIT,
    equipment_limit: float = params.EQUIPMENT_LIMIT,
) -> DataFrame:
    """Per hospital name: priority review or under-capitalised, from the base tables."""
    s = name_sums(financials, hospital)
    return s.select(
        "hospital_name",
        round_half_up(mean_of("profit_margin"), 3).alias("margin"),
        round_half_up(_gov_ratio(), 3).alias("gov_dependency"),
        round_half_up("sum_equipment_investment", 0).alias("equipment_spend"),
        monitor_class(mean_of("profit_margin"), F.col("sum_equipment_investment"), margin_limit, equipment_limit).alias(
            "flag"
        ),
    )


def diagnosis(
    financials: DataFrame,
    hospital: DataFrame,
    margin_limit: float = params.RISK_MARGIN_LIMIT,
    gov_limit: float = params.RISK_GOV_LIMIT,
    watch_limit: float = params.RISK_WATCH_LIMIT,
    equipment_limit: float = params.EQUIPMENT_LIMIT,
) -> DataFrame:
    """Per hospital name: rounded margin, dependency, equipment, risk and monitor classes."""
    s = name_sums(financials, hospital)
    margin = mean_of("profit_margin")
    return s.select(
        "hospital_name",
        round_half_up(margin, 3).alias("avg_profit_margin"),
        round_half_up(_gov_ratio(), 3).alias("gov_dependency_ratio"),
        round_half_up("sum_equipment_investment", 0).alias("equipment_spend"),
        risk_class(margin, _gov_ratio(), margin_limit, gov_limit, watch_limit).alias("risk_flag"),
        monitor_class(margin, F.col("sum_equipment_investment"), margin_limit, equipment_limit).alias("monitor_flag"),
    )


def integrity_check(financials: DataFrame, hospital: DataFrame) -> DataFrame:
    """Data-quality counts on the finance facts, one row per check, zero when clean.

    The facts are read once: summed per site-month, then per site, where all
    checks can be told, and then over all sites.
    """
    dated = F.col("month").isNotNull()
    repeated = dated & (F.col("n") > 1)
    idx = F.col("year") * 12 + F.col("month")
    months = financials.groupBy("hospital_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count("revenue").alias("n_revenue")
    )
    sites = months.groupBy("hospital_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.when(repeated, 1)).alias("repeated_months"),
        F.sum(F.when(repeated, F.col("n"))).alias("repeated_rows"),
        F.sum(F.when(~dated, F.col("n"))).alias("undated_rows"),
        F.sum(F.col("n") - F.col("n_revenue")).alias("no_revenue_rows"),
        (F.max(F.when(dated, idx)) - F.min(F.when(dated, idx)) + 1 - F.count(F.when(dated, 1))).alias("missing_months"),
    )
    known = hospital.select("hospital_id", F.lit(True).alias("known")).distinct()
    checks = {
        "orphan_rows": (F.when(F.col("known").isNull(), F.col("rows")),) * 2,
        "duplicate_site_months": ("repeated_months", "repeated_rows"),
        "null_month_rows": ("undated_rows", "undated_rows"),
        "null_revenue_rows": ("no_revenue_rows", "no_revenue_rows"),
        "missing_site_months": ("missing_months", F.lit(0)),
    }
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    rows = [F.struct(F.lit(k).alias("check"), total(n).alias("count"), total(m).alias("rows_affected")) for k, (n, m) in checks.items()]
    return sites.join(known, "hospital_id", "left").agg(F.array(*rows).alias("r")).select(F.inline("r"))


def margin_operations_correlation(financials: DataFrame) -> DataFrame:
    """Pearson correlation across site-months of margin with each operational measure.

    All four correlations come from one pass over the facts; the one-row
    result is then unpivoted to a row per metric.
    """
    metrics = {
        "occupancy": "bed_occupancy_rate",
        "wait": "avg_wait_time_minutes",
        "readmission": "readmission_rate",
        "burnout": "avg_burnout_index",
    }
    m = F.col("profit_margin").cast("double")
    aggs = []
    for name, col in metrics.items():
        x = F.col(col).cast("double")
        both = m.isNotNull() & x.isNotNull()
        mm = F.when(both, m)
        xx = F.when(both, x)
        aggs += [
            F.count(mm).alias(f"n_{name}"),
            F.corr(mm, xx).alias(f"r_{name}"),
            F.var_pop(mm).alias(f"vm_{name}"),
            F.var_pop(xx).alias(f"vx_{name}"),
        ]
    one = financials.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(f"n_{name}").alias("n"),
            F.when(
                (F.col(f"n_{name}") >= 2) & (F.col(f"vm_{name}") > 0) & (F.col(f"vx_{name}") > 0), F.col(f"r_{name}")
            ).alias("correlation"),
        )
        for name in metrics
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _archetype(hospital: DataFrame) -> DataFrame:
    return hospital.select("hospital_id", F.coalesce("archetype", F.lit("Unknown")).alias("archetype"))


def peer_group_deviation(financials: DataFrame, hospital: DataFrame) -> DataFrame:
    """Per site, margin and readmission against the mean of sites of the same archetype."""
    sites = site_sums(financials).join(_archetype(hospital), "hospital_id")
    vals = sites.select(
        "hospital_id",
        "archetype",
        F.array(
            F.struct(F.lit("margin").alias("metric"), mean_of("profit_margin").cast("double").alias("value")),
            F.struct(F.lit("readmission").alias("metric"), mean_of("readmission_rate").cast("double").alias("value")),
        ).alias("m"),
    ).select("hospital_id", "archetype", F.explode("m").alias("m")).select("hospital_id", "archetype", "m.*")
    peers = vals.groupBy("archetype", "metric").agg(F.avg("value").alias("peer_value"))
    return vals.join(peers, ["archetype", "metric"]).select(
        "hospital_id",
        "archetype",
        "metric",
        "value",
        "peer_value",
        safe_div(F.lit(100.0) * (F.col("value") - F.col("peer_value")), F.col("peer_value")).alias("deviation_pct"),
    )


def archetype_matrix(financials: DataFrame, hospital: DataFrame) -> DataFrame:
    """Site, archetype and network levels of mean margin, mean readmission and revenue."""
    sites = site_sums(financials).join(_archetype(hospital), "hospital_id")
    r = sites.rollup("archetype", "hospital_id").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("sites"),
        F.sum("sum_profit_margin").alias("sum_profit_margin"),
        F.sum("n_profit_margin").alias("n_profit_margin"),
        F.sum("sum_readmission_rate").alias("sum_readmission_rate"),
        F.sum("n_readmission_rate").alias("n_readmission_rate"),
        F.sum("sum_revenue").alias("sum_revenue"),
    )
    level = F.when(F.col("gid") == 0, "site").when(F.col("gid") == 1, "archetype").otherwise("network")
    return r.select(
        level.alias("level"),
        "archetype",
        "hospital_id",
        F.col("sites").cast("bigint").alias("sites"),
        mean_of("profit_margin").cast("double").alias("avg_profit_margin"),
        mean_of("readmission_rate").cast("double").alias("avg_readmission"),
        F.col("sum_revenue").cast("double").alias("total_revenue"),
    )


def quality_finance_quadrant(financials: DataFrame) -> DataFrame:
    """Each site's quadrant of mean margin against mean readmission, cut at network means."""
    net = financials.agg(
        decimal_mean(F.sum("profit_margin"), F.count("profit_margin")).cast("double").alias("network_margin"),
        decimal_mean(F.sum("readmission_rate"), F.count("readmission_rate")).cast("double").alias("network_readmission"),
    )
    s = site_sums(financials).select(
        "hospital_id",
        mean_of("profit_margin").cast("double").alias("margin"),
        mean_of("readmission_rate").cast("double").alias("readmission"),
    )
    s = with_totals(s, net)
    hi_m = F.col("margin") >= F.col("network_margin")
    lo_r = F.col("readmission") <= F.col("network_readmission")
    quadrant = (
        F.when(F.col("margin").isNull() | F.col("readmission").isNull(), F.lit(None).cast("string"))
        .when(hi_m & lo_r, "high margin, low readmission")
        .when(hi_m, "high margin, high readmission")
        .when(lo_r, "low margin, low readmission")
        .otherwise("low margin, high readmission")
    )
    return s.withColumn("quadrant", quadrant)


COST_PARTS = {"staffing": "staffing_cost", "emergency": "emergency_department_cost", "icu": "icu_cost"}


def weak_margin_cost_pattern(financials: DataFrame, hospital: DataFrame, weak_limit: float = params.RISK_MARGIN_LIMIT) -> DataFrame:
    """Staffing, emergency and ICU shares of cost: hospitals below the margin limit against the rest.

    Each hospital name counts once. A small spread of the weak hospitals' shares
    means that they have a pattern in common.
    """
    parts = ["operational_cost", *COST_PARTS.values()]
    sites = financials.groupBy("hospital_id").agg(
        *[F.sum(c).alias(c) for c in parts], F.sum("profit_margin").alias("margin"), F.count("profit_margin").alias("months")
    )
    named = sites.join(hospital.select("hospital_id", "hospital_name"), "hospital_id")
    names = named.groupBy("hospital_name").agg(*[F.sum(c).cast("double").alias(c) for c in parts], safe_div(F.sum("margin").cast("double"), F.sum("months")).alias("margin"))
    names = names.filter("margin is not null")
    weak = F.col("margin") < weak_limit

    def compared(part: str, column: str) -> Column:
        share = F.lit(100.0) * safe_div(column, "operational_cost")
        groups = {"weak": F.when(weak, share), "other": F.when(~weak, share)}
        return F.struct(
            F.lit(part).alias("cost_part"),
            *[F.count(s).alias(f"{g}_hospitals") for g, s in groups.items()],
            *[F.avg(s).alias(f"{g}_share") for g, s in groups.items()],
            (F.avg(groups["weak"]) - F.avg(groups["other"])).alias("difference"),
            *[F.stddev_samp(s).alias(f"{g}_spread") for g, s in groups.items()],
        )

    return names.agg(F.array(*[compared(*p) for p in COST_PARTS.items()]).alias("r")).select(F.inline("r"))


def margin_bridge(financials: DataFrame) -> DataFrame:
    """Change of each site's margin from one year to the next, split into staffing, emergency, ICU and other cost.

    Only months reported in both years are compared. A positive effect raised the
    margin. Exact repeats count once; both versions of a restated month count.
    """
    sums = ["revenue", "operational_cost", *COST_PARTS.values()]
    rows = financials.filter("month is not null and revenue is not null").distinct()
    monthly = rows.groupBy("hospital_id", "year", "month").agg(*[F.sum(c).alias(c) for c in sums])
    # Each month serves its own year and, as the year before, the next one.
    both = monthly.withColumn("lag", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("year", F.col("year") + F.col("lag"))
    side = lambda c, lag: F.sum(F.when(F.col("lag") == lag, F.col(c)))
    names = [(c, lag) for c in sums for lag in (0, 1)]
    months = both.groupBy("hospital_id", "year", "month").agg(F.count(F.lit(1)).alias("n"), *[side(c, lag).alias(f"{c}_{lag}") for c, lag in names])
    years = months.filter("n = 2").groupBy("hospital_id", "year").agg(
        F.count(F.lit(1)).cast("int").alias("months"), *[F.sum(f"{c}_{lag}").cast("double").alias(f"{c}_{lag}") for c, lag in names]
    )
    share = lambda c, lag: safe_div(f"{c}_{lag}", f"revenue_{lag}")
    effects = {part: share(c, 1) - share(c, 0) for part, c in COST_PARTS.items()}
    other = share("operational_cost", 1) - share("operational_cost", 0)
    for effect in effects.values():
        other = other - effect
    return years.filter("revenue_0 <> 0 and revenue_1 <> 0").select(
        "hospital_id",
        "year",
        "months",
        (1 - share("operational_cost", 1)).alias("prior_margin"),
        (1 - share("operational_cost", 0)).alias("margin"),
        *[effect.alias(f"{part}_effect") for part, effect in effects.items()],
        other.alias("other_effect"),
    )


def action_cards(financials: DataFrame, visits: DataFrame, multiple: int = params.INTERVENTION_MULTIPLE) -> DataFrame:
    """What management should do about each site, with the measure that calls for it and its priority.

    A site far above the network's mortality needs intervention, one below its
    margin a recovery plan, one above its readmissions better aftercare; a site
    with none of these is a model for the others. Measures are compared as
    decimals of nine places, so equal distances share a priority.
    """
    exact = lambda c: F.round(c, 9).cast(T.DecimalType(20, 9))
    money = [exact(decimal_mean(F.sum(c), F.count(c))).alias(n) for n, c in (("margin", "profit_margin"), ("readmission", "readmission_rate"))]
    by_site = visit_sums(visits, "hospital_id")
    mortality = lambda: exact(safe_div(F.sum("s_death"), F.sum("n_death"))).alias("mortality")
    sites = financials.groupBy("hospital_id").agg(*money).join(by_site.groupBy("hospital_id").agg(mortality()), "hospital_id", "full")
    network = with_totals(financials.agg(*money), by_site.agg(mortality()))
    compared = with_totals(sites, network.select(*[F.col(c).alias(f"network_{c}") for c in network.columns]))

    card = lambda action, c: F.struct(F.lit(action).alias("action"), F.col(c).alias("value"), F.col(f"network_{c}").alias("network_value"))
    needs = F.array_compact(
        F.array(
            F.when(F.col("mortality") > multiple * F.col("network_mortality"), card("Emergency Intervention", "mortality")),
            F.when(F.col("margin") < F.col("network_margin"), card("Financial Recovery", "margin")),
            F.when(F.col("readmission") > F.col("network_readmission"), card("Post-Acute Care", "readmission")),
        )
    )
    model = F.when(F.col("margin").isNotNull() & F.col("readmission").isNotNull(), F.array(card("Replicate Model", "margin")))
    cards = compared.select("hospital_id", F.explode(F.when(F.size(needs) > 0, needs).otherwise(model)).alias("card")).select("hospital_id", "card.*")
    ranked = rank_largest_first(cards.withColumn("distance", F.abs(F.col("value") - F.col("network_value"))), "distance", "priority", ["action"])
    return ranked.select("hospital_id", "action", *[F.col(c).cast("double").alias(c) for c in ("value", "network_value")], "priority")
