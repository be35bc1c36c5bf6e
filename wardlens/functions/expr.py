"""Column expressions: rounding, guarded ratios, label cleansing, scores, flags.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens import params

#: White space that may surround a label.
BLANKS = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero on the exact decimal value, returned as double.

    Decimal inputs round exactly. Doubles first become decimal(38,12), so a
    value that prints as a tie rounds away from zero instead of by its binary
    representation.
    """
    c = _col(c)
    return F.round(c.cast(T.DecimalType(38, 12)), digits).cast("double")


def round_decimal(c: Column | str, digits: int) -> Column:
    """Round a decimal column half away from zero, returned as double."""
    return F.round(_col(c), digits).cast("double")


def safe_div(num: Column | str, den: Column | str) -> Column:
    """num / den, null when den is 0 or null (never a division error)."""
    return F.try_divide(_col(num), _col(den))


def non_negative(c: Column | str) -> Column:
    """Minutes below zero are impossible and read as null; large values stay."""
    c = _col(c)
    return F.when(c >= 0, c)


def valid_severity(c: Column | str = "severity") -> Column:
    """Acuity outside 1..4 reads as null."""
    c = _col(c)
    return F.when(c.between(1, 4), c)


def trim_blank(c: Column | str) -> Column:
    """Remove surrounding white space; an empty result becomes null."""
    return F.nullif(F.btrim(_col(c), F.lit(BLANKS)), F.lit(""))


def tidy_label(c: Column | str) -> Column:
    """Trimmed label in title case (first letter of each word upper); blank is null."""
    return F.initcap(trim_blank(c))


def label_or_unknown(c: Column | str) -> Column:
    """tidy_label, with a null or blank label reported as 'Unknown'."""
    return F.coalesce(tidy_label(c), F.lit("Unknown"))


def died(outcome: Column | str = "outcome") -> Column:
    """True when the outcome, trimmed and ignoring case, is 'died'; null when no outcome."""
    o = _col(outcome)
    return F.when(o.isNotNull(), F.coalesce(F.lower(trim_blank(o)) == "died", F.lit(False)))


def period(year: Column | str = "year", month: Column | str = "month", base_year: int = params.BASE_YEAR) -> Column:
    """Month number on the forecast axis: January of base_year is 1."""
    return (_col(year) - F.lit(base_year)) * 12 + _col(month)


def month_index(ts: Column | str) -> Column:
    """Calendar month of a timestamp as year*12 + month - 1 (session time zone, UTC)."""
    ts = _col(ts)
    return F.year(ts) * 12 + F.month(ts) - 1


def quarter_label(month: Column | str = "month") -> Column:
    """'Q1'..'Q4' by month; a null month falls through to 'Q4'."""
    m = _col(month)
    return (
        F.when(m <= 3, "Q1").when(m <= 6, "Q2").when(m <= 9, "Q3").otherwise("Q4")
    )


def keyword_hit(text: Column | str, keywords: Iterable[str]) -> Column:
    """1 when the lower-cased text contains any keyword as a substring, else 0."""
    low = F.lower(_col(text))
    hit = None
    for kw in keywords:
        cond = low.contains(kw.lower())
        hit = cond if hit is None else (hit | cond)
    return F.coalesce(hit.cast("int"), F.lit(0))


def risk_score(
    severity: Column | str = "severity",
    icu: Column | str = "icu_flag",
    emergency: Column | str = "emergency_flag",
    delay: Column | str = "treatment_delay_minutes",
    severity_weight: float = params.SCORE_SEVERITY_WEIGHT,
    icu_weight: float = params.SCORE_ICU_WEIGHT,
    emergency_weight: float = params.SCORE_EMERGENCY_WEIGHT,
    delay_weight: float = params.SCORE_DELAY_WEIGHT,
    delay_limit: float = params.DELAY_LIMIT_MINUTES,
) -> Column:
    """Mortality risk score; a null acuity gives null, a null delay adds nothing."""
    delayed = F.when(_col(delay) > delay_limit, F.lit(delay_weight)).otherwise(F.lit(0.0))
    return (
        F.lit(severity_weight) * _col(severity)
        + F.lit(icu_weight) * _col(icu)
        + F.lit(emergency_weight) * _col(emergency)
        + delayed
    )
