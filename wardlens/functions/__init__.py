"""Column expressions shared by the jobs; all are built-in Spark functions."""

from wardlens.functions.expr import (
    died,
    keyword_hit,
    label_or_unknown,
    month_index,
    non_negative,
    period,
    quarter_label,
    risk_score,
    round_half_up,
    safe_div,
    tidy_label,
    trim_blank,
    valid_severity,
)

__all__ = [
    "died",
    "keyword_hit",
    "label_or_unknown",
    "month_index",
    "non_negative",
    "period",
    "quarter_label",
    "risk_score",
    "round_half_up",
    "safe_div",
    "tidy_label",
    "trim_blank",
    "valid_severity",
]
