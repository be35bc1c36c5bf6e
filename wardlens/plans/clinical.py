"""Clinical analytics of current visits: note flags, risk score, audit, delay effect.

Note flags are lower-cased substring tests, so they stay built-in string
expressions inside generated code; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens import params
from wardlens.functions import died, keyword_hit, label_or_unknown, risk_score, safe_div
from wardlens.operators.current import clean_current_visits, current_visits
from wardlens.operators.totals import with_totals


def note_flags(df: DataFrame, note: str = "triage_note", keywords: dict | None = None) -> DataFrame:
    """Add is_<group> 0/1 columns for each keyword group found in the note."""
    keywords = keywords or params.CLINICAL_KEYWORDS
    for group, words in keywords.items():
        df = df.withColumn(f"is_{group}", keyword_hit(note, words))
    return df


def clinical_flags(visits: DataFrame, keywords: dict | None = None) -> DataFrame:
    """Cardiac, respiratory and abdominal flags per current visit; flags may overlap."""
    cur = current_visits(visits).select("visit_id", "hospital_id", "triage_note")
    return note_flags(cur, keywords=keywords).select(
        "visit_id", "hospital_id", "is_cardiac", "is_respiratory", "is_abdominal"
    )


def triage_alignment(visits: DataFrame, keywords: dict | None = None) -> DataFrame:
    """Median wait per note flag and triage priority; a visit with two flags counts twice."""
    keywords = keywords or params.CLINICAL_KEYWORDS
    cur = clean_current_visits(visits).select("visit_id", "triage_note", "triage_priority", "wait_time_minutes")
    names = F.array(
        *[F.when(keyword_hit("triage_note", words) == 1, F.lit(group)) for group, words in keywords.items()]
    )
    hits = F.filter(names, lambda n: n.isNotNull())
    flags = F.when(F.size(hits) > 0, hits).otherwise(F.array(F.lit("none")))
    rows = cur.select(
        F.explode(flags).alias("flag"),
        label_or_unknown("triage_priority").alias("priority"),
        "wait_time_minutes",
    )
    return rows.groupBy("flag", "priority").agg(
        F.count(F.lit(1)).alias("visits"),
        F.percentile("wait_time_minutes", 0.5).alias("median_wait"),
    )


def scored(visits: DataFrame, **weights) -> DataFrame:
    """Cleansed current visits with the mortality risk score."""
    return clean_current_visits(visits).withColumn("score", risk_score(**weights))


def mortality_score(visits: DataFrame, **weights) -> DataFrame:
    """Rule-based mortality risk score per current visit."""
    return scored(visits, **weights).select("visit_id", "patient_id", "hospital_id", "severity", "score")


def high_risk_audit(visits: DataFrame, n: int = params.HIGH_RISK_AUDIT_SIZE, **weights) -> DataFrame:
    """The n highest-scoring visits, ties by visit_id; each task keeps only its own top n."""
    top = (
        scored(visits, **weights)
        .filter(F.col("score").isNotNull())
        .orderBy(F.col("score").desc(), F.col("visit_id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("score").desc(), F.col("visit_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("audit_rank"),
        "visit_id",
        "patient_id",
        "hospital_id",
        "score",
        "treatment_delay_minutes",
    )


def delay_effect(visits: DataFrame, delay_limit: float = params.DELAY_LIMIT_MINUTES, **weights) -> DataFrame:
    """Within equal acuity, ICU and emergency status: delayed against prompt visits."""
    cur = clean_current_visits(visits).filter(
        F.col("severity").isNotNull() & F.col("treatment_delay_minutes").isNotNull()
    )
    delayed = F.col("treatment_delay_minutes") > delay_limit
    cur = cur.withColumn("_delayed", delayed).withColumn("_died", died("outcome").cast("double"))
    cur = cur.withColumn("_score", risk_score(delay_limit=delay_limit, **weights))
    d = F.col("_delayed")
    out = cur.groupBy("severity", "icu_flag", "emergency_flag").agg(
        F.count(F.when(d, 1)).alias("n_delayed"),
        F.count(F.when(~d, 1)).alias("n_prompt"),
        F.avg(F.when(d, F.col("_died"))).alias("mortality_delayed"),
        F.avg(F.when(~d, F.col("_died"))).alias("mortality_prompt"),
        F.avg(F.when(d, F.col("_score"))).alias("mean_score_delayed"),
        F.avg(F.when(~d, F.col("_score"))).alias("mean_score_prompt"),
    )
    return out.select(
        "severity",
        "icu_flag",
        "emergency_flag",
        "n_delayed",
        "n_prompt",
        "mortality_delayed",
        "mortality_prompt",
        (F.col("mortality_delayed") - F.col("mortality_prompt")).alias("mortality_difference"),
        "mean_score_delayed",
        "mean_score_prompt",
    )


def satisfaction_classifier(
    visits: DataFrame,
    wait_limit: float = params.WAIT_LIMIT_MINUTES,
    delay_limit: float = params.DELAY_LIMIT_MINUTES,
) -> DataFrame:
    """Confusion matrix and accuracy of 'satisfied when wait and delay are under the limits'."""
    cur = clean_current_visits(visits).filter(
        F.col("satisfied").isNotNull()
        & F.col("wait_time_minutes").isNotNull()
        & F.col("treatment_delay_minutes").isNotNull()
    )
    pred = (F.col("wait_time_minutes") < wait_limit) & (F.col("treatment_delay_minutes") < delay_limit)
    pos = F.col("satisfied") == 1
    m = cur.agg(
        F.count(F.when(pred & pos, 1)).alias("tp"),
        F.count(F.when(~pred & pos, 1)).alias("fn"),
        F.count(F.when(pred & ~pos, 1)).alias("fp"),
        F.count(F.when(~pred & ~pos, 1)).alias("tn"),
    )
    n = F.col("tp") + F.col("fn") + F.col("fp") + F.col("tn")
    return m.select(
        "tp",
        "fn",
        "fp",
        "tn",
        n.alias("n"),
        safe_div((F.col("tp") + F.col("tn")).cast("double"), n).alias("accuracy"),
        safe_div(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_div(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def triage_note_terms(visits: DataFrame, keywords: dict | None = None) -> DataFrame:
    """Words and word pairs of triage notes with the ICU rate of their visits, and how many of them no keyword list flags.

    A term counts once per visit. ``lift`` compares its ICU rate with that of all
    visits whose note has a word.
    """
    keywords = keywords or params.CLINICAL_KEYWORDS
    flagged = F.greatest(*[keyword_hit("triage_note", words) for words in keywords.values()])
    words = F.regexp_extract_all(F.lower("triage_note"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    notes = current_visits(visits).select(
        words.alias("words"), (1 - flagged).alias("unflagged"), (F.col("icu_flag") == 1).cast("double").alias("icu")
    ).filter(F.size("words") > 0)
    pairs = F.zip_with(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    terms = notes.select(F.explode(F.array_union("words", pairs)).alias("term"), "unflagged", "icu").groupBy("term").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("unflagged").alias("unflagged_visits"), F.avg("icu").alias("icu_rate")
    )
    return with_totals(terms, notes.agg(F.avg("icu").alias("overall"))).select(
        "term", "visits", "unflagged_visits", "icu_rate", safe_div("icu_rate", "overall").alias("lift")
    )
