"""Operators and expressions on small hand-built frames, one case per rule and null branch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.functions import keyword_hit, quarter_label, risk_score, safe_div, tidy_label
from wardlens.operators.cohort import retention
from wardlens.operators.current import latest_rows
from wardlens.operators.regression import intercept, moment_sums, slope
from wardlens.plans import clinical, cohorts, finance
from wardlens.plans import forecast as fc
from wardlens.sources.tables import SCHEMAS, SchemaError, read_table


def ts(*a):
    return dt.datetime(*a)


def test_latest_rows_keeps_newest_and_survives_copies(spark):
    df = spark.createDataFrame(
        [(1, "a", ts(2024, 1, 1)), (1, "b", ts(2024, 1, 3)), (1, "b", ts(2024, 1, 3)), (2, "c", None), (2, "d", ts(2024, 1, 2))],
        "k long, v string, at timestamp",
    )
    got = {r.k: r.v for r in latest_rows(df, "k", "at").collect()}
    assert got == {1: "b", 2: "d"}
    first = {r.k: r.v for r in latest_rows(df, "k", "at", earliest=True).collect()}
    assert first == {1: "a", 2: "d"}


def test_least_squares_sum_formula_and_null_y(spark):
    # x = 1..4 with y = 10, null, 14, 13: n counts all rows, Σy and Σxy skip the null.
    df = spark.createDataFrame([(1, 1, 10.0), (1, 2, None), (1, 3, 14.0), (1, 4, 13.0)], "g int, x int, y double")
    s = moment_sums(df, ["g"], "x", ["y"])
    r = s.select(slope("y").alias("b"), intercept("y", slope("y")).alias("a")).first()
    assert r.b == pytest.approx(2.3)
    assert r.a == pytest.approx((37 - 2.3 * 10) / 4)


def test_least_squares_single_point_has_no_slope(spark):
    df = spark.createDataFrame([(1, 5, 10.0)], "g int, x int, y double")
    assert moment_sums(df, ["g"], "x", ["y"]).select(slope("y").alias("b")).first().b is None


def test_safe_div_and_quarter_label(spark):
    df = spark.createDataFrame([(1.0, 0.0, 1), (1.0, None, 4), (3.0, 2.0, None), (2.0, 4.0, 12)], "a double, b double, m int")
    rows = df.select(safe_div("a", "b").alias("r"), quarter_label("m").alias("q")).collect()
    assert [r.r for r in rows] == [None, None, 1.5, 0.5]
    # A missing month falls to the last quarter label, as the finance script's CASE does.
    assert [r.q for r in rows] == ["Q1", "Q2", "Q4", "Q4"]


def test_tidy_label_trims_and_title_cases(spark):
    df = spark.createDataFrame([("  URGENT ",), ("very urgent",), ("   ",), (None,)], "s string")
    assert [r.t for r in df.select(tidy_label("s").alias("t")).collect()] == ["Urgent", "Very Urgent", None, None]


def test_keyword_hit_case_null_and_overlap(spark):
    # Made-up triage notes for the test.
    notes = [("CHEST PAIN and cough",), ("denies nausea",), (None,), ("",), ("Shortness of breath",)]
    df = spark.createDataFrame(notes, "n string")
    out = df.select(
        keyword_hit("n", ["chest pain", "shortness of breath"]).alias("c"),
        keyword_hit("n", ["cough", "shortness of breath"]).alias("r"),
        keyword_hit("n", ["nausea"]).alias("a"),
    ).collect()
    assert [(r.c, r.r, r.a) for r in out] == [(1, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (1, 1, 0)]


def test_risk_score_terms(spark):
    df = spark.createDataFrame(
        [(4, 1, 1, 61.0), (4, 1, 1, 60.0), (4, 1, 1, None), (None, 1, 1, 90.0), (1, 0, 0, 0.0)],
        "severity int, icu_flag int, emergency_flag int, treatment_delay_minutes double",
    )
    got = [r.s for r in df.select(risk_score().alias("s")).collect()]
    assert got[0] == pytest.approx(11.3)
    assert got[1] == pytest.approx(9.8)
    assert got[2] == pytest.approx(9.8)
    assert got[3] is None
    assert got[4] == pytest.approx(1.2)


def _fin_rows(spark, rows):
    schema = SCHEMAS["financials"]
    full = []
    for hid, year, month, rev, cost, gov, margin, equip in rows:
        d = {f.name: None for f in schema.fields}
        d.update(
            hospital_id=hid, year=year, month=month, revenue=rev, operational_cost=cost, government_funding=gov,
            profit_margin=margin, equipment_investment=equip,
        )
        full.append(tuple(d[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def D(x):
    from decimal import Decimal

    return None if x is None else Decimal(str(x))


def test_risk_classes_are_strict(spark):
    hospital = spark.createDataFrame(
        [(1, "A"), (2, "B"), (3, "C"), (4, "D")], "hospital_id long, hospital_name string"
    )
    fin = _fin_rows(
        spark,
        [
            (1, 2024, 1, D(100), D(80), D(13), D(0.15), D(0)),   # margin < 0.16 and gov 0.13 > 0.12: HIGH RISK
            (2, 2024, 1, D(100), D(80), D(12), D(0.15), D(0)),   # gov exactly 0.12 is not over: WATCH
            (3, 2024, 1, D(100), D(80), D(50), D(0.18), D(0)),   # margin exactly 0.18 is not under: STABLE
            (4, 2024, 1, D(100), D(80), D(50), D(0.17), D(0)),   # WATCH
        ],
    )
    full_hospital = hospital.select(
        *[F.col(f.name) if f.name in hospital.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["hospital"].fields]
    )
    out = finance.risk_frame(fin, full_hospital)
    cls = {r.hospital_name: r.risk_flag for r in out.collect()}
    assert cls == {"A": "HIGH RISK", "B": "WATCH", "C": "STABLE", "D": "WATCH"}


def test_future_periods_cross_the_year(spark):
    fin = _fin_rows(spark, [(7, 2024, 11, D(1), D(1), D(0), D(0.1), D(0)), (7, 2024, 12, D(2), D(1), D(0), D(0.1), D(0))])
    out = fc.future_periods(fin).orderBy("period").collect()
    assert [(r.forecast_year, r.forecast_month) for r in out] == [(2025, 1), (2025, 2), (2025, 3), (2025, 4), (2025, 5), (2025, 6)]
    assert [r.period for r in out] == [13, 14, 15, 16, 17, 18]


def _visits(spark, rows):
    """Visit rows from (visit_id, patient_id, hospital_id, arrival) with the other columns filled plainly."""
    schema = SCHEMAS["visits"]
    out = []
    for vid, pid, hid, arrival in rows:
        d = {f.name: None for f in schema.fields}
        d.update(
            visit_id=vid, patient_id=pid, hospital_id=hid, arrival_ts=arrival, severity=2, icu_flag=0,
            emergency_flag=0, complaint_flag=0, loaded_at=arrival, wait_time_minutes=10.0,
            treatment_delay_minutes=20.0,
        )
        out.append(tuple(d[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


def test_readmission_counts_next_visit_within_days(spark):
    v = _visits(
        spark,
        [
            (1, 100, 1, ts(2024, 1, 1, 8)),
            (2, 100, 1, ts(2024, 1, 1, 9)),     # same day: the next visit of visit 1 is 0 days later
            (3, 100, 2, ts(2024, 1, 31, 9)),    # 30 days after visit 2, at another site
            (4, 100, 2, ts(2024, 3, 15)),       # 44 days later: visit 3 is no readmission
            (5, None, 1, ts(2024, 1, 2)),       # no patient: not counted
            (6, 200, 1, ts(2024, 1, 1)),
        ],
    )
    got = {r.hospital_id: (r.visits, r.readmissions) for r in cohorts.readmission_30d(v).collect()}
    assert got == {1: (3, 1), 2: (2, 0)}


def test_retention_offset_zero_is_whole_cohort(spark):
    v = _visits(
        spark,
        [
            (1, 1, 1, ts(2024, 1, 5)), (2, 1, 1, ts(2024, 1, 6)), (3, 1, 1, ts(2024, 3, 1)),
            (4, 2, 1, ts(2024, 1, 9)), (5, 2, 1, ts(2024, 2, 1)),
            (6, 3, 1, ts(2024, 2, 2)),
        ],
    )
    out = retention(v, [], 3).collect()
    grid = {(r.cohort_year, r.cohort_month, r.month_offset): (r.cohort_size, r.active_patients) for r in out}
    assert grid[(2024, 1, 0)] == (2, 2)
    assert grid[(2024, 1, 1)] == (2, 1)
    assert grid[(2024, 1, 2)] == (2, 1)
    assert grid[(2024, 1, 3)] == (2, 0)
    assert grid[(2024, 2, 0)] == (1, 1)
    assert all(r.retention_pct == 100.0 for r in out if r.month_offset == 0)


def test_satisfaction_rule_confusion(spark):
    schema = SCHEMAS["visits"]
    rows = []
    for i, (w, d, sat) in enumerate([(10.0, 10.0, 1), (10.0, 10.0, 0), (40.0, 10.0, 1), (40.0, 70.0, 0), (None, 1.0, 1), (5.0, 5.0, None)]):
        r = {f.name: None for f in schema.fields}
        r.update(visit_id=i, hospital_id=1, arrival_ts=ts(2024, 1, 1), loaded_at=ts(2024, 1, 1), icu_flag=0,
                 emergency_flag=0, complaint_flag=0, wait_time_minutes=w, treatment_delay_minutes=d, satisfied=sat)
        rows.append(tuple(r[f.name] for f in schema.fields))
    out = clinical.satisfaction_classifier(spark.createDataFrame(rows, schema)).first().asDict()
    assert (out["tp"], out["fp"], out["fn"], out["tn"], out["n"]) == (1, 1, 1, 1, 4)
    assert out["accuracy"] == pytest.approx(0.5)


def test_missing_column_fails_by_name(spark, tmp_path):
    path = tmp_path / "hospital.parquet"
    spark.createDataFrame([(1, "A")], "hospital_id long, hospital_name string").write.parquet(str(path))
    with pytest.raises(SchemaError, match="site_code"):
        read_table(spark, str(tmp_path), "hospital")


def test_decimal_money_is_read_as_declared(spark, tmp_path):
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in SCHEMAS["hospital"].fields])
    spark.createDataFrame([(1, "A", "S1", None, "R", 10, dt.date(2020, 1, 1))], schema).write.parquet(
        str(tmp_path / "hospital.parquet")
    )
    df = read_table(spark, str(tmp_path), "hospital")
    assert df.schema == SCHEMAS["hospital"]
    assert df.count() == 1
