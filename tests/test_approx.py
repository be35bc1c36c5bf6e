"""The approximate jobs stay within their stated error of the exact answers."""

import numpy as np
import pytest

from tests.support import data_dir, duck_frame, spark_frame
from wardlens import runs

CURRENT = """
WITH cur AS (
  SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1
)
"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_flow_percentiles_approx_rank_error(spark, sf):
    base = data_dir(sf)
    got = spark_frame(runs.flow_percentiles_approx(spark, base))
    values = duck_frame(
        base,
        CURRENT
        + """
        SELECT hospital_id, 'wait' AS stage, wait_time_minutes AS v FROM cur WHERE wait_time_minutes >= 0
        UNION ALL
        SELECT hospital_id, 'delay', treatment_delay_minutes FROM cur WHERE treatment_delay_minutes >= 0
        """,
    )
    groups = {k: np.sort(g["v"].to_numpy()) for k, g in values.groupby(["hospital_id", "stage"])}
    assert set(groups) == set(zip(got.hospital_id, got.stage))
    for row in got.itertuples(index=False):
        v = groups[(row.hospital_id, row.stage)]
        n = len(v)
        assert row.n == n
        for p, q in ((0.5, row.p50), (0.9, row.p90), (0.95, row.p95)):
            lo = np.searchsorted(v, q, side="left")
            hi = np.searchsorted(v, q, side="right")
            assert hi > lo, f"{q} is not a value of the data"
            # Ranks lo+1..hi hold the value; one of them lies within 0.01·n of p·n,
            # or within one rank where 0.01·n is less than one.
            tol = max(0.01 * n, 1.0)
            assert lo + 1 - tol <= p * n <= hi + tol, (row, p, lo, hi, n)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_patients_approx_within_five_percent(spark, sf):
    base = data_dir(sf)
    got = spark_frame(runs.distinct_patients_approx(spark, base))
    exact = duck_frame(
        base,
        CURRENT
        + """
        SELECT hospital_id, year(arrival_ts)::INT AS year, month(arrival_ts)::INT AS month,
               COUNT(*) AS visits, COUNT(DISTINCT patient_id) AS patients
        FROM cur GROUP BY ALL
        """,
    )
    e = {(r.hospital_id, r.year, r.month): (r.visits, r.patients) for r in exact.itertuples(index=False)}
    assert len(got) == len(e)
    for r in got.itertuples(index=False):
        visits, patients = e[(r.hospital_id, r.year, r.month)]
        assert r.visits == visits
        assert abs(r.patients - patients) <= 0.05 * patients
