"""Every job that has an oracle SQL file agrees with it on the test tables."""

import pytest

from tests.support import assert_same_rows, data_dir, duck_frame, spark_frame
from wardlens import runs
from wardlens.plans import oracle

# Rounded outputs may differ by one unit in the last place only at exact ties.
NAMES = oracle.names()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_oracle(spark, name, sf):
    base = data_dir(sf)
    job = getattr(runs, name)
    actual = spark_frame(job(spark, base))
    expected = duck_frame(base, oracle.sql(name))
    assert_same_rows(actual, expected, label=f"{name}@{sf}")
