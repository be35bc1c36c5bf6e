"""Incremental visit merge: late loads of a day, stop and resume, replay of a batch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardlens.operators.current import VISIT_COLUMNS
from wardlens.plans import merge
from wardlens.sources.tables import SCHEMAS


def _log(spark):
    """A visit log over four load days: new visits, a later correction, an older and an equal re-load."""
    schema = SCHEMAS["visits"]

    def day(d, h=8):
        return dt.datetime(2024, 1, d, h)

    raw = [
        # (visit_id, wait, loaded_at)
        (1, 10.0, day(1)), (2, 20.0, day(1)), (3, 30.0, day(1, 9)),
        (1, 11.0, day(2)),              # later load of visit 1 replaces it
        (4, 40.0, day(2)), (4, 41.0, day(2, 10)),  # two loads within one batch: the later wins
        (2, 99.0, day(1)),              # equal loaded_at of visit 2, same batch: either copy is "the" row
        (5, 50.0, day(3)),
        (3, 31.0, day(4)),
    ]
    out = []
    for vid, wait, loaded in raw:
        r = {f.name: None for f in schema.fields}
        r.update(visit_id=vid, patient_id=vid * 10, hospital_id=1, arrival_ts=dt.datetime(2024, 1, 1),
                 severity=2, icu_flag=0, emergency_flag=0, complaint_flag=0, wait_time_minutes=wait,
                 loaded_at=loaded)
        out.append(tuple(r[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


def _latest(df):
    return {r.visit_id: (r.wait_time_minutes, r.loaded_at) for r in df.collect()}


def _expected(log):
    rows = {}
    for r in log.collect():
        if r.visit_id not in rows or r.loaded_at > rows[r.visit_id].loaded_at:
            rows[r.visit_id] = r
    return {k: r.loaded_at for k, r in rows.items()}


def test_later_loads_of_a_day_already_merged(spark, tmp_path):
    """A run at noon, then more loads of the same day: a new visit and a correction."""
    log, target = _log(spark), str(tmp_path / "t")
    noon = log.filter(F.col("loaded_at") < F.lit(dt.datetime(2024, 1, 2, 9)))
    merge.visit_incremental_merge(spark, noon, target)
    got = _latest(merge.visit_incremental_merge(spark, log, target))
    assert {k: v[1] for k, v in got.items()} == _expected(log) and got[4][0] == 41.0


def test_rows_loaded_at_the_last_merged_time(spark, tmp_path):
    """A visit that carries the very loaded_at at which the last run stopped is still merged."""
    log, target = _log(spark), str(tmp_path / "t")
    merge.visit_incremental_merge(spark, log.filter("visit_id = 1"), target)
    merge.visit_incremental_merge(spark, log.filter("visit_id in (1, 4)"), target)
    assert set(_latest(merge.visit_incremental_merge(spark, log.filter("visit_id in (1, 4)"), target))) == {1, 4}


def test_merge_keeps_latest_row_per_visit(spark, tmp_path):
    log = _log(spark)
    out = merge.visit_incremental_merge(spark, log, str(tmp_path / "t"), commit_batches=1)
    assert out.columns == VISIT_COLUMNS
    got = _latest(out)
    assert {k: v[1] for k, v in got.items()} == _expected(log)
    assert got[1][0] == 11.0 and got[4][0] == 41.0 and got[3][0] == 31.0
    assert got[2][0] in (20.0, 99.0)
    assert out.count() == 5


def test_stop_and_resume_gives_the_same_table(spark, tmp_path):
    log = _log(spark)
    whole = _latest(merge.visit_incremental_merge(spark, log, str(tmp_path / "whole"), commit_batches=1))
    target = str(tmp_path / "stopped")
    merge.visit_incremental_merge(spark, log, target, commit_batches=1, max_commits=2)
    head = merge.last_commit(spark, target)
    assert head.version == 2 and head.loaded_to == dt.datetime(2024, 1, 2, 10)
    resumed = merge.visit_incremental_merge(spark, log, target, commit_batches=1)
    assert {k: v[1] for k, v in _latest(resumed).items()} == {k: v[1] for k, v in whole.items()}
    assert merge.last_commit(spark, target).version == 4
    # Nothing is pending after a full run: a second run adds no commit.
    merge.visit_incremental_merge(spark, log, target, commit_batches=1)
    assert merge.last_commit(spark, target).version == 4


def test_stop_before_the_whole_target_is_written(spark, tmp_path, monkeypatch):
    """All but the last commit only append their rows, which are merged when they are read."""
    log, target = _log(spark), str(tmp_path / "t")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(merge, "merge_batch", stop)
        with pytest.raises(InterruptedError):
            merge.visit_incremental_merge(spark, log.filter("loaded_at < '2024-01-03'"), target, commit_batches=1)
        assert merge.last_commit(spark, target).version == 1
        assert sorted(_latest(merge.read_target(spark, target))) == [1, 2, 3] and merge.read_target(spark, target).count() == 3
        with pytest.raises(InterruptedError):
            merge.visit_incremental_merge(spark, log, target, commit_batches=1)
    assert merge.last_commit(spark, target).version == 3
    early = log.filter("loaded_at < '2024-01-04'")
    assert {k: v[1] for k, v in _latest(merge.read_target(spark, target)).items()} == _expected(early)
    got = merge.visit_incremental_merge(spark, log, target, commit_batches=1)
    assert {k: v[1] for k, v in _latest(got).items()} == _expected(log) and got.count() == 5


def test_replayed_batch_changes_nothing(spark, tmp_path):
    log = _log(spark)
    target = merge.visit_incremental_merge(spark, log, str(tmp_path / "t"), commit_batches=1)
    day2 = log.filter(F.to_date("loaded_at") == F.lit("2024-01-02"))
    replayed = merge.merge_batch(target, day2)
    assert {k: v[1] for k, v in _latest(replayed).items()} == {k: v[1] for k, v in _latest(target).items()}
    # An older load of visit 1 than the one merged changes nothing either.
    stale = log.filter((F.col("visit_id") == 1) & (F.to_date("loaded_at") == F.lit("2024-01-01")))
    assert _latest(merge.merge_batch(target, stale))[1][0] == 11.0
