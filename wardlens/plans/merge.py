"""Incremental upsert of the visit log into a durable target keyed by visit_id.

The log is cut into load batches by ``loaded_at`` (``window(loaded_at,
width)``, one day by default). Merging a batch keeps, per visit_id, the row
with the latest loaded_at among the target and the batch: a later load
replaces, a new visit is inserted, an older or equal load changes nothing.
That rule is associative, so consecutive pending batches may be merged in one
commit with the same result as one at a time, and merging a batch twice
changes nothing (replays are idempotent).

Storage is plain parquet: each commit writes a new version folder, then
appends one row (version, folder, greatest loaded_at merged) to the ``_commits``
log. A run resumes at that loaded_at, itself included, so visits that reach the
log later on a day already begun are merged by the next run. A version folder
written without its log row (a stop between the two writes) is simply written
again.

A commit takes ``commit_batches`` consecutive batches. The last one of a run
writes the whole target; those before it append the rows of their batches as they
are, which readers merge with the last whole version. So a backfill of any number
of days shuffles every row once and writes it twice at most, and a stop after any
commit loses nothing. Folders superseded within the same run are removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens import params
from wardlens.operators.current import VISIT_COLUMNS, latest_rows

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("loaded_to", T.TimestampType()),
        T.StructField("batches", T.IntegerType()),
        T.StructField("whole", T.BooleanType()),
    ]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _remove(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def last_commit(spark: SparkSession, target_dir: str):
    """The latest commit row of the target, or None for a new target."""
    log_path = f"{target_dir}/_commits"
    if not _exists(spark, log_path):
        return None
    return spark.read.schema(COMMIT_SCHEMA).parquet(log_path).orderBy(F.col("version").desc()).first()


def target_folders(spark: SparkSession, target_dir: str) -> list[str]:
    """The folders that make up the target: its last whole version and the batches committed since."""
    log_path = f"{target_dir}/_commits"
    if not _exists(spark, log_path):
        return []
    # Logs without the column are of targets whose every version is whole.
    log = spark.read.schema(COMMIT_SCHEMA).parquet(log_path).withColumn("whole", F.coalesce("whole", F.lit(True)))
    last = log.filter("whole").agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    return [r.path for r in log.filter(F.col("version") >= last).orderBy("version").collect()]


def read_target(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The target as of its last commit, or None for a new target."""
    folders = target_folders(spark, target_dir)
    if not folders:
        return None
    rows = spark.read.parquet(*folders).select(*VISIT_COLUMNS)
    return rows if last_commit(spark, target_dir).whole is not False else latest_rows(rows, "visit_id", "loaded_at")


def merge_batch(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Target after merging one batch (or several consecutive ones): latest loaded_at per visit."""
    rows = batch.select(*VISIT_COLUMNS)
    if target is not None:
        rows = target.select(*VISIT_COLUMNS).unionByName(rows)
    return latest_rows(rows, "visit_id", "loaded_at")


def pending_rows(visits: DataFrame, target: DataFrame | None, loaded_to: dt.datetime | None) -> DataFrame:
    """Rows not merged yet: loaded after ``loaded_to``, or at that very time and not in the target."""
    if target is None:
        return visits
    edge = F.col("loaded_at") == F.lit(loaded_to)
    known = target.filter(edge).select("visit_id")
    late = visits.filter(edge).join(known, "visit_id", "left_anti").select(*visits.columns)
    return visits.filter(F.col("loaded_at") > F.lit(loaded_to)).unionByName(late)


def batch_bounds(rows: DataFrame, width: str) -> list[tuple]:
    """(first, last) loaded_at of every load batch, oldest first: one line per batch reaches the driver."""
    b = rows.groupBy(F.window("loaded_at", width).alias("w"))
    b = b.agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    return [(r["first"], r["last"]) for r in b.orderBy("w.start").collect()]


def visit_incremental_merge(
    spark: SparkSession,
    visits: DataFrame,
    target_dir: str,
    width: str = params.MERGE_BATCH_WIDTH,
    commit_batches: int = params.MERGE_COMMIT_BATCHES,
    max_commits: int | None = None,
) -> DataFrame:
    """Merge every pending load batch into the target, commit by commit; return the target.

    ``max_commits`` stops early (as a stop would); the next call resumes.
    """
    head = last_commit(spark, target_dir)
    version = head.version if head else 0
    folders = target_folders(spark, target_dir)
    pending = pending_rows(visits, spark.read.parquet(*folders) if head else None, head.loaded_to if head else None)
    batches = batch_bounds(pending, width)
    groups = [batches[i : i + commit_batches] for i in range(0, len(batches), commit_batches)][:max_commits]
    made_here: list[str] = []
    for number, group in enumerate(groups, 1):
        first, last = group[0][0], group[-1][1]
        batch = visits.filter(F.col("loaded_at").between(F.lit(first), F.lit(last)))
        whole = number == len(groups)
        version += 1
        path = f"{target_dir}/v{version:06d}"
        target = spark.read.parquet(*folders) if whole and folders else None
        rows = merge_batch(target, batch) if whole else batch.select(*VISIT_COLUMNS)
        rows.write.mode("overwrite").parquet(path)
        commit = spark.createDataFrame([(version, path, last, len(group), whole)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{target_dir}/_commits")
        if whole:
            for folder in made_here:
                _remove(spark, folder)
        made_here.append(path)
        folders.append(path)
    target = read_target(spark, target_dir)
    return spark.createDataFrame([], visits.select(*VISIT_COLUMNS).schema) if target is None else target
