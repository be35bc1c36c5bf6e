"""Session helpers: settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


#: Setting that names the work folder, if it is not that of ``spark.checkpoint.dir``.
WORK_DIR = "spark.wardlens.workDir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "wardlens", extra: dict | None = None
) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE on, UI off).

    The number of shuffle partitions is left to the cluster's settings unless
    it is given.

    ``extra`` settings are applied last and override these.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    b = SparkSession.builder.master(master).appName(app)
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Calendar fields of timestamps (month of arrival, hour windows) are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, stream checkpoints and lineage cuts.

    It is the folder named by ``spark.wardlens.workDir``, else by
    ``spark.checkpoint.dir``, unchanged, so a later session with the same
    setting finds what an earlier one wrote. On a cluster every executor must
    reach it. Only a local session without either setting gets a temporary
    folder of its own. Sets the session's checkpoint folder where none is set.
    """
    sc = spark.sparkContext
    root = spark.conf.get(WORK_DIR, None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="wardlens-")
        spark.conf.set(WORK_DIR, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)
