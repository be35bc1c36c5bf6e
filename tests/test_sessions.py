"""Tables and merge positions outlive a session: two sessions in turn on the same setting."""

import os
import subprocess
import sys

from tests.support import data_dir

RUN = """
import sys
from wardlens import runs
from wardlens.session import build_session, work_root
folder, data, job = sys.argv[1:]
spark = build_session("local[2]", 2, extra={"spark.checkpoint.dir": folder})
rows = getattr(runs, job)(spark, data).count()
print("RESULT", rows, work_root(spark))
"""


def _run(folder, job):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    args = [sys.executable, "-c", RUN, str(folder), data_dir("sf0.001"), job]
    out = subprocess.run(args, cwd=repo, env=os.environ | {"PYTHONPATH": repo}, capture_output=True, text=True, timeout=300)
    return next(line for line in out.stdout.splitlines() if line.startswith("RESULT"))


def _commits(folder):
    return [f for d, _, files in os.walk(folder) if d.endswith("_commits") for f in files if f.endswith(".parquet")]


def test_second_session_resumes_merge_and_ingest(tmp_path):
    first = _run(tmp_path, "visit_incremental_merge")
    commits = _commits(tmp_path)
    assert commits and _run(tmp_path, "visit_incremental_merge") == first and _commits(tmp_path) == commits
    assert _run(tmp_path, "flow_event_ingest") == _run(tmp_path, "flow_event_ingest")
