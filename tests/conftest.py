import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from wardlens.session import build_session

    # Tests run in local mode; written tables and stream checkpoints go to a
    # fresh folder of this test session.
    work = tempfile.mkdtemp(prefix="wardlens-tests-")
    s = build_session("local[8]", shuffle_partitions=8, app="wardlens-tests", extra={"spark.checkpoint.dir": work})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
