import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from sensorlake.session import build_session

    # The checkpoint folder is unset in a test run, so the tests name their own.
    work = tempfile.mkdtemp(prefix="sensorlake-test-")
    session = build_session(
        "local[4]", "sensorlake-tests", 8,
        extra={"spark.checkpoint.dir": work, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()
