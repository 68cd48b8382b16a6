"""One local Spark session for all tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from ledgerlake.session import build_session
    s = build_session(master="local[4]", app_name="ledgerlake-tests", shuffle_partitions=4,
                      extra={"spark.driver.memory": "4g",
                             "spark.checkpoint.dir": str(tmp_path_factory.mktemp("state"))})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
