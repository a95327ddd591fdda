import os
from pathlib import Path

import pytest

from clicktrail.plans import runtime


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = runtime.session(
        "clicktrail-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_location(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture()
def shuffled(spark):
    """Joins shuffle both sides into a fixed number of tasks, as those of large tables do."""
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in plain}
    for key, value in plain.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)
