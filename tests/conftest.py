import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from alphaloom.plans.sizing import BROADCAST_VALUES_SETTING, ROWS_PER_TASK_SETTING
from alphaloom.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # Python workers inherit PYTHONPATH, so remove entries that would make this package importable.
    paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    filtered_paths = (path for path in paths if not Path(path, "alphaloom").exists())
    os.environ["PYTHONPATH"] = os.pathsep.join(filtered_paths)
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny stages, too short to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Simulate a cluster, where Python workers cannot import this package.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session with a low rows-per-task limit and automatic broadcasts disabled.

    Small groups exceed the limit, forcing small inputs to use the plans meant for large datasets.
    """
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "6")
    session.conf.set(BROADCAST_VALUES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request) -> SparkSession:
    """Run a test with both the default and the large-dataset query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample folder sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir)
    return str(output_dir)
