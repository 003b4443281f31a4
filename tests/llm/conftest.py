import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import documents


@pytest.fixture(scope="session")
def scattered(spark) -> SparkSession:
    """Return a session without partition coalescing or auto-broadcast, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return documents(spark, [])
