import pytest

from hourledger.session import build_session
from tests.support import LARGE_DATA_SETTINGS, session_with_settings

# The tests run many tiny queries. These settings cut startup time without changing query plans.
FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return a local session that retries failed tasks once, like a cluster after executor loss."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = FAST_STARTUP_SETTINGS | {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that forces the join and sort strategies used for large tables."""
    return session_with_settings(spark, LARGE_DATA_SETTINGS)
