import pytest

from freshet.operators import probe
from freshet.session import build_session
from tests import odd_tables
from tests.support import NO_BROADCAST, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tests run many short queries, so the optimising JIT compiler never pays off.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
            ),
            # Use a zone far from UTC with daylight saving to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # The default manager starts a shell process for nearly every operation on a local disk.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_table_plans(spark, monkeypatch):
    """Treat every table as large to force salted joins, split windows and range-based probes."""
    monkeypatch.setattr(probe, "MIN_BYTES_PER_CORE", 0)
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def data(tmp_path):
    """Return an empty directory for input tables."""
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    return data_dir


@pytest.fixture
def root(tmp_path):
    """Return the root path for a job's tables and checkpoints."""
    return str(tmp_path / "root")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    """Write a small edge-case version of every input table and return the directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    for delivery in range(odd_tables.NUM_DELIVERIES):
        odd_tables.write_delivery(data_dir, delivery)
    return str(data_dir)
