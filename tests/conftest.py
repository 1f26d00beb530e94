from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spokeslice.runtime.session import build_session
from spokeslice.sources.tables import SCHEMAS
from tests.awkward_tables import write_tables
from tests.support import get_test_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.sql.session.timeZone": "Europe/Lisbon",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(
    tmp_path_factory: pytest.TempPathFactory, spark: SparkSession
) -> dict[str, str]:
    """Return the standard, edge-case and empty data directories, each containing all input tables."""
    return {
        "ordinary": get_test_data_dir("sf0.001"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), list(SCHEMAS), seed=1
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), list(SCHEMAS), seed=None
        ),
    }
