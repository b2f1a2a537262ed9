import os

import pytest

from censario.session import build_session
from censario.sources.staging import StagingArea
from tests.odd_files import make_edge_case_files
from tests.odd_tables import make_edge_case_tables
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at three scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Create a data directory of small edge-case tables."""
    return write_sources(
        tmp_path_factory.mktemp("odd"),
        raw_files=make_edge_case_files(),
        **make_edge_case_tables(seed=1),
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def staged(spark, tmp_path):
    return StagingArea(spark, str(tmp_path / "staged"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable automatic broadcast joins and partition coalescing to mimic large-scale execution on small data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
