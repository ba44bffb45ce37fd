import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_city import make_edge_case_tables
from tests.support import write_tables
from tractwise.session import build_session
from tractwise.settings import BROADCAST_BYTES, HOT_KEY_ROWS


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tractwise tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_city() -> str:
    """Path to the sample dataset with 60 tracts."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def city() -> str:
    """Path to the sample dataset with 600 tracts."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_city(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_city(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a setter for Spark session config values, which are unset after the test."""
    changed_keys = []

    def set_conf(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def nothing_fits(configure) -> None:
    """Force large-table code paths by disabling broadcasts and lowering the hot-key threshold."""
    configure(BROADCAST_BYTES.key, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure(HOT_KEY_ROWS.key, 5)


@pytest.fixture(params=["broadcast", "shuffle"])
def join_strategy(request) -> str:
    if request.param == "shuffle":
        request.getfixturevalue("nothing_fits")
    return request.param
