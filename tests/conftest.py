import os
from pathlib import Path

import pytest

from ridemill.operators import joins, lineage
from ridemill.session import local_session
from ridemill.sources.scratch import create_scratch_namespace
from ridemill.sources.warehouse import create_scratch_warehouse
from tests.data_folders import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        8,
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def either_dir(request) -> str:
    """Run a test on both the supplied dataset and the synthetic edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def namespace(spark):
    return create_scratch_namespace(spark)


@pytest.fixture
def warehouse(spark):
    return create_scratch_warehouse(spark)


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, set_conf):
    """Run a test twice: with defaults, then with broadcast joins disabled and few rows per task."""
    if request.param == "shuffle":
        monkeypatch.setattr(lineage, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "ROWS_PER_SLICE", 2)
        set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
