import os
from contextlib import nullcontext

import pytest
from hypothesis import HealthCheck, settings

from shelfscan.session import build_session
from tests.awkward_tables import build_edge_case_tables
from tests.support import LARGE_INPUT_SETTINGS, session_settings, write_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SIZE", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, spark):
    """Yield each input dataset's directory. The edge-case dataset also forces the query plans for large inputs."""
    with (
        session_settings(spark, LARGE_INPUT_SETTINGS)
        if request.param == "awkward"
        else nullcontext()
    ):
        yield request.getfixturevalue(f"{request.param}_dir")
