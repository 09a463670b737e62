"""Shared fixtures for the Spark session and sample tables."""

import os
import time

import pytest

from blogsieve.session import build_session
from tests import awkward
from tests.support import LARGE_SCALE_CONF, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    # PySpark returns collected timestamps in the local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:MetaspaceSize=384m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def large_scale_plans(spark):
    """Force small tables through the large-scale code paths: shuffles, salting and sharding."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.make_all_tables())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request):
    """Parametrize over all datasets. The edge-case (``awkward``) one uses large-scale plans."""
    if request.param == "awkward":
        request.getfixturevalue("large_scale_plans")
    return request.getfixturevalue(f"{request.param}_tables")
