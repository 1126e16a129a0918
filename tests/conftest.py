"""Shared Spark session and data directory fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from pixelfold.runtime import jvm
from pixelfold.sources.network import Network
from pixelfold.sources.onnx_graph import build_convolution_model
from tests.support import networks, odd_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a non-UTC time zone to expose code that implicitly assumes UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Asia/Tokyo")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def network():
    return Network(build_convolution_model(networks.LAYERS))


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Treat every table as large, so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr(jvm, "input_bytes", lambda df: 100 << 40)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
