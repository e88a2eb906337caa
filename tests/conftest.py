"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds the sample warehouses."""

import os
from contextlib import contextmanager

import pytest

from nearstock.files import Files
from nearstock.session import build_session
from tests.warehouses import generate_edge_case_tables, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("nearstock-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def set_conf(key, value):
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def failing(monkeypatch):
    """Return a context manager that injects and expects a failure before any move to a path containing ``moves_to``."""
    original_move = Files.move

    @contextmanager
    def inject_failure(moves_to):
        def failing_move(fs, source, target):
            if moves_to in target:
                raise OSError("stopped for the test")
            original_move(fs, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Files, "move", failing_move)
            yield

    return inject_failure


@pytest.fixture
def lose_executor(spark):
    """Return a function that simulates executor loss by dropping all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def simulate_executor_loss():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keys()):
            spark_env.blockManager().removeRdd(rdd_id)

    return simulate_executor_loss


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample warehouse {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("messy"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy"])
def location(request):
    """Parametrize a test over the realistic sample warehouse and the edge-case warehouse."""
    return request.getfixturevalue(request.param)
