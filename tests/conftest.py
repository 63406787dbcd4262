import os
import threading
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hireloom import runtime


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.stage.maxConsecutiveAttempts", "50")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Deliberately far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Parametrize over the standard dataset and, if available, its variant with extra nulls and duplicates."""
    if request.param == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("the test data has no odd copy")
    return str(data_root / request.param)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcasting so that jobs use the code path for large tables."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def losing_shuffles(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        # Back off exponentially so that even a slow machine can finish its longest chain of stages.
        delay_seconds = 0.3
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.3

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture(params=["broadcast", "joined"])
def either_route(request):
    """Run a test twice: with the default broadcast limits and with broadcasting disabled."""
    if request.param == "joined":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides ``spark.sql.*`` configs for one test. Use underscores for dots in names."""
    overridden_keys = []

    def set_sql_conf(**overrides):
        for name, value in overrides.items():
            overridden_keys.append(f"spark.sql.{name.replace('_', '.')}")
            spark.conf.set(overridden_keys[-1], value)

    yield set_sql_conf
    for name in overridden_keys:
        spark.conf.unset(name)
