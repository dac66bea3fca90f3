"""Shared pytest fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from jobloom.operators.bounded import BROADCAST_BYTES, ROWS_PER_TASK
from jobloom.session import build_session
from jobloom.sources.rules import RuleBook

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "checkpoints"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def samples(request, sample_root):
    """Return a sample directory, parametrized over typical data and data with many nulls and duplicates."""
    folder = sample_root / request.param
    if request.param == "odd" and not folder.is_dir():
        pytest.skip("There are no sample tables with nulls and repeats.")
    return str(folder)


@pytest.fixture(scope="session")
def small_samples(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def rules(spark, small_samples):
    return RuleBook.from_folder(spark, small_samples)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["roomy", "cramped"])
def limits(request, configure):
    """Run a test with default limits, then with limits low enough for small inputs to hit the large-input code paths."""
    if request.param == "cramped":
        configure({ROWS_PER_TASK: 16, BROADCAST_BYTES: 0})
