import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tickloom.plans.scratch import create_scratch_folder
from tickloom.plans.slicing import SLICE_ROWS_SETTING
from tickloom.session import build_session

pytest.register_assert_rewrite("tests.compare")

# Thousands of tiny jobs run faster without the optimizing JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch(spark):
    """Return the session's scratch directory for intermediate results."""
    return Path(urlparse(create_scratch_folder(spark, "probe")).path).parent


@pytest.fixture(params=[None, 9], ids=["whole keys", "sliced keys"])
def any_slicing(request, spark):
    """Run a test with the default slice size, then slicing every key with more than a few rows."""
    if request.param:
        spark.conf.set(SLICE_ROWS_SETTING, request.param)
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)
