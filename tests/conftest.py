import os
from collections.abc import Iterator
from pathlib import Path

import pytest

from clicktide.operators.skew import DEFAULT_MIN_TASK_ROWS, MIN_TASK_ROWS_SETTING
from clicktide.session import build_session, overridden
from clicktide.storage import SHARED_FOLDER_SETTING
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # A half-hour offset with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        # A low threshold makes even small tables exercise the code paths that split hot keys.
        MIN_TASK_ROWS_SETTING: "40",
    }
    # Pin the core count because sampling and partitioning depend on it.
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scale_dirs() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_dir(scale_dirs) -> str:
    return str(scale_dirs / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop_dir", "odd_dir", "empty_dir"])
def data_dir(request, spark) -> Iterator[str]:
    """Yield each dataset directory. The shop dataset uses the default skew threshold, so both plans are covered."""
    settings = (
        {MIN_TASK_ROWS_SETTING: str(DEFAULT_MIN_TASK_ROWS)}
        if request.param == "shop_dir"
        else {}
    )
    with overridden(spark, settings):
        yield request.getfixturevalue(request.param)
