import os
from pathlib import Path

import pytest

from staylake.session import get_session
from staylake.sources.store import TableStore

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "4g",
            # Use a large UTC offset with DST to verify that results are time zone independent.
            "spark.sql.session.timeZone": "Australia/Sydney",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
