import os

import pytest

from cardwarden.plans.hot_keys import MIN_PARTITION_ROWS_SETTING
from cardwarden.session import CHECKPOINT_SETTING, build_session
from tests import made_up
from tests.builders import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        4,
        {
            "spark.driver.memory": "4g",
            CHECKPOINT_SETTING: str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Path to a dataset of realistic traffic for a few hundred cards."""
    return _get_sample_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def larger_data() -> str:
    """Path to a dataset large enough to distinguish model accuracy from chance."""
    return _get_sample_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Path to a small synthetic dataset of edge cases: ties, nulls, boundary values and hot keys."""
    return made_up.write_dataset(
        tmp_path_factory.mktemp("awkward"), made_up.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def split_everything(spark):
    """Force hot-key splitting on tiny inputs, and use a time zone with a DST transition in the data's time range."""
    with settings(
        spark,
        {
            MIN_PARTITION_ROWS_SETTING: "1",
            "spark.sql.session.timeZone": "America/New_York",
        },
    ):
        yield


def _get_sample_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample dataset {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
