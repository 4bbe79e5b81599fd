import os

import pytest

from hantally import get_session
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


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


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and broadcast joins so that small inputs exercise the large-input code paths."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.hantally.broadcastLimit": "0",
        }
    )


@pytest.fixture
def n_portions(spark, configure):
    """Target 100 bytes of text per partition and return a partition count small inputs would not otherwise reach."""
    configure({"spark.hantally.portionBytes": "100"})
    return spark.sparkContext.defaultParallelism + 9


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_data_folder(
        tmp_path_factory.mktemp("awkward"), awkward.build_tables()
    )
