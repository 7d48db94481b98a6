import os

import pytest

from snaptrail.operators.skew import BROADCAST_ROWS_SETTING, GROUP_ROWS_SETTING
from snaptrail.session import build_session
from snaptrail.sources.publication import VersionedDataset
from snaptrail.sources.store import Store
from tests.odd_tables import write_edge_case_tables

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "2",
    "spark.driver.memory": "4g",
    # Skip checksum files, which would be half of all writes for these tiny tables.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}

# Low thresholds let a few rows exercise every code path meant for very large groups.
LOW_THRESHOLD_SETTINGS = {
    GROUP_ROWS_SETTING: "16",
    BROADCAST_ROWS_SETTING: "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def crowded(configure):
    configure(LOW_THRESHOLD_SETTINGS)


@pytest.fixture(params=["ordinary", "crowded"])
def either_path(request):
    """Run a test once with standard windows and joins, and once with their skew-safe variants."""
    if request.param == "crowded":
        request.getfixturevalue("crowded")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def output(spark, tmp_path):
    return VersionedDataset(spark, str(tmp_path / "output"))


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "drop box+1"
    folder.mkdir()
    return folder
