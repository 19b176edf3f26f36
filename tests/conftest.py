import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import fill
from tests.support import DataFolder, StoredTable
from wireloom.operators.skew import HOT_KEY_MIN_ROWS_SETTING
from wireloom.runtime import scratch
from wireloom.runtime.session import build_session, changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "wireloom tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Results must not depend on the time zone, so use one with a half-hour offset and daylight saving.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(spark_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return fill(DataFolder(tmp_path_factory.mktemp("awkward")), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return DataFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def data(tmp_path) -> DataFolder:
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def small_keys_are_busy(spark) -> Iterator[None]:
    """Set the minimum row count for hot keys to zero so that small inputs exercise skew handling."""
    with changed_settings(spark, {HOT_KEY_MIN_ROWS_SETTING: "0"}):
        yield


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so that Spark plans joins as it would for large tables."""
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def nothing_is_small(no_broadcasts, monkeypatch) -> None:
    """Disable the library's own size-based broadcasts as well as Spark's automatic ones."""
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)


@pytest.fixture
def stored(monkeypatch) -> list[StoredTable]:
    """Record every scratch table written during the test, in write order."""
    tables, original_store = [], scratch._store

    def store_and_record(df, *args):
        plan = df._jdf.queryExecution().executedPlan().toString()
        stored_df = original_store(df, *args)
        tables.append(StoredTable(plan, stored_df.columns, stored_df.count()))
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_record)
    return tables


@pytest.fixture(params=["broadcast", "salted"])
def either_lookup(request) -> None:
    """Run a test with both lookup join strategies: broadcast and salted."""
    if request.param == "salted":
        request.getfixturevalue("nothing_is_small")
