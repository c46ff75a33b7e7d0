import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from loadloom.session import BLOCK_ROWS, BROADCAST_ROWS, TILE_ROWS, build_session
from loadloom.sources.stored_table import StoredTable
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with DST transitions, which must never affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of test tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["odd_tables", "medium_tables"])
def any_tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def stopped_at(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that interrupts a job just before it commits to the given table."""
    original_save = StoredTable._save

    @contextmanager
    def interrupt_before_commit(table: StoredTable) -> Iterator[None]:
        def save_or_raise(self: StoredTable, *args) -> None:
            if self.path == table.path:
                raise InterruptedError
            original_save(self, *args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(StoredTable, "_save", save_or_raise)
            yield

    return interrupt_before_commit


@pytest.fixture
def with_settings(spark: SparkSession) -> Iterator[Callable]:
    """Yield a function that overrides session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(with_settings: Callable) -> None:
    """Lower the size thresholds so that small tables exercise block splitting, salting and tiling."""
    with_settings({BLOCK_ROWS.name: 20, BROADCAST_ROWS.name: 0, TILE_ROWS.name: 16})
