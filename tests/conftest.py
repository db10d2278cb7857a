import os
from contextlib import contextmanager
from functools import cache
from itertools import count

import pytest

from airtally.operators.sieve import SMALL_INPUT_SETTING
from airtally.plans.mart import MART_COLUMNS, mart_from_folder
from airtally.session import local_session
from airtally.sources.scratch import materialize
from airtally.sources.table import Table
from airtally.sources.warehouse import Warehouse
from tests import builders, tangled


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # This zone has a DST gap at 02:00-03:00 on 9 March 2025, a date with airings in the sample data.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = local_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.open(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return builders.write_input_tables(
        tmp_path_factory.mktemp("tangled"), **tangled.generate_input_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def mart_of(spark):
    """Return a function that builds and caches the mart for each data directory."""
    return cache(lambda data_dir: materialize(mart_from_folder(spark, data_dir)))


@pytest.fixture
def share_marts(monkeypatch, mart_of):
    """Return a function that patches a module to select from the cached `mart_of` result instead of rebuilding it."""

    def get_cached_mart(spark, data_dir, target=None, columns=MART_COLUMNS):
        if set(columns) <= set(MART_COLUMNS):
            return mart_of(data_dir).select(*columns)
        return mart_from_folder(spark, data_dir, target, columns)

    return lambda module: monkeypatch.setattr(
        module, "mart_from_folder", get_cached_mart
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code path regardless of table size."""
    spark.conf.set(SMALL_INPUT_SETTING, "0")
    yield
    spark.conf.unset(SMALL_INPUT_SETTING)


@pytest.fixture
def shuffled_bytes(spark, request):
    """Yield a function that returns the test's total shuffle write bytes so far."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_shuffle_write_bytes():
        context.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.nodeid))
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        assert stage_ids
        return sum(
            context.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
            for stage_id in stage_ids
        )

    spark.sparkContext.setJobGroup(request.node.nodeid, "measured")
    yield get_shuffle_write_bytes
    context.clearJobGroup()


@pytest.fixture(scope="session")
def wordy_dir(tmp_path_factory):
    return builders.write_input_tables(
        tmp_path_factory.mktemp("wordy"),
        raw_brasil=builders.make_long_transcript_rows(),
    )


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that fails the job just before its `nth` commit to a table path ending in `name`."""

    @contextmanager
    def fail_before_commit(name, nth=1):
        original_publish = Table._publish
        attempts = count(1)

        def publish_or_fail(table, *args):
            if table.path.endswith(name) and next(attempts) == nth:
                raise RuntimeError("stopped by the test")
            original_publish(table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Table, "_publish", publish_or_fail)
            yield

    return fail_before_commit
