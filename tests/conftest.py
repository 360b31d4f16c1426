"""Shared fixtures: the Spark session, sample sites and config overrides for large-data paths."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from linklex.session import build_session, temporary_settings
from tests import awkward_site
from tests.support import get_sample_dir

# Test inputs are tiny, so use only the C1 JIT compiler; C2 compilation would not pay off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "linklex-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A fractional-hour UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_site():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_site():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory):
    return awkward_site.write(tmp_path_factory.mktemp("odd_site"), awkward_site.TABLES)


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory):
    return awkward_site.write(tmp_path_factory.mktemp("empty_site"), {})


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture(scope="class")
def compute_ahead(request):
    """Precompute a test class's cases concurrently, since they spend most of their time waiting.

    Cases are identified by the ``name`` parameter of the selected tests. Each gets its own future.
    """
    items = [item for item in request.session.items if item.cls is request.cls]

    def run_cases(func):
        with ThreadPoolExecutor(max_workers=6) as pool:
            names = dict.fromkeys(item.callspec.params["name"] for item in items)
            return {name: pool.submit(func, name) for name in names}

    return run_cases
