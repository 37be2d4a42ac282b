import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from medalake.session import local_session
from tests.awkward import generate_edge_case_tables
from tests.datasets import write_dataset
from tests.settings import as_if_huge, changed_settings

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        settings={
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "4",
            # A large, fractional-hour UTC offset exposes any accidental use of local time.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def huge(spark):
    """Force the query plans used for tables that are too large to broadcast."""
    with as_if_huge(spark):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run the test with both the small-table and large-table query plans."""
    if request.param == "huge":
        request.getfixturevalue("huge")


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of the medium-sized sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    """Return the rows of a small edge-case dataset, keyed by table name."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
