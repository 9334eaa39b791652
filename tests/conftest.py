import os
from pathlib import Path

import pytest

from tests.archives import write_edge_case_dataset, write_empty_dataset
from tests.support import LARGE_INPUT_CONF, settings
from trisketch.plans import scratch
from trisketch.session import get_local_session


@pytest.fixture(scope="session")
def spark():
    return get_local_session(cores=8, memory="4g")


@pytest.fixture(params=["broadcast", "salted"])
def either_plan(request, spark):
    """Run a test twice: with the broadcast plans for small data and the salted plans for large, skewed data."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "salted" else {}):
        yield request.param


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def rows_written(monkeypatch) -> list[int]:
    """Record the row count of each intermediate table written during the test."""
    row_counts = []
    scratch_table_cls = scratch.ScratchTable

    def scratch_table_spy(*args):
        table = scratch_table_cls(*args)
        row_counts.append(table.n_rows)
        return table

    monkeypatch.setattr(scratch, "ScratchTable", scratch_table_spy)
    return row_counts


def get_sample_dataset_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample archive {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_archive() -> str:
    return get_sample_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return get_sample_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))
