"""Test each catalog query that has a SQL equivalent against that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_INPUT_CONF, assert_same_rows, rows, run_sql, settings
from trisketch.queries.catalog import catalog

# Spark session config per dataset. The edge-case dataset also uses the large-input plans and a
# time zone in which some of its timestamps fall in a DST gap.
DATASET_CONFIGS = {
    "small_archive": {},
    "awkward_archive": {
        **LARGE_INPUT_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_archive": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently in separate sessions, since overhead dominates on small tables."""

    def run_query(name, path, conf):
        session = spark.newSession()
        with settings(session, conf):
            return catalog()[name].run(session, path).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, archive): pool.submit(
            run_query, name, request.getfixturevalue(archive), DATASET_CONFIGS[archive]
        )
        for name, archive in (
            (case["name"], case["archive"]) for case in selected_cases
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in catalog().items() if query.sql]
)
@pytest.mark.parametrize("archive", DATASET_CONFIGS)
def test_query_matches_reference_sql(request, results, name, archive):
    actual = results[name, archive].result()
    expected = run_sql(catalog()[name].sql, request.getfixturevalue(archive))
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(rows(actual), rows(expected))
