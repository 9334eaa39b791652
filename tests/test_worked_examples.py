"""Query tests on small tables with hand-computed expected results.

The two sketch rows hash the four items as follows (sign, then bucket)::

    item     1    101   51    2
    row 0   +1    +1   +51   -2
    row 1   -2    -2    -2   +4

Item frequencies for port 1 (first day) and port 2 (second day)::

    port 1   3     1     0    2
    port 2   1     0     4    2
"""

import pytest

from tests.archives import write_dataset
from tests.support import assert_same_rows, make_timestamp, rows
from trisketch.queries import accuracy, estimates, sketches


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    items_by_port = {1: [1, 1, 1, 101, 2, 2], 2: [1, 51, 51, 51, 51, 2, 2]}
    tables = {
        "sketch_hashes": [(0, 1, 0, 1, 0), (1, 2, 0, 1, 1)],
        "stream_items": [
            (item, port, make_timestamp(days=port))
            for port, items in items_by_port.items()
            for item in items
        ],
        "colorings": [(0, 1, 0), (1, 2, 0)],
        "graph_edges": [(0, 16), (16, 32), (0, 32), (1, 5), (5, 9), (1, 9)],
    }
    return write_dataset(tmp_path_factory.mktemp("worked"), tables)


def test_heavy_changers(spark, archive):
    # In row 0, items 1 and 101 collide (net change -3) and item 51 changes by +4. In row 1, all three collide (net +1).
    changes = [
        (1, (-3 + 1) / 2, -2),
        (2, 0.0, 0),
        (51, (4 + 1) / 2, 4),
        (101, (-3 + 1) / 2, -1),
    ]
    assert rows(sketches.sketch_heavy_changers(spark, archive)) == [
        (make_timestamp(days=2).date(), *row) for row in changes
    ]


def test_join_sizes(spark, archive):
    row_estimates = (3 + 1) * 1 + 2 * 2, (3 + 1) * (1 + 4) + 2 * 2
    assert rows(sketches.sketch_join_sizes(spark, archive)) == [
        (1, 2, 3 * 1 + 2 * 2, sum(row_estimates) / 2)
    ]


def test_depth_sweep(spark, archive):
    # The true counts are 4, 1, 4, 4. Row 0 estimates 5, 5, 4, 4 and row 1 estimates 9, 9, 9, 4.
    square_sums = 5**2 + 4**2 + 4**2, 9**2 + 4**2
    expected = [
        (1, (1 / 4 + 4) / 4, square_sums[0] / 13**2),
        (2, (3 / 4 + 6 + 2.5 / 4) / 4, sum(square_sums) / 2 / 13**2),
    ]
    assert_same_rows(rows(accuracy.sketch_depth_sweep(spark, archive)), expected)


def test_adaptive_triangle_estimate(spark, archive):
    # Triangle (0, 16, 32) is monochromatic at up to 32 colors when the hash doubles the ids, and up to 16 otherwise.
    expected = [
        (16, 16**2, 16**2, 16**2, True),
        (32, 0, 32**2 / 2, 32**2, False),
        (64, 0, 0, 0, False),
    ]
    assert rows(estimates.adaptive_triangle_estimate(spark, archive)) == expected
