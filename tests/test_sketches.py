"""Test exact counts and Count Sketches on inputs small enough to verify by hand."""

from dataclasses import replace
from fractions import Fraction

import pytest

from tests import brute
from tests.support import MAX, MIN, frame, rows
from trisketch.functions.interval import ALL_ITEMS, Interval
from trisketch.functions.sketching import SketchSpec
from trisketch.operators import accuracy
from trisketch.operators.frequencies import ItemCounts, count_items, power_law_fit
from trisketch.operators.sketches import Sketches
from trisketch.sources.store import SettingsMismatch

# This input covers a frequency tie, a median over an even number of rows, an empty cell and a negative estimate.
ITEMS = [1] * 5 + [2] * 3 + [3] * 3 + [4] + [99] * 2 + [None]
SPEC = SketchSpec.from_coefficients([(0, 1, 0, 1, 0), (1, 4096, 0, 4096, 1)], width=3)
INTERVAL = Interval(1, 4)


def items(spark, values):
    return frame(spark, [(value,) for value in values], "item bigint")


def build_counts_and_sketches(spark, values, spec=SPEC, interval=INTERVAL):
    counts = count_items(items(spark, values), interval)
    return counts, Sketches.build(counts, spec)


def test_sketch_matches_hand_computed_values(spark):
    counts, sketch = build_counts_and_sketches(spark, ITEMS)
    assert rows(sketch.table) == [(12, [[3, 4, -3], [0, 2, -2]])]
    estimates_df = sketch.estimate(items(spark, [1, 2, 3, 4, None]))
    assert rows(estimates_df) == [(1, 3), (2, 0.5), (3, 2.5), (4, -3), (None, None)]
    assert rows(counts.top_with_ties(2)) == [(1, 5, 1), (2, 3, 2), (3, 3, 2)]
    assert rows(accuracy.top_k_estimates(counts, sketch, 2)) == [
        (1, 1, 5, 3),
        (2, 2, 3, 0.5),
    ]
    (report,) = rows(accuracy.accuracy_report(counts, sketch, 2))
    assert report == pytest.approx(
        (2, 3, 1, 4, 2, 14, 12, 4, 3, 7 / 15, 44 / 144, 21 / 144)
    )


def test_top_k_returns_all_items_when_k_exceeds_distinct_count(spark):
    counts, _ = build_counts_and_sketches(spark, ITEMS)
    assert counts.top(5000).count() == counts.top_with_ties(5000).count() == 4


def test_accuracy_report_returns_zeros_and_nulls_when_interval_has_no_items(spark):
    counts, sketch = build_counts_and_sketches(spark, [99, 98])
    assert rows(accuracy.accuracy_report(counts, sketch, 2)) == [
        (2, 3, 1, 4, 2, 2, 0, 0, 0, None, None, None)
    ]


def test_second_moment_does_not_overflow(spark):
    counts = ItemCounts(
        frame(spark, [(1, 3 * 2**60), (2, 2**60)], "item bigint, freq bigint")
    )
    assert counts.moments().first().f2 == 10 / 16
    # In the second sketch row, the two items hash to the same counter with opposite signs.
    assert rows(Sketches.build(counts, SPEC).f2_by_row()) == [
        (0, 10 / 16, 7 / 16),
        (1, 4 / 16, 7 / 16),
    ]


@pytest.mark.parametrize("depth, width", [(1, 1), (4, 7), (3, 9000), (80, 5)])
def test_estimates_match_brute_force(spark, depth, width):
    values = [MIN, MAX, MAX, -5, 0, 7, 7, 7, 7 + 8191, *range(20)]
    spec = SketchSpec.draw(depth, width)
    probe_items = sorted({*values, 12345})
    _, sketch = build_counts_and_sketches(spark, values, spec, ALL_ITEMS)
    assert dict(
        rows(sketch.estimate(items(spark, probe_items)))
    ) == brute.sketch_estimates(spec, values, probe_items)
    assert sketch.cells().count() == depth * width


def test_seeded_hashes_distinguish_items_congruent_mod_prime(spark):
    _, sketch = build_counts_and_sketches(
        spark, [7] * 9 + [7 + 8191], SketchSpec.draw(5, 64, prime=None), ALL_ITEMS
    )
    assert rows(sketch.estimate(items(spark, [7, 7 + 8191, None]))) == [
        (7, 9),
        (7 + 8191, 1),
        (None, None),
    ]


def test_merging_stored_partial_sketches_matches_full_sketch(spark, tmp_path):
    parts = [
        build_counts_and_sketches(spark, ITEMS[i::3])[1].write(str(tmp_path / str(i)))
        for i in range(3)
    ]
    reloaded = Sketches.read(spark, str(tmp_path / "0"))
    assert (reloaded.spec, reloaded.interval) == (SPEC, INTERVAL)
    assert rows(reloaded.merge(*parts[1:]).table) == rows(
        build_counts_and_sketches(spark, ITEMS)[1].table
    )


@pytest.mark.parametrize(
    "other",
    [
        {"spec": replace(SPEC, width=4)},
        {"spec": SketchSpec.draw(2, 3)},
        {"interval": Interval(1, 5)},
    ],
)
def test_merge_rejects_mismatched_settings(spark, other):
    with pytest.raises(SettingsMismatch):
        build_counts_and_sketches(spark, ITEMS)[1].merge(
            build_counts_and_sketches(spark, ITEMS, **other)[1]
        )


def test_alerts_include_unseen_items_in_wide_interval(spark):
    interval = Interval(MAX - 2_200_000, MAX)
    counts, sketch = build_counts_and_sketches(
        spark, [MAX], SketchSpec.draw(1, 8191), interval
    )
    colliding_items = range(MAX, interval.lo - 1, -8191)
    expected = sorted(
        (item, int(item == MAX), 1.0, "hit" if item == MAX else "false_alarm")
        for item in colliding_items
    )
    assert (
        rows(accuracy.evaluate_threshold_alerts(counts, sketch, Fraction(1, 2)))
        == expected
    )


def test_power_law_fit_recovers_exact_exponent(spark):
    counts = ItemCounts(
        frame(
            spark,
            [(-rank, 3600 // rank**2) for rank in range(1, 7)],
            "item bigint, freq bigint",
        )
    )
    fit = power_law_fit(counts).first()
    assert (fit.n_distinct, fit.exponent, fit.r_squared) == pytest.approx((6, 2, 1))
