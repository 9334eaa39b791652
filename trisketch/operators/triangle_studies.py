"""Experiments for tuning the number of colours on a given graph."""

import statistics
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.columns import array_median, floor_median, explode_rows
from trisketch.functions.sampling import Coloring, EdgeSampler, EdgeSplit
from trisketch.operators.estimators import sample_estimates, scale_sampled_count
from trisketch.operators.graph import ENDPOINT_COLUMNS, count_rows
from trisketch.operators.triangles import TRIANGLE_EDGES, list_triangles
from trisketch.plans.scratch import scratch_scope
from trisketch.plans.windows import with_row_numbers


def accuracy_sweep(
    edges: DataFrame,
    colorings: Sequence[Coloring],
    subset_counts: Sequence[int],
    seed: int = 0,
) -> DataFrame:
    """Compare both estimators with the exact count for each number of colours or subsets in ``subset_counts``.

    Returns ``method, n_colors, estimate, triangles, rel_error``. The ``colors`` method takes the median
    over the hashes of ``colorings``; ``split`` uses one random split. The exact count already enumerates
    every triangle, so the estimates are computed by checking which samples would retain each one.
    """

    def estimate_count(sampler: EdgeSampler) -> Column:
        subset1, subset2, subset3 = (sampler.subset(*edge) for edge in TRIANGLE_EDGES)
        return scale_sampled_count(
            F.count_if((subset1 == subset2) & (subset1 == subset3)), sampler
        )

    def estimate_by_coloring(n_colors: int) -> Column:
        return array_median(
            F.array(
                *(
                    estimate_count(replace(coloring, n_colors=n_colors))
                    for coloring in colorings
                )
            ),
            len(colorings),
        )

    estimators = {
        "colors": estimate_by_coloring,
        "split": lambda n_subsets: estimate_count(EdgeSplit(n_subsets, seed)).cast(
            "double"
        ),
    }
    cases = [
        (method, n_subsets)
        for method in estimators
        for n_subsets in sorted(set(subset_counts))
    ]
    counts = list_triangles(edges).agg(
        F.count("*").alias("triangles"),
        *(
            estimators[method](n_subsets).alias(f"{method}_{n_subsets}")
            for method, n_subsets in cases
        ),
    )
    results = explode_rows(
        ("method", "n_colors", "estimate"),
        *((m, n_subsets, F.col(f"{m}_{n_subsets}")) for m, n_subsets in cases),
    )
    rel_error = F.try_divide(
        F.abs(F.col("estimate") - F.col("triangles")), F.col("triangles")
    )
    return counts.select(results, "triangles").withColumn("rel_error", rel_error)


def compare_methods(
    edges: DataFrame, colorings: Sequence[Coloring], seed: int = 0
) -> DataFrame:
    """Return ``method, n_edges, n_colors, n_runs, triangles`` for both estimators and the exact count."""
    n_colors = colorings[0].n_colors
    method = F.col("method")
    estimate = F.col("estimate")
    results = explode_rows(
        ("method", "n_colors", "n_runs", "triangles"),
        (
            method,
            n_colors,
            F.when(method == "colors", len(colorings)).otherwise(1),
            estimate,
        ),
        (F.when(method == "colors", "exact"), 1, 1, F.col("triangles").cast("double")),
    )
    report = (
        accuracy_sweep(edges, colorings, [n_colors], seed)
        .select(results)
        .where(method.isNotNull())
    )
    return report.select(
        "method",
        count_rows(edges).scalar().alias("n_edges"),
        "n_colors",
        "n_runs",
        "triangles",
    )


def adaptive_estimate(
    edges: DataFrame, colorings: Sequence[Coloring], agreement_ratio: int = 10
) -> DataFrame:
    """Halve the number of colours, starting from that of ``colorings``, until the estimates converge.

    An attempt is accepted if the median is positive and at least ``agreement_ratio`` times the range, or
    if only one colour remains. Returns ``n_colors, min_estimate, median_estimate, max_estimate,
    accepted`` per attempt. The sample size doubles with each attempt, so the last dominates the cost.
    """
    require_positive(n_runs=len(colorings))
    attempts, n_colors, accepted = [], colorings[0].n_colors, False
    while not accepted:
        # With one colour every sample is the full graph, so a single run is enough.
        samplers = [
            replace(coloring, n_colors=n_colors)
            for coloring in (colorings if n_colors > 1 else colorings[:1])
        ]
        with scratch_scope():
            estimates = sample_estimates(edges, samplers).first().estimates
        low = min(estimates)
        median = float(statistics.median(estimates))
        high = max(estimates)
        accepted = n_colors == 1 or (
            median > 0 and median >= agreement_ratio * (high - low)
        )
        attempts.append(
            (
                n_colors,
                F.lit(low).cast("long"),
                median,
                F.lit(high).cast("long"),
                accepted,
            )
        )
        n_colors //= 2
    columns = (
        "n_colors",
        "min_estimate",
        "median_estimate",
        "max_estimate",
        "accepted",
    )
    return edges.sparkSession.range(1).select(explode_rows(columns, *attempts))


def growth_study(
    edges: DataFrame,
    order_by: str,
    divisors: Sequence[int],
    colorings: Sequence[Coloring],
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate the triangle count in the first ``1 / divisor`` of each graph's rows, sorted by ``order_by``.

    Returns ``divisor, n_edges, estimate``, where ``estimate`` is the median over the colourings, rounded down.
    Rows with a null endpoint are excluded from the prefixes, but their group still appears in the result.
    """
    for divisor in divisors:
        require_positive(divisor=divisor)
    is_valid = F.col("src").isNotNull() & F.col("dst").isNotNull()
    exploded_divisors = F.explode(F.lit(sorted(set(divisors)))).alias("divisor")
    prefix_size = F.call_function(
        "div", F.col("group_size") + F.col("divisor") - 1, F.col("divisor")
    )

    numbered_edges = with_row_numbers(
        edges.select(*by, is_valid.alias("readable"), order_by, *ENDPOINT_COLUMNS),
        [order_by],
        [*by, "readable"],
    )
    prefixes = (
        numbered_edges.where("readable")
        .select("*", exploded_divisors)
        .where(F.col("position") <= prefix_size)
    )
    group_sizes = (
        numbered_edges.groupBy(*by)
        .agg(F.count_if("readable").alias("group_size"))
        .select("*", exploded_divisors)
    )
    estimate = F.coalesce(floor_median(F.col("estimates"), len(colorings)), F.lit(0))
    return group_sizes.join(
        sample_estimates(prefixes, colorings, [*by, "divisor"]),
        [*by, "divisor"],
        "left",
    ).select(*by, "divisor", prefix_size.alias("n_edges"), estimate.alias("estimate"))
