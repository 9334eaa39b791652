"""Triangle counting jobs that read edge files and write a report with one row per dataset.

Each job writes ``report`` and ``quarantine`` tables to a new output directory.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.columns import array_median, floor_median
from trisketch.functions.parsing import raising_malformed_input
from trisketch.functions.sampling import Coloring, EdgeSplit, draw_colorings
from trisketch.operators.estimators import sample_estimates
from trisketch.operators.triangles import count_triangles
from trisketch.plans.joins import join_aggregates
from trisketch.plans.scratch import materialize, scratch_scope
from trisketch.sources.edge_files import parse_edge_lines, read_edge_lines
from trisketch.sources.files import require_path_absent, write_tables

APPROXIMATE, EXACT = 0, 1


@dataclass(frozen=True)
class TriangleRun:
    """Output tables of a job, with the durations of its load and count phases."""

    report: DataFrame
    quarantine: DataFrame
    load_seconds: float
    count_seconds: float


def run_estimates(
    spark: SparkSession,
    n_colors: int,
    n_runs: int,
    path: str,
    output: str,
    *,
    seed: int = 0,
    colorings: Sequence[Coloring] | None = None,
    strict: bool = False,
    dataset: str | None = None,
) -> TriangleRun:
    """Report ``color_estimate`` (median over ``n_runs`` colourings) and ``split_estimate`` (from one edge split).

    Colourings are generated from ``seed`` unless provided. With ``strict``, a malformed line raises
    ``MalformedInput``. If ``dataset`` is set, all files are read as a single graph with that name.
    """
    samplers = [
        *_colorings(n_colors, n_runs, seed, colorings),
        EdgeSplit(n_colors, seed),
    ]
    estimates = F.col("estimates")

    def compute_counts(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return sample_estimates(edges, samplers, group_cols).select(
            *group_cols,
            array_median(F.slice(estimates, 1, n_runs), n_runs).alias("color_estimate"),
            estimates[n_runs].alias("split_estimate"),
        )

    return _run(
        read_edge_lines(spark, path, dataset),
        output,
        strict,
        _parameter_columns(n_colors, n_runs),
        compute_counts,
    )


def run_count(
    spark: SparkSession,
    n_colors: int,
    n_runs: int,
    mode: int,
    path: str,
    output: str,
    *,
    seed: int = 0,
    colorings: Sequence[Coloring] | None = None,
    strict: bool = False,
    dataset: str | None = None,
) -> TriangleRun:
    """Report the median colouring ``estimate``, rounded down (mode 0), or the exact ``triangles`` (mode 1).

    In exact mode, ``n_colors`` and ``n_runs`` are validated and recorded but do not affect the count.
    See :func:`run_estimates` for the keyword arguments.
    """
    if mode not in (APPROXIMATE, EXACT):
        raise ValueError(
            f"mode must be {APPROXIMATE} (approximate) or {EXACT} (exact), got {mode!r}"
        )
    samplers = _colorings(n_colors, n_runs, seed, colorings)

    def compute_counts(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        if mode == EXACT:
            return count_triangles(edges, group_cols)
        median = floor_median(F.col("estimates"), n_runs)
        return sample_estimates(edges, samplers, group_cols).select(
            *group_cols, median.alias("estimate")
        )

    return _run(
        read_edge_lines(spark, path, dataset),
        output,
        strict,
        _parameter_columns(n_colors, n_runs),
        compute_counts,
    )


def _colorings(
    n_colors: int, n_runs: int, seed: int, colorings: Sequence[Coloring] | None
) -> Sequence[Coloring]:
    require_positive(n_colors=n_colors, n_runs=n_runs)
    if colorings is None:
        return draw_colorings(n_colors, n_runs, seed)
    if len(colorings) != n_runs or any(
        coloring.n_colors != n_colors for coloring in colorings
    ):
        raise ValueError(f"expected {n_runs} colourings with {n_colors} colours each")
    return colorings


def _parameter_columns(n_colors: int, n_runs: int) -> dict[str, Column]:
    return {"n_colors": F.lit(n_colors), "n_runs": F.lit(n_runs)}


def _run(
    lines: DataFrame,
    output: str,
    strict: bool,
    param_cols: dict[str, Column],
    count_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> TriangleRun:
    """Parse the input once, quarantine rejected lines, and build the report by applying ``count_fn`` to the edges."""
    require_path_absent(lines.sparkSession, f"{output}/{{report,quarantine}}")
    accepted = F.col("accepted")
    started_at = time.perf_counter()
    with scratch_scope():
        with raising_malformed_input():
            parsed = materialize(
                parse_edge_lines(lines, strict),
                one_graph=F.min("dataset") == F.max("dataset"),
            )
        loaded_at = time.perf_counter()
        # Omit the grouping key for a single graph to avoid shuffling the dataset name.
        group_cols = [] if parsed.stats["one_graph"] else ["dataset"]
        sizes = parsed.frame.groupBy("dataset").agg(
            F.count_if(accepted).alias("n_edges"),
            F.count_if(~accepted).alias("n_rejected"),
        )
        report = join_aggregates(
            sizes.withColumns(param_cols),
            count_fn(parsed.frame, group_cols),
            group_cols,
        ).fillna(0)
        quarantine = parsed.frame.where(~accepted).select("dataset", "line")
        output_dfs = write_tables(
            {f"{output}/report": report, f"{output}/quarantine": quarantine}
        )
    return TriangleRun(
        *output_dfs, loaded_at - started_at, time.perf_counter() - loaded_at
    )
