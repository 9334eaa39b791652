"""Estimate triangle counts by counting exactly within each subset of a sample, then scaling up.

Runs are a grouping column in the standard triangle search, and subsets are not tied to individual tasks.
All subsets of all runs are therefore searched in one query plan, each distributed across the whole cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.columns import array_median, explode_rows, total
from trisketch.functions.sampling import Coloring, EdgeSampler
from trisketch.operators.clustering import partial_vertex_counts
from trisketch.operators.graph import ENDPOINT_COLUMNS, normalize_edges, endpoints
from trisketch.operators.triangles import OrderedGraph, assign_sample_subsets
from trisketch.plans.joins import union_by_name


def sample_edges(
    edges: DataFrame, sampler: EdgeSampler, subset_col: str = "subset"
) -> DataFrame:
    """Return the distinct sampled edges, with their subset id in ``subset_col``."""
    return (
        sample_rows(edges, [sampler])
        .select(F.col("subset").alias(subset_col), *ENDPOINT_COLUMNS)
        .distinct()
    )


def subset_counts(
    edges: DataFrame, sampler: EdgeSampler, subset_col: str = "subset"
) -> DataFrame:
    """Return ``n_edges`` and ``triangles`` for every subset, including empty ones, with the overall ``estimate``."""
    sample = OrderedGraph(sample_rows(edges, [sampler]), ["subset"])
    partial_counts = union_by_name(
        edges.sparkSession.range(sampler.n_subsets, numPartitions=1).select(
            F.col("id").cast("int").alias("subset")
        ),
        sample.edges().select("subset", F.lit(1).alias("n_edges")),
        sample.count(),
    )
    counts = partial_counts.groupBy(F.col("subset").alias(subset_col)).agg(
        total("n_edges").alias("n_edges"), total("triangles").alias("triangles")
    )
    summary = counts.agg(
        F.collect_list(F.struct(*counts.columns)).alias("subsets"),
        scale_sampled_count(F.sum("triangles"), sampler).alias("estimate"),
    )
    return summary.select(F.inline("subsets"), "estimate")


def sample_estimates(
    edges: DataFrame, samplers: Sequence[EdgeSampler], by: Sequence[str] = ()
) -> DataFrame:
    """Return an ``estimates`` array with one estimate per sampler, or 0 for a sample with no triangles.

    The result has one row for the whole graph, or one per group with at least one sampled triangle.
    """
    require_positive(n_runs=len(samplers))
    fans = OrderedGraph(edges, by, samplers).fans()
    sample_id = F.col("sample") if len(samplers) > 1 else F.lit(0)
    estimates = (
        scale_sampled_count(
            total(F.when(sample_id == index, F.size("thirds"))), sampler
        )
        for index, sampler in enumerate(samplers)
    )
    return fans.groupBy(*by).agg(F.array(*estimates).alias("estimates"))


def estimate_triangles(
    edges: DataFrame, sampler: EdgeSampler, by: Sequence[str] = ()
) -> DataFrame:
    """Return the triangle count ``estimate`` from one sample. It is exact if the sampler has a single subset."""
    return sample_estimates(edges, [sampler], by).select(
        *by, F.col("estimates")[0].alias("estimate")
    )


def median_estimate(
    edges: DataFrame, samplers: Sequence[EdgeSampler], by: Sequence[str] = ()
) -> DataFrame:
    """Return the median ``estimate`` across samples, including those with no triangles."""
    median = array_median(F.col("estimates"), len(samplers))
    return sample_estimates(edges, samplers, by).select(*by, median.alias("estimate"))


def run_estimates(
    edges: DataFrame, colorings: Sequence[Coloring], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``run_id, estimate, median_estimate`` for each colouring, with the median taken across all runs."""
    estimates = F.col("estimates")
    runs = (
        (F.lit(coloring.run_id).cast("long"), estimates[index])
        for index, coloring in enumerate(colorings)
    )
    return sample_estimates(edges, colorings, by).select(
        *by,
        explode_rows(("run_id", "estimate"), *runs),
        array_median(estimates, len(colorings)).alias("median_estimate")
    )


def vertex_estimates(edges: DataFrame, samplers: Sequence[EdgeSampler]) -> DataFrame:
    """Return ``vertex, hits, estimate``: each vertex's sampled triangle count over all runs, and its scaled mean."""
    require_positive(n_runs=len(samplers))
    if len({sampler.n_subsets for sampler in samplers}) > 1:
        raise ValueError("all runs must have the same number of subsets")
    partial_counts = partial_vertex_counts(
        OrderedGraph(edges, samplers=samplers).fans()
    )
    return (
        union_by_name(partial_counts, endpoints(normalize_edges(edges)))
        .groupBy("vertex")
        .agg(total("triangles").alias("hits"))
        .withColumn(
            "estimate", scale_sampled_count(F.col("hits"), samplers[0]) / len(samplers)
        )
    )


def scale_sampled_count(sampled_count: Column, sampler: EdgeSampler) -> Column:
    """Scale a sampled triangle count to an estimate for the full graph."""
    return sampled_count * sampler.n_subsets**2


def sample_rows(
    edges: DataFrame, samplers: Sequence[EdgeSampler], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``sample, subset, src, dst``, where ``sample`` is the sampler's index. Edges are not deduplicated."""
    require_positive(n_runs=len(samplers))
    return assign_sample_subsets(normalize_edges(edges, by), samplers)
