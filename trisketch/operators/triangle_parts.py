"""Split a graph's triangles into bounded-size partitions that co-locate the triangles of each edge.

An edge is assigned to the partition of its lower-ranked endpoint. Each triangle therefore has two *halves*:
a *wing* (the two edges at its first vertex) and a *base* (the edge from its second vertex to the third).
Within a partition, halves of the same type whose counterparts share a partition form a *channel*.

A hub's bases would make its partition too large, so they stay with their wings. Edges assigned to a hub
are therefore *shared*: their triangles are spread across several partitions.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.columns import explode_rows, total
from trisketch.operators.triangles import triangle_fans
from trisketch.plans.joins import rows_per_key
from trisketch.plans.scratch import materialize
from trisketch.plans.workers import map_groups, shuffle_partitions

# Target number of triangles per partition, as a multiple of the session's rows-per-key setting.
_KEYS_PER_PARTITION = 10


class TriangleHalves:
    """The triangle halves of one partition, sorted by channel with wings first.

    Both sides of a channel list its triangles in the same order.
    """

    def __init__(self, fans: pa.Table, n_parts: int):
        fans = fans.sort_by(
            [(name, "ascending") for name in ("channel", "first", "second")]
        )
        fan_sizes = pc.list_value_length(fans["thirds"]).to_numpy()
        self.part = fans["part"][0].as_py()
        self.channel, self.first, self.second, self.at_hub = (
            np.repeat(fans[name].to_numpy(), fan_sizes)
            for name in ("channel", "first", "second", "at_hub")
        )
        self.third = pc.list_flatten(fans["thirds"]).to_numpy()
        self.n_wings = int(np.searchsorted(self.channel, n_parts))

    def number_sides(
        self, n_first_edges: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign IDs to each half's edge to the third vertex, followed by ``n_first_edges`` edges from the
        first vertex to the second. Return these IDs and the endpoints ``src < dst`` of each distinct ID.
        """
        lower_endpoints = [
            self.first[: self.n_wings],
            self.second[self.n_wings :],
            self.first[:n_first_edges],
        ]
        codes, vertices = _factorize(
            np.concatenate([*lower_endpoints, self.third, self.second[:n_first_edges]])
        )
        low, high = np.split(codes, 2)
        edge_ids, edge_keys = _factorize(low * len(vertices) + high)
        src, dst = (
            vertices[endpoint] for endpoint in np.divmod(edge_keys, len(vertices))
        )
        return edge_ids, np.minimum(src, dst), np.maximum(src, dst)


class TrianglePartitions:
    """Materialises the triangles of ``edges`` once and applies NumPy transforms to each partition."""

    def __init__(self, edges: DataFrame):
        fans = materialize(triangle_fans(edges), n_triangles=total(F.size("thirds")))
        self.fans = fans.frame
        self.n_triangles = fans.stats["n_triangles"]
        self._part_size = _KEYS_PER_PARTITION * rows_per_key(edges.sparkSession)
        min_partitions = self.n_triangles // self._part_size + 2
        self.n_tasks = min(min_partitions, shuffle_partitions(edges.sparkSession))
        self.n_parts = -(-min_partitions // self.n_tasks) * self.n_tasks

    def map(
        self, transform: Callable[[TriangleHalves], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``transform`` to each partition and return the combined output."""
        n_parts = self.n_parts
        return map_groups(
            self._dealt(),
            "part",
            self.n_tasks,
            lambda fans: transform(TriangleHalves(fans, n_parts)),
            schema,
        )

    def _dealt(self) -> DataFrame:
        base_counts = self.fans.groupBy("second").agg(
            F.sum(F.size("thirds")).alias("load")
        )
        # Safe to broadcast: each hub exceeds the partition size, so there are fewer hubs than partitions.
        hubs = F.broadcast(
            materialize(base_counts.where(F.col("load") > self._part_size)).frame
        )
        fans = self.fans
        for vertex_column in ("first", "second"):
            fans = fans.join(
                hubs.toDF(vertex_column, f"{vertex_column}_load"), vertex_column, "left"
            )
        first_is_hub = F.col("first_load").isNotNull()
        second_is_hub = F.col("second_load").isNotNull()
        wing_partition, base_partition = (
            F.pmod(F.xxhash64(vertex_column), self.n_parts).cast("int")
            for vertex_column in ("first", "second")
        )
        base_partition = F.when(second_is_hub, wing_partition).otherwise(base_partition)
        wing = (wing_partition, base_partition, first_is_hub)
        base = (base_partition, wing_partition + self.n_parts, second_is_hub)
        return fans.select(
            explode_rows(("part", "channel", "at_hub"), wing, base),
            "first",
            "second",
            "thirds",
        )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the codes and the distinct values in order of first appearance."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()
