"""Two edge sampling strategies that split a graph into subsets, preserving each triangle with known probability.

With ``n`` subsets, both place all three edges of a triangle in the same subset with probability ``1 / n**2``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.hashing import DEFAULT_PRIME, Hash, ModularHash, draw_hashes


class EdgeSampler(Protocol):
    @property
    def n_subsets(self) -> int:
        """The number of subsets."""

    def subset(self, src: str, dst: str) -> Column:
        """Return the subset id of the edge in the named columns (``src < dst``), or null if it is not sampled."""


@dataclass(frozen=True)
class Coloring:
    """Colors the vertices and keeps edges whose endpoints share a color (Pagh and Tsourakakis, 2012)."""

    hash: Hash
    n_colors: int
    run_id: int = 0

    def __post_init__(self) -> None:
        require_positive(n_colors=self.n_colors)

    @property
    def n_subsets(self) -> int:
        return self.n_colors

    def color(self, vertex: str) -> Column:
        """Return the color of the vertex in the named column."""
        return F.expr(self.hash.sql(vertex, self.n_colors))

    def subset(self, src: str, dst: str) -> Column:
        src_color, dst_color = (
            self.hash.sql(endpoint, self.n_colors) for endpoint in (src, dst)
        )
        return F.expr(f"if({src_color} = {dst_color}, {src_color}, NULL)")


@dataclass(frozen=True)
class EdgeSplit:
    """Assigns each edge to a pseudorandom subset that depends only on the edge and the seed."""

    n_subsets: int
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(n_subsets=self.n_subsets)

    def subset(self, src: str, dst: str) -> Column:
        return F.expr(
            f"int(pmod(xxhash64({self.seed}L, {src}, {dst}), {self.n_subsets}))"
        )


def draw_colorings(
    n_colors: int, n_runs: int, seed: int = 0, prime: int | None = DEFAULT_PRIME
) -> list[Coloring]:
    """Generate one independent coloring per run. ``prime=None`` makes them robust to patterns in vertex ids."""
    require_positive(n_colors=n_colors, n_runs=n_runs)
    return [
        Coloring(hash_fn, n_colors, run_id)
        for run_id, hash_fn in enumerate(draw_hashes(n_runs, seed, prime))
    ]


def colorings_from_coefficients(
    coefficients: Iterable[Sequence[int]], n_colors: int, prime: int = DEFAULT_PRIME
) -> list[Coloring]:
    """Build modular hash colorings from ``(run_id, a, b)`` tuples, sorted by ``run_id``."""
    return [
        Coloring(ModularHash(a, b, prime), n_colors, run_id)
        for run_id, a, b in sorted(coefficients)
    ]
