"""Column expressions for the Count Sketch of Charikar, Chen and Farach-Colton.

A sketch is an ``array<array<bigint>>`` of counters, one inner array per sketch row. Its size depends
only on its parameters, so it can be broadcast for lookups. The functions in this module take
column names rather than Column objects.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.columns import array_median, divide_by_square
from trisketch.functions.hashing import (
    DEFAULT_PRIME,
    Hash,
    ModularHash,
    draw_hashes,
    hash_from_dict,
)

# Limit each sketch to 128 MiB of counters.
MAX_COUNTERS = 2**24


@dataclass(frozen=True)
class SketchRow:
    """The bucket and sign hash functions for one sketch row."""

    row_id: int
    bucket_hash: Hash
    sign_hash: Hash

    def sign_sql(self, item: str) -> str:
        return f"(2 * {self.sign_hash.sql(item, 2)} - 1)"


@dataclass(frozen=True)
class SketchSpec:
    """The hash functions and width of a sketch. Only sketches with equal specs can be merged."""

    rows: tuple[SketchRow, ...]
    width: int

    def __post_init__(self) -> None:
        require_positive(depth=self.depth, width=self.width)
        if self.depth * self.stored_width > MAX_COUNTERS:
            raise ValueError(f"a sketch holds at most {MAX_COUNTERS} counters")

    @classmethod
    def draw(
        cls, depth: int, width: int, seed: int = 0, prime: int | None = DEFAULT_PRIME
    ) -> SketchSpec:
        """Build a spec with random hashes from ``seed``. ``prime=None`` hashes the full 64 bits of each item."""
        require_positive(depth=depth)
        hashes = draw_hashes(2 * depth, seed, prime)
        return cls(
            tuple(SketchRow(j, hashes[2 * j], hashes[2 * j + 1]) for j in range(depth)),
            width,
        )

    @classmethod
    def from_coefficients(
        cls,
        coefficients: Iterable[Sequence[int]],
        width: int,
        prime: int = DEFAULT_PRIME,
    ) -> SketchSpec:
        """Build a modular hash spec from ``(row_id, ha, hb, ga, gb)``; ``h`` is the bucket hash, ``g`` the sign hash."""
        rows = (
            SketchRow(row_id, ModularHash(ha, hb, prime), ModularHash(ga, gb, prime))
            for row_id, ha, hb, ga, gb in sorted(coefficients)
        )
        return cls(tuple(rows), width)

    @classmethod
    def from_dict(cls, fields: dict) -> SketchSpec:
        """Deserialize a spec from ``dataclasses.asdict`` output."""
        rows = (
            SketchRow(
                row["row_id"],
                hash_from_dict(row["bucket_hash"]),
                hash_from_dict(row["sign_hash"]),
            )
            for row in fields["rows"]
        )
        return cls(tuple(rows), fields["width"])

    @property
    def depth(self) -> int:
        return len(self.rows)

    @property
    def stored_width(self) -> int:
        """The sketch width, excluding buckets outside the range of every bucket hash."""
        return min(self.width, max(row.bucket_hash.max_buckets for row in self.rows))


def coordinates(spec: SketchSpec, item: str, width: int | str | None = None) -> Column:
    """Return an array with the item's ``(row_id, bucket, sign)`` for each sketch row."""
    width = width or spec.stored_width
    cells = (
        f"struct({row.row_id}L AS row_id, {row.bucket_hash.sql(item, width)} AS bucket, {row.sign_sql(item)} AS sign)"
        for row in spec.rows
    )
    return F.expr(f"array({', '.join(cells)})")


def to_dense(cells: str, size: int | str) -> Column:
    """Convert sparse ``(position, counter)`` structs, sorted by position, to a dense array of ``size`` counters."""
    gap_before = f"cell.position - coalesce(get({cells}, i - 1).position, -1) - 1"
    gap_at_end = f"{size} - coalesce(try_element_at({cells}, -1).position, -1) - 1"
    padded = f"transform({cells}, (cell, i) -> array_append(array_repeat(0L, {gap_before}), cell.counter))"
    return F.expr(f"concat(flatten({padded}), array_repeat(0L, {gap_at_end}))")


def row_estimates(spec: SketchSpec, counters: str, item: str) -> Column:
    """Return the item's frequency estimate (sign times counter) from each sketch row."""
    width = f"size({counters}[0])"
    estimates = (
        f"{row.sign_sql(item)} * {counters}[{index}][{row.bucket_hash.sql(item, width)}]"
        for index, row in enumerate(spec.rows)
    )
    return F.expr(f"array({', '.join(estimates)})")


def point_estimate(spec: SketchSpec, counters: str, item: str) -> Column:
    """Return the median of the row estimates. The result is not clamped, so it can be negative."""
    return array_median(row_estimates(spec, counters, item), spec.depth)


def row_f2(counters: str, n: str) -> Column:
    """Estimate the normalized second moment (F2) per sketch row: the exact sum of squares divided by ``n**2``."""
    add_square = "(total, x) -> total + CAST(x AS DECIMAL(19, 0)) * x"
    sums = F.expr(
        f"transform({counters}, row -> aggregate(row, CAST(0 AS DECIMAL(38, 0)), {add_square}))"
    )
    return F.transform(
        sums, lambda sum_of_squares: divide_by_square(sum_of_squares, F.col(n))
    )


def sum_sketches(sketches: str) -> Column:
    """Return the element-wise sum of an array of sketches."""
    return F.expr(
        f"aggregate(slice({sketches}, 2, size({sketches})), {sketches}[0], (a, b) -> {_elementwise_sql('a', '+', 'b')})"
    )


def difference(left: str, right: str) -> Column:
    """Return the element-wise difference ``left - right``."""
    return F.expr(_elementwise_sql(left, "-", right))


def _elementwise_sql(left: str, operator: str, right: str) -> str:
    return f"zip_with({left}, {right}, (xs, ys) -> zip_with(xs, ys, (x, y) -> x {operator} y))"
