"""Hash families that map a 64-bit integer column to ``0..buckets-1``.

Hash expressions are built as Spark SQL strings. Query plans use dozens of hashes, and a SQL string
takes a single Py4J call, whereas the Column API takes several calls per operator.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import cache
from math import isqrt

# The default modulus for the modular hash, and the largest modulus whose products fit in 64 bits.
DEFAULT_PRIME = 8191
MAX_PRIME = 2**31 - 1


@dataclass(frozen=True)
class ModularHash:
    """Carter-Wegman universal hash: ``((a*x + b) mod prime) mod buckets``.

    It is reproducible outside Spark. It is only pairwise independent, and values that are congruent
    mod ``prime`` always collide.
    """

    a: int
    b: int
    prime: int = DEFAULT_PRIME

    def __post_init__(self) -> None:
        _require_prime(self.prime)

    def sql(self, value: str, buckets: int | str) -> str:
        # Reduce every factor mod prime first to avoid overflow for any 64-bit value.
        a = self.a % self.prime
        b = self.b % self.prime
        prime = self.prime
        return (
            f"int(({a} * pmod(bigint({value}), {prime}) + {b}) % {prime} % {buckets})"
        )

    @property
    def max_buckets(self) -> int:
        """Exclusive upper bound on the bucket index."""
        return self.prime


@dataclass(frozen=True)
class SeededHash:
    """Seeded xxHash64, which behaves like a random function regardless of patterns in the input."""

    seed: int

    def sql(self, value: str, buckets: int | str) -> str:
        return f"if({value} IS NULL, NULL, int(pmod(xxhash64({self.seed}L, bigint({value})), {buckets})))"

    @property
    def max_buckets(self) -> int:
        """Exclusive upper bound on the bucket index."""
        return 2**31 - 1


Hash = ModularHash | SeededHash


def draw_hashes(count: int, seed: int, prime: int | None = DEFAULT_PRIME) -> list[Hash]:
    """Generate independent, reproducible hash functions: modular by default, or seeded if ``prime`` is None."""
    rng = random.Random(seed)
    if prime is None:
        return [SeededHash(rng.getrandbits(63)) for _ in range(count)]
    _require_prime(prime)
    return [
        ModularHash(rng.randrange(1, prime), rng.randrange(prime), prime)
        for _ in range(count)
    ]


def hash_from_dict(fields: dict) -> Hash:
    """Deserialize a hash of either family from ``dataclasses.asdict`` output."""
    return SeededHash(**fields) if "seed" in fields else ModularHash(**fields)


@cache
def _require_prime(number: int) -> None:
    if not 2 <= number <= MAX_PRIME or any(
        number % d == 0 for d in range(2, isqrt(number) + 1)
    ):
        raise ValueError(
            f"the modulus must be a prime of at most {MAX_PRIME}, got {number}"
        )
