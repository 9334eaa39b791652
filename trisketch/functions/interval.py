"""The range of item values that a job processes."""

from dataclasses import dataclass

from pyspark.sql import Column

MIN_ITEM, MAX_ITEM = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Interval:
    """An integer range from ``lo`` to ``hi``, inclusive."""

    lo: int
    hi: int

    def __post_init__(self) -> None:
        if not MIN_ITEM <= self.lo <= self.hi <= MAX_ITEM:
            raise ValueError(
                f"the interval {self.lo}..{self.hi} is empty or exceeds 64 bits"
            )

    @property
    def size(self) -> int:
        return self.hi - self.lo + 1

    def contains(self, item: Column) -> Column:
        return item.between(self.lo, self.hi)


ALL_ITEMS = Interval(MIN_ITEM, MAX_ITEM)
