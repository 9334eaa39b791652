"""Argument validation that runs before any Spark job starts."""

from numbers import Integral


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` unless every keyword argument is an integer of at least 1."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, Integral) or value < 1:
            raise ValueError(f"{name} must be an integer of at least 1, got {value!r}")
