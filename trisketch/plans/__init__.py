"""Query plan patterns for skewed data: size-checked broadcasts, salted joins and two-level windows."""
