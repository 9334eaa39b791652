"""Triangle counting for large graphs and Count Sketch analytics for item streams, on Spark."""

__version__ = "0.1.0"
