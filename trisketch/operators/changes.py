"""Operators for edge change logs with the columns ``change_id, changed_at, src, dst, is_add``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.graph import ENDPOINT_COLUMNS, is_valid_edge, sort_endpoints


def normalize_edge_changes(changes: DataFrame) -> DataFrame:
    """Drop changes with an invalid edge and order the endpoints so that ``src < dst``."""
    other_cols = (name for name in changes.columns if name not in ENDPOINT_COLUMNS)
    return changes.where(is_valid_edge()).select(*sort_endpoints(), *other_cols)


def last_changes(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest change per edge by ``changed_at``, breaking ties by the highest ``change_id``.

    Null timestamps sort first, so edges of the initial graph are stored with one and any change overrides them.
    """
    latest = F.max(F.struct("changed_at", "change_id", "is_add")).alias("last")
    return (
        changes.groupBy(*ENDPOINT_COLUMNS, *by)
        .agg(latest)
        .select(*ENDPOINT_COLUMNS, *by, "last.*")
    )
