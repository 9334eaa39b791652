"""Helpers for running this library's NumPy and Arrow code on Spark executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trisketch.plans.scratch import new_scratch_path
from trisketch.sources.files import HadoopPath

_apps_with_library: set[str] = set()


def map_groups(
    df: DataFrame,
    group_id_col: str,
    n_partitions: int,
    transform: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` on groups of bounded size, assigned round-robin to partitions by integer group ID."""
    distribute_library(df.sparkSession)
    return (
        df.repartitionById(n_partitions, group_id_col)
        .groupBy(group_id_col)
        .applyInArrow(lambda group: transform(group), schema)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Pass it explicitly to stop AQE coalescing small but expensive partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def distribute_library(spark: SparkSession) -> None:
    """Send the library to the executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _apps_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("trisketch"), "trisketch"):
            archive.writestr(name, source)
    path = HadoopPath(spark, f"{new_scratch_path(spark, 'library')}.zip").publish_bytes(
        buffer.getvalue()
    )
    sc.addPyFile(str(path))
    _apps_with_library.add(sc.applicationId)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
