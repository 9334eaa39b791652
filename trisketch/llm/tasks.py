"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.arrays import slice_by_size
from trisketch.plans.scratch import ScratchTable, materialize
from trisketch.plans.workers import distribute_library
from trisketch.sources.files import HadoopPath

# Composite key that identifies a row up to exact duplicates, even if ids are null or reused.
ROW_KEY = ["key_id", "key_hash"]

_SLICE_BYTES = 5 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` columns. Duplicate texts with different ids get different keys, which avoids join skew."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("key_id"),
        F.xxhash64(doc_id.isNull(), "text").alias("key_hash"),
    ]


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to a string Python can decode, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size, unless the session already configures it."""
    distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow`` after making this library available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(transform, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so the optimizer won't copy it into filters and evaluate it twice."""
    prepare_workers(spark)

    def evaluate(*columns: pa.Array) -> pa.Array:
        result = func(*columns)
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(evaluate, result_type).asNondeterministic()


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to ``text`` as a scalar UDF, passing it a few megabytes of non-null texts at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _slice_texts(texts)]
            or [func(texts)]
        )

    return make_arrow_udf(spark, apply_in_slices, result_type)(text_or_empty())


def split_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches into slices with a few megabytes of ``column``, releasing unused Arrow memory after each."""
    for batch in batches:
        for row_slice in _slice_texts(batch[column]):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def staged(df: DataFrame, **stats: Column) -> ScratchTable:
    """Materialize ``df`` to shared storage and clean up its shuffle files, which retries no longer need."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, **stats)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def read_model_file(spark: SparkSession, path: str) -> bytes:
    """Read a model or vocabulary file from a Hadoop file system if ``path`` has a URI scheme, otherwise from local disk."""
    return (
        HadoopPath(spark, path).read_bytes()
        if urlparse(str(path)).scheme
        else Path(path).read_bytes()
    )


def _slice_texts(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), _SLICE_BYTES)
