"""Stream sources and sinks. Line streams have ``line_id, batch_time, line``; ``batch_time`` identifies a batch."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.parsing import raising_malformed_input
from trisketch.sources.files import HadoopPath

LINE_SCHEMA = "line_id bigint, batch_time timestamp_ntz, line string"

# Session config key for the approximate number of input bytes per micro-batch.
BYTES_PER_TRIGGER_CONF = "spark.trisketch.bytesPerTrigger"
_DEFAULT_BYTES_PER_CORE = 512 * 2**20
# By default Spark would ignore a new file whose timestamp is a week older than the newest one's.
_MAX_FILE_AGE = "100000d"
# Caps the number of replay steps; longer recordings use larger chunks instead.
_MAX_REPLAY_STEPS = 1000
_BATCHES_PER_TIME_RANGE = 100_000


def read_line_stream(spark: SparkSession, source: str) -> DataFrame:
    """Read a line stream from ``tcp://host:port``, a ``.parquet`` recording, or text files.

    Lines from a socket or text file get a null ID and the timestamp of their micro-batch.
    Each text file is one batch, regardless of file or cluster size. Files are read oldest first, with
    ties broken by name. A recording is one micro-batch, because its files may be in any order.
    """
    if is_live_source(source):
        address = urlsplit(source)
        if not address.hostname or address.port is None:
            raise ValueError(f"expected tcp://host:port, got {source}")
        text_df = spark.readStream.load(
            format="socket", host=address.hostname, port=address.port
        )
    elif is_recorded_source(source):
        return watch_files(spark, source, "parquet", LINE_SCHEMA)
    else:
        text_df = watch_files(
            spark,
            source,
            "text",
            "value string",
            by_name=True,
            lineSep="\n",
            maxFilesPerTrigger="1",
        )
    return text_df.select(
        F.lit(None).cast("long").alias("line_id"),
        F.localtimestamp().alias("batch_time"),
        F.col("value").alias("line"),
    )


def is_live_source(source: str) -> bool:
    """Return whether the source is a TCP socket, which is unbounded and not replayable."""
    return source.startswith("tcp://")


def is_recorded_source(source: str) -> bool:
    """Return whether the source is a Parquet table of lines with recorded batch times."""
    return source.rstrip("/").endswith(".parquet")


def stream_files(
    spark: SparkSession, path: str, file_format: str, schema: str, **options: str
) -> DataFrame:
    """Stream a file, directory or glob pattern in place, in micro-batches of bounded size."""
    default_bytes = _DEFAULT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    max_bytes = spark.conf.get(BYTES_PER_TRIGGER_CONF, str(default_bytes))
    return watch_files(
        spark, path, file_format, schema, maxBytesPerTrigger=max_bytes, **options
    )


def watch_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    by_name: bool = False,
    **options: str,
) -> DataFrame:
    """Stream a file, directory or glob pattern. All new files form one micro-batch unless ``options`` limit it."""
    source_path = HadoopPath(spark, path)
    if not source_path.exists():
        raise FileNotFoundError(path)
    if source_path.is_file():
        # The file source requires a directory or glob, so wrap a single file name in a glob that matches it.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    elif by_name and source_path.is_folder():
        # Glob matches are sorted, while directory listings have no guaranteed order.
        path = str(source_path / "[^_.]*")
    return spark.readStream.load(
        path, file_format, schema, maxFileAge=_MAX_FILE_AGE, **options
    )


def iter_time_range_filters(
    recording: DataFrame, start_after: str | None, n_lines: int
) -> Iterator[Column]:
    """Yield filters for consecutive ranges of whole batches after ``start_after``, about ``n_lines`` lines each."""
    batch_time = F.col("batch_time")
    while True:
        is_pending = (
            batch_time.isNotNull()
            if start_after is None
            else batch_time > F.lit(start_after).cast("timestamp_ntz")
        )
        batch_sizes = (
            recording.where(is_pending)
            .groupBy(batch_time)
            .count()
            .orderBy(batch_time)
            .take(_BATCHES_PER_TIME_RANGE + 1)
        )
        if not batch_sizes:
            return
        cumulative_sizes = list(
            accumulate(size for _, size in batch_sizes[:_BATCHES_PER_TIME_RANGE])
        )
        n_batches = min(
            bisect_left(cumulative_sizes, n_lines) + 1, len(cumulative_sizes)
        )
        start_after = str(batch_sizes[n_batches - 1].batch_time)
        yield is_pending & (batch_time <= F.lit(start_after).cast("timestamp_ntz"))
        if n_batches == len(batch_sizes):
            return


def ingest(
    parsed_df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Append new stream rows to a table in ``output_dir`` and return its accepted and quarantined rows.

    Both are partitions of one table, so Spark's file sink commits them atomically and exactly once.
    """
    df = parsed_df.withColumn(
        "status", F.when(F.col("accepted"), "accepted").otherwise("quarantined")
    ).drop("accepted")
    writer = df.writeStream.partitionBy("status", *partition_by).trigger(
        availableNow=True
    )
    with raising_malformed_input():
        writer.start(
            f"{output_dir}/lines",
            "parquet",
            checkpointLocation=f"{output_dir}/checkpoint",
        ).awaitTermination()
    stored_df = parsed_df.sparkSession.read.schema(df.schema).parquet(
        f"{output_dir}/lines"
    )
    return stored_df.where(F.col("status") == "accepted"), stored_df.where(
        F.col("status") == "quarantined"
    )


def split_by_key_range(df: DataFrame, key: str, n_slices: int) -> list[DataFrame]:
    """Split a DataFrame into at most ``n_slices`` similarly sized ``key`` ranges, with each row in exactly one."""
    require_positive(n_slices=n_slices)
    if n_slices == 1:
        return [df]
    quantiles = F.percentile_approx(
        key, [i / n_slices for i in range(1, n_slices)], 10 * n_slices + 100
    )
    quantile_values = df.agg(quantiles.cast("array<string>")).first()[0]
    if not quantile_values:
        return [df]
    key_col = F.col(key)
    bounds = [
        F.lit(value).cast(df.schema[key].dataType)
        for value in dict.fromkeys(quantile_values)
    ]
    inner_ranges = (
        (key_col > low) & (key_col <= high) for low, high in pairwise(bounds)
    )
    return [
        df.where(cond)
        for cond in (
            key_col.isNull() | (key_col <= bounds[0]),
            *inner_ranges,
            key_col > bounds[-1],
        )
    ]


def count_replay_steps(recording: DataFrame, rows_per_step: int) -> int:
    """Return the number of replay steps of about ``rows_per_step`` rows, from 1 to ``_MAX_REPLAY_STEPS``."""
    return min(max(recording.count() // rows_per_step, 1), _MAX_REPLAY_STEPS)


def replay(
    recording: DataFrame, n_steps: int, landing_dir: str, time_col: str = "batch_time"
) -> Iterator[DataFrame]:
    """Replay a recorded table as a stream of whole batches in time order.

    Each step writes the next time range to ``landing_dir`` and yields a stream over that directory for
    a job to process. Steps are lazy, so a job that stops early avoids copying the remaining data. If
    ``landing_dir`` already contains replayed data, the replay resumes after its latest timestamp.
    """
    spark = recording.sparkSession
    root = HadoopPath(spark, landing_dir)
    published_glob = root / "delivery-*"
    if published_glob.exists():
        max_time = (
            spark.read.schema(recording.schema)
            .parquet(str(published_glob))
            .agg(F.max(time_col))
            .scalar()
        )
        recording = recording.where(F.coalesce(F.col(time_col) > max_time, F.lit(True)))
    for chunk_df in split_by_key_range(recording, time_col, n_steps):
        staging_dir = root.new_child("draft")
        chunk_df.write.parquet(str(staging_dir))
        staging_dir.publish_as(root.new_child("delivery"))
        yield spark.readStream.schema(recording.schema).parquet(str(published_glob))
