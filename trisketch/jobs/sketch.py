"""Job that builds a Count Sketch from a stream of integers and writes an accuracy report."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.interval import Interval
from trisketch.functions.sketching import SketchSpec
from trisketch.operators.accuracy import accuracy_report, top_k_estimates
from trisketch.sources.files import require_path_absent, write_tables
from trisketch.sources.streams import (
    is_live_source,
    is_recorded_source,
    read_line_stream,
)
from trisketch.streaming.threshold import FirstNItemsSketch

# Default item count at which the job stops, and the micro-batch trigger interval for live sources.
THRESHOLD = 10_000_000
BATCH_INTERVAL = "1 second"


@dataclass(frozen=True)
class SketchRun:
    """Output tables of the sketch job."""

    report: DataFrame
    top_items: DataFrame
    batches: DataFrame
    quarantine: DataFrame


def run_sketch(
    spark: SparkSession,
    depth: int,
    width: int,
    lo: int,
    hi: int,
    k: int,
    source: str,
    output: str,
    *,
    threshold: int = THRESHOLD,
    seed: int = 0,
    spec: SketchSpec | None = None,
    strict: bool = False,
    follow: bool = False,
    on_batch: Callable[[datetime, int], None] | None = None,
) -> SketchRun:
    """Count and sketch the items in ``lo..hi`` until ``threshold`` items have been received or the input ends.

    ``source`` is ``tcp://host:port``, a recorded ``.parquet`` stream, or text files (one batch per file).
    With ``follow``, a directory of text files is monitored for new files like a live source. Hashes are generated
    from ``seed`` unless ``spec`` is provided. With ``strict``, a malformed line raises ``MalformedInput``.
    ``on_batch`` is called with the timestamp and size of each accepted batch.

    The job writes its state to ``output``, followed by the ``report`` and ``top_items`` tables. An
    interrupted run on a file source resumes when restarted with the same ``output``.
    """
    require_positive(depth=depth, width=width, lo=lo, k=k, threshold=threshold)
    interval = Interval(lo, hi)
    spec = spec or SketchSpec.draw(depth, width, seed)
    if (spec.depth, spec.width) != (depth, width):
        raise ValueError(
            f"expected a sketch of {depth} x {width}, got {spec.depth} x {spec.width}"
        )
    require_path_absent(spark, f"{output}/{{report,top_items}}")

    job = FirstNItemsSketch(spark, output, spec, interval, threshold, strict)
    job.on_batch = on_batch
    if is_recorded_source(source):
        job.play(source)
    else:
        job.run(
            read_line_stream(spark, source),
            BATCH_INTERVAL if follow or is_live_source(source) else None,
        )

    counts, sketch = job.counts(), job.sketch()
    run_metadata = {"source": F.lit(source), "threshold": F.lit(threshold).cast("long")}
    report = accuracy_report(counts, sketch, k).withColumns(run_metadata)
    output_dfs = write_tables(
        {
            f"{output}/report": report,
            f"{output}/top_items": top_k_estimates(counts, sketch, k),
        }
    )
    return SketchRun(*output_dfs, job.batches(), job.quarantine())
