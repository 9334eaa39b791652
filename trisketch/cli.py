"""Command-line interface: ``python -m trisketch {estimate,count,sketch,query,unused} ...``."""

import argparse
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trisketch.jobs.sketch import THRESHOLD, run_sketch
from trisketch.jobs.triangles import TriangleRun, run_count, run_estimates
from trisketch.plans.scratch import keeping_products, new_scratch_path
from trisketch.queries.catalog import catalog
from trisketch.queries.structure import MODEL_QUALITY
from trisketch.session import get_cli_session
from trisketch.sources.files import HadoopPath, require_path_absent, write_table
from trisketch.sources.store import list_expired_paths

# Display limit for results saved with --output. Unsaved results are printed in full.
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = get_cli_session(args.memory)
    try:
        args.command(spark, args, args.output or new_scratch_path(spark, "output"))
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.error(f"{type(error).__name__}: {error}")


def _run_estimate_command(
    spark: SparkSession, args: argparse.Namespace, output: str
) -> None:
    _show_triangles(
        run_estimates(
            spark, args.colors, args.runs, args.path, output, **_graph_options(args)
        ),
        args,
    )


def _count(spark: SparkSession, args: argparse.Namespace, output: str) -> None:
    run = run_count(
        spark,
        args.colors,
        args.runs,
        args.mode,
        args.path,
        output,
        **_graph_options(args),
    )
    _show_triangles(run, args)


def _sketch(spark: SparkSession, args: argparse.Namespace, output: str) -> None:
    options = {
        "threshold": args.threshold,
        "seed": args.seed,
        "strict": args.strict,
        "follow": args.follow,
    }
    sketch_args = args.depth, args.width, args.lo, args.hi, args.k
    run = run_sketch(
        spark, *sketch_args, args.source, output, on_batch=_show_batch, **options
    )
    _show(run.top_items.orderBy("place"), args)
    run.report.show(truncate=False, vertical=True)


def _run_query_command(
    spark: SparkSession, args: argparse.Namespace, output: str
) -> None:
    require_path_absent(spark, f"{output}/*")
    with keeping_products(output):
        _show(
            write_table(
                catalog()[args.name].run(spark, args.data_dir), f"{output}/result"
            ),
            args,
        )
    if (quality_path := HadoopPath(spark, output) / MODEL_QUALITY).exists():
        print("On held-out labels:")
        _show(spark.read.parquet(str(quality_path)), args)


def _run_unused_command(
    spark: SparkSession, args: argparse.Namespace, output: str
) -> None:
    for path in list_expired_paths(spark, args.folder):
        print(path)


def _graph_options(args: argparse.Namespace) -> dict:
    return {"seed": args.seed, "strict": args.strict, "dataset": args.dataset}


def _show_triangles(run: TriangleRun, args: argparse.Namespace) -> None:
    _show(run.report.orderBy("dataset"), args)
    print(f"Loaded in {run.load_seconds:.2f} s, counted in {run.count_seconds:.2f} s")


def _show_batch(batch_time: datetime, size: int) -> None:
    print(f"Batch at {batch_time}: {size} items", flush=True)


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output or df.limit(MAX_DISPLAY_ROWS + 1).count() <= MAX_DISPLAY_ROWS:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
        return
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--memory",
        default="4g",
        help="heap size when not run by spark-submit (default: 4g)",
    )

    output_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    output_parser.add_argument(
        "--output", help="new folder for the results; without it they are only shown"
    )

    input_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    input_parser.add_argument(
        "--seed", type=int, default=0, help="seed of the hash functions (default: 0)"
    )
    input_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed line instead of quarantining it",
    )

    graph_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    graph_parser.add_argument(
        "colors", type=int, help="number of colours; more is faster and less accurate"
    )
    graph_parser.add_argument(
        "runs", type=int, help="number of colourings to take the median of"
    )
    graph_parser.add_argument(
        "--dataset",
        help="read all files as one graph of this name, not as one graph each",
    )
    path_help = "file, folder or glob pattern of text files with one u,v edge per line"

    parser = argparse.ArgumentParser(
        prog="trisketch", description="Triangle counts and Count Sketches on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    estimate_parser = subparsers.add_parser(
        "estimate",
        parents=[graph_parser],
        help="estimate triangles by colouring and by splitting",
    )
    estimate_parser.add_argument("path", help=path_help)
    estimate_parser.set_defaults(command=_run_estimate_command)

    count_parser = subparsers.add_parser(
        "count", parents=[graph_parser], help="count triangles approximately or exactly"
    )
    count_parser.add_argument(
        "mode",
        type=int,
        choices=(0, 1),
        help="0 for the colouring estimate, 1 for the exact count",
    )
    count_parser.add_argument("path", help=path_help)
    count_parser.set_defaults(command=_count)

    sketch_parser = subparsers.add_parser(
        "sketch",
        parents=[input_parser],
        help="sketch a stream and report the sketch's accuracy",
    )
    sketch_parser.add_argument("depth", type=int, help="rows of the sketch")
    sketch_parser.add_argument("width", type=int, help="counters per row")
    sketch_parser.add_argument("lo", type=int, help="smallest item of interest")
    sketch_parser.add_argument("hi", type=int, help="largest item of interest")
    sketch_parser.add_argument(
        "k", type=int, help="number of most frequent items to report on"
    )
    sketch_parser.add_argument(
        "source",
        help="tcp://host:port, a .parquet recording, or text files with one integer per line",
    )
    sketch_parser.add_argument(
        "--threshold", type=int, default=THRESHOLD, help="stop after this many items"
    )
    sketch_parser.add_argument(
        "--follow",
        action="store_true",
        help="wait for more text files until the threshold is reached",
    )
    sketch_parser.set_defaults(command=_sketch)

    query_parser = subparsers.add_parser(
        "query",
        parents=[output_parser],
        help="run a ready-made query on an archive of tables",
    )
    query_parser.add_argument(
        "name", choices=sorted(catalog()), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per table"
    )
    query_parser.set_defaults(command=_run_query_command)

    unused_parser = subparsers.add_parser(
        "unused",
        parents=[common_parser],
        help="list what a stored table no longer needs",
    )
    unused_parser.add_argument(
        "folder", help="folder of a stored table or of a streaming job's state"
    )
    unused_parser.set_defaults(command=_run_unused_command, output=None)
    return parser
