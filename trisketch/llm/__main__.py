"""Command-line entry point: ``python -m trisketch.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from trisketch.llm import queries
from trisketch.plans.scratch import keeping_products
from trisketch.session import get_cli_session
from trisketch.sources.files import require_path_absent, write_table

QUERIES = {
    query.__name__: query
    for query in (
        queries.benchmark_leaks,
        queries.bpe_round_trip,
        queries.document_licenses,
        queries.near_duplicate_groups,
        queries.nearest_embeddings,
        queries.page_texts,
        queries.quality_scores,
        queries.repeated_passages,
        queries.token_file_digests,
        queries.word_piece_counts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="trisketch.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of: %(choices)s"
    )
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    parser.add_argument(
        "output",
        help="new folder for the table result, and for any files that the query stores",
    )
    parser.add_argument(
        "--memory",
        default="4g",
        help="heap size when not run by spark-submit (default: 4g)",
    )
    args = parser.parse_args(argv)
    spark = get_cli_session(args.memory)
    require_path_absent(spark, f"{args.output}/*")
    with keeping_products(args.output):
        write_table(
            QUERIES[args.query](spark, args.data_dir), f"{args.output}/result"
        ).show()


if __name__ == "__main__":
    main()
