"""Headerless text files with one ``u,v`` edge per line. Each dataset is a separate graph."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.columns import total
from trisketch.functions.parsing import is_accepted, parse_edge
from trisketch.sources.files import HadoopPath
from trisketch.sources.streams import ingest, watch_files

_INT32_RANGE = (-(2**31), 2**31 - 1)


@dataclass(frozen=True)
class LoadedEdges:
    """All input lines, split into valid ``edges`` (dataset, src, dst) and ``quarantine`` (dataset, line)."""

    edges: DataFrame
    quarantine: DataFrame


def read_edge_lines(
    spark: SparkSession, path: str, dataset: str | None = None, streaming: bool = False
) -> DataFrame:
    """Read ``dataset, line`` rows from a file, directory or glob pattern.

    The dataset name comes from the file name, or from a ``dataset=<name>`` partition directory with
    any number of files. If ``dataset`` is given, everything under ``path`` is one graph of that name.
    """
    root = HadoopPath(spark, path)
    if not root.exists():
        raise FileNotFoundError(path)
    is_partitioned = (root / "dataset=*").exists()
    schema = "value string, dataset string" if is_partitioned else "value string"
    # Split on line feeds only; carriage returns are treated as whitespace.
    if streaming:
        text_df = watch_files(spark, path, "text", schema, lineSep="\n")
    else:
        text_df = spark.read.load(path, "text", schema, lineSep="\n")
    if dataset is not None:
        name = F.lit(dataset)
    else:
        name = (
            _decode_partition_value(F.col("dataset"))
            if is_partitioned
            else _decode_file_name(F.col("_metadata.file_name"))
        )
    return text_df.select(name.alias("dataset"), F.col("value").alias("line"))


def write_edge_files(lines: DataFrame, path: str) -> None:
    """Write ``dataset, line`` rows to a new directory as text files for :func:`read_edge_lines`.

    Text files cannot represent nulls or embedded line feeds, so these become empty lines and spaces
    respectively. A leading byte order mark is prefixed with a space, because a reader would strip it
    from the first line of a file. None of these substitutions changes whether a line is valid.
    """
    text = F.replace(F.coalesce("line", F.lit("")), F.lit("\n"), F.lit(" "))
    text = F.when(
        F.col("line").startswith("\N{BYTE ORDER MARK}"), F.concat(F.lit(" "), text)
    ).otherwise(text)
    lines.select(
        _encode_partition_value(F.col("dataset")).alias("dataset"), text
    ).write.partitionBy("dataset").text(path)


def parse_edge_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``accepted, src, dst``. Null out ``line`` in accepted rows and both endpoints in rejected rows."""
    well_formed = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return lines.select("*", parse_edge(F.col("line"))).withColumns(
        {
            "accepted": is_accepted(well_formed, F.col("line"), strict),
            "src": F.when(well_formed, F.col("src")),
            "dst": F.when(well_formed, F.col("dst")),
            "line": F.when(~well_formed, F.col("line")),
        }
    )


def load_edge_files(
    spark: SparkSession,
    path: str,
    output_dir: str,
    strict: bool = False,
    dataset: str | None = None,
) -> LoadedEdges:
    """Incrementally load new files under ``path`` into a typed table in ``output_dir``.

    The table is partitioned by dataset. With ``strict``, a rejected line raises ``MalformedInput``
    and nothing from that load is committed.
    """
    parsed_df = parse_edge_lines(
        read_edge_lines(spark, path, dataset, streaming=True), strict
    )
    encoded_df = parsed_df.withColumn(
        "dataset", _encode_partition_value(F.col("dataset"))
    )
    edges, quarantine = ingest(encoded_df, output_dir, ["dataset"])
    name = _decode_partition_value(F.col("dataset")).alias("dataset")
    return LoadedEdges(
        edges.select(name, "src", "dst"), quarantine.select(name, "line")
    )


def validate_edge_lines(lines: DataFrame) -> DataFrame:
    """Report whether each dataset has two 32-bit integers per line, with no self-loops or duplicate edges.

    ``n_rejected``, ``n_loops``, ``n_distinct_edges`` and ``n_repeats`` add up to ``n_lines``.
    ``n_wide`` counts the edge lines with an endpoint outside the signed 32-bit range.
    """
    low = F.col("low")
    high = F.col("high")
    line_count = F.col("count")

    def count_lines_where(condition: Column) -> Column:
        return total(F.when(condition, line_count))

    endpoints = F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias(
        "high"
    )
    edge_counts = parse_edge_lines(lines).groupBy("dataset", *endpoints).count()
    report = edge_counts.groupBy("dataset").agg(
        F.sum(line_count).alias("n_lines"),
        count_lines_where(low.isNull()).alias("n_rejected"),
        count_lines_where(low == high).alias("n_loops"),
        F.count_if(low < high).alias("n_distinct_edges"),
        total(F.when(low < high, line_count - 1)).alias("n_repeats"),
        count_lines_where(
            ~low.between(*_INT32_RANGE) | ~high.between(*_INT32_RANGE)
        ).alias("n_wide"),
    )
    return report.withColumn(
        "conforms", F.greatest("n_rejected", "n_loops", "n_repeats", "n_wide") == 0
    )


def _encode_partition_value(dataset: Column) -> Column:
    """Encode unsafe names as ``~`` plus URL-safe Base64 for file system portability. Safe names are unchanged."""
    encoded = F.translate(F.base64(dataset.cast("binary")), "+/=\r\n", "-_")
    return F.when(dataset.rlike(r"\A[A-Za-z0-9][\w.-]*\z"), dataset).otherwise(
        F.concat(F.lit("~"), encoded)
    )


def _decode_partition_value(name: Column) -> Column:
    return F.when(
        name.startswith("~"), F.unbase64(F.translate(name, "-_~", "+/")).cast("string")
    ).otherwise(name)


def _decode_file_name(name: Column) -> Column:
    # Spark reports URI-encoded file names, where a plus sign is literal and must not decode to a space.
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)
