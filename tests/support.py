"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trisketch.plans.joins import BROADCAST_BYTES_CONF, ROWS_PER_KEY_CONF

MIN, MAX = -(2**63), 2**63 - 1
EDGES_SCHEMA = "src bigint, dst bigint"

# Disable broadcast joins and treat any key with more than 40 rows as a hot key.
LARGE_INPUT_CONF = {
    BROADCAST_BYTES_CONF: "0",
    ROWS_PER_KEY_CONF: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_timestamp(seconds: float = 0, hours: float = 0, days: float = 0) -> datetime:
    """Return a naive timestamp offset from midnight on 2025-03-09, the day DST starts in New York."""
    return datetime(2025, 3, 9) + timedelta(seconds=seconds, hours=hours, days=days)


def arrow_table(data: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    columns = list(zip(*data)) or [[] for _ in fields]
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def frame(
    spark: SparkSession, data: Iterable[Sequence], schema: str = EDGES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(arrow_table(data, schema), schema)


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by non-float columns first and then by float columns."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    sort_columns = sorted(
        range(arrow.num_columns),
        key=lambda index: pa.types.is_floating(arrow.schema[index].type),
    )
    tuples = zip(*(column.to_pylist() for column in arrow.columns))
    return sorted(
        tuples,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_columns],
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    def is_close(a, b) -> bool:
        return a == b or (
            isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        )

    assert len(actual) == len(expected)
    assert [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(is_close, a, b))
    ] == []


def run_sql(sql: str, archive: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(archive).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_table_rows(archive: str, table_name: str) -> list[tuple]:
    """Read a Parquet table's rows as tuples in storage order."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{archive}/{table_name}.parquet").to_pylist()
    ]


class MicroBatchSource:
    """File-based streaming source for tests. Each batch is written as one file and read as one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        folder.mkdir()
        self._folder = folder
        self._schema = schema
        self._count = 0
        self.stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(folder))
        )

    def deliver(self, *batches: Iterable[Sequence]) -> DataFrame:
        for batch in batches:
            self._count += 1
            path = self._folder / f"{self._count}.parquet"
            pq.write_table(arrow_table(batch, self._schema), path)
            os.utime(path, (1_700_000_000 + self._count,) * 2)
        return self.stream
