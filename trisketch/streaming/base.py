"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trisketch.plans.scratch import scratch_scope
from trisketch.sources.files import HadoopPath
from trisketch.sources.store import ChangeSet, TableSpec, TableStore

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_query_start_lock = Lock()


class StatefulStreamJob(ABC):
    """A job that incrementally updates stored tables from a stream, with one commit per micro-batch.

    State and checkpoints are stored in ``folder``. A new instance on the same folder resumes where
    the previous one stopped, and skips any already committed micro-batch that Spark replays.
    """

    tables: Mapping[str, TableSpec]
    # Whether the aggregation state from prepare() can exceed executor heap memory.
    has_large_state = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Mapping[str, Any] | None = None,
    ):
        self.spark = spark
        self.store = TableStore(spark, f"{folder}/state", self.tables, settings)
        self._folder = folder
        self._source = "micro-batch"
        self._checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations run in update mode and emit only changed groups."""

    @abstractmethod
    def changes(self, batch: DataFrame) -> ChangeSet:
        """Return the table changes to commit for one prepared micro-batch."""

    def committed(self, changes: ChangeSet) -> None:
        """Post-commit hook, called while the DataFrames in ``changes`` are still readable."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 second"``, or by default run until caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
            .trigger(**trigger)
        )
        with _query_start_lock, _override_conf(
            stream.sparkSession, self._query_settings()
        ):
            return writer.start(checkpointLocation=self._checkpoint)

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all currently available data, then stop."""
        self.start(stream).awaitTermination()
        return self

    def _switch_stream(self) -> None:
        """Use a new checkpoint to read the next stream from the start. It must contain only unprocessed data."""
        checkpoint = HadoopPath(self.spark, f"{self._folder}/checkpoints").new_child(
            "stream"
        )
        self._source, self._checkpoint = checkpoint.name, str(checkpoint)

    def _query_settings(self) -> dict[str, Any]:
        conf = self.spark.conf
        sc = self.spark.sparkContext
        settings = {}
        if self.has_large_state and conf.get(_STATE_STORE_PROVIDER_CONF, None) is None:
            settings[_STATE_STORE_PROVIDER_CONF] = _ROCKSDB_PROVIDER
        if sc.master.startswith("local"):
            # Spark cannot coalesce state store partitions, and commits each one in every micro-batch.
            settings[_SHUFFLE_PARTITIONS_CONF] = min(
                int(conf.get(_SHUFFLE_PARTITIONS_CONF)), sc.defaultParallelism
            )
        return settings

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.has(self._source, batch_id):
            # Force evaluation: Spark's state store advances only when the micro-batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            changes = self.changes(batch)
            self.store.commit(changes, self._source, batch_id)
            self.committed(changes)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override the session config. A query copies it at startup, so it can be restored right after."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
