"""Helpers for starting checkpointed streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pawledger.storage.partitions import PartitionedTable
from pawledger.storage.store import Store

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each shuffle partition commits its own state store; that overhead isn't worth it for a few thousand rows.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

BatchHandler = Callable[[DataFrame, int], None]


def get_large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings that keep large state off-heap, omitting any the session sets to another value."""
    return {
        key: value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(key, None) in (None, value)
    }


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, so a stream's sources can use them without affecting other queries."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def start(
    writer: DataStreamWriter, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointing in the store alongside its output tables."""
    writer = writer.option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def make_idempotent(table: PartitionedTable, handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to skip a micro-batch replayed after a restart if it was already written to ``table``."""

    def handle_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch != batch_id:
            handler(batch_df, batch_id)

    return handle_if_new


def await_streams(*streams: StreamingQuery) -> None:
    """Block until all streams terminate. If one fails, stop the others and raise its error."""
    try:
        active_streams = list(streams)
        while active_streams:
            active_streams = [
                stream for stream in active_streams if not stream.awaitTermination(1)
            ]
    finally:
        for stream in streams:
            stream.stop()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across a micro-batch's writes, and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
