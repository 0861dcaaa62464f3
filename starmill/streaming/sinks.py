"""Start streaming queries that write their output and checkpoints to a warehouse.

By default, a query processes the available data and stops, then resumes from its checkpoint when restarted. Set
``starmill.stream.interval``, for example to ``1 minute``, to keep it running on a processing-time trigger instead.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmill.sources.scratch import is_local, scratch_scope
from starmill.sources.warehouse import Warehouse

INTERVAL_SETTING = "starmill.stream.interval"

# Without a watermark, state is never evicted, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = Lock()
_catching_up = ContextVar("catching_up", default=False)


def append_to_table(
    stream: DataFrame, warehouse: Warehouse, table: str
) -> StreamingQuery:
    """Append a stream's rows to a table exactly once, using the commit log of Spark's file sink."""
    writer = stream.writeStream.format("parquet").option(
        "path", warehouse.path_for(table, stream)
    )
    return _start_query(writer, warehouse, table)


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its batch ID.

    The last batch is replayed after a failure, so ``process_batch`` must be idempotent.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return _start_query(
        stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup),
        warehouse,
        checkpoint_name,
    )


@contextmanager
def until_caught_up() -> Iterator[None]:
    """Use the ``availableNow`` trigger for queries started in this block, regardless of the interval setting."""
    token = _catching_up.set(True)
    try:
        yield
    finally:
        _catching_up.reset(token)


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, checkpoint_name: str
) -> StreamingQuery:
    interval = (
        None if _catching_up.get() else warehouse.spark.conf.get(INTERVAL_SETTING, None)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _default_state_settings(warehouse.spark):
        return writer.option(
            "checkpointLocation", f"{warehouse.location}/_checkpoints/{checkpoint_name}"
        ).start()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition gets a state store, so the default of 200 only adds overhead in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
