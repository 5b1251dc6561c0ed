"""Start streaming queries that write to a warehouse and store their checkpoints there."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldtally.runtime import is_local, scratch_scope
from fieldtally.sources.warehouse import Warehouse

# State may grow with the data, so keep it on disk in RocksDB unless the session is configured otherwise.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STREAM_START_LOCK = Lock()
_WRITE_LOCKS = defaultdict(Lock)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    output_mode: str,
    write_batch: Callable[[DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `write_batch` on each micro-batch, resuming from the checkpoint of the stream called `name`.

    With a `trigger_interval` such as "5 minutes" the stream keeps running. Without one it processes the
    available data and stops. After a failure Spark replays the unfinished batch, so `write_batch` must be
    idempotent. Within one application, streams that write to the same warehouse are serialized by a lock.
    """
    write_lock = _WRITE_LOCKS[warehouse.storage.absolute(warehouse.root)]

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with write_lock, scratch_scope():
            write_batch(batch_df)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.stream_path(name))
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _apply_state_defaults(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys while a starting stream copies the session config."""
    defaults = dict(STATE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
