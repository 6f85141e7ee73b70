"""Helpers for running streaming queries that write to a table store."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.sources.store import TableStore

# Late reviews are never dropped, so there is no watermark to evict state. State is therefore kept
# in RocksDB on executor disks, with a changelog in the stream's checkpoint location.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

ROWS_PER_FILE = 250_000

# When both are enabled, adaptive query execution (AQE) coalesces small shuffle partitions.
COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

_stream_start_lock = Lock()


def start_stream(
    df: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch of ``df`` to ``write_batch``, resuming from the ``name`` checkpoint.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    ends after processing all available data. A restart may replay the last batch with the same ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(mode).foreachBatch(write_batch).trigger(**trigger)
    )
    with _stream_start_lock, _temporary_state_defaults(df.sparkSession):
        return writer.start(checkpointLocation=store.stream_folder(name))


@contextmanager
def compacted(batch: DataFrame, *, read_once: bool = False) -> Iterator[DataFrame]:
    """Cache and fully evaluate a batch, then yield it coalesced according to its row count.

    Full evaluation updates the streaming state even if the batch has already been written.
    Stateful streams run without AQE, so coalescing avoids one file per shuffle partition per batch.

    Set ``read_once`` for a shuffled batch of a stateless stream that feeds a single write. Caching
    and counting are then skipped if AQE can coalesce the partitions.
    """
    conf = batch.sparkSession.conf
    if read_once and all(conf.get(key) == "true" for key in COALESCE_SETTINGS):
        yield batch
        return
    batch.persist()
    try:
        yield batch.coalesce(batch.count() // ROWS_PER_FILE + 1)
    finally:
        batch.unpersist()


def filter_by_batch_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys appear in a ``compacted`` batch.

    The batch size is known once cached, so Spark broadcasts a small one instead of shuffling ``df``.
    """
    return df.join(batch.select(*keys), list(keys), "left_semi")


@contextmanager
def _temporary_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs so a starting query inherits them."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
