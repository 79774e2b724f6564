"""Exactly-once streaming sink that applies micro-batches to a table store."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoalmesh.plans.limits import limit
from shoalmesh.plans.scratch import staging
from shoalmesh.session import session_settings
from shoalmesh.sources.store import TableStore, Transaction

_LAST_BATCH_KEY = "last_batch"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_store_sink(
    stream_df: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    stateful: bool = False,
    retention: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Start a query triggered every `interval` (e.g. '1 minute'), or with availableNow if omitted.

    A batch's changes and its batch ID are committed atomically. After a restart, Spark replays
    the last batch, which is applied only if it was never committed. The checkpoint is kept in
    the store, so a store must not be shared between streams.

    Each batch of a `stateful` stream is first fully materialized, exactly once, even if it is then
    skipped. Otherwise the batch would be missing from the streaming state.

    Files and manifests written and superseded by this run are deleted after `retention`.
    """
    spark = store.spark

    def apply_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        with staging(spark) as staging_dir:
            if stateful:
                batch_df.write.parquet(f"{staging_dir}/batch")
                batch_df = spark.read.schema(batch_df.schema).parquet(
                    f"{staging_dir}/batch"
                )
            txn = store.begin()
            if batch_id > txn.marks.get(_LAST_BATCH_KEY, -1):
                apply_batch(txn, batch_df)
                txn.marks[_LAST_BATCH_KEY] = batch_id
                txn.commit()
        store.reclaim(retention)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(apply_batch_idempotently).trigger(
        **trigger
    )
    with session_settings(spark, _get_state_store_settings(spark) if stateful else {}):
        return writer.option("checkpointLocation", f"{store.root}/_checkpoint").start()


def update_height_totals(
    txn: Transaction, table_name: str, df: DataFrame, keys: list[str], hs_col: str
) -> None:
    """Aggregate `df` by key and upsert it into the running totals n_values, sum_hs and max_hs."""
    batch_totals = df.groupBy(*keys).agg(
        F.count("*").alias("n_values"),
        F.sum(hs_col).alias("sum_hs"),
        F.max(hs_col).alias("max_hs"),
    )
    update_exprs = {
        "n_values": F.expr("n_values + coalesce(stored.n_values, 0)"),
        "sum_hs": F.expr("sum_hs + coalesce(stored.sum_hs, 0D)"),
        "max_hs": F.greatest("max_hs", "stored.max_hs"),
    }
    txn.merge(
        table_name,
        batch_totals,
        keys,
        lambda matched_df: matched_df.withColumns(update_exprs),
    )


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for a stateful query.

    Late rows are never dropped, so the state retains every key and is stored off-heap in RocksDB.
    AQE cannot coalesce state partitions, so the session's shuffle partition count would be too high.
    """
    n_partitions = max(
        limit(spark, "statePartitions"), spark.sparkContext.defaultParallelism
    )
    return {
        "spark.sql.shuffle.partitions": str(n_partitions),
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
