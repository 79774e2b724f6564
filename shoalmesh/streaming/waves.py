"""Streaming ingestion and aggregation of wave model output."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoalmesh.functions.instants import utc_date
from shoalmesh.functions.numeric import is_valid_measurement
from shoalmesh.jobs.archive import merge_fields
from shoalmesh.operators.fields import nullify_fill_values
from shoalmesh.operators.ranges import explode_by_range
from shoalmesh.sources.store import TableStore, Transaction
from shoalmesh.streaming.sink import update_height_totals, start_store_sink


def start_field_upsert(
    fields: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert the highest revision of each value into wave_fields, replacing fill values with null.

    The stored table is the only state, so a newer revision can arrive arbitrarily late.
    """
    return start_store_sink(nullify_fill_values(fields), store, merge_fields, interval)


def start_range_aggregation(
    fields: DataFrame,
    nodes: DataFrame,
    times: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running totals of deduplicated hs per UTC day, standard range and revision.

    Duplicates can arrive arbitrarily far apart, and the archive has too many keys for streaming
    state. Processed rows are therefore recorded in the counted_values table and looked up by period.
    """
    dedup_keys = ["time_id", "node_id", "revision"]
    days_df = times.select("time_id", utc_date("time_utc").alias("day_utc"))

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_df = txn.append_new("counted_values", batch_df, dedup_keys)
        exploded_df = explode_by_range(
            new_df.join(nodes, "node_id").join(days_df, "time_id")
        )
        update_height_totals(
            txn, "range_days", exploded_df, ["day_utc", "range_name", "revision"], "hs"
        )

    valid_df = fields.where(is_valid_measurement("hs")).select(*dedup_keys, "hs")
    return start_store_sink(valid_df, store, apply_batch, interval)


def get_range_daily_stats(store: TableStore) -> DataFrame:
    """Return the current statistics maintained by `start_range_aggregation`."""
    return store.read("range_days").selectExpr(
        "range_name",
        "day_utc",
        "revision",
        "n_values",
        "sum_hs / n_values AS mean_hs",
        "max_hs",
    )
