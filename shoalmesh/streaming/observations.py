"""Streaming aggregations over buoy, ship and satellite observations, including late data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoalmesh.functions.instants import utc_date
from shoalmesh.functions.numeric import is_finite, is_valid_measurement
from shoalmesh.operators.fields import HIGH_WAVES_M
from shoalmesh.operators.spells import reports_to_spells, join_spells, spells_near
from shoalmesh.operators.zones import ZoneIndex
from shoalmesh.sources.store import TableStore, Transaction
from shoalmesh.streaming.sink import update_height_totals, start_store_sink


def start_zone_aggregation(
    observations: DataFrame,
    zones: ZoneIndex,
    store: TableStore,
    interval: str | None = None,
    window: str = "6 hours",
    slide: str = "3 hours",
) -> StreamingQuery:
    """Maintain running totals of deduplicated hs_obs per zone and sliding window."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        windowed_df = (
            zones.holding(batch_df)
            .withColumn("window_start", F.window("observed_at", window, slide)["start"])
            .withColumn("day_utc", utc_date("window_start"))
        )
        update_height_totals(
            txn,
            "zone_windows",
            windowed_df,
            ["day_utc", "zone_id", "window_start"],
            "hs_obs",
        )

    located_df = _deduplicate_observations(
        observations.where(is_finite("lon") & is_finite("lat")), "lon", "lat"
    )
    return start_store_sink(located_df, store, apply_batch, interval, stateful=True)


def get_zone_window_stats(store: TableStore) -> DataFrame:
    """Return the current statistics maintained by `start_zone_aggregation`."""
    return store.read("zone_windows").selectExpr(
        "zone_id",
        "window_start",
        "n_values AS n_obs",
        "sum_hs / n_values AS mean_hs",
        "max_hs",
    )


def start_spell_tracking(
    observations: DataFrame,
    store: TableStore,
    interval: str | None = None,
    high_m: float = HIGH_WAVES_M,
    max_gap_seconds: int = 2 * 3600,
) -> StreamingQuery:
    """Sessionize high-wave observations per platform into the spells table, including open spells.

    Session windows would require a watermark and therefore drop late data. Instead, each batch is
    merged with the adjacent stored spells, and the merged spells replace the originals.
    """
    merge_spells = partial(join_spells, max_gap_seconds=max_gap_seconds)
    find_adjacent_spells = partial(spells_near, max_gap_seconds=max_gap_seconds)

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.absorb(
            "spells",
            reports_to_spells(batch_df),
            ["start_utc", "platform"],
            find_adjacent_spells,
            merge_spells,
        )

    high_waves_df = _deduplicate_observations(
        observations.where(F.col("hs_obs") >= high_m), "platform"
    )
    return start_store_sink(high_waves_df, store, apply_batch, interval, stateful=True)


def _deduplicate_observations(observations: DataFrame, *columns: str) -> DataFrame:
    """Drop invalid observations and deduplicate on obs_id.

    Duplicates can arrive arbitrarily late, so the streaming state retains every obs_id indefinitely.
    """
    valid_df = observations.where(
        F.isnotnull("observed_at") & is_valid_measurement("hs_obs")
    )
    return valid_df.select("obs_id", "observed_at", "hs_obs", *columns).dropDuplicates(
        ["obs_id"]
    )
